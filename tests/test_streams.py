"""Tests that streams match batch results despite out-of-order data and mid-batch failures."""

import math

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from moodmill import limits, schemas
from moodmill.models.online import OnlineModel
from moodmill.plans import streams, streams_sql
from moodmill.plans.inputs import load_watchlist
from moodmill.sources.tables import read_table
from moodmill.sources.versions import VersionStore
from moodmill.streaming.job import read_parquet_stream
from moodmill.streaming.learning import OnlineTrainingStream
from moodmill.streaming.posts import CleaningStream, ScoringStream, clean_and_score
from moodmill.streaming.searches import CaptureStream, KeywordWindowStream
from moodmill.streaming.totals import DocumentFrequencyStream
from tests import brute_force
from tests.helpers import assert_same_table, make_df, records, run_sql

LABELLED_SCHEMA = "id string, cleaned_tweets string, cleaned_sentiment int"


@pytest.fixture
def shuffled(spark, odd_dir, tmp_path):
    """Stream a table as three unordered micro-batches, with duplicates spread across batches."""

    def make_stream(table: str):
        landing_dir = f"{tmp_path}/landing"
        read_table(spark, odd_dir, table).repartition(3).write.parquet(landing_dir)
        return read_parquet_stream(
            spark, landing_dir, schemas.TABLES[table], files_per_batch=1
        )

    return make_stream


def reprocess_last_batch(job, stream_df, base_dir) -> None:
    """Replay the last batch as if the job failed between the sink write and checkpoint commit."""
    for commit_file in (base_dir / "checkpoint/commits").glob("*2*"):
        commit_file.unlink()
    job.catch_up(stream_df)


def simulate_crash_and_resume(job, stream_df, base_dir) -> None:
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(stream_df)
    job.catch_up(stream_df)
    reprocess_last_batch(job, stream_df, base_dir)


def test_capture_writes_each_match_exactly_once(
    spark, odd_dir, tmp_path, shuffled, fail_once
):
    job = CaptureStream(spark, str(tmp_path), load_watchlist(spark, odd_dir))
    fail_once(VersionStore, "commit", call=2)
    simulate_crash_and_resume(job, shuffled("api_statuses"), tmp_path)
    assert_same_table(job.read(), run_sql(streams_sql.STREAM_CAPTURE, odd_dir))


def test_capture_with_watchlist_too_large_to_broadcast(spark, odd_dir, configure):
    configure(limits.BROADCAST_BYTES.key, 0)
    matches_df = streams.stream_capture(spark, odd_dir)
    assert_same_table(matches_df, run_sql(streams_sql.STREAM_CAPTURE, odd_dir))


def test_keyword_windows_recover_from_failure_between_table_commits(
    spark, odd_dir, tmp_path, shuffled, fail_once
):
    job = KeywordWindowStream(spark, str(tmp_path), load_watchlist(spark, odd_dir))
    fail_once(VersionStore, "commit", call=4)
    simulate_crash_and_resume(job, shuffled("api_statuses"), tmp_path)
    assert_same_table(job.read(), run_sql(streams_sql.STREAM_KEYWORD_WINDOWS, odd_dir))
    deliveries = brute_force.rows_of("api_statuses", odd_dir)
    delays = [
        (row["received_at"] - row["created_at"]).total_seconds() for row in deliveries
    ]
    assert job.late_deliveries().count() == sum(delay > 3600 for delay in delays)


def test_document_frequencies_are_idempotent(
    spark, odd_dir, tmp_path, shuffled, fail_once
):
    job = DocumentFrequencyStream(spark, str(tmp_path))
    fail_once(VersionStore, "commit", call=2)
    simulate_crash_and_resume(job, shuffled("raw_training"), tmp_path)
    assert_same_table(
        job.read(), run_sql(streams_sql.STREAM_DOCUMENT_FREQUENCIES, odd_dir)
    )


def test_cleaning_stream_is_idempotent(spark, odd_dir, tmp_path, shuffled):
    job = CleaningStream(spark, str(tmp_path))
    stream_df = shuffled("capture_files")
    job.catch_up(stream_df)
    reprocess_last_batch(job, stream_df, tmp_path)
    assert_same_table(job.read(), run_sql(streams_sql.STREAM_CLEAN_POSTS, odd_dir))


def test_scoring_stream_matches_batch_job(
    spark, odd_dir, tmp_path, shuffled, model, model_folder
):
    job = ScoringStream(spark, str(tmp_path), model_folder)
    stream_df = shuffled("raw_posts")
    job.catch_up(stream_df)
    reprocess_last_batch(job, stream_df, tmp_path)
    batch_result = clean_and_score(
        read_table(spark, odd_dir, "raw_posts"), model
    ).toArrow()
    assert_same_table(job.read(), batch_result)
    assert_same_table(streams.stream_score_posts(spark, odd_dir), batch_result)


def test_online_training_is_idempotent(spark, tmp_path, shuffled, fail_once):
    stream_df = shuffled("raw_training")
    baseline_job = OnlineTrainingStream(spark, f"{tmp_path}/undisturbed")
    baseline_job.catch_up(stream_df)
    job = OnlineTrainingStream(spark, str(tmp_path))
    fail_once(VersionStore, "commit", call=2)
    simulate_crash_and_resume(job, stream_df, tmp_path)
    assert_same_table(job.read(), baseline_job.read().toArrow())
    assert np.allclose(job.published().weights, baseline_job.published().weights)


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_stream_online_training(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    batches = records(
        streams.stream_online_training(spark, input_dir).orderBy("tested_version")
    )
    assert [row["published_version"] for row in batches] == [1, 2, 3, 4]
    assert sum(row["batch_rows"] for row in batches) == len(
        brute_force.split_rows(input_dir)
    )
    first, last = batches[0], batches[-1]
    assert first["log_loss"] == pytest.approx(math.log(2))
    baseline_accuracy = last["positives"] / last["batch_rows"]
    assert last["log_loss"] < 0.62 and last["accuracy"] > baseline_accuracy


def test_online_model_is_partition_invariant_and_close_to_batch_accuracy(
    spark, data_dir
):
    rows = brute_force.split_rows(data_dir)
    holdout_rows = [row for row in rows if brute_force.draw(row["id"], 9) < 0.2]
    train_rows = [row for row in rows if brute_force.draw(row["id"], 9) >= 0.2]
    train_dfs = (
        make_df(spark, LABELLED_SCHEMA, train_rows).repartition(n) for n in (1, 4, 32)
    )
    model, *other_models = map(OnlineModel.untrained().learn, train_dfs)
    for other_model in other_models:
        assert np.abs(other_model.weights - model.weights).max() < 1e-6
        assert np.abs(other_model.evidence - model.evidence).max() < 1e-6
    scored = records(model.score(make_df(spark, LABELLED_SCHEMA, holdout_rows)))
    labels = [row["cleaned_sentiment"] for row in scored]
    batch_preds = (
        brute_force.Regression(train_rows, penalty=0.01).chances(scored).argmax(axis=1)
    )
    online_preds = np.array([row["predicted_sentiment"] for row in scored])
    assert np.mean(online_preds == labels) > np.mean(batch_preds == labels) - 0.02


def test_empty_batch_does_not_update_weights(spark):
    assert (
        not OnlineModel.untrained()
        .learn(make_df(spark, LABELLED_SCHEMA, []))
        .weights.any()
    )
