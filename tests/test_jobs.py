"""Tests for the persisted output of batch jobs, including after an interruption and restart.

All posts and files, including the malformed ones, are synthetic.
"""

from collections import Counter
from datetime import date, datetime

import pytest

from moodmill import schemas
from moodmill.jobs import capture, cleaning, intake, scoring, training
from moodmill.jobs.archive import StatusArchive
from moodmill.jobs.incremental import IncrementalCleaner
from moodmill.jobs.stages import StagedRun, StageNotReadyError
from moodmill.operators.deliveries import get_scorable_statuses
from moodmill.plans.capture_sql import CAPTURE_POSTS
from moodmill.plans.intake_sql import READ_CAPTURE_FILES, READ_TRAINING_LINES
from moodmill.plans.labelled_sql import PREPARE_TRAINING_SET
from moodmill.sources import storage
from moodmill.sources.csv_folders import read_csv
from moodmill.sources.prediction_folders import read_predictions, write_predictions
from moodmill.sources.tables import read_table
from moodmill.sources.versions import VersionStore
from tests import brute_force
from tests.helpers import (
    assert_rows,
    collect_sorted_column,
    count_jobs,
    delivery,
    make_df,
    post,
    records,
    collect_tuples,
)

LATER_TIMESTAMP = datetime(2018, 3, 20)


def get_part_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def capture_file(file_id: int, path: str, day: int, *tweets: str) -> tuple:
    content = "".join(",".join(post(tweet=tweet).values()) + "\n" for tweet in tweets)
    return file_id, path, datetime(2018, 3, day), content


def test_cleaning_and_scoring_return_input_row_counts(spark, tmp_path, model):
    rows = [post(tweet='Love it,\n"great"'), post(tweet=":)"), post(user_location="")]
    posts_df = make_df(spark, schemas.RAW_POSTS, rows)
    cleaned_dir = f"{tmp_path}/cleaned"
    scored_dir = f"{tmp_path}/scored"
    assert count_jobs(spark, lambda: cleaning.clean(posts_df, cleaned_dir)) == (3, 1)
    assert count_jobs(
        spark, lambda: scoring.score_captured(posts_df, model, scored_dir)
    ) == (3, 1)
    assert scoring.score_files(spark, cleaned_dir, model, scored_dir) == 2
    [row] = records(read_predictions(spark, scored_dir))
    assert (row["tweet"], row["predicted_sentiment"]) == (rows[0]["tweet"], 1)
    assert read_csv(spark, scored_dir, schema=None).columns == schemas.PREDICTIONS.names


def test_predictions_and_label_order_are_overwritten_together(
    spark, tmp_path, fail_once
):
    predictions_df = make_df(spark, "id string, prediction double", [("007", 0.0)])
    output_dir = str(tmp_path)
    for label_order in ((1, 0), (0, 1)):
        write_predictions(predictions_df, label_order, output_dir)
        assert collect_tuples(read_predictions(spark, output_dir)) == [
            ("007", 0.0, label_order[0], label_order)
        ]
    fail_once(storage, "create_text")
    with pytest.raises(InterruptedError):
        write_predictions(predictions_df, (1, 0), output_dir)
    with pytest.raises(FileNotFoundError):
        read_predictions(spark, output_dir)


def test_labelled_file_splits_across_partitions_without_losing_lines(
    spark, data_dir, tmp_path, configure
):
    lines = [
        row["line"] or "" for row in brute_force.rows_of("training_lines", data_dir)
    ]
    input_path = tmp_path / "labelled.csv"
    output_dir = f"{tmp_path}/prepared"
    input_path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    training.prepare_files(spark, str(input_path), output_dir, fraction=1)

    reference_rows = brute_force.rows_of(f"({READ_TRAINING_LINES})", data_dir)
    prepared_df = read_csv(spark, output_dir, schemas.CLEAN_TRAINING).select(
        schemas.RAW_TRAINING.names
    )
    assert_rows(
        prepared_df,
        schemas.RAW_TRAINING.toDDL(),
        [r for r in reference_rows if r["verdict"] == "ok"],
    )
    rejection_reasons = sorted(
        row["verdict"] for row in reference_rows if row["verdict"] != "ok"
    )
    assert (
        collect_sorted_column(spark.read.parquet(f"{output_dir}-rejected"), "verdict")
        == rejection_reasons
    )
    assert (
        training.read_labelled_records(spark, str(input_path)).rdd.getNumPartitions()
        > 3
    )


def test_clean_files_matches_strict_csv_reader(spark, data_dir, tmp_path):
    for row in brute_force.rows_of("capture_files", data_dir):
        (tmp_path / f"{row['file_id']}.csv").write_bytes(
            (row["content"] or "").encode()
        )
    valid_rows = brute_force.rows_of(f"({READ_CAPTURE_FILES})", data_dir)
    output_dir = f"{tmp_path}/cleaned"
    assert cleaning.clean_files(spark, f"{tmp_path}/*.csv", output_dir) == len(
        valid_rows
    )
    cleaned_df = read_csv(spark, output_dir, schemas.CLEAN_POSTS).drop("cleaned_tweets")
    complete_rows = [row for row in valid_rows if None not in row.values()]
    assert_rows(cleaned_df, schemas.RAW_POSTS.toDDL(), complete_rows)
    assert not spark.read.parquet(f"{output_dir}-rejected").isEmpty()


def test_ingestion_stores_every_post_exactly_once_unmodified(spark, odd_dir, tmp_path):
    posts_df = read_table(spark, odd_dir, "raw_posts")
    result = intake.take_in_posts(posts_df, str(tmp_path))
    assert Counter(
        collect_tuples(result.all_records().select(posts_df.columns))
    ) == Counter(collect_tuples(posts_df))
    rejection_reasons = {"missing_value", "bad_id", "bad_time", "bad_user_id"}
    assert set(collect_sorted_column(result.rejected, "verdict")) == rejection_reasons


def test_rejected_records_include_source_metadata(spark, tmp_path):
    files_df = make_df(
        spark, schemas.CAPTURE_FILES, [(5, "a.csv", LATER_TIMESTAMP, "too,few\n")]
    )
    rejected_df = intake.take_in_capture_files(files_df, f"{tmp_path}/files").rejected
    assert collect_tuples(rejected_df) == [(5, "field_count", "too,few")]
    lines_df = make_df(spark, schemas.TRAINING_LINES, [(5, "b.csv", "4.0,a,b,c,d,e")])
    accepted_df, rejected_df = intake.take_in_training_lines(
        lines_df, f"{tmp_path}/lines"
    )
    assert accepted_df.schema == schemas.RAW_TRAINING
    assert collect_tuples(rejected_df) == [(5, "b.csv", "4.0,a,b,c,d,e", "bad_label")]


def test_capture_recorded_pages_writes_posts_and_failed_fetches(spark, tmp_path):
    page = '{"statuses": [{"id": 973891234567890123, "text": "a\\nb"}]}'
    rows = [
        (1, 1, 1, 1, datetime(2018, 3, 14), 200, page),
        (2, 1, 1, 1, LATER_TIMESTAMP, 503, ""),
    ]
    capture.capture_recorded_pages(
        make_df(spark, schemas.SEARCH_PAGES, rows), str(tmp_path)
    )
    captured = collect_tuples(
        read_csv(spark, f"{tmp_path}/captured", schemas.RAW_POSTS)
    )
    assert captured == [
        ("973891234567890123", None, "a\nb", "None", None, None, None, "None")
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/failed")) == [
        (*rows[1], "http_error")
    ]


def test_redo_overwrites_only_target_day_partition(spark, tmp_path):
    def make_statuses_df(**day_by_name):
        rows = [
            delivery(ord(name), created_at=datetime(2018, 3, day))
            for name, day in day_by_name.items()
        ]
        return make_df(spark, schemas.API_STATUSES, rows)

    daily_captures = capture.DailyCaptures(spark, str(tmp_path))
    daily_captures.backfill(make_statuses_df(a=1, b=2))
    mtimes_before = get_part_file_mtimes(tmp_path / "capture_day=2018-03-01")
    daily_captures.redo(make_statuses_df(c=1, d=2), date(2018, 3, 2))
    assert set(collect_sorted_column(daily_captures.read(), "id")) == {
        str(ord("a")),
        str(ord("d")),
    }
    daily_captures.redo(make_statuses_df(c=1), date(2018, 3, 2))
    assert collect_sorted_column(daily_captures.read(), "capture_day") == [
        date(2018, 3, 1)
    ]
    assert (
        mtimes_before
        and get_part_file_mtimes(tmp_path / "capture_day=2018-03-01") == mtimes_before
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_statuses_df(id_offset, days):
        rows = [
            delivery(id_offset + day, created_at=datetime(2018, 3, day)) for day in days
        ]
        return make_df(spark, schemas.API_STATUSES, rows)

    daily_captures = capture.DailyCaptures(spark, str(tmp_path))
    daily_captures.backfill(make_statuses_df(10, [1, 2, 3, 4]))
    daily_captures.backfill(
        make_statuses_df(20, [1, 2, 4, 5]), date(2018, 3, 2), date(2018, 3, 4)
    )
    assert collect_sorted_column(daily_captures.read(), "id") == ["11", "14", "22"]


def test_upsert_does_not_overwrite_newer_record_with_older(spark, tmp_path):
    archive = StatusArchive(spark, str(tmp_path))
    older = delivery(1)
    newer = delivery(1, text=None, author=None, received_at=LATER_TIMESTAMP)
    for batch in ([newer], [older], [older]):
        archive.upsert(make_df(spark, schemas.API_STATUSES, batch))
    [row] = records(archive.read())
    assert (row["tweet"], row["user_id"], row["user_location"]) == (None, None, "None")
    assert (row["first_received_at"], row["last_received_at"]) == (
        older["received_at"],
        LATER_TIMESTAMP,
    )


def test_incremental_cleaning_replaces_a_path_only_with_a_newer_file(spark, tmp_path):
    first_batch = [
        capture_file(file_id, path, 10, "old", "old")
        for file_id, path in enumerate("abc")
    ]
    second_batch = [
        capture_file(3, "a", 11, "new"),
        capture_file(4, "b", 11),
        capture_file(5, "c", 9, "older"),
    ]
    cleaner = IncrementalCleaner(spark, str(tmp_path))
    snapshots = [first_batch, first_batch + second_batch, first_batch + second_batch]
    assert [
        cleaner.run(make_df(spark, schemas.CAPTURE_FILES, rows)) for rows in snapshots
    ] == [3, 3, 0]
    actual = sorted(collect_tuples(cleaner.read().select("file_path", "tweet")))
    assert actual == [("a", "new"), ("c", "old"), ("c", "old")]


def test_incremental_cleaning_is_idempotent_after_failed_progress_commit(
    spark, tmp_path, fail_once
):
    files_df = make_df(
        spark, schemas.CAPTURE_FILES, [capture_file(1, "a", 10, "same", "same")]
    )
    fail_once(VersionStore, "commit", call=2)
    with pytest.raises(InterruptedError):
        IncrementalCleaner(spark, str(tmp_path)).run(files_df)
    cleaner = IncrementalCleaner(spark, str(tmp_path))
    assert cleaner.run(files_df) == 1
    assert collect_sorted_column(cleaner.read(), "tweet") == ["same", "same"]


def test_prediction_merge_is_idempotent_and_order_independent(spark, tmp_path, model):
    store = scoring.PredictionStore(spark, str(tmp_path))
    texts_by_version = {
        1: {1: "bad awful", 2: "bad awful"},
        2: {2: "good great", 3: "good great"},
    }
    for version in (2, 1, 2, 1, 2):
        rows = [
            delivery(post_id, text=text)
            for post_id, text in texts_by_version[version].items()
        ]
        posts_df = get_scorable_statuses(
            make_df(spark, schemas.API_STATUSES, rows), ["created_at"]
        )
        store.merge(posts_df, model, version)
    schema = """id bigint, model_version int, rescored boolean, predicted_sentiment int,
        previous_sentiment int"""
    expected = [(1, 1, False, 0, None), (2, 2, True, 1, 0), (3, 2, False, 1, None)]
    assert_rows(store.read().drop("created_at", "cleaned_tweets"), schema, expected)


def test_stage_raises_when_upstream_stages_are_incomplete(spark, tmp_path):
    run = StagedRun(spark, str(tmp_path))
    for stage in (run.clean, run.train, run.score, run.predictions):
        with pytest.raises(StageNotReadyError):
            stage()


def test_interrupted_run_resumes_from_failed_stage(spark, odd_dir, tmp_path, fail_once):
    inputs = read_table(spark, odd_dir, "api_statuses"), read_table(
        spark, odd_dir, "raw_training"
    )
    fail_once(training, "write_counted_csv")
    with pytest.raises(InterruptedError):
        StagedRun(spark, str(tmp_path)).run(*inputs)
    # Simulate partial output from an interrupted write.
    (tmp_path / "training").mkdir()
    (tmp_path / "training/part-0.csv").write_text("header\n4,cut")
    mtimes_before = get_part_file_mtimes(tmp_path / "captured") | get_part_file_mtimes(
        tmp_path / "cleaned"
    )

    run = StagedRun(spark, str(tmp_path))
    with pytest.raises(StageNotReadyError):
        run.train()
    run.run(*inputs, resume=True)

    captured = brute_force.rows_of(f"({CAPTURE_POSTS})", odd_dir)
    train_rows = [
        row
        for row in brute_force.train_rows(odd_dir)
        if brute_force.draw(row["id"], 0) < 0.5
    ]
    assert {
        stage: (attempt, num_rows)
        for stage, attempt, num_rows in collect_tuples(run.progress())
    } == {
        "capture": (1, len(captured)),
        "clean": (1, sum(all(row.values()) for row in captured)),
        "prepare": (2, len(brute_force.rows_of(f"({PREPARE_TRAINING_SET})", odd_dir))),
        "train": (2, len(train_rows)),
        "score": (2, run.predictions().count()),
    }
    assert (
        get_part_file_mtimes(tmp_path / "captured")
        | get_part_file_mtimes(tmp_path / "cleaned")
        == mtimes_before
    )

    run.capture(inputs[0])
    assert set(run.completed()) == {"capture", "prepare", "train"}
