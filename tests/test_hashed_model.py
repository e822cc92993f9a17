"""Tests for the main model and its training and scoring queries against a non-Spark reference."""

import math
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from moodmill import schemas
from moodmill.models.hashed import ModelSettings, SentimentModel
from moodmill.models.logistic import choose_num_partitions
from moodmill.plans import scoring, training
from moodmill.plans.capture_sql import CAPTURE_POSTS
from moodmill.plans.inputs import load_scorable_posts
from tests import brute_force
from tests.helpers import assert_rows, make_df, group_rows, records, collect_tuples

LABELLED_SCHEMA = "cleaned_tweets string, cleaned_sentiment int"
SPLIT_ROW_SCHEMA = f"id string, split string, {LABELLED_SCHEMA}"
SCORED_POST_SCHEMA = ", ".join(
    f"{name} string" for name in schemas.PREDICTIONS.names[:-1]
)


def train_loss(rows: list[dict], true_label_probability) -> float:
    return fmean(
        -math.log(true_label_probability(row))
        for row in rows
        if row["split"] == "train"
    )


def fit_model_on_half(data_dir: str) -> brute_force.Regression:
    train_rows = brute_force.train_rows(data_dir)
    sampled_rows = [row for row in train_rows if brute_force.draw(row["id"], 0) < 0.5]
    return brute_force.Regression(sampled_rows, brute_force.buckets)


@pytest.mark.parametrize(("glad", "sad", "order"), [(9, 6, [1, 0]), (6, 6, [0, 1])])
def test_label_index_maps_back_to_sentiment(spark, glad, sad, order):
    train_df = make_df(
        spark, LABELLED_SCHEMA, [("good great", 1)] * glad + [("bad awful", 0)] * sad
    )
    model = SentimentModel.fit(train_df)
    assert model.sentiments == order
    for row in records(model.score(train_df)):
        assert (
            row["predicted_sentiment"]
            == row["cleaned_sentiment"]
            == (row["raw_score"] > 0)
        )
        assert row["prediction"] == order.index(row["cleaned_sentiment"])
    coefficients = {
        bucket: value for bucket, _, value in collect_tuples(model.weights(spark))
    }
    assert [coefficients[bucket] > 0 for bucket in brute_force.buckets("good bad")] == [
        True,
        False,
    ]


@pytest.mark.parametrize("rows", [[], [("good", 1)] * 6])
def test_fit_requires_at_least_two_classes(spark, rows):
    with pytest.raises(ValueError, match="two or more sentiments"):
        SentimentModel.fit(make_df(spark, LABELLED_SCHEMA, rows))


def test_predicts_base_rate_when_all_terms_are_below_min_doc_freq(spark):
    train_df = make_df(
        spark, LABELLED_SCHEMA, [("good", 1), ("fine", 1), ("nice", 1), ("bad", 0)]
    )
    scored_rows = records(SentimentModel.fit(train_df).score(train_df))
    assert [row["probability"] for row in scored_rows] == pytest.approx([0.75] * 4)


def test_raw_score_equals_intercept_without_known_words(spark, model):
    posts_df = make_df(
        spark, "cleaned_tweets string", [(None,), ("",), ("neverseenbefore",)]
    )
    intercept = model.weights(spark).filter("bucket = -1").first()["coefficient"]
    assert [row["raw_score"] for row in records(model.score(posts_df))] == [
        intercept
    ] * 3


def test_prediction_is_independent_of_word_order_and_other_posts(spark, model, odd_dir):
    posts_df = make_df(
        spark, "cleaned_tweets string", [("good day not bad",), ("bad not day good",)]
    )
    combined_df = posts_df.union(
        load_scorable_posts(spark, odd_dir).select("cleaned_tweets")
    )
    isolated_scores = collect_tuples(model.score(posts_df))
    assert isolated_scores[0][1:] == isolated_scores[1][1:]
    assert set(isolated_scores) <= set(collect_tuples(model.score(combined_df)))


def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark, model):
    observation = Observation()
    posts_df = make_df(spark, "cleaned_tweets string", [("good",)]).repartition(2)
    assert len(model.score(posts_df.observe(observation, count("*"))).collect()) == 1


def test_fit_is_stable_across_row_order_and_partitioning(spark, odd_dir, model):
    train_df = make_df(spark, LABELLED_SCHEMA, brute_force.train_rows(odd_dir)[::-1])
    refitted_model = SentimentModel.fit(train_df.repartition(7))
    probabilities = [
        m.score(train_df).toArrow()["probability"].to_pylist()
        for m in (refitted_model, model)
    ]
    assert refitted_model is not model and probabilities[0] == pytest.approx(
        probabilities[1], abs=0.005
    )


def test_readable_weights_use_model_bucket_count(spark):
    train_df = make_df(spark, LABELLED_SCHEMA, [("good", 1)] * 6 + [("bad", 0)] * 6)
    weights_df = SentimentModel.fit(
        train_df, ModelSettings(buckets=4096)
    ).readable_weights(train_df)
    expected = {
        brute_force.buckets(word)[0] % 4096: (word,) for word in ("good", "bad")
    }
    assert dict(collect_tuples(weights_df.select("bucket", "words"))) == expected | {
        -1: ()
    }


def test_fit_partition_count_scales_with_rows_and_cores():
    assert [
        choose_num_partitions(num_rows, 100) for num_rows in (0, 10**6, 10**8, 10**10)
    ] == [1, 7, 100, 2000]


def test_saved_model_loads_as_pipeline_model(spark, model, model_folder, odd_dir):
    posts_df = load_scorable_posts(spark, odd_dir).select("cleaned_tweets")
    scored_df = (
        PipelineModel.load(model_folder)
        .transform(posts_df)
        .select("cleaned_tweets", "prediction")
    )
    assert_rows(
        scored_df,
        "cleaned_tweets string, prediction double",
        records(model.score(posts_df)),
    )


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_train_sentiment_model(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    result = training.train_sentiment_model(spark, input_dir).toArrow()
    assert_rows(
        result.select(range(4)), SPLIT_ROW_SCHEMA, brute_force.split_rows(input_dir)
    )
    rows = records(result)
    train_rows = brute_force.train_rows(input_dir)
    loss = train_loss(
        rows, lambda row: abs(1 - row["cleaned_sentiment"] - row["probability"])
    )
    reference_loss = brute_force.Regression(train_rows, brute_force.buckets).log_loss(
        train_rows
    )
    assert loss == pytest.approx(reference_loss, abs=0.01)
    assert all(row["predicted_sentiment"] == (row["probability"] > 0.5) for row in rows)
    holdout_rows = [row for row in rows if row["split"] != "train"]
    assert (
        fmean(
            row["predicted_sentiment"] == row["cleaned_sentiment"]
            for row in holdout_rows
        )
        > 0.6
    )


def test_train_three_class_model(spark, odd_dir):
    result = training.train_three_class_model(spark, odd_dir)
    non_neutral_df = result.filter("cleaned_sentiment != 2").select(result.columns[:4])
    assert_rows(non_neutral_df, SPLIT_ROW_SCHEMA, brute_force.split_rows(odd_dir))
    rows = records(result)
    for row in rows:
        row["chances"] = [row["p_negative"], row["p_positive"], row["p_neutral"]]
        assert sum(row["chances"]) == pytest.approx(1)
        assert row["chances"][row["predicted_sentiment"]] == max(row["chances"])
    train_rows = [row for row in rows if row["split"] == "train"]
    reference_loss = brute_force.Regression(train_rows, brute_force.buckets).log_loss(
        train_rows
    )
    loss = train_loss(rows, lambda row: row["chances"][row["cleaned_sentiment"]])
    assert loss == pytest.approx(reference_loss, abs=0.01)


def test_training_loss_curve(spark, odd_dir, exact_model):
    iterations, sizes, losses = zip(
        *sorted(collect_tuples(training.training_loss_curve(spark, odd_dir)))
    )
    train_rows = brute_force.train_rows(odd_dir)
    base_rate = fmean(row["cleaned_sentiment"] for row in train_rows)
    assert iterations == tuple(range(len(losses))) and len(losses) <= 101
    assert set(sizes) == {len(train_rows)}
    assert losses[0] == pytest.approx(
        -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate)
    )
    assert (
        losses[-1]
        == min(losses)
        == pytest.approx(exact_model.log_loss(train_rows), abs=0.01)
    )


@pytest.mark.usefixtures("shared_fits")
def test_exported_weights_reproduce_the_model(spark, odd_dir, model, exact_model):
    rows_by_bucket = {
        row["bucket"]: row
        for row in records(training.export_model_weights(spark, odd_dir))
    }
    intercept = rows_by_bucket.pop(-1)
    assert (intercept["words"], intercept["idf"]) == ([], None)
    assert {
        bucket: row["idf"] for bucket, row in rows_by_bucket.items()
    } == pytest.approx(exact_model.idf)

    train_rows = brute_force.train_rows(odd_dir)
    words = sorted(
        {word for row in train_rows for word in row["cleaned_tweets"].split()}
    )
    words_by_bucket = group_rows(words, lambda word: brute_force.buckets(word)[0])
    assert all(
        row["words"] == words_by_bucket[bucket]
        for bucket, row in rows_by_bucket.items()
    )

    weights = {
        bucket: row["idf"] * row["coefficient"]
        for bucket, row in rows_by_bucket.items()
    }
    for row in records(model.score(make_df(spark, LABELLED_SCHEMA, train_rows))):
        token_weights = [
            weights.get(bucket, 0)
            for bucket in brute_force.buckets(row["cleaned_tweets"])
        ]
        assert row["raw_score"] == pytest.approx(
            intercept["coefficient"] + sum(token_weights)
        )


@pytest.mark.usefixtures("shared_fits")
def test_score_incoming_posts(spark, odd_dir, exact_model):
    result = scoring.score_incoming_posts(spark, odd_dir).toArrow()
    assert_rows(
        result.select(range(8)), SCORED_POST_SCHEMA, brute_force.scorable_posts(odd_dir)
    )
    assert exact_model.agreement(records(result)) > 0.95
    assert {row[-2:] for row in collect_tuples(result)} == {(0.0, 1), (1.0, 0)}


@pytest.mark.usefixtures("shared_fits")
def test_score_with_refitted_idf(spark, odd_dir, model, exact_model):
    result = scoring.score_with_refitted_idf(spark, odd_dir).toArrow()
    posts = brute_force.scorable_posts(odd_dir)
    buckets_per_post = [brute_force.buckets(row["cleaned_tweets"]) for row in posts]
    idf = brute_force.idf(buckets_per_post)
    coefficients = {
        bucket: value for bucket, _, value in collect_tuples(model.weights(spark))
    }
    expected = [
        (
            row["id"],
            row["cleaned_tweets"],
            sum(idf.get(bucket, 0) > 0 for bucket in set(buckets)),
            int(
                sum(idf.get(b, 0) * coefficients.get(b, 0) for b in buckets)
                > -coefficients[-1]
            ),
        )
        for row, buckets in zip(posts, buckets_per_post)
    ]
    schema = (
        "id string, cleaned_tweets string, active_buckets int, refitted_sentiment int"
    )
    assert_rows(result.drop_columns("predicted_sentiment"), schema, expected)
    assert exact_model.agreement(records(result)) > 0.95


def test_score_with_refitted_idf_handles_empty_input(spark, model):
    assert model.score_with_refitted_idf(
        make_df(spark, "cleaned_tweets string", [])
    ).isEmpty()


@pytest.mark.usefixtures("shared_fits")
def test_score_with_saved_model(spark, odd_dir, exact_model):
    result = scoring.score_with_saved_model(spark, odd_dir).toArrow()
    expected = brute_force.scorable_statuses(odd_dir)
    assert_rows(result.select(range(2)), "id bigint, cleaned_tweets string", expected)
    for row in records(result):
        assert row["probability"] == row["probability_before_save"]
        assert row["probability"] == pytest.approx(
            (1 + math.tanh(row["raw_score"] / 2)) / 2
        )
        assert row["predicted_sentiment"] == (row["raw_score"] > 0)
    assert exact_model.agreement(records(result)) > 0.95


@pytest.mark.usefixtures("shared_fits")
def test_rescore_and_merge(spark, odd_dir, exact_model):
    result = scoring.rescore_and_merge(spark, odd_dir).toArrow()
    expected = [
        row
        | {
            "model_version": 1 + (row["created_at"] >= datetime(2018, 3, 14)),
            "rescored": datetime(2018, 3, 14)
            <= row["created_at"]
            < datetime(2018, 3, 16),
        }
        for row in brute_force.scorable_statuses(odd_dir)
    ]
    post_schema = "id bigint, created_at timestamp_ntz, cleaned_tweets string"
    assert_rows(
        result.select(range(5)),
        f"{post_schema}, model_version int, rescored boolean",
        expected,
    )
    groups = group_rows(
        records(result), lambda row: (row["model_version"], row["rescored"])
    )
    v1_model = fit_model_on_half(odd_dir)
    assert v1_model.agreement(groups[1, False]) > 0.9
    assert v1_model.agreement(groups[2, True], "previous_sentiment") > 0.9
    assert exact_model.agreement(groups[2, True] + groups[2, False]) > 0.95
    assert {
        row["previous_sentiment"] for row in groups[1, False] + groups[2, False]
    } == {None}


def test_run_all_stages(spark, odd_dir):
    result = scoring.run_all_stages(spark, odd_dir).toArrow()
    text_by_id = {
        str(row["id"]): row["cleaned_tweets"]
        for row in brute_force.cleaned_statuses(odd_dir)
    }
    captured = brute_force.rows_of(f"({CAPTURE_POSTS})", odd_dir)
    cleaned = [row | {"cleaned_tweets": text_by_id[row["id"]]} for row in captured]
    assert_rows(
        result.select(range(8)),
        SCORED_POST_SCHEMA,
        [row for row in cleaned if all(row.values())],
    )
    assert fit_model_on_half(odd_dir).agreement(records(result)) > 0.9


@pytest.mark.usefixtures("shared_fits")
def test_publish_predictions(spark, odd_dir, exact_model):
    result = scoring.publish_predictions(spark, odd_dir).toArrow()
    added_columns = [
        "raw_score",
        "probability",
        "prediction",
        "predicted_sentiment",
        "label_order",
    ]
    assert result.column_names[9:] == added_columns
    posts = brute_force.scorable_posts(odd_dir)
    assert_rows(result.select(range(9)), schemas.CLEAN_POSTS.toDDL(), posts)
    for row in records(result):
        assert row["probability"] == pytest.approx(
            (1 + math.tanh(row["raw_score"] / 2)) / 2
        )
        assert (
            row["predicted_sentiment"]
            == (row["raw_score"] > 0)
            == 1 - row["prediction"]
        )
        assert row["label_order"] == [1, 0]
    assert exact_model.agreement(records(result)) > 0.95
