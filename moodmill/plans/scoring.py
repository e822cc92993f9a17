"""Queries that score captured and archived posts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from moodmill.concurrency import run_concurrently
from moodmill.jobs import scoring, training
from moodmill.jobs.stages import StagedRun
from moodmill.models.penalized import fit_penalized
from moodmill.operators.deliveries import get_scorable_statuses
from moodmill.operators.sampling import train_rows
from moodmill.plans.inputs import (
    load_cleaned_labelled,
    get_saved_model,
    load_scorable_posts,
    materialize_split,
    get_trained_model,
)
from moodmill.sources.prediction_folders import read_predictions
from moodmill.sources.scratch import stored_briefly, create_scratch_dir
from moodmill.sources.tables import read_table


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the capture, clean, prepare, train and score stages and return the stored predictions."""
    pipeline = StagedRun(spark, create_scratch_dir(spark, "stages"))
    pipeline.run(
        statuses=read_table(spark, data_dir, "api_statuses"),
        labelled=read_table(spark, data_dir, "raw_training", spread=True),
    )
    return pipeline.predictions()


def score_incoming_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring job's output for complete captured posts with non-empty cleaned text."""
    return _publish_and_read_predictions(spark, data_dir, full=False).drop(
        "label_order"
    )


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write full predictions with score and label order, then read them back by path alone."""
    return _publish_and_read_predictions(spark, data_dir, full=True)


def score_with_refitted_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score captured posts with both the training IDF and an IDF refitted on those posts."""
    posts = load_scorable_posts(spark, data_dir).select("id", "cleaned_tweets")
    return get_trained_model(spark, data_dir).score_with_refitted_idf(posts)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all English posts with a reloaded model, including the original model's probability."""
    model, model_dir = get_saved_model(spark, data_dir)
    score_cols = ["raw_score", "probability", "predicted_sentiment"]
    scored = scoring.score_statuses(
        read_table(spark, data_dir, "api_statuses"), model_dir
    )
    comparison = model.score(
        scored.select("id", "cleaned_tweets", struct(*score_cols).alias("loaded"))
    )
    original_probability = col("probability").alias("probability_before_save")
    return comparison.select("id", "cleaned_tweets", "loaded.*", original_probability)


def rescore_and_merge(
    spark: SparkSession,
    data_dir: str,
    retrained_on: date = date(2018, 3, 16),
    rescore_since: date = date(2018, 3, 14),
) -> DataFrame:
    """Upsert predictions from a retrained model and return the merged result.

    Version 1 is trained on half of the labelled posts and scores posts before `retrained_on`.
    Version 2 is trained on all of them and scores posts from `rescore_since` onwards.
    """
    base_dir = create_scratch_dir(spark, "rescoring")
    sample = training.prepare_sample(
        read_table(spark, data_dir, "raw_training", spread=True)
    )
    model_v1, model_v2 = run_concurrently(
        spark,
        [
            partial(training.train, sample, f"{base_dir}/models/1"),
            partial(
                training.train,
                load_cleaned_labelled(spark, data_dir),
                f"{base_dir}/models/2",
            ),
        ],
    )
    store = scoring.PredictionStore(spark, f"{base_dir}/predictions")
    statuses = read_table(spark, data_dir, "api_statuses")
    with stored_briefly(get_scorable_statuses(statuses, ["created_at"])) as posts:
        post_date = col("created_at").cast("date")
        store.merge(posts.filter(post_date < retrained_on), model_v1, model_version=1)
        store.merge(posts.filter(post_date >= rescore_since), model_v2, model_version=2)
    return store.read()


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's probability and top contributing word per captured post."""
    model = fit_penalized(train_rows(materialize_split(spark, data_dir)))
    posts = load_scorable_posts(spark, data_dir).select("id", "cleaned_tweets")
    return model.score(posts).drop("raw_score")


def _publish_and_read_predictions(
    spark: SparkSession, data_dir: str, full: bool
) -> DataFrame:
    output_dir = f"{create_scratch_dir(spark, 'scoring')}/predictions"
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    scoring.score_captured(
        posts, get_trained_model(spark, data_dir), output_dir, full=full
    )
    return read_predictions(spark, output_dir)
