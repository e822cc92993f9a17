"""Queries that train and inspect models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from moodmill.concurrency import run_concurrently
from moodmill.jobs.release import ModelRegistry, count_correct_predictions
from moodmill.jobs.training import train_on_split
from moodmill.models.hashed import PROBABILITY_COLUMNS, SentimentModel
from moodmill.models.penalized import fit_penalized
from moodmill.operators.sampling import (
    TEST,
    THREE_CLASS_SENTIMENTS,
    VALIDATION,
    is_sampled,
    train_rows,
)
from moodmill.plans.inputs import materialize_split, get_trained_model
from moodmill.schemas import DOUBLE, INT, LONG, record
from moodmill.sources.scratch import create_scratch_dir
from moodmill.sources.tables import (
    read_parquet,
    create_table_from_columns,
    write_parquet,
)

_LABELLED_COLUMNS = ("id", "split", "cleaned_tweets", "cleaned_sentiment")
_LOSS_CURVE_SCHEMA = record(iteration=INT, train_rows=LONG, log_loss=DOUBLE)
_RELEASES_SCHEMA = record(
    version=INT,
    fit_rows=LONG,
    validation_rows=LONG,
    validation_correct=LONG,
    promoted=BooleanType(),
    live_version=INT,
    test_accuracy=DOUBLE,
)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and score every usable labelled post."""
    split_df = materialize_split(spark, data_dir)
    model = train_on_split(split_df, f"{create_scratch_dir(spark, 'training')}/model")
    return model.score(split_df).select(
        *_LABELLED_COLUMNS, "probability", "predicted_sentiment"
    )


def train_three_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the neutral label included and return class probabilities for every row."""
    split_df = materialize_split(spark, data_dir, sentiments=THREE_CLASS_SENTIMENTS)
    scored_df = SentimentModel.fit(train_rows(split_df)).score(split_df)
    return scored_df.select(
        *_LABELLED_COLUMNS, *PROBABILITY_COLUMNS.values(), "predicted_sentiment"
    )


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss after each iteration, to check convergence."""
    model = get_trained_model(spark, data_dir)
    losses = model.loss_history
    columns = [range(len(losses)), [model.train_rows] * len(losses), losses]
    return create_table_from_columns(spark, _LOSS_CURVE_SCHEMA, columns)


def export_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a table of hash buckets, words and weights that fully reproduces the model."""
    train_df = train_rows(materialize_split(spark, data_dir))
    weights = SentimentModel.fit(train_df).readable_weights(train_df)
    weights_dir = f"{create_scratch_dir(spark, 'training')}/weights"
    write_parquet(weights, weights_dir)
    return read_parquet(spark, weights_dir, weights.schema)


def fit_penalized_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the penalised model and return each vocabulary word's odds ratio for a positive post."""
    return fit_penalized(train_rows(materialize_split(spark, data_dir))).odds_factors()


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit three models for promotion and report each decision and the live model's test accuracy.

    The candidates are the main model trained on half the training set, the penalised model, and
    the main model trained on the full training set.
    """
    split_df = materialize_split(spark, data_dir)
    train_df = train_rows(split_df)
    validation_df, test_df = (
        split_df.filter(col("split") == name) for name in (VALIDATION, TEST)
    )
    fit_tasks = [
        partial(SentimentModel.fit, train_df.filter(is_sampled())),
        partial(fit_penalized, train_df),
        partial(SentimentModel.fit, train_df),
    ]
    sample_model, penalized_model, full_model = run_concurrently(spark, fit_tasks)
    train_sizes = sample_model.train_rows, full_model.train_rows, full_model.train_rows
    candidates = sample_model, penalized_model, full_model
    registry = ModelRegistry(spark, create_scratch_dir(spark, "releases"))
    report = []
    for candidate, train_size in zip(candidates, train_sizes, strict=True):
        decision = registry.offer(candidate, train_size, validation_df)
        total, correct = count_correct_predictions(
            candidates[decision.live_version - 1], test_df
        )
        report.append((*decision, correct / total if total else None))
    return create_table_from_columns(
        spark, _RELEASES_SCHEMA, list(zip(*report, strict=True))
    )
