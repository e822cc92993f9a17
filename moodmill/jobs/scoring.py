"""Scoring jobs: predict post sentiment with a trained model and persist the predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from moodmill import schemas
from moodmill.models.hashed import SentimentModel
from moodmill.operators.cleaning import clean_posts
from moodmill.operators.deliveries import get_scorable_statuses
from moodmill.operators.rows import drop_incomplete
from moodmill.schemas import INT, LONG, TEXT, UTC_TIME, record
from moodmill.sources.counting import RowCounter
from moodmill.sources.csv_folders import read_csv
from moodmill.sources.merge_table import MergeTable
from moodmill.sources.prediction_folders import write_predictions

_log = logging.getLogger(__name__)

_PREDICTION = record(model_version=INT, sentiment=INT)
_STORED_PREDICTIONS = record(
    id=LONG,
    received_at=UTC_TIME,
    created_at=UTC_TIME,
    cleaned_tweets=TEXT,
    verdict=_PREDICTION,
    earlier_verdict=_PREDICTION,
)


def predictions(
    cleaned: DataFrame,
    model: SentimentModel,
    required: Sequence[str] | None = None,
    full: bool = False,
) -> DataFrame:
    """Return predictions for complete posts with non-empty cleaned text. Labels are not required.

    By default, all eight captured fields are required. With `full`, the output includes all of
    them, plus the prediction's score and probability.
    """
    required_cols = [*(required or schemas.RAW_POSTS.names), "cleaned_tweets"]
    complete_df = drop_incomplete(
        cleaned.select(schemas.CLEAN_POSTS.names), required_cols
    )
    output_schema = schemas.FULL_PREDICTIONS if full else schemas.PREDICTIONS
    return model.score(complete_df).select(output_schema.names)


def score(
    cleaned: DataFrame, model: SentimentModel, output_path: str, **options
) -> int:
    """Overwrite `output_path` with the predictions and their label order.

    Passes `options` to `predictions` and returns the input row count.
    """
    counter = RowCounter(cleaned)
    write_predictions(
        predictions(counter.rows, model, **options), model.sentiments, output_path
    )
    return _report_rows_read(counter)


def score_files(
    spark: SparkSession,
    cleaned: str,
    model: SentimentModel,
    output_path: str,
    **options
) -> int:
    """Run `score` with `options` on the cleaning job's output directory."""
    cleaned_df = read_csv(spark, cleaned, schemas.CLEAN_POSTS, spread=True)
    return score(cleaned_df, model, output_path, **options)


def score_captured(
    posts: DataFrame, model: SentimentModel, output_path: str, **options
) -> int:
    """Clean and score captured posts without writing an intermediate dataset. See `score`."""
    counter = RowCounter(posts)
    scored_df = predictions(clean_posts(counter.rows), model, **options)
    write_predictions(scored_df, model.sentiments, output_path)
    return _report_rows_read(counter)


def score_statuses(statuses: DataFrame, model_path: str) -> DataFrame:
    """Score the latest delivery of each English post with the model saved at `model_path`."""
    return SentimentModel.load(model_path).score(get_scorable_statuses(statuses))


class PredictionStore:
    """Stores each post's prediction from the highest model version, along with the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, _STORED_PREDICTIONS, _keep_latest_two_predictions
        )

    def merge(
        self, posts: DataFrame, model: SentimentModel, model_version: int
    ) -> None:
        """Score `get_scorable_statuses` output, which must include `created_at`, and upsert by id.

        Merges are idempotent and order-independent.
        """
        prediction = struct(
            lit(model_version).alias("model_version"),
            col("predicted_sentiment").alias("sentiment"),
        )
        columns = {
            "verdict": prediction,
            "earlier_verdict": lit(None).cast(_PREDICTION),
        }
        self._table.merge(model.score(posts).withColumns(columns))

    def read(self) -> DataFrame:
        """Return one row per post. `previous_sentiment` is null unless `rescored` is true."""
        return self._table.read().select(
            "id",
            "created_at",
            "cleaned_tweets",
            "verdict.model_version",
            col("earlier_verdict").isNotNull().alias("rescored"),
            col("verdict.sentiment").alias("predicted_sentiment"),
            col("earlier_verdict.sentiment").alias("previous_sentiment"),
        )


def _report_rows_read(counter: RowCounter) -> int:
    _log.info("scoring read %d rows", counter.total())
    return counter.total()


def _keep_latest_two_predictions(rows: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the predictions from the two highest model versions.

    An id has one row per merged directory, so window partitions stay small.
    """
    version = col("verdict.model_version")
    is_latest = version == F.max(version).over(Window.partitionBy("id"))
    previous_prediction = when(is_latest, col("earlier_verdict")).otherwise(
        col("verdict")
    )
    post = struct("received_at", "created_at", "cleaned_tweets", "verdict")
    return (
        rows.withColumn("earlier_verdict", previous_prediction)
        .groupBy("id")
        .agg(
            max_by(post, struct(version, "received_at")).alias("post"),
            F.max("earlier_verdict").alias("earlier_verdict"),
        )
        .select("id", "post.*", "earlier_verdict")
    )
