"""Stateless, shuffle-free streaming jobs that clean and score incoming posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from moodmill import schemas
from moodmill.jobs.scoring import predictions
from moodmill.models.hashed import SentimentModel
from moodmill.operators.cleaning import clean_posts
from moodmill.schemas import INT, LONG, record
from moodmill.sources.csv_records import parse_valid_capture_records
from moodmill.sources.tables import read_parquet
from moodmill.streaming.job import StreamJob

_CLEANED_SCHEMA = record(*record(file_id=LONG), *schemas.CLEAN_POSTS)
_SCORED_SCHEMA = record(*schemas.PREDICTIONS, predicted_sentiment=INT)


class CleaningStream(StreamJob):
    """Cleans complete posts from incoming capture files and appends them to the `cleaned` directory.

    Malformed records are skipped, so a bad file cannot fail the stream.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        posts_df = clean_posts(
            parse_valid_capture_records(stream_df.select("file_id", "content"))
        )
        return _build_append_writer(posts_df, f"{self.base}/cleaned")

    def read(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.base}/cleaned", _CLEANED_SCHEMA)


class ScoringStream(StreamJob):
    """Cleans incoming posts, scores them with a saved model and appends them to `predictions`."""

    def __init__(self, spark: SparkSession, base: str, model_dir: str):
        super().__init__(spark, base)
        self._model = SentimentModel.load(model_dir)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return _build_append_writer(
            clean_and_score(stream_df, self._model), f"{self.base}/predictions"
        )

    def read(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.base}/predictions", _SCORED_SCHEMA)


def clean_and_score(posts_df: DataFrame, model: SentimentModel) -> DataFrame:
    """Return predictions and `predicted_sentiment` for complete posts with non-empty cleaned text."""
    scored_df = predictions(clean_posts(posts_df), model)
    return scored_df.withColumn(
        "predicted_sentiment", model.sentiment_of(col("prediction"))
    )


def _build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Configure a Parquet file sink, whose metadata log hides a batch's files until it commits."""
    return df.writeStream.format("parquet").option("path", path)
