"""Running totals. State holds one entry per hour or bucket, regardless of input volume."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from moodmill.functions.labels import POSITIVE
from moodmill.models.hashed import SentimentModel
from moodmill.operators import reports
from moodmill.operators.buckets import compute_bucket_frequencies, with_idf
from moodmill.operators.cleaning import clean_labelled_posts
from moodmill.operators.rows import latest_per_key
from moodmill.operators.sampling import split_by_id, train_rows, filter_usable_rows
from moodmill.schemas import INT, LONG, UTC_TIME, record
from moodmill.sources.merge_table import MergeTable
from moodmill.streaming.job import StreamJob
from moodmill.streaming.posts import clean_and_score


class TotalsStream(StreamJob):
    """Base class for streaming aggregations that upsert updated rows into the `totals` table.

    There is no watermark, so late data is never dropped. Retries are idempotent because a
    reprocessed batch emits the same totals. The schema's first column is the upsert key.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType):
        super().__init__(spark, base)
        self._table = MergeTable(
            spark,
            f"{base}/totals",
            record(*schema, batch_id=LONG),
            lambda df: latest_per_key(df, schema.names[:1], by=["batch_id"]),
        )

    @abstractmethod
    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the input stream into running totals."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.totals(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.merge(updates_df.withColumn("batch_id", lit(batch_id).cast(LONG)))


class HourlySentimentStream(TotalsStream):
    """Scores incoming posts with a saved model and tracks the hourly count and positive share."""

    def __init__(self, spark: SparkSession, base: str, model_dir: str):
        super().__init__(
            spark, base, record(hour_start=UTC_TIME, posts=LONG, positive_posts=LONG)
        )
        self._model = SentimentModel.load(model_dir)

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return reports.aggregate_by_hour(clean_and_score(stream_df, self._model))

    def read(self) -> DataFrame:
        return super().read().select("*", reports.positive_share())


class DocumentFrequencyStream(TotalsStream):
    """Tracks document frequencies and IDF per hash bucket over the train split of labelled posts."""

    def __init__(self, spark: SparkSession, base: str):
        super().__init__(
            spark, base, record(bucket=INT, doc_freq=LONG, positive_doc_freq=LONG)
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        train_df = train_rows(
            split_by_id(filter_usable_rows(clean_labelled_posts(stream_df)))
        )
        is_positive = col("cleaned_sentiment") == POSITIVE
        return compute_bucket_frequencies(
            train_df, doc_freq=lit(True), positive_doc_freq=is_positive
        )

    def read(self) -> DataFrame:
        return with_idf(super().read(), idf="doc_freq")
