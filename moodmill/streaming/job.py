"""Stream readers and a base class for checkpointed jobs that run continuously or on demand."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. By default, each micro-batch includes all new files."""
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    return create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


class StreamJob(ABC):
    """Base class for jobs that store their output and checkpoint under one base directory."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink without starting the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all batches processed so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to `DataStreamWriter.trigger`."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.base}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
