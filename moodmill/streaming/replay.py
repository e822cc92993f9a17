"""Backfill an incremental job by replaying historical data before it goes live."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_diff

from moodmill.functions.values import epoch
from moodmill.sources.scratch import create_scratch_dir
from moodmill.streaming.job import StreamJob, read_parquet_stream

_QUANTILE_RELATIVE_ERROR = 0.01


def time_sort_key(column: str) -> Column:
    """Return a sort key for `split_into_batches` that orders rows by a timestamp column."""
    return timestamp_diff("second", epoch(), column)


def hash_sort_key(column: str) -> Column:
    """Return a pseudo-random sort key for `split_into_batches`, for when arrival order is unknown."""
    return F.hash(column)


def split_into_batches(
    df: DataFrame, sort_key: Column, batches: int
) -> list[DataFrame]:
    """Split all rows into disjoint, similarly sized batches ordered by a non-null numeric key."""
    probabilities = [i / batches for i in range(1, batches)]
    keys_df = df.select(sort_key.alias("position"))
    quantiles = keys_df.approxQuantile(
        "position", probabilities, _QUANTILE_RELATIVE_ERROR
    )
    bounds = [float("-inf"), *quantiles, float("inf")]
    return [
        df.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]


def replay(
    df: DataFrame, job: StreamJob, sort_key: Column, batches: int = 2
) -> DataFrame:
    """Write batches to a landing directory, restart the job after each, and return its output."""
    spark = df.sparkSession
    landing_dir = create_scratch_dir(spark, "landing")
    for batch_df in split_into_batches(df, sort_key, batches):
        batch_df.write.mode("append").parquet(landing_dir)
        job.catch_up(read_parquet_stream(spark, landing_dir, df.schema))
    return job.read()
