"""Skew-resistant ranks and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from moodmill.sources.scratch import checkpoint_rows

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_exclusive_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the running total of `amount` within each group, excluding the current row.

    Rows are range-partitioned, so `order_by` should have few ties to keep partitions balanced.
    Each partition's running total is offset by the sum of the preceding partitions, which needs
    only one row per partition. The checkpoint pins the range boundaries, which Spark determines
    by sampling.
    """
    group_key = struct(lit(0).alias("all"), *group_by)
    partitioned = checkpoint_rows(
        df.repartitionByRange(*group_by, *order_by).withColumns(
            {"_group": group_key, "_band": spark_partition_id(), "_amount": amount}
        )
    )
    preceding = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy("_group").orderBy("_band").rowsBetween(*preceding)
    )
    local_window = (
        Window.partitionBy("_group", "_band").orderBy(*order_by).rowsBetween(*preceding)
    )
    offsets = (
        partitioned.groupBy("_group", "_band")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            "_group", "_band", F.sum("_amount").over(offset_window).alias("_offset")
        )
    )
    total = zeroifnull("_offset") + zeroifnull(F.sum("_amount").over(local_window))
    return partitioned.join(offsets, ["_group", "_band"]).select(
        *df.columns, total.alias(name)
    )


def with_index(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return with_exclusive_running_total(df, group_by, order_by, lit(1), name)


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest `top_n_per_group` limit that Spark can apply before the shuffle."""
    return int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group with their one-based rank.

    Spark applies a small limit within each task before the shuffle. Larger limits do not get this
    optimization, so the rows are ranked across range partitions instead.
    """
    if limit <= get_window_group_limit(df.sparkSession):
        rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        return df.withColumn(name, rank).filter(col(name) <= limit)
    ranked = with_index(df, group_by, order_by, name).filter(col(name) < limit)
    return ranked.withColumn(name, (col(name) + 1).cast("int"))
