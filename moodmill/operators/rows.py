"""Row-level operators shared across jobs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

ROW_KEY = "row_key"
ROW_FINGERPRINT = "row_name"

_COPIES_PER_TASK = 2**16


def filled_sql(field: StructField) -> str:
    """Build a SQL predicate that checks a column has a value. As in CSV, null and "" are missing."""
    predicate = f"`{field.name}` IS NOT NULL"
    if isinstance(field.dataType, StringType):
        predicate += f" AND `{field.name}` != ''"
    return f"({predicate})"


def is_complete(fields: Iterable[StructField]) -> Column:
    """Check that all the given columns are non-null and non-empty."""
    return expr(" AND ".join(map(filled_sql, fields)))


def drop_incomplete(
    df: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or empty value in a required column; by default all are required."""
    schema = df.schema
    return df.filter(
        is_complete(schema[name] for name in required_cols or schema.names)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Keep the row with the largest `by` per key. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, keys, by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest `by` per key. Each task shuffles at most one row per key."""
    return _deduplicate_by_key(df, keys, by, min_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*by)).alias("picked")
    )
    return deduped.select(
        [name if name in keys else f"picked.{name}" for name in df.columns]
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Add `ROW_KEY`, a surrogate key unique even across duplicates, to regroup exploded rows by.

    Each partition is sorted first so that a retried task assigns the same keys regardless of
    input order.
    """
    ordered = df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
    return ordered.withColumn(ROW_KEY, monotonically_increasing_id())


def with_row_fingerprint(df: DataFrame) -> DataFrame:
    """Add `ROW_FINGERPRINT`: a hash of the row followed by its index among its duplicates.

    Unlike `ROW_KEY`, it is independent of partitioning, at the cost of a shuffle. Duplicates are
    shuffled as one row with a count, and large counts are re-expanded in chunks across tasks.
    """
    structs = df.select(struct("*").alias("row"))
    counts = structs.groupBy("row").agg(count("*").alias("copies"))
    chunk_size = lit(_COPIES_PER_TASK).cast("long")
    last_index = col("copies") - 1
    chunk_starts = explode(sequence(chunk_size, last_index, chunk_size))
    extra_chunks = counts.filter(last_index >= chunk_size).withColumn(
        "first", chunk_starts
    )
    chunks = counts.withColumn("first", lit(0)).union(
        extra_chunks.repartition("row", "first")
    )
    dup_index = explode(
        sequence("first", least(col("first") + chunk_size - 1, last_index))
    )
    fingerprint = concat_ws(":", md5(to_json("row", {"timeZone": "UTC"})), "copy")
    return chunks.withColumn("copy", dup_index).select(
        "row.*", fingerprint.alias(ROW_FINGERPRINT)
    )


def fill_missing_keys(
    counts: DataFrame, key: str, values: Sequence, zeros: Sequence[str]
) -> DataFrame:
    """Reindex a small report to one row per key in `values`, filling nulls in `zeros` with 0."""
    keys = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key)
    )
    return keys.join(counts, key, "left").fillna(0, list(zeros))
