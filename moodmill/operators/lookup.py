"""Join large, skewed DataFrames to lookup tables that are usually, but not always, small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from moodmill import limits

_HOT_KEY_THRESHOLD = 0.002
_STREAM_SALT_BUCKETS = 16


def estimate_table_bytes() -> Column:
    """Return an aggregate expression that estimates a table's size in bytes as JSON."""
    return expr("zeroifnull(sum(octet_length(to_json(struct(*)))))")


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return up to 500 key hashes, including every key found in more than 0.2% of rows.

    Uses a single pass with a fixed-size sketch, so false positives are possible.
    """
    hashes = df.select(xxhash64(key).alias("hash"))
    return hashes.freqItems(["hash"], _HOT_KEY_THRESHOLD).first()[0]


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    frequent: Sequence[int] | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across tasks.

    Only the `table` rows for hot keys are replicated. Finding those keys takes an extra pass over
    `df` unless the output of `find_hot_keys` is passed as `frequent`. They affect only partition
    balance, never the result. A stream cannot be scanned in advance, so all its keys are salted,
    using fewer salt buckets.
    """
    if df.isStreaming:
        return _join_with_salt(df, table, key, how, lit(True), _STREAM_SALT_BUCKETS)
    frequent = find_hot_keys(df, key) if frequent is None else frequent
    if not frequent:
        return df.join(table, key, how)
    key_type = df.schema[key].dataType.simpleString()
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in frequent)
    is_hot_key = expr(f"xxhash64(cast(`{key}` as {key_type})) in ({hash_literals})")
    num_salts = limits.JOIN_SALTS.of(df.sparkSession)
    return _join_with_salt(df, table, key, how, is_hot_key, num_salts)


def _join_with_salt(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    is_hot_key: Column,
    num_salts: int,
) -> DataFrame:
    # This salt spreads duplicate rows (unlike a row hash alone) and is retry-safe (unlike rand()).
    int_cols = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
    salt = pmod(
        F.hash(key, *int_cols).cast("long") + spark_partition_id(), lit(num_salts)
    )
    max_salt = when(is_hot_key, num_salts - 1).otherwise(0)
    salted = df.withColumn("join_salt", when(is_hot_key, salt).otherwise(0))
    replicated = table.withColumn("join_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [key, "join_salt"], how).drop("join_salt")


class LookupTable:
    """A lookup table that chooses its join strategy from a one-time size estimate.

    Tables within `limits.BROADCAST_BYTES` are broadcast, which avoids shuffling the large side.
    Larger tables use `salted_join`.

    The table is recomputed for each join, and once more to estimate its size unless an upper bound
    is passed as `size`. Materialize it first if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, key: str, size: int | None = None):
        self._table = table
        self._key = key
        size = table.select(estimate_table_bytes()).first()[0] if size is None else size
        self._small = size <= limits.BROADCAST_BYTES.of(table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` with the table; `how` is "inner", "left", "left_semi" or "left_anti"."""
        if self._small:
            return df.join(broadcast(self._table), self._key, how)
        return salted_join(df, self._table, self._key, how)
