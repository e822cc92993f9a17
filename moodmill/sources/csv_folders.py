"""Read and write RFC 4180 CSV directories without dropping, splitting or altering rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodmill.sources.counting import RowCounter
from moodmill.sources.spreading import repartition_for_parallelism

# Escape quotes by doubling them, use no other escape character, and preserve whitespace.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, overwriting the directory.

    Null is written as an empty field and the empty string as a pair of quotes.
    """
    df.write.mode("overwrite").options(header=True, lineSep="\n", **CSV_OPTIONS).csv(
        path
    )


def write_counted_csv(df: DataFrame, path: str) -> int:
    """Write with `write_csv` and return the number of rows written."""
    counter = RowCounter(df)
    write_csv(counter.rows, path)
    return counter.total()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    *,
    keep_empty: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with headers, matching columns by position.

    Each file is read by a single task. Malformed records are not reported, so use `csv_records`
    for external files.

    Args:
        schema: the schema to apply; None infers it in an extra pass, which can alter IDs.
        keep_empty: read a pair of quotes as the empty string instead of as null.
        spread: repartition a few small files across cores ahead of expensive per-row work.
    """
    reader = spark.read.options(header=True, multiLine=True, **CSV_OPTIONS)
    if keep_empty:
        # With a random sentinel as nullValue, only unquoted empty fields are read as null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    df = reader.csv(path)
    return repartition_for_parallelism(df, path, "csv") if spread else df
