"""Read and write Parquet tables. Reads always use an explicit schema."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill import schemas
from moodmill.sources.spreading import repartition_for_parallelism


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of `schemas.TABLES` from the file or directory `<data_dir>/<name>.parquet`."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name], spread
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read a Parquet path. Set `spread` to repartition if needed before expensive per-row work."""
    df = spark.read.schema(schema).parquet(path)
    return repartition_for_parallelism(df, path, "parquet") if spread else df


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet, overwriting the directory."""
    rows.write.mode("overwrite").parquet(path)


def create_table_from_columns(
    spark: SparkSession, schema: StructType, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from in-memory columnar data, such as model weights."""
    table = pa.table(
        dict(zip(schema.names, columns, strict=True)), to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
