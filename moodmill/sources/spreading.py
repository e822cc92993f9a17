"""Repartition input that has too few splits to use all cores."""

from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from moodmill.sources import storage

_MIN_BYTES_PER_TASK = 512 * 2**10

# Repartitioning costs a shuffle, which is only worthwhile if parallelism increases severalfold.
_MIN_PARALLELISM_GAIN = 3


def repartition_for_parallelism(
    df: DataFrame, path: str, file_format: Literal["parquet", "csv"]
) -> DataFrame:
    """Repartition a DataFrame read from `path` if most cores would otherwise be idle.

    Each Parquet row group or multiline CSV file is read by a single task. Input that already has
    enough splits, such as any large table, is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    entries = storage.list_file_statuses(
        spark, path, limit=num_cores // _MIN_PARALLELISM_GAIN + 1
    )
    num_partitions = min(
        num_cores, sum(entry.getLen() for entry in entries) // _MIN_BYTES_PER_TASK
    )
    if not 0 < len(entries) * _MIN_PARALLELISM_GAIN <= num_partitions or any(
        entry.isDirectory() for entry in entries
    ):
        return df
    num_splits = sum(
        _count_row_groups(spark, entry) if file_format == "parquet" else 1
        for entry in entries
    )
    return (
        df.repartition(num_partitions)
        if num_splits * _MIN_PARALLELISM_GAIN <= num_partitions
        else df
    )


def _count_row_groups(spark: SparkSession, status: Any) -> int:
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromStatus(
        status, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()
