"""Read text files from the landing zone into the schemas that the strict CSV parsers expect."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    timestamp_add,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from moodmill.functions.values import epoch

MAX_WHOLE_FILE_BYTES = 256 * 2**20


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each non-empty file in a directory or glob as one `schemas.CAPTURE_FILES` row.

    Pass `spark.read`, or `spark.readStream` to watch the directory. A file's ID is a hash of its
    path and modification time, so it is stable across runs. A task holds an entire file in memory,
    so files larger than `MAX_WHOLE_FILE_BYTES` raise an error.
    """
    file_path = col("_metadata.file_path")
    size_error = raise_error(concat(file_path, lit(" is too large to be read whole")))
    within_limit = col("_metadata.file_size") <= MAX_WHOLE_FILE_BYTES
    mtime_micros = unix_micros("_metadata.file_modification_time")
    # Spark evaluates metadata-only filters during file listing, before reading any content.
    files = reader.text(path, wholetext=True).filter(
        when(within_limit, True).otherwise(size_error)
    )
    return files.select(
        xxhash64(file_path, mtime_micros).alias("file_id"),
        file_path,
        timestamp_add("microsecond", mtime_micros, epoch()).alias("landed_at"),
        col("value").alias("content"),
    )


def read_file_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Read each line as a `schemas.TRAINING_LINES` row. Large files can be split across tasks."""
    return reader.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        col("value").alias("line"),
    )
