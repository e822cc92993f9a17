"""Hadoop FileSystem helpers that work with any path Spark can read."""

from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, location = locate(spark, path)
    return fs.exists(location)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, location = locate(spark, path)
    if not fs.exists(location):
        return []
    return [status.getPath().getName() for status in fs.listStatus(location)]


def list_file_statuses(spark: SparkSession, pattern: str, limit: int) -> list[Any]:
    """List Hadoop statuses of up to `limit` subdirectories and non-empty files in a path or glob."""
    fs, location = locate(spark, pattern)
    statuses = []
    for match in fs.globStatus(location) or []:
        for status in fs.listStatus(match.getPath()):
            if status.isDirectory() or status.getLen() > 0:
                statuses.append(status)
            if len(statuses) >= limit:
                return statuses
    return statuses


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_file(spark, path).decode()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, location = locate(spark, path)
    stream = fs.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, location = locate(spark, path)
    if fs.exists(location):
        raise FileExistsError(path)
    temp_location = location.suffix(".pending")
    _write(fs, temp_location, content)
    if not fs.rename(temp_location, location):
        raise OSError(f"could not create {path}")


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small UTF-8 file in place. Not atomic: readers may see a partial write."""
    _write(*locate(spark, path), text.encode())


def _write(fs: Any, location: Any, content: bytes) -> None:
    stream = fs.create(location, True)
    try:
        stream.write(content)
    finally:
        stream.close()
