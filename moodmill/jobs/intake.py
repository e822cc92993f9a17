"""Ingestion jobs: write valid records and quarantine the rest with a reason, so none are lost.

Each job overwrites the Parquet directories `accepted` and `rejected` under its base path.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moodmill import schemas
from moodmill.concurrency import run_concurrently
from moodmill.operators.quality import with_validation_verdict
from moodmill.sources.csv_records import (
    OK,
    parse_capture_records,
    parse_training_records,
)
from moodmill.sources.scratch import stored_briefly
from moodmill.sources.tables import read_parquet, write_parquet


class IngestResult(NamedTuple):
    """The persisted outputs of an ingestion job. Each record appears in exactly one of them."""

    accepted: DataFrame
    rejected: DataFrame

    def all_records(self) -> DataFrame:
        """Union both outputs with a `verdict` column, filling missing columns with null."""
        accepted_df = self.accepted.withColumn("verdict", lit(OK))
        return accepted_df.unionByName(self.rejected, allowMissingColumns=True)


def take_in_capture_files(files: DataFrame, base: str) -> IngestResult:
    """Ingest landed CSV files as posts. Quarantine malformed records as text with their file id."""
    accepted_cols = ["file_id", *schemas.RAW_POSTS.names]
    with stored_briefly(
        parse_capture_records(files.select("file_id", "content"))
    ) as records:
        return _write_accepted_and_rejected(
            records, base, accepted_cols, rejected=["file_id", "verdict", "record"]
        )


def take_in_training_lines(lines: DataFrame, base: str) -> IngestResult:
    """Ingest CSV lines as typed labelled posts.

    Malformed lines are quarantined verbatim with their file name.
    """
    with stored_briefly(parse_training_records(lines)) as records:
        return ingest_training_records(records, base)


def ingest_training_records(records: DataFrame, base: str) -> IngestResult:
    """Ingest already materialized `parse_training_records` output. See `take_in_training_lines`."""
    fields = schemas.RAW_TRAINING.names
    return _write_accepted_and_rejected(
        records, base, fields, rejected=records.drop(*fields).columns
    )


def take_in_posts(posts: DataFrame, base: str) -> IngestResult:
    """Write valid captured posts with typed ids and timestamps, and quarantine the rest in full."""
    validated_df = with_validation_verdict(posts)
    return _write_accepted_and_rejected(
        validated_df,
        base,
        validated_df.drop("verdict").columns,
        rejected=validated_df.columns,
    )


def default_rejected_path(output_path: str) -> str:
    """Return the default quarantine path for a job that writes to `output_path`."""
    return f"{output_path.rstrip('/')}-rejected"


def quarantine_invalid_records(
    records: DataFrame, path: str, columns: list[str]
) -> DataFrame:
    """Overwrite `path` with `columns` and `verdict` of invalid records; return the valid ones."""
    is_valid = col("verdict") == OK
    write_parquet(records.filter(~is_valid).select(*columns, "verdict"), path)
    return records.filter(is_valid).drop(*columns, "verdict")


def _write_accepted_and_rejected(
    records: DataFrame, base: str, accepted: list[str], rejected: list[str]
) -> IngestResult:
    spark = records.sparkSession

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_parquet(df, f"{base}/{name}")
        return read_parquet(spark, f"{base}/{name}", df.schema)

    is_valid = col("verdict") == OK
    write_tasks = [
        partial(
            write_and_reload, "accepted", records.filter(is_valid).select(accepted)
        ),
        partial(
            write_and_reload, "rejected", records.filter(~is_valid).select(rejected)
        ),
    ]
    return IngestResult(*run_concurrently(spark, write_tasks))
