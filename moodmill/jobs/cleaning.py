"""Cleaning jobs: clean captured posts and write the input dataset for scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.functions.markup import html_to_text
from moodmill.functions.text import Step
from moodmill.jobs.intake import default_rejected_path, quarantine_invalid_records
from moodmill.operators.cleaning import clean_posts
from moodmill.sources.counting import RowCounter
from moodmill.sources.csv_folders import read_csv, write_csv
from moodmill.sources.csv_records import parse_capture_records
from moodmill.sources.landed_files import read_whole_files
from moodmill.sources.scratch import stored_briefly

_log = logging.getLogger(__name__)


def clean(
    posts: DataFrame,
    output_path: str,
    required: Sequence[str] | None = None,
    markup: Step = html_to_text,
) -> int:
    """Write complete posts with cleaned text as CSV with a header, overwriting `output_path`.

    Returns the input row count, including incomplete rows. See `clean_posts` for the options.
    """
    counter = RowCounter(posts.select(schemas.RAW_POSTS.names))
    write_csv(clean_posts(counter.rows, required, markup), output_path)
    _log.info("cleaning read %d rows", counter.total())
    return counter.total()


def clean_files(
    spark: SparkSession,
    captured: str,
    output_path: str,
    rejected: str | None = None,
    **options
) -> int:
    """Run `clean` with `options` on the valid records in a directory or glob of CSVs with headers.

    Malformed records overwrite the Parquet directory `rejected`, which defaults to a sibling of
    `output_path`.
    """
    files = read_whole_files(spark.read, captured).select("file_path", "content")
    with stored_briefly(parse_capture_records(files)) as records:
        valid_df = quarantine_invalid_records(
            records,
            rejected or default_rejected_path(output_path),
            ["file_path", "record"],
        )
        return clean(valid_df, output_path, **options)


def clean_folder(
    spark: SparkSession, captured: str, output_path: str, **options
) -> int:
    """Run `clean` on a capture job's output, whose files are well-formed and may be very large."""
    return clean(
        read_csv(spark, captured, schemas.RAW_POSTS, spread=True),
        output_path,
        **options
    )
