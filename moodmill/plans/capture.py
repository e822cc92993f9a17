"""Queries that run the capture jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.jobs.archive import StatusArchive
from moodmill.jobs.capture import (
    DailyCaptures,
    capture,
    capture_recorded_pages,
    summarize_fetches_per_run,
)
from moodmill.sources.csv_folders import read_csv
from moodmill.sources.scratch import create_scratch_dir
from moodmill.sources.tables import read_table
from moodmill.streaming.replay import time_sort_key, split_into_batches


def capture_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the latest ten pages of the default search to CSV and read them back."""
    output_dir = f"{create_scratch_dir(spark, 'capture')}/captured"
    capture(read_table(spark, data_dir, "api_statuses"), output_dir)
    return read_csv(spark, output_dir, schemas.RAW_POSTS, keep_empty=True)


def capture_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened posts from the first ten pages of each recorded search API run."""
    fetches = read_table(spark, data_dir, "search_pages", spread=True)
    return capture_recorded_pages(fetches, create_scratch_dir(spark, "capture"))


def capture_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed fetches and missing pages per recorded run, to identify runs to retry."""
    return summarize_fetches_per_run(
        read_table(spark, data_dir, "search_pages", spread=True)
    )


def backfill_daily_captures(
    spark: SparkSession, data_dir: str, rerun_date: date = date(2018, 3, 14)
) -> DataFrame:
    """Backfill the default search for every day, reprocess `rerun_date` and return the result."""
    statuses = read_table(spark, data_dir, "api_statuses")
    daily_captures = DailyCaptures(
        spark, f"{create_scratch_dir(spark, 'capture')}/days"
    )
    daily_captures.backfill(statuses)
    daily_captures.redo(statuses, rerun_date)
    return daily_captures.read()


def upsert_status_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all posts in three batches, replay the first batch and return the archive."""
    archive = StatusArchive(spark, create_scratch_dir(spark, "archive"))
    statuses = read_table(spark, data_dir, "api_statuses")
    batches = split_into_batches(statuses, time_sort_key("received_at"), batches=3)
    for batch in (*batches, batches[0]):
        archive.upsert(batch)
    return archive.read()
