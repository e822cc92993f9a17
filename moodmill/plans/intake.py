"""Queries that ingest, validate, export and clean captured and labelled records."""

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.jobs import cleaning
from moodmill.jobs.incremental import IncrementalCleaner
from moodmill.jobs.intake import (
    take_in_capture_files,
    take_in_posts,
    ingest_training_records,
)
from moodmill.operators import quality
from moodmill.operators.cleaning import clean_posts
from moodmill.plans.inputs import union_dataset_reports
from moodmill.sources.csv_folders import read_csv, write_csv
from moodmill.sources.csv_records import (
    parse_valid_capture_records,
    parse_training_records,
)
from moodmill.sources.scratch import materialize, create_scratch_dir
from moodmill.sources.tables import read_table
from moodmill.streaming.replay import time_sort_key, split_into_batches


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from all landed CSV files, preserving multi-line posts."""
    files = read_table(spark, data_dir, "capture_files", spread=True)
    return take_in_capture_files(files, create_scratch_dir(spark, "intake")).accepted


def capture_file_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and corrupt records per landed CSV file, to find files that need redelivery."""
    return quality.count_corrupt_records_per_file(
        read_table(spark, data_dir, "capture_files", spread=True)
    )


def read_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest labelled CSV lines; return each line's validation result and, if valid, its fields."""
    records = materialize(
        parse_training_records(
            read_table(spark, data_dir, "training_lines", spread=True)
        )
    )
    ingest_training_records(records, create_scratch_dir(spark, "intake"))
    return records.select("line_id", "verdict", *schemas.RAW_TRAINING.names)


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured post's raw and parsed ids and timestamp, with its validation result."""
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    ingested = take_in_posts(posts, create_scratch_dir(spark, "intake"))
    return ingested.all_records().select(
        "id", "created_at", "user_id", "post_id", "posted_at", "author_id", "verdict"
    )


def infer_capture_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the landed CSV files, with value counts per type."""
    files = read_table(spark, data_dir, "capture_files", spread=True)
    return quality.infer_column_types(
        parse_valid_capture_records(files.select("content"))
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all captured posts through CSV; the only change is that "" becomes null."""
    output_dir = f"{create_scratch_dir(spark, 'hand-over')}/posts"
    write_csv(read_table(spark, data_dir, "raw_posts", spread=True), output_dir)
    return read_csv(spark, output_dir, schemas.RAW_POSTS)


def clean_incoming_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and read back the complete captured posts with their cleaned text."""
    output_dir = f"{create_scratch_dir(spark, 'cleaning')}/cleaned"
    cleaning.clean(read_table(spark, data_dir, "raw_posts", spread=True), output_dir)
    return read_csv(spark, output_dir, schemas.CLEAN_POSTS, keep_empty=True)


def clean_partial_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every captured post that has an id and text, even if other fields are missing."""
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    return clean_posts(posts, required=["id", "tweet"])


def clean_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean files incrementally and return the posts from the latest file at each path.

    The job runs three times: on the first half of the files, on all files, and with no new files.
    """
    files = read_table(spark, data_dir, "capture_files", spread=True)
    first_half = split_into_batches(files, time_sort_key("landed_at"), batches=2)[0]
    cleaner = IncrementalCleaner(spark, create_scratch_dir(spark, "cleaning"))
    for landed_files in (first_half, files, files):
        cleaner.run(landed_files)
    return cleaner.read()


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's missing values and the rows that making it optional would recover."""
    return union_dataset_reports(
        quality.count_missing_values(read_table(spark, data_dir, "raw_posts")),
        quality.count_missing_values(read_table(spark, data_dir, "raw_training")),
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows kept and dropped at each stage before scoring and training, to track data loss."""
    return union_dataset_reports(
        quality.build_post_funnel(
            read_table(spark, data_dir, "raw_posts", spread=True)
        ),
        quality.build_training_funnel(
            read_table(spark, data_dir, "raw_training", spread=True)
        ),
    )
