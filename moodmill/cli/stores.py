"""Commands to ingest raw data and update stored tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from moodmill import schemas
from moodmill.cli.options import (
    STATE_DIR_HELP,
    OVERWRITE_DIR_HELP,
    STATUSES_HELP,
    add_command,
    add_search_options,
    search_from_args,
)
from moodmill.jobs import intake
from moodmill.jobs.archive import StatusArchive
from moodmill.jobs.capture import DailyCaptures, capture_recorded_pages
from moodmill.jobs.incremental import IncrementalCleaner
from moodmill.jobs.scoring import PredictionStore
from moodmill.models.hashed import SentimentModel
from moodmill.operators.deliveries import filter_to_id_range, get_scorable_statuses
from moodmill.sources.csv_folders import read_csv
from moodmill.sources.landed_files import read_file_lines, read_whole_files
from moodmill.sources.tables import read_parquet

_INGEST_JOBS = {
    "capture_files": intake.take_in_capture_files,
    "training_lines": intake.take_in_training_lines,
    "raw_posts": intake.take_in_posts,
}


def add_commands(subparsers) -> None:
    """Register the take-in, capture-pages, backfill, archive, clean-new and rescore commands."""
    ingest_parser = add_command(
        subparsers, "take-in", _ingest, source="Parquet table", out=OVERWRITE_DIR_HELP
    )
    ingest_parser.add_argument(
        "kind", choices=_INGEST_JOBS, help="what the source holds"
    )
    ingest_parser.add_argument(
        "--csv", action="store_true", help="the source is CSV files instead"
    )

    fetches_help = "Parquet table of recorded search answers"
    add_command(
        subparsers,
        "capture-pages",
        _capture_pages,
        fetches=fetches_help,
        out=OVERWRITE_DIR_HELP,
    )

    backfill_parser = add_command(
        subparsers,
        "backfill",
        _backfill,
        statuses=STATUSES_HELP,
        out=OVERWRITE_DIR_HELP,
    )
    add_search_options(backfill_parser)
    backfill_parser.add_argument(
        "--day", type=date.fromisoformat, help="redo this day and keep the rest"
    )

    add_command(
        subparsers, "archive", _archive, statuses=STATUSES_HELP, base=STATE_DIR_HELP
    )
    add_command(
        subparsers,
        "clean-new",
        _clean_new,
        files="Parquet table of landed files",
        base=STATE_DIR_HELP,
    )

    rescore_parser = add_command(
        subparsers,
        "rescore",
        _rescore,
        statuses=STATUSES_HELP,
        model="output of train",
        base=STATE_DIR_HELP,
    )
    rescore_parser.add_argument(
        "--model-version", type=int, required=True, help="the highest one wins"
    )
    rescore_parser.add_argument(
        "--since-date", type=date.fromisoformat, help="leave older posts alone"
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid records and quarantine invalid ones with a rejection reason."""
    if not args.csv:
        source_df = read_parquet(
            spark, args.source, schemas.TABLES[args.kind], spread=True
        )
    elif args.kind == "capture_files":
        source_df = read_whole_files(spark.read, args.source)
    elif args.kind == "training_lines":
        source_df = read_file_lines(spark.read, args.source)
    else:
        source_df = read_csv(spark, args.source, schemas.RAW_POSTS, spread=True)
    _INGEST_JOBS[args.kind](source_df, args.out)


def _capture_pages(spark: SparkSession, args: Namespace) -> None:
    """Flatten the posts in recorded search API responses."""
    responses = read_parquet(spark, args.fetches, schemas.SEARCH_PAGES, spread=True)
    capture_recorded_pages(responses, args.out)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill search results into daily partitions, overwriting only the given dates if set."""
    statuses = read_parquet(spark, args.statuses, schemas.API_STATUSES)
    daily_captures = DailyCaptures(spark, args.out, search_from_args(args))
    if args.day is None:
        daily_captures.backfill(statuses, args.since_date, args.until_date)
    else:
        daily_captures.redo(statuses, args.day)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of delivered posts into the archive."""
    StatusArchive(spark, args.base).upsert(
        read_parquet(spark, args.statuses, schemas.API_STATUSES)
    )


def _clean_new(spark: SparkSession, args: Namespace) -> None:
    """Clean the capture files that have landed since the last run."""
    files = read_parquet(spark, args.files, schemas.CAPTURE_FILES, spread=True)
    IncrementalCleaner(spark, args.base).run(files)


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Score English posts with a model version and merge them into the stored predictions."""
    statuses = read_parquet(spark, args.statuses, schemas.API_STATUSES)
    if args.since_date is None:
        posts = get_scorable_statuses(statuses, ["created_at"])
    else:
        is_recent = col("created_at") >= lit(args.since_date).cast(schemas.UTC_TIME)
        posts = get_scorable_statuses(
            filter_to_id_range(statuses, is_recent), ["created_at"]
        ).filter(is_recent)
    model = SentimentModel.load(args.model)
    PredictionStore(spark, args.base).merge(posts, model, args.model_version)
