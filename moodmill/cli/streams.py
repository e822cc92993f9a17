"""Commands to run streaming jobs that read from a landing directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodmill import schemas
from moodmill.cli.options import STATE_DIR_HELP, Action, add_command
from moodmill.operators.search import Watchlist
from moodmill.sources.landed_files import read_whole_files
from moodmill.sources.tables import read_parquet
from moodmill.streaming.job import StreamJob, create_stream_reader, read_parquet_stream
from moodmill.streaming.learning import OnlineTrainingStream
from moodmill.streaming.posts import CleaningStream, ScoringStream
from moodmill.streaming.searches import CaptureStream, KeywordWindowStream
from moodmill.streaming.totals import DocumentFrequencyStream, HourlySentimentStream

_MODEL_HELP = "output of train"
_SEARCHES_HELP = "Parquet table of saved searches"


def add_commands(subparsers) -> None:
    """Register one command per streaming job."""

    def add_stream_command(
        name: str, action: Action, **path_options: str
    ) -> ArgumentParser:
        landing_help = "folder in which Parquet files land"
        parser = add_command(
            subparsers,
            name,
            action,
            landing=landing_help,
            base=STATE_DIR_HELP,
            **path_options
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="work off a backlog in steps"
        )
        parser.add_argument(
            "--every",
            help="keep running at this interval, as in '1 minute'; else stop when done",
        )
        return parser

    add_stream_command("stream-capture", _capture, searches=_SEARCHES_HELP)
    add_stream_command("stream-keywords", _keywords, searches=_SEARCHES_HELP)
    clean_parser = add_stream_command("stream-clean", _clean)
    clean_parser.add_argument(
        "--csv", action="store_true", help="the capture files themselves land"
    )
    add_stream_command("stream-score", _score, model=_MODEL_HELP)
    add_stream_command("stream-hourly", _hourly, model=_MODEL_HELP)
    add_stream_command("stream-frequencies", _frequencies)
    add_stream_command("stream-learn", _learn)


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Match incoming posts against the saved searches and store the deduplicated matches."""
    job = CaptureStream(spark, args.base, _watchlist(spark, args))
    _run_stream(job, _read_landing_stream(spark, args, schemas.API_STATUSES), args)


def _keywords(spark: SparkSession, args: Namespace) -> None:
    """Count incoming posts per watchlist keyword over sliding windows."""
    job = KeywordWindowStream(spark, args.base, _watchlist(spark, args))
    _run_stream(job, _read_landing_stream(spark, args, schemas.API_STATUSES), args)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Parse and clean capture files as they land."""
    if args.csv:
        files = read_whole_files(
            create_stream_reader(spark, args.files_per_batch), args.landing
        )
    else:
        files = _read_landing_stream(spark, args, schemas.CAPTURE_FILES)
    _run_stream(CleaningStream(spark, args.base), files, args)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Clean and score captured posts as they arrive."""
    job = ScoringStream(spark, args.base, args.model)
    _run_stream(job, _read_landing_stream(spark, args, schemas.RAW_POSTS), args)


def _hourly(spark: SparkSession, args: Namespace) -> None:
    """Update hourly post counts and positive sentiment rates as posts arrive."""
    job = HourlySentimentStream(spark, args.base, args.model)
    _run_stream(job, _read_landing_stream(spark, args, schemas.RAW_POSTS), args)


def _frequencies(spark: SparkSession, args: Namespace) -> None:
    """Update document frequencies as labelled posts arrive."""
    job = DocumentFrequencyStream(spark, args.base)
    _run_stream(job, _read_landing_stream(spark, args, schemas.RAW_TRAINING), args)


def _learn(spark: SparkSession, args: Namespace) -> None:
    """Evaluate, update and then publish an online model for each batch of labelled posts."""
    job = OnlineTrainingStream(spark, args.base)
    _run_stream(job, _read_landing_stream(spark, args, schemas.RAW_TRAINING), args)


def _watchlist(spark: SparkSession, args: Namespace) -> Watchlist:
    return Watchlist(read_parquet(spark, args.searches, schemas.SAVED_SEARCHES))


def _read_landing_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, args.landing, schema, args.files_per_batch)


def _run_stream(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    if args.every is None:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=args.every).awaitTermination()
