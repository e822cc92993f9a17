"""Commands to run the five stages from search to prediction, individually or end to end."""

from argparse import Namespace

from pyspark.sql import SparkSession

from moodmill import schemas
from moodmill.cli.options import (
    STATE_DIR_HELP,
    OVERWRITE_DIR_HELP,
    STATUSES_HELP,
    add_command,
    add_markup_option,
    add_require_option,
    add_sample_options,
    add_search_options,
    search_from_args,
)
from moodmill.jobs import capture, cleaning, scoring, training
from moodmill.jobs.stages import STAGE_INPUTS, StagedRun
from moodmill.models.hashed import ModelSettings, SentimentModel
from moodmill.operators.sampling import THREE_CLASS_SENTIMENTS, BINARY_SENTIMENTS
from moodmill.sources.csv_folders import read_csv
from moodmill.sources.tables import read_parquet

_REJECTED_HELP = "folder for broken records, which is replaced; by default OUT-rejected"


def add_commands(subparsers) -> None:
    """Register the capture, clean, prepare, train, evaluate, score and run commands."""
    add_search_options(
        add_command(
            subparsers,
            "capture",
            _capture,
            statuses=STATUSES_HELP,
            out=OVERWRITE_DIR_HELP,
        )
    )

    clean_parser = add_command(
        subparsers, "clean", _clean, captured="headed CSV files", out=OVERWRITE_DIR_HELP
    )
    add_markup_option(clean_parser)
    add_require_option(clean_parser)
    clean_parser.add_argument("--rejected", metavar="PATH", help=_REJECTED_HELP)
    clean_parser.add_argument(
        "--trusted",
        action="store_true",
        help="a capture job wrote the files; do not check them",
    )

    prepare_parser = add_command(
        subparsers,
        "prepare",
        _prepare,
        labelled="headerless CSV",
        out=OVERWRITE_DIR_HELP,
    )
    add_sample_options(prepare_parser)
    add_markup_option(prepare_parser)
    prepare_parser.add_argument("--rejected", metavar="PATH", help=_REJECTED_HELP)
    prepare_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="records span lines, so a task reads a whole file",
    )

    train_parser = add_command(
        subparsers,
        "train",
        _train,
        prepared="output of prepare",
        out=OVERWRITE_DIR_HELP,
    )
    train_parser.add_argument(
        "--keep-neutral", action="store_true", help="learn three sentiments"
    )
    train_parser.add_argument("--buckets", type=int, default=ModelSettings.buckets)
    train_parser.add_argument(
        "--min-doc-freq", type=int, default=ModelSettings.min_doc_freq
    )
    train_parser.add_argument(
        "--max-iterations", type=int, default=ModelSettings.max_iterations
    )

    add_command(
        subparsers,
        "evaluate",
        _evaluate,
        prepared="input of train",
        model="output of train",
    )

    score_parser = add_command(
        subparsers,
        "score",
        _score,
        cleaned="output of clean",
        model="output of train",
        out=OVERWRITE_DIR_HELP,
    )
    add_require_option(score_parser)
    score_parser.add_argument(
        "--full", action="store_true", help="add source, score and probability"
    )

    labelled_help = "Parquet table of labelled posts"
    run_parser = add_command(
        subparsers,
        "run",
        _run,
        statuses=STATUSES_HELP,
        labelled=labelled_help,
        base=STATE_DIR_HELP,
    )
    add_search_options(run_parser)
    add_sample_options(run_parser)
    run_parser.add_argument(
        "--resume", action="store_true", help="skip stages done with these settings"
    )
    run_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGE_INPUTS,
        default=STAGE_INPUTS,
        help="run only these",
    )


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Flatten and write the latest posts matching a search."""
    statuses = read_parquet(spark, args.statuses, schemas.API_STATUSES)
    capture.capture(statuses, args.out, search_from_args(args))


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Drop incomplete captured posts and add the cleaned text."""
    options = {"required": args.require, "markup": args.markup}
    if args.trusted:
        cleaning.clean_folder(spark, args.captured, args.out, **options)
    else:
        cleaning.clean_files(spark, args.captured, args.out, args.rejected, **options)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Sample labelled posts, clean their text and recode their labels."""
    training.prepare_files(
        spark,
        args.labelled,
        args.out,
        args.rejected,
        args.multi_line,
        fraction=args.fraction,
        seed=args.seed,
        markup=args.markup,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit the sentiment model and save it."""
    training.train_files(
        spark,
        args.prepared,
        args.out,
        sentiments=THREE_CLASS_SENTIMENTS if args.keep_neutral else BINARY_SENTIMENTS,
        settings=ModelSettings(args.buckets, args.min_doc_freq, args.max_iterations),
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model on its held-out data and show the metrics."""
    prepared = read_csv(spark, args.prepared, schemas.CLEAN_TRAINING)
    training.evaluate(prepared, SentimentModel.load(args.model)).show()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict sentiment for cleaned posts with a saved model."""
    model = SentimentModel.load(args.model)
    scoring.score_files(
        spark, args.cleaned, model, args.out, required=args.require, full=args.full
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the five pipeline stages in order under one base directory."""
    pipeline = StagedRun(spark, args.base)
    pipeline.run(
        read_parquet(spark, args.statuses, schemas.API_STATUSES),
        read_parquet(spark, args.labelled, schemas.RAW_TRAINING, spread=True),
        search_from_args(args),
        args.fraction,
        args.seed,
        stages=args.stages,
        resume=args.resume,
    )
    pipeline.progress().show()
