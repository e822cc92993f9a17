"""Commands to train directly from files, release models and score with the live model."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from moodmill import schemas
from moodmill.cli.options import (
    STATE_DIR_HELP,
    OVERWRITE_DIR_HELP,
    add_command,
    add_sample_options,
)
from moodmill.jobs.file_training import train_from_files
from moodmill.jobs.release import ModelRegistry
from moodmill.models.hashed import SentimentModel
from moodmill.operators.cleaning import drop_empty_text
from moodmill.operators.sampling import (
    VALIDATION,
    SplitConfig,
    split_by_id,
    filter_usable_rows,
)
from moodmill.sources.csv_folders import read_csv, write_csv


def add_commands(subparsers) -> None:
    """Register the train-files, release and score-live commands."""
    train_parser = add_command(
        subparsers,
        "train-files",
        _train_files,
        labelled="headerless CSV",
        base=STATE_DIR_HELP,
    )
    add_sample_options(train_parser)
    train_parser.add_argument("--validation-share", type=float, default=0.01)
    train_parser.add_argument("--test-share", type=float, default=0.01)
    train_parser.add_argument("--split-seed", type=int, default=SplitConfig.seed)

    add_command(
        subparsers,
        "release",
        _release,
        model="output of train",
        prepared="input of train",
        base=STATE_DIR_HELP,
    )
    add_command(
        subparsers,
        "score-live",
        _score_live,
        cleaned="output of clean",
        releases="base of release",
        out=OVERWRITE_DIR_HELP,
    )


def _train_files(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model from labelled files, sampling per row; show line counts by outcome."""
    holdout_fraction = args.validation_share + args.test_share
    split_config = SplitConfig(
        1 - holdout_fraction, 1 - args.test_share, args.split_seed
    )
    result = train_from_files(
        spark, args.labelled, args.base, args.fraction, args.seed, split_config
    )
    result.lines.groupBy("fate").count().show()


def _release(spark: SparkSession, args: Namespace) -> None:
    """Promote a saved model if it outperforms the live model on the validation set."""
    split_df = split_by_id(
        filter_usable_rows(read_csv(spark, args.prepared, schemas.CLEAN_TRAINING))
    )
    model = SentimentModel.load(args.model)
    validation_df = split_df.filter(col("split") == VALIDATION)
    print(ModelRegistry(spark, args.base).offer(model, model.train_rows, validation_df))


def _score_live(spark: SparkSession, args: Namespace) -> None:
    """Predict sentiment for cleaned posts with the live model."""
    posts = drop_empty_text(
        read_csv(spark, args.cleaned, schemas.CLEAN_POSTS, spread=True)
    )
    write_csv(ModelRegistry(spark, args.releases).score(posts), args.out)
