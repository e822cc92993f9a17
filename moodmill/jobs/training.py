"""Training jobs: prepare a sample of the labelled posts, then fit and save the sentiment model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from moodmill import schemas
from moodmill.functions.markup import html_to_text
from moodmill.functions.text import Step
from moodmill.jobs.intake import default_rejected_path, quarantine_invalid_records
from moodmill.models.hashed import ModelSettings, SentimentModel
from moodmill.operators.cleaning import clean_labelled_posts
from moodmill.operators.metrics import CONFUSION_COUNTS, binary_metrics
from moodmill.operators.rows import fill_missing_keys
from moodmill.operators.sampling import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    TEST,
    BINARY_SENTIMENTS,
    VALIDATION,
    SplitConfig,
    filter_holdout_rows,
    is_sampled,
    split_by_id,
    train_rows,
    filter_usable_rows,
)
from moodmill.sources.csv_folders import read_csv, write_counted_csv
from moodmill.sources.csv_records import split_records, parse_training_records
from moodmill.sources.landed_files import read_file_lines, read_whole_files
from moodmill.sources.scratch import stored_briefly


def prepare_sample(
    labelled: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    markup: Step = html_to_text,
) -> DataFrame:
    """Return a deterministic sample with cleaned text and labels.

    Empty strings are converted to null to match CSV behaviour.
    """
    sample_df = labelled.select(schemas.RAW_TRAINING.names).filter(
        is_sampled(fraction, seed)
    )
    return clean_labelled_posts(sample_df.replace("", None), markup)


def prepare(
    labelled: DataFrame,
    output_path: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    markup: Step = html_to_text,
) -> int:
    """Write the result of `prepare_sample` as CSV with a header and return the row count.

    Overwrites `output_path`.
    """
    return write_counted_csv(
        prepare_sample(labelled, fraction, seed, markup), output_path
    )


def read_labelled_records(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Parse headerless CSV files into training records, each with its `file_name` and `line`.

    By default each line is one record, so large files can be split across tasks and a malformed
    line cannot corrupt other records. With `multi_line`, quoted values may span lines and each file
    is read by a single task.
    """
    if multi_line:
        file_name = substring_index("file_path", "/", -1).alias("file_name")
        lines = split_records(
            read_whole_files(spark.read, path).select(file_name, "content")
        )
    else:
        lines = read_file_lines(spark.read, path).drop("line_id")
    return parse_training_records(lines.toDF("file_name", "line"))


def prepare_files(
    spark: SparkSession,
    labelled: str,
    output_path: str,
    rejected: str | None = None,
    multi_line: bool = False,
    **options,
) -> int:
    """Run `prepare` with `options` on the valid records from `read_labelled_records`.

    Invalid records overwrite the Parquet directory `rejected`, which defaults to a sibling of
    `output_path`.
    """
    with stored_briefly(read_labelled_records(spark, labelled, multi_line)) as records:
        valid_df = quarantine_invalid_records(
            records,
            rejected or default_rejected_path(output_path),
            ["file_name", "line"],
        )
        return prepare(valid_df, output_path, **options)


def train(
    prepared: DataFrame,
    model_path: str,
    sentiments: Sequence[int] = BINARY_SENTIMENTS,
    split_config: SplitConfig = SplitConfig(),
    settings: ModelSettings = ModelSettings(),
) -> SentimentModel:
    """Split the usable rows, fit a model on the train split and overwrite `model_path` with it."""
    split_df = split_by_id(filter_usable_rows(prepared, sentiments), split_config)
    return train_on_split(split_df, model_path, settings)


def train_on_split(
    split_df: DataFrame, model_path: str, settings: ModelSettings = ModelSettings()
) -> SentimentModel:
    """Fit and save a model from usable rows that already have a `split` column. See `train`."""
    model = SentimentModel.fit(train_rows(split_df), settings)
    model.save(model_path)
    return model


def train_files(
    spark: SparkSession, prepared: str, model_path: str, **options
) -> SentimentModel:
    """Run `train` with `options` on a directory written by `prepare`."""
    prepared_df = read_csv(spark, prepared, schemas.CLEAN_TRAINING, spread=True)
    return train(prepared_df, model_path, **options)


def evaluate(
    prepared: DataFrame,
    model: SentimentModel,
    split_config: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Compute `binary_metrics` on the validation and test splits.

    `split_config` must match the one passed to `train`.
    """
    if len(model.sentiments) != 2:
        raise ValueError("only a model of two sentiments has a ROC curve")
    holdout_df = filter_holdout_rows(
        split_by_id(filter_usable_rows(prepared), split_config)
    )
    metrics = binary_metrics(model.score(holdout_df), ["split"])
    return fill_missing_keys(
        metrics, "split", [VALIDATION, TEST], zeros=CONFUSION_COUNTS
    )
