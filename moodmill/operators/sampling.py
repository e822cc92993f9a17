"""Sampling, train/validation/test splitting and label indexing for labelled posts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    when,
)

from moodmill import schemas
from moodmill.functions.labels import NEGATIVE, NEUTRAL, POSITIVE, draw
from moodmill.operators.ranking import with_index
from moodmill.operators.rows import ROW_FINGERPRINT, is_complete, with_row_fingerprint

SAMPLE_FRACTION = 0.5
SAMPLE_SEED = 0

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
BINARY_SENTIMENTS = (NEGATIVE, POSITIVE)
THREE_CLASS_SENTIMENTS = (NEGATIVE, POSITIVE, NEUTRAL)


@dataclass(frozen=True)
class SplitConfig:
    """Cumulative thresholds and seed for a deterministic train/validation/test split."""

    train_below: float = 0.98
    validation_below: float = 0.99
    seed: int = 2000

    def __post_init__(self) -> None:
        if not 0 <= self.train_below <= self.validation_below <= 1:
            raise ValueError(f"split bounds must rise from 0 to 1: {self}")

    def split_of(self, key: Column) -> Column:
        """Return the name of the split that a key belongs to."""
        random_value = draw(key, self.seed)
        return (
            when(random_value < self.train_below, TRAIN)
            .when(random_value < self.validation_below, VALIDATION)
            .otherwise(TEST)
        )


def is_sampled(
    fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED, by: str = "id"
) -> Column:
    """Check whether a row's key is in the deterministic sample.

    For a given seed, smaller samples are subsets of larger ones.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1: {fraction}")
    return draw(col(by), seed) < fraction


def sample_rows(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample the rows of a Parquet scan without a shuffle, treating duplicates independently.

    Sampling is keyed on the source file and row index, so the same files yield the same sample on
    any cluster. Use `sample_randomly` for rows that are not read directly from Parquet.
    """
    row_id = concat_ws(
        ":", "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    in_sample = is_sampled(fraction, seed, by=ROW_FINGERPRINT)
    return (
        df.withColumn(ROW_FINGERPRINT, row_id).filter(in_sample).drop(ROW_FINGERPRINT)
    )


def is_usable(sentiments: Sequence[int] = BINARY_SENTIMENTS) -> Column:
    """Check that a cleaned labelled post is complete, has words and has one of `sentiments`."""
    return is_complete(schemas.CLEAN_TRAINING) & col("cleaned_sentiment").isin(
        *sentiments
    )


def filter_usable_rows(
    cleaned: DataFrame, sentiments: Sequence[int] = BINARY_SENTIMENTS
) -> DataFrame:
    """Return the cleaned labelled posts that are usable for training or evaluation."""
    return cleaned.filter(is_usable(sentiments))


def split_by_id(df: DataFrame, config: SplitConfig = SplitConfig()) -> DataFrame:
    """Add a `split` column keyed on `id`, so duplicates of a post cannot leak across splits."""
    return df.withColumn("split", config.split_of(col("id")))


def split_randomly(df: DataFrame, config: SplitConfig = SplitConfig()) -> DataFrame:
    """Add a random `split` column, assigning duplicates independently.

    The assignment is deterministic regardless of partitioning or row order.
    """
    # Salt the key so that the split is independent of a sample with the same seed.
    split = config.split_of(concat(lit("split:"), ROW_FINGERPRINT))
    return with_row_fingerprint(df).select(*df.columns, split.alias("split"))


def sample_randomly(
    df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Add a `sampled` flag, keyed on the row fingerprint as in `split_randomly`."""
    in_sample = is_sampled(fraction, seed, by=ROW_FINGERPRINT)
    return with_row_fingerprint(df).select(*df.columns, in_sample.alias("sampled"))


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows."""
    return df.filter(col("split") == TRAIN)


def filter_holdout_rows(df: DataFrame) -> DataFrame:
    """Return the validation and test rows."""
    return df.filter(col("split") != TRAIN)


def build_label_index(labelled: DataFrame) -> DataFrame:
    """Map each `cleaned_sentiment` value to a classifier label, with its row count and share.

    Labels start at 0.0 in descending order of frequency, with ties broken by string value.
    """
    sentiment = col("cleaned_sentiment")
    counts = (
        labelled.filter(sentiment.isNotNull())
        .groupBy(sentiment)
        .agg(count("*").alias("row_count"))
    )
    indexed = with_index(
        counts, [], [desc("row_count"), sentiment.cast("string").asc()], "label"
    )
    total_rows = indexed.select(F.sum("row_count")).scalar()
    return indexed.select(
        sentiment,
        col("label").cast("double"),
        "row_count",
        (col("row_count") / total_rows).alias("share"),
    )


def with_binary_label(df: DataFrame, train: DataFrame) -> DataFrame:
    """Add `label`: 0.0 for the majority class in `train` (negative on a tie), otherwise 1.0."""
    sentiment = col("cleaned_sentiment")
    mostly_positive = count_if(sentiment == POSITIVE) > count_if(sentiment == NEGATIVE)
    majority_class = train.select(
        when(mostly_positive, POSITIVE).otherwise(NEGATIVE)
    ).scalar()
    return df.withColumn("label", (sentiment != majority_class).cast("double"))
