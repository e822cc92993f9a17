"""Queries that sample, split and profile the labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill import schemas
from moodmill.functions.labels import recode_sentiment
from moodmill.jobs import training
from moodmill.operators.sampling import (
    build_label_index,
    sample_rows,
    split_randomly,
    filter_usable_rows,
)
from moodmill.plans.inputs import SPLIT_COLUMNS, load_cleaned_labelled, load_split_rows
from moodmill.sources.csv_folders import read_csv
from moodmill.sources.scratch import create_scratch_dir
from moodmill.sources.tables import read_table


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and read its cleaned, deterministic 50% sample of labelled posts."""
    output_dir = f"{create_scratch_dir(spark, 'training')}/prepared"
    training.prepare(
        read_table(spark, data_dir, "raw_training", spread=True), output_dir
    )
    return read_csv(spark, output_dir, schemas.CLEAN_TRAINING, keep_empty=True)


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 50% Bernoulli sample of the raw labelled posts."""
    return sample_rows(read_table(spark, data_dir, "raw_training"))


def split_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable labelled posts by id into 98% train, 1% validation and 1% test."""
    return load_split_rows(spark, data_dir).select(*SPLIT_COLUMNS)


def split_rows_by_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable labelled posts 98/1/1 using seeded random assignment per row."""
    usable = filter_usable_rows(load_cleaned_labelled(spark, data_dir))
    return split_randomly(usable.select("id", "cleaned_tweets", "cleaned_sentiment"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the labelled posts and each class's label index."""
    sentiment = recode_sentiment(col("sentiment")).alias("cleaned_sentiment")
    return build_label_index(
        read_table(spark, data_dir, "raw_training").select(sentiment)
    )
