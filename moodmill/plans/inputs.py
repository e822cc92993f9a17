"""Inputs and helpers shared by multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodmill.jobs import training
from moodmill.models.hashed import SentimentModel
from moodmill.operators.cleaning import (
    clean_labelled_posts,
    clean_posts,
    drop_empty_text,
)
from moodmill.operators.sampling import (
    BINARY_SENTIMENTS,
    split_by_id,
    train_rows,
    filter_usable_rows,
)
from moodmill.operators.search import Watchlist
from moodmill.sources.scratch import materialize, create_scratch_dir
from moodmill.sources.tables import read_table

SPLIT_COLUMNS = ("id", "cleaned_tweets", "cleaned_sentiment", "split")


def load_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured posts that have no missing values, with their cleaned text."""
    return clean_posts(read_table(spark, data_dir, "raw_posts", spread=True))


def load_scorable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts from `load_cleaned_posts` whose cleaned text is not empty."""
    return drop_empty_text(load_cleaned_posts(spark, data_dir))


def load_cleaned_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all labelled posts with their cleaned text and label."""
    return clean_labelled_posts(
        read_table(spark, data_dir, "raw_training", spread=True)
    )


def load_split_rows(
    spark: SparkSession, data_dir: str, sentiments: Sequence[int] = BINARY_SENTIMENTS
) -> DataFrame:
    """Load the usable labelled posts and assign each to the train, validation or test split."""
    return split_by_id(
        filter_usable_rows(load_cleaned_labelled(spark, data_dir), sentiments)
    )


def materialize_split(
    spark: SparkSession,
    data_dir: str,
    *extra_cols: str,
    sentiments: Sequence[int] = BINARY_SENTIMENTS,
) -> DataFrame:
    """Materialize `SPLIT_COLUMNS` and `extra_cols` from `load_split_rows` for reuse."""
    return materialize(
        load_split_rows(spark, data_dir, sentiments).select(*SPLIT_COLUMNS, *extra_cols)
    )


def load_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split from `load_split_rows`."""
    return train_rows(load_split_rows(spark, data_dir))


def get_trained_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Fit the sentiment model on the full train split."""
    return SentimentModel.fit(load_train_split(spark, data_dir))


def get_saved_model(spark: SparkSession, data_dir: str) -> tuple[SentimentModel, str]:
    """Fit and save the `get_trained_model` model via the training job; return it and its path."""
    model_dir = f"{create_scratch_dir(spark, 'training')}/model"
    return training.train(load_cleaned_labelled(spark, data_dir), model_dir), model_dir


def load_watchlist(spark: SparkSession, data_dir: str) -> Watchlist:
    """Load the saved searches as a `Watchlist`."""
    return Watchlist(read_table(spark, data_dir, "saved_searches"))


def union_dataset_reports(
    posts_report: DataFrame, training_report: DataFrame
) -> DataFrame:
    """Union two reports with the same schema, tagging each with a leading `dataset` column."""
    return posts_report.select(lit("raw_posts").alias("dataset"), "*").unionByName(
        training_report.select(lit("raw_training").alias("dataset"), "*")
    )
