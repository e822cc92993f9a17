"""Queries that compute low-cost approximate statistics using sketches."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators import sketches
from moodmill.plans.inputs import load_cleaned_posts, union_dataset_reports
from moodmill.sources.tables import read_table

PERCENTILES = (5, 25, 50, 75, 99)


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts, authors and words in the cleaned posts, per day and overall."""
    return sketches.estimate_daily_reach(load_cleaned_posts(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keywords with a frequency of about 0.2% or more in the cleaned posts."""
    return sketches.estimate_frequent_words(load_cleaned_posts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles before and after cleaning for captured and labelled posts."""
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    labelled = read_table(spark, data_dir, "raw_training", spread=True)
    return union_dataset_reports(
        sketches.compute_length_quantiles(posts, PERCENTILES),
        sketches.compute_length_quantiles(labelled, PERCENTILES),
    )
