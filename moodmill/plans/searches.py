"""Queries that match the saved searches against the latest delivery of each post."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans.inputs import load_watchlist
from moodmill.sources.tables import read_table


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved search's latest matches up to its page limit, with rank and page number."""
    statuses = read_table(spark, data_dir, "api_statuses", spread=True)
    return load_watchlist(spark, data_dir).results(statuses)


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts passing each filter and matches beyond the page limit, per saved search."""
    statuses = read_table(spark, data_dir, "api_statuses", spread=True)
    return load_watchlist(spark, data_dir).coverage(statuses)


def nearest_search_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each geotagged post to the nearest saved search whose radius covers it, if any."""
    return load_watchlist(spark, data_dir).nearest_circles(
        read_table(spark, data_dir, "api_statuses")
    )


def keyword_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts and authors per saved keyword, with prior-day volume to detect spikes."""
    statuses = read_table(spark, data_dir, "api_statuses", spread=True)
    return load_watchlist(spark, data_dir).daily_volume(statuses)
