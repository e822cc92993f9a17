"""Queries that report sentiment by day, location, author, search and hashtag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.operators import reports
from moodmill.operators.deliveries import get_scorable_statuses
from moodmill.plans.inputs import load_scorable_posts, get_trained_model, load_watchlist
from moodmill.sources.tables import read_table


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report captured post volume and positive share per day and over the trailing seven days."""
    return reports.aggregate_by_day(_score_posts(spark, data_dir))


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positive share by self-reported location, averaged over posts and over authors."""
    return reports.aggregate_by_location(_score_posts(spark, data_dir))


def sentiment_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity and positive share per author, to identify bots and persistent critics."""
    return reports.aggregate_by_author(_score_posts(spark, data_dir))


def sentiment_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positive share across all matches of each saved search, ignoring its page limit."""
    statuses = read_table(spark, data_dir, "api_statuses", spread=True)
    model = get_trained_model(spark, data_dir)
    return reports.aggregate_by_search(
        statuses, load_watchlist(spark, data_dir), model.score
    )


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach and positive share for each hashtag delivered with the English posts."""
    statuses = read_table(spark, data_dir, "api_statuses")
    posts = get_scorable_statuses(
        statuses, ["hashtags", col("author.id").alias("author_id")]
    )
    return reports.aggregate_by_hashtag(get_trained_model(spark, data_dir).score(posts))


def _score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_trained_model(spark, data_dir).score(
        load_scorable_posts(spark, data_dir)
    )
