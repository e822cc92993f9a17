"""Queries that replay a full table through a streaming job, restarting after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans.inputs import get_saved_model, load_watchlist
from moodmill.sources.scratch import create_scratch_dir
from moodmill.sources.tables import read_table
from moodmill.streaming.learning import OnlineTrainingStream
from moodmill.streaming.posts import CleaningStream, ScoringStream
from moodmill.streaming.replay import hash_sort_key, time_sort_key, replay
from moodmill.streaming.searches import CaptureStream, KeywordWindowStream
from moodmill.streaming.totals import DocumentFrequencyStream, HourlySentimentStream


def stream_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of each saved search, deduplicated to the earliest matching delivery."""
    job = CaptureStream(
        spark, create_scratch_dir(spark, "stream"), load_watchlist(spark, data_dir)
    )
    statuses = read_table(spark, data_dir, "api_statuses", spread=True)
    return replay(statuses, job, time_sort_key("received_at"))


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct on-time posts per watched keyword in 1-hour windows sliding by 15 minutes."""
    job = KeywordWindowStream(
        spark, create_scratch_dir(spark, "stream"), load_watchlist(spark, data_dir)
    )
    statuses = read_table(spark, data_dir, "api_statuses", spread=True)
    return replay(statuses, job, time_sort_key("received_at"))


def stream_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the complete posts in each landed capture file and append them exactly once."""
    job = CleaningStream(spark, create_scratch_dir(spark, "stream"))
    files = read_table(spark, data_dir, "capture_files", spread=True)
    return replay(files, job, time_sort_key("landed_at"))


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved model to score each incoming post that is complete and contains words."""
    _, model_dir = get_saved_model(spark, data_dir)
    job = ScoringStream(spark, create_scratch_dir(spark, "stream"), model_dir)
    return replay(
        read_table(spark, data_dir, "raw_posts", spread=True), job, hash_sort_key("id")
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the hourly post count and positive share as posts arrive out of order."""
    _, model_dir = get_saved_model(spark, data_dir)
    job = HourlySentimentStream(spark, create_scratch_dir(spark, "stream"), model_dir)
    return replay(
        read_table(spark, data_dir, "raw_posts", spread=True), job, hash_sort_key("id")
    )


def stream_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the document frequencies and IDF of each hash bucket."""
    job = DocumentFrequencyStream(spark, create_scratch_dir(spark, "stream"))
    return replay(
        read_table(spark, data_dir, "raw_training", spread=True),
        job,
        hash_sort_key("id"),
    )


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the online model on each batch of labelled posts before training on that batch."""
    job = OnlineTrainingStream(spark, create_scratch_dir(spark, "stream"))
    labelled_posts = read_table(spark, data_dir, "raw_training", spread=True)
    return replay(labelled_posts, job, hash_sort_key("id"), batches=4)
