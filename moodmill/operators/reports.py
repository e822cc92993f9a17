"""Sentiment reports over scored posts.

Every report uses partial aggregation before the shuffle, and distinct counts are partitioned by
value, so a high-volume day, location or bot account does not cause task skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    first,
    lit,
    lower,
    sequence,
    transform,
    try_divide,
    when,
    window,
)

from moodmill.functions.labels import POSITIVE
from moodmill.functions.text import place_name
from moodmill.functions.values import parse_day, parse_time
from moodmill.operators.cleaning import with_cleaned_text
from moodmill.operators.search import Watchlist

_DAYS_PER_WEEK = 7


def aggregate_by_day(scored: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day post volume and positive share.

    Posts with unparseable timestamps are grouped into one row with a null `post_day`.
    """
    daily = _roll_up_author_totals(scored, parse_day(col("created_at")), "post_day")
    # Explode each day to itself and the next six days to avoid an unpartitioned window.
    max_offset = when(col("post_day").isNull(), 0).otherwise(_DAYS_PER_WEEK - 1)
    exploded = daily.withColumn("days_later", explode(sequence(lit(0), max_offset)))
    is_same_day = col("days_later") == 0
    has_date = col("post_day").isNotNull()
    daily_cols = ("posts", "authors", "positive_posts")
    weekly = exploded.groupBy(date_add("post_day", "days_later").alias("post_day")).agg(
        *(F.sum(when(is_same_day, col(name))).alias(name) for name in daily_cols),
        F.sum(when(has_date, col("posts"))).alias("week_posts"),
        F.sum(when(has_date, col("positive_posts"))).alias("week_positive_posts"),
    )
    return weekly.filter(col("posts").isNotNull()).select(
        "post_day",
        *daily_cols,
        positive_share(),
        "week_posts",
        try_divide("week_positive_posts", "week_posts").alias("week_positive_share"),
    )


def aggregate_by_hour(scored: DataFrame) -> DataFrame:
    """Count total and positive posts per hour, skipping invalid timestamps. Supports streaming."""
    timestamped = scored.withColumn("posted_at", parse_time(col("created_at")))
    hourly = timestamped.groupBy(window("posted_at", "1 hour")).agg(
        _posts(), _count_positive_posts()
    )
    return hourly.select(
        col("window.start").alias("hour_start"), "posts", "positive_posts"
    )


def aggregate_by_location(scored: DataFrame) -> DataFrame:
    """Compute the positive share per user location, both over posts and averaged over authors."""
    locations = _roll_up_author_totals(
        scored, place_name(col("user_location")), "place"
    )
    return locations.select(
        "place",
        "posts",
        "authors",
        "positive_posts",
        positive_share(),
        "author_positive_share",
    )


def aggregate_by_author(scored: DataFrame) -> DataFrame:
    """Compute each author's post count, distinct texts, activity period and positive share."""
    timestamped = scored.withColumn("posted_at", parse_time(col("created_at")))
    author_stats = timestamped.groupBy("user_id").agg(
        _posts(),
        count_distinct("cleaned_tweets").alias("distinct_texts"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
        _count_positive_posts(),
    )
    return author_stats.select("*", positive_share())


def aggregate_by_hashtag(scored: DataFrame) -> DataFrame:
    """Compute the post count, distinct authors and positive share per lower-cased hashtag."""
    tags = explode(array_distinct(transform("hashtags", lambda tag: lower(tag))))
    tagged = scored.select("author_id", "predicted_sentiment", tags.alias("hashtag"))
    counts = (
        tagged.filter(col("hashtag") != "")
        .groupBy("hashtag")
        .agg(
            _posts(),
            count_distinct("author_id").alias("authors"),
            _count_positive_posts(),
        )
    )
    return counts.select("*", positive_share())


def aggregate_by_search(
    statuses: DataFrame, watchlist: Watchlist, score: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the match count, scored post count and positive share per saved search.

    Only matching posts are cleaned and scored, once each regardless of how many searches they
    match. Posts with empty cleaned text are excluded from the scored count and positive share.
    """
    posts = (
        watchlist.current_matches(statuses)
        .groupBy("id")
        .agg(first("text").alias("text"), collect_list("search_id").alias("search_ids"))
    )
    has_words = col("cleaned_tweets") != ""
    predictions = score(with_cleaned_text(posts, source="text")).select(
        "search_ids",
        when(has_words, col("predicted_sentiment")).alias("predicted_sentiment"),
    )
    counts = (
        predictions.select(
            explode("search_ids").alias("search_id"), "predicted_sentiment"
        )
        .groupBy("search_id")
        .agg(
            count("*").alias("matches"),
            count("predicted_sentiment").alias("scored_posts"),
            _count_positive_posts(),
        )
    )
    all_searches = watchlist.searches.select("search_id").join(
        counts, "search_id", "left"
    )
    return all_searches.fillna(0, counts.columns[1:]).select(
        "*", positive_share("scored_posts")
    )


def positive_share(total_col: str = "posts") -> Column:
    """Return the ratio of `positive_posts` to `total_col`."""
    return try_divide("positive_posts", total_col).alias("positive_share")


def _roll_up_author_totals(scored: DataFrame, key: Column, name: str) -> DataFrame:
    """Aggregate by `key` and author, then roll up to totals per key."""
    per_author = scored.groupBy(key.alias(name), "user_id").agg(
        _posts(), _count_positive_posts()
    )
    return per_author.groupBy(name).agg(
        F.sum("posts").alias("posts"),
        count("*").alias("authors"),
        F.sum("positive_posts").alias("positive_posts"),
        avg(col("positive_posts") / col("posts")).alias("author_positive_share"),
    )


def _posts() -> Column:
    return count("*").alias("posts")


def _count_positive_posts() -> Column:
    return count_if(col("predicted_sentiment") == POSITIVE).alias("positive_posts")
