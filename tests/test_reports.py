"""Tests for the sentiment reports against plain Python aggregations of the scored posts."""

import re
from statistics import fmean

import pytest

from moodmill.plans import reports, streams
from moodmill.plans.inputs_sql import LATEST_DELIVERIES
from moodmill.plans.searches_sql import POST_MATCHES_SEARCH
from tests import brute_force
from tests.helpers import assert_rows, make_df, group_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("shared_fits")

POSITIVE_SHARE_SCHEMA = "positive_posts bigint, positive_share double"


@pytest.fixture(scope="module")
def with_verdicts(spark, model):
    def score(rows: list[dict]) -> list[dict]:
        scored_df = model.score(make_df(spark, "cleaned_tweets string", rows))
        predictions = dict(
            collect_tuples(scored_df.select("cleaned_tweets", "predicted_sentiment"))
        )
        return [row | {"positive": predictions[row["cleaned_tweets"]]} for row in rows]

    return score


@pytest.fixture(scope="module")
def posts(odd_dir, with_verdicts):
    scored = with_verdicts(brute_force.scorable_posts(odd_dir))
    return [
        row | {"time": brute_force.parse_timestamp(row["created_at"])} for row in scored
    ]


def positive_share(rows: list[dict]) -> tuple:
    positive_count = sum(row["positive"] for row in rows)
    return positive_count, positive_count / len(rows) if rows else None


def group_by_author(rows: list[dict]) -> dict:
    return group_rows(rows, lambda row: row["user_id"])


def test_daily_sentiment(spark, odd_dir, posts):
    by_day = group_rows(posts, lambda row: row["time"] and row["time"].date())
    undated = by_day.pop(None)
    expected = [
        (None, len(undated), len(group_by_author(undated)), *positive_share(undated))
    ]
    for day, rows in by_day.items():
        week_rows = [
            row
            for other in by_day
            if 0 <= (day - other).days < 7
            for row in by_day[other]
        ]
        daily_metrics = len(rows), len(group_by_author(rows)), *positive_share(rows)
        expected.append(
            (day, *daily_metrics, len(week_rows), positive_share(week_rows)[1])
        )
    schema = f"""post_day date, posts bigint, authors bigint, {POSITIVE_SHARE_SCHEMA},
        week_posts bigint, week_positive_share double"""
    assert_rows(reports.daily_sentiment(spark, odd_dir), schema, expected)


def test_sentiment_by_location(spark, odd_dir, posts):
    def normalize_location(row: dict) -> str | None:
        location = re.sub(" +", " ", row["user_location"].lower()).strip(" ")
        return None if location in ("", "none") else location

    expected = []
    for location, rows in group_rows(posts, normalize_location).items():
        shares = [
            positive_share(author_rows)[1]
            for author_rows in group_by_author(rows).values()
        ]
        expected.append(
            (location, len(rows), len(shares), *positive_share(rows), fmean(shares))
        )
    schema = f"""place string, posts bigint, authors bigint, {POSITIVE_SHARE_SCHEMA},
        author_positive_share double"""
    assert_rows(reports.sentiment_by_location(spark, odd_dir), schema, expected)


def test_sentiment_by_author(spark, odd_dir, posts):
    expected = []
    for author, rows in group_by_author(posts).items():
        texts = {row["cleaned_tweets"] for row in rows}
        times = sorted(row["time"] for row in rows if row["time"]) or [None]
        expected.append(
            (author, len(rows), len(texts), times[0], times[-1], *positive_share(rows))
        )
    schema = f"""user_id string, posts bigint, distinct_texts bigint, first_posted_at timestamp_ntz,
        last_posted_at timestamp_ntz, {POSITIVE_SHARE_SCHEMA}"""
    assert_rows(reports.sentiment_by_author(spark, odd_dir), schema, expected)


def test_sentiment_by_hashtag(spark, odd_dir, with_verdicts):
    exploded_rows = [
        row | {"tag": tag}
        for row in with_verdicts(brute_force.scorable_statuses(odd_dir))
        for tag in {tag.lower() for tag in row["hashtags"] or [] if tag}
    ]
    expected = []
    for tag, rows in group_rows(exploded_rows, lambda row: row["tag"]).items():
        authors = {row["author"] and row["author"]["id"] for row in rows} - {None}
        expected.append((tag, len(rows), len(authors), *positive_share(rows)))
    schema = f"hashtag string, posts bigint, authors bigint, {POSITIVE_SHARE_SCHEMA}"
    assert_rows(reports.sentiment_by_hashtag(spark, odd_dir), schema, expected)


def test_sentiment_by_search(spark, odd_dir, with_verdicts):
    statuses = {
        row["id"]: row for row in with_verdicts(brute_force.cleaned_statuses(odd_dir))
    }
    join_sql = (
        f"{LATEST_DELIVERIES} post JOIN saved_searches search ON {POST_MATCHES_SEARCH}"
    )
    matches = group_rows(
        brute_force.rows_of(join_sql, odd_dir), lambda row: row["search_id"]
    )
    expected = []
    for search in brute_force.rows_of("saved_searches", odd_dir):
        matched = [statuses[row["id"]] for row in matches[search["search_id"]]]
        scored = [row for row in matched if row["cleaned_tweets"]]
        expected.append(
            (search["search_id"], len(matched), len(scored), *positive_share(scored))
        )
    schema = f"search_id bigint, matches bigint, scored_posts bigint, {POSITIVE_SHARE_SCHEMA}"
    assert_rows(reports.sentiment_by_search(spark, odd_dir), schema, expected)


def test_stream_hourly_sentiment(spark, odd_dir, posts):
    timestamped_posts = [row for row in posts if row["time"]]
    by_hour = group_rows(
        timestamped_posts, lambda row: row["time"].replace(minute=0, second=0)
    )
    expected = [
        (hour, len(rows), *positive_share(rows)) for hour, rows in by_hour.items()
    ]
    schema = f"hour_start timestamp_ntz, posts bigint, {POSITIVE_SHARE_SCHEMA}"
    assert_rows(streams.stream_hourly_sentiment(spark, odd_dir), schema, expected)
