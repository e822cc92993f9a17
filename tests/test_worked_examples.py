"""Test queries on small synthetic datasets against manually calculated results."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from moodmill import schemas
from moodmill.plans import capture, features, intake, searches
from tests import brute_force
from tests.helpers import make_arrow_table, delivery, post, collect_tuples

DAY, NEXT_DAY, LATER = (datetime(2018, 3, day, 12) for day in (14, 15, 17))

# Two words whose hashes collide with 4,096 buckets, but not with larger bucket counts.
HASH_COLLISION_WORDS = "an", "fm"
# Post IDs by sample and split assignment: sampled train, unsampled train, sampled holdout.
SAMPLED, UNSAMPLED, HELD_OUT = "0", "1", "11"


def labelled(post_id: str, tweet: str | None, sentiment: int = 4) -> tuple:
    return sentiment, post_id, "time", "topic", "ann", tweet


def fetch(fetch_id: int, page_no: int, status: int | None, post_count: int) -> tuple:
    return (
        fetch_id,
        1,
        1,
        page_no,
        DAY,
        status,
        f'{{"statuses": [{",".join(["{}"] * post_count)}]}}',
    )


TABLES = {
    "api_statuses": [
        delivery(1),
        delivery(2),
        delivery(2),
        delivery(3, coordinates=None, author={"id": 8}),
        delivery(4, created_at=NEXT_DAY),
        delivery(5, created_at=LATER, lang="fr", author=None),
        delivery(6, text="healthy"),
        delivery(7),
        delivery(7, text=None, received_at=LATER),
    ],
    "saved_searches": [
        (1, "Health", "en", DAY.date(), NEXT_DAY.date(), 43.7, -79.4, 10.0, 1, 1),
        (2, "nothing", None, None, None, None, None, None, 100, 10),
    ],
    "raw_training": [
        *[labelled(SAMPLED, "good")] * 5,
        *[labelled(UNSAMPLED, " ".join(HASH_COLLISION_WORDS), 0)] * 2,
        labelled(SAMPLED, None),
        labelled(SAMPLED, ":)"),
        labelled(SAMPLED, "neutral", 2),
        labelled(HELD_OUT, "held out"),
    ],
    "raw_posts": [
        *[post(tweet="Good good news")] * 5,
        *[post(tweet="news", created_at="yesterday")] * 6,
        post(tweet=":)"),
        post(source=""),
    ],
    "capture_files": [
        (1, "a.csv", DAY, "1,2018-03-14 12:00:00,7,1.5,5,,x,\n"),
        (2, "b.csv", DAY, "9000000001,,seven,2,-5,,2018-02-30 00:00:00,"),
    ],
    "search_pages": [
        fetch(1, 1, 200, 3),
        fetch(2, 1, 200, 2),
        fetch(3, 1, 503, 9),
        fetch(4, 2, None, 0),
        fetch(5, 11, 200, 9),
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return lambda query: sorted(collect_tuples(query(spark, str(data_dir))), key=repr)


def test_search_coverage(result):
    assert result(searches.search_coverage) == [
        (1, 5, 4, 3, 2, 1, 1),
        (2, 0, 0, 0, 0, 0, 0),
    ]


def test_keyword_daily_volume(result):
    assert result(searches.keyword_daily_volume) == [
        ("health", date(2018, 3, 14), 3, 2, 0),
        ("health", date(2018, 3, 15), 1, 1, 3),
        ("health", date(2018, 3, 17), 1, 0, 0),
    ]


def test_idf_drift(result):
    good_bucket, news_bucket, an_bucket, fm_bucket = brute_force.buckets(
        f"good news {' '.join(HASH_COLLISION_WORDS)}"
    )
    train_idf = math.log(8 / 6)
    refit_idf = math.log(12 / 6)
    assert {row[0]: row[1:] for row in result(features.idf_drift)} == {
        good_bucket: pytest.approx((5, 5, train_idf, refit_idf, refit_idf / train_idf)),
        news_bucket: (0, 11, 0.0, 0.0, None),
        an_bucket: (2, 0, 0.0, 0.0, None),
        fm_bucket: (2, 0, 0.0, 0.0, None),
    }


def test_hash_collision_report(result):
    assert sorted(result(features.hash_collision_report)) == [
        (4096, 3, 2, 2, 4, 2),
        *((4**power, 3, 3, 0, 0, 1) for power in range(7, 11)),
    ]


def test_unseen_word_rate(result):
    assert result(features.unseen_word_rate) == [
        (None, 6, 6, 6, 1.0, 6),
        (DAY.date(), 5, 15, 5, 1 / 3, 0),
    ]


def test_infer_capture_types(result):
    assert result(intake.infer_capture_types) == [
        ("created_at", 1, 0, 0, 0, 1, 0, "timestamp"),
        ("id", 0, 1, 1, 0, 0, 0, "bigint"),
        ("source", 0, 1, 0, 1, 0, 0, "double"),
        ("tweet", 0, 1, 0, 0, 0, 1, "string"),
        ("user_id", 0, 2, 0, 0, 0, 0, "int"),
        ("user_location", 2, 0, 0, 0, 0, 0, "string"),
        ("user_name", 2, 0, 0, 0, 0, 0, "string"),
        ("user_screen_name", 0, 0, 0, 0, 0, 2, "string"),
    ]


def test_stage_row_counts(result):
    assert set(result(intake.stage_row_counts)) == {
        ("raw_posts", "read", 13, 0),
        ("raw_posts", "complete", 12, 1),
        ("raw_posts", "with_words", 11, 1),
        ("raw_training", "read", 11, 0),
        ("raw_training", "sampled", 9, 2),
        ("raw_training", "complete", 8, 1),
        ("raw_training", "with_words", 7, 1),
        ("raw_training", "binary", 6, 1),
        ("raw_training", "train", 5, 1),
    }


def test_capture_run_gaps(result):
    assert result(capture.capture_run_gaps) == [(1, 2, 4, 2, 2, (2,))]
