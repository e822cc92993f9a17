"""Tests for search boundary conditions and result parity of the large-input code paths."""

import math
from dataclasses import asdict, replace
from datetime import datetime

import pytest

from moodmill import limits, schemas
from moodmill.jobs.capture import HEALTH_SEARCH
from moodmill.operators.search import (
    Watchlist,
    get_latest_matches,
    get_latest_matches_per_day,
)
from moodmill.plans import searches, searches_sql
from tests.helpers import (
    assert_same_table,
    collect_sorted_column,
    delivery,
    make_df,
    physical_plan,
    run_sql,
    collect_tuples,
)

LATER_TIMESTAMP = datetime(2018, 3, 20)


def point_north_of_centre(km: float) -> dict:
    return {
        "lat": HEALTH_SEARCH.lat + math.degrees(km / 6371),
        "lon": HEALTH_SEARCH.lon,
    }


def get_captured_ids(spark, deliveries, search=HEALTH_SEARCH) -> list[int]:
    """Return the matching IDs, asserting that standalone and watchlist searches agree."""
    statuses_df = make_df(spark, schemas.API_STATUSES, deliveries).repartition(3)
    watchlist = Watchlist(
        make_df(spark, schemas.SAVED_SEARCHES, [{"search_id": 1} | asdict(search)])
    )
    standalone_ids = collect_sorted_column(
        get_latest_matches(statuses_df, search), "id"
    )
    assert collect_sorted_column(watchlist.results(statuses_df), "id") == standalone_ids
    return standalone_ids


def test_search_filter_boundaries(spark):
    included = [
        {"created_at": datetime(2018, 3, 14)},
        {"created_at": datetime(2018, 3, 15, 23, 59, 59)},
        {"coordinates": point_north_of_centre(99.999)},
        {"text": "healthy #HEALTH!"},
        {"text": "éhealth"},
    ]
    excluded = [
        {"created_at": datetime(2018, 3, 13, 23, 59, 59)},
        {"created_at": datetime(2018, 3, 16)},
        {"coordinates": point_north_of_centre(100.001)},
        {"coordinates": {"lat": HEALTH_SEARCH.lat, "lon": HEALTH_SEARCH.lon + 360}},
        {"coordinates": {"lat": math.nan, "lon": math.nan}},
        {"coordinates": None},
        {"text": "healthy health_ 2health"},
        {"text": None},
        {"lang": "EN"},
        {"lang": None},
    ]
    deliveries = [
        delivery(post_id, **fields)
        for post_id, fields in enumerate(included + excluded)
    ]
    assert get_captured_ids(spark, deliveries) == list(range(len(included)))


def test_search_uses_latest_delivery_per_post(spark):
    withdrawn = [delivery(1), delivery(1, text=None, received_at=LATER_TIMESTAMP)]
    corrected = [delivery(2, lang="und"), delivery(2, received_at=LATER_TIMESTAMP)]
    redated = [
        delivery(4),
        delivery(4, created_at=LATER_TIMESTAMP, received_at=LATER_TIMESTAMP),
    ]
    assert get_captured_ids(
        spark, withdrawn + corrected + [delivery(3)] * 50 + redated
    ) == [2, 3]


@pytest.mark.parametrize(
    ("max_pages", "kept"), [(0, 0), (10, 1000), (11, 1100), (99, 1200)]
)
def test_page_limit_breaks_timestamp_ties_by_highest_numeric_id(spark, max_pages, kept):
    search = replace(HEALTH_SEARCH, max_pages=max_pages)
    assert get_captured_ids(spark, map(delivery, range(1200)), search) == list(
        range(1200 - kept, 1200)
    )


def test_results_are_paginated_per_day(spark):
    deliveries = [
        delivery(0, created_at=datetime(2018, 3, 15)),
        *map(delivery, range(1, 7)),
    ]
    search = replace(HEALTH_SEARCH, page_size=2, max_pages=2)
    pages_df = get_latest_matches_per_day(
        make_df(spark, schemas.API_STATUSES, deliveries), search
    )
    assert dict(collect_tuples(pages_df.select("id", "page_no"))) == {
        0: 1,
        6: 1,
        5: 1,
        4: 2,
        3: 2,
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            searches.run_saved_searches, searches_sql.RUN_SAVED_SEARCHES, id="keywords"
        ),
        pytest.param(
            searches.nearest_search_circle,
            searches_sql.NEAREST_SEARCH_CIRCLE,
            id="grid",
        ),
    ],
)
def test_results_match_with_broadcast_disabled(spark, odd_dir, configure, query, sql):
    configure(limits.BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_table(query(spark, odd_dir), run_sql(sql, odd_dir))


def test_searches_above_window_group_limit_are_ranked_separately(
    spark, odd_dir, configure
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 20)
    result_df = searches.run_saved_searches(spark, odd_dir)
    assert "WindowGroupLimit" in physical_plan(result_df) and "_band" in physical_plan(
        result_df
    )
    assert_same_table(result_df, run_sql(searches_sql.RUN_SAVED_SEARCHES, odd_dir))
