"""Tests for sketch-based estimates against exact counts."""

import math
from collections import Counter

import pytest

from moodmill.operators import sketches
from moodmill.plans import estimates, inputs_sql
from moodmill.plans.inputs import load_cleaned_posts
from tests import brute_force
from tests.helpers import assert_rows, assert_same_table, group_rows, collect_tuples


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def count_words(posts: list[dict]) -> Counter:
    return Counter(word for row in posts for word in row["cleaned_tweets"].split())


def test_approx_daily_reach(spark, folder):
    def get_period(row: dict) -> str:
        return (
            row["created_at"][:10]
            if brute_force.parse_timestamp(row["created_at"])
            else "unknown"
        )

    posts = brute_force.rows_of(inputs_sql.CLEANED_POSTS, folder)
    expected = []
    for period, rows in sorted(
        (group_rows(posts, get_period) | {"all": posts}).items()
    ):
        distinct = (
            {row["id"] for row in rows},
            {row["user_id"] for row in rows},
            count_words(rows),
        )
        approx_counts = (
            pytest.approx(len(values), rel=0.03, abs=1) for values in distinct
        )
        expected.append((period, len(rows), *approx_counts))
    assert (
        sorted(collect_tuples(estimates.approx_daily_reach(spark, folder))) == expected
    )


def test_reach_is_invariant_to_duplicates_and_partitioning(spark, data_dir):
    df = load_cleaned_posts(spark, data_dir)
    expected_df = sketches.estimate_daily_reach(df).drop("row_count")
    result_df = sketches.estimate_daily_reach(df.union(df).repartition(7)).drop(
        "row_count"
    )
    assert_same_table(result_df, expected_df.toArrow())


def test_approx_frequent_words(spark, folder):
    counts = count_words(brute_force.rows_of(inputs_sql.CLEANED_POSTS, folder))
    reported = collect_tuples(estimates.approx_frequent_words(spark, folder))
    for word, estimate, total in reported:
        assert total == counts.total()
        assert counts[word] >= 0.001 * total >= abs(estimate - counts[word])
    frequent_words = {
        word for word, count in counts.items() if count >= 0.002 * counts.total()
    }
    assert frequent_words <= {row[0] for row in reported}


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    # 'enough' is exactly at the frequency that guarantees inclusion, and 'rare' is just below the
    # minimum reportable frequency. All other words occur once.
    word_expr = """CASE WHEN id % 500 = 0 THEN 'enough' WHEN id % 1000 = 1 AND id > 1 THEN 'rare'
        ELSE translate(string(id), '0123456789', 'abcdefghij') END AS cleaned_tweets"""
    posts_df = spark.range(1_000_000, numPartitions=5).selectExpr(
        word_expr,
        "string(id) AS id",
        "string(id % 30000) AS user_id",
        "'never' AS created_at",
    )
    expected = [("enough", pytest.approx(2000, abs=400), 1_000_000)]
    assert collect_tuples(sketches.estimate_frequent_words(posts_df)) == expected
    for _, *counts in collect_tuples(sketches.estimate_daily_reach(posts_df)):
        assert counts == pytest.approx(
            [1_000_000, 1_000_000, 30_000, 997_003], rel=0.03
        )


def test_approx_length_quantiles(spark, folder):
    expected = []
    for dataset in ("raw_posts", "raw_training"):
        subquery = (
            f"(SELECT tweet, {inputs_sql.cleaned('tweet')} AS words FROM {dataset})"
        )
        rows = [
            row
            for row in brute_force.rows_of(subquery, folder)
            if row["tweet"] is not None
        ]
        measures = {
            "raw_chars": sorted(len(row["tweet"]) for row in rows),
            "clean_words": sorted(len(row["words"].split()) for row in rows),
        }
        for measure, lengths in measures.items():
            for percentile in (5, 25, 50, 75, 99):
                length = (
                    lengths[math.ceil(len(rows) * percentile / 100) - 1]
                    if rows
                    else None
                )
                expected.append((dataset, measure, percentile, len(rows), length))
    schema = (
        "dataset string, measure string, percentile int, texts bigint, estimate bigint"
    )
    assert_rows(estimates.approx_length_quantiles(spark, folder), schema, expected)
