"""Tests for ranking, lookup joins, row operators and sampling on skewed data."""

import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer
from pyspark.sql.functions import col, desc, spark_partition_id

from moodmill import limits
from moodmill.operators import ranking, sampling, terms
from moodmill.operators.lookup import LookupTable
from moodmill.operators.rows import ROW_KEY, drop_incomplete, with_row_key
from moodmill.plans import labelled
from moodmill.plans.inputs import load_train_split
from moodmill.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_rows,
    collect_sorted_column,
    make_df,
    group_rows,
    physical_plan,
    records,
    collect_tuples,
)

SKEWED_SCHEMA = "key string, place int"


@pytest.fixture
def skewed(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys = random.Random(2).choices(["hot", "hot", "a", "b", "c", None], k=3000)
    return make_df(spark, SKEWED_SCHEMA, zip(keys, range(3000))).repartition(5)


def brute_force_ranks(df) -> list[tuple]:
    groups = group_rows(records(df), lambda row: row["key"])
    return [
        (key, position, rank)
        for key, group in groups.items()
        for rank, position in enumerate(
            sorted((row["place"] for row in group), reverse=True), 1
        )
    ]


@pytest.mark.parametrize("limit", [0, 7, 1001, 2**40])
def test_top_n_per_group(skewed, limit):
    top_n_df = ranking.top_n_per_group(skewed, ["key"], [desc("place")], limit, "rank")
    assert_rows(
        top_n_df,
        f"{SKEWED_SCHEMA}, rank int",
        [row for row in brute_force_ranks(skewed) if row[2] <= limit],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("fits", [True, False])
def test_lookup_matches_plain_join_with_and_without_broadcast(
    spark, skewed, configure, how, fits
):
    configure(limits.BROADCAST_BYTES.key, 1000 if fits else 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    joined_df = LookupTable(lookup_df, "key").join(skewed, how)
    assert ("Broadcast" in physical_plan(joined_df)) == fits
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(skewed.join(lookup_df, "key", how))
    )


def test_shuffle_join_spreads_hot_key_across_partitions(spark, configure):
    configure(limits.BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(3200, numPartitions=32).select((col("id") < 0).alias("key"))
    joined_df = LookupTable(make_df(spark, "key boolean", [(False,)]), "key").join(df)
    partition_sizes = collect_sorted_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 3200 / 3


def test_row_keys_are_unique_for_duplicates_and_order_independent(spark):
    rows = [("a",), ("b",), ("a",), (None,), ("c",)]
    forward_df, reversed_df = (
        with_row_key(make_df(spark, "text string", ordered_rows).coalesce(1))
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(set(collect_sorted_column(forward_df, ROW_KEY))) == len(rows)
    assert set(collect_tuples(forward_df)) == set(collect_tuples(reversed_df))


def test_drop_incomplete_treats_only_null_and_empty_string_as_missing(spark):
    df = make_df(
        spark, SKEWED_SCHEMA, [(" ", 0), ("None", 1), ("", 2), (None, 3), ("a", None)]
    )
    assert collect_sorted_column(drop_incomplete(df), "place") == [0, 1]
    assert collect_sorted_column(drop_incomplete(df, ["place"]), "place") == [
        0,
        1,
        2,
        3,
    ]


def test_vocabulary_matches_count_vectorizer(spark, odd_dir):
    train_df = load_train_split(spark, odd_dir).withColumn(
        "words", terms.cleaned_words()
    )
    vectorizer = CountVectorizer(inputCol="words", outputCol="counts", minDF=5).fit(
        train_df
    )
    idf_weights = IDF(inputCol="counts").fit(vectorizer.transform(train_df)).idf
    actual = dict(collect_tuples(terms.vocabulary(train_df).select("word", "idf")))
    assert actual == pytest.approx(dict(zip(vectorizer.vocabulary, idf_weights)))


def test_label_index_matches_string_indexer(spark):
    df = make_df(spark, "cleaned_sentiment int", zip([3, 10, -1, 1, 1, None]))
    indexer = StringIndexer(inputCol="cleaned_sentiment", outputCol="label").fit(df)
    sorted_rows = sorted(
        records(sampling.build_label_index(df)), key=lambda row: row["label"]
    )
    assert [str(row["cleaned_sentiment"]) for row in sorted_rows] == indexer.labels


def test_sample_training_rows(spark, odd_dir):
    population = Counter(collect_tuples(read_table(spark, odd_dir, "raw_training")))
    sample = Counter(collect_tuples(labelled.sample_training_rows(spark, odd_dir)))
    assert sample <= population
    assert sample == Counter(
        collect_tuples(labelled.sample_training_rows(spark, odd_dir))
    )
    assert abs(sample.total() - population.total() / 2) <= 2.5 * math.sqrt(
        population.total()
    )
    [(most_common_row, occurrences)] = population.most_common(1)
    assert 0 < sample[most_common_row] < occurrences


def test_sample_rows_is_independent_of_file_splits(spark, configure, tmp_path):
    path = str(tmp_path / "rows.parquet")
    pq.write_table(pa.table({"number": range(2000)}), path, row_group_size=100)
    baseline = collect_sorted_column(
        sampling.sample_rows(spark.read.parquet(path)), "number"
    )
    configure("spark.sql.files.maxPartitionBytes", 2000)
    sample_df = sampling.sample_rows(spark.read.parquet(path))
    assert (
        sample_df.rdd.getNumPartitions() > 3
        and collect_sorted_column(sample_df, "number") == baseline
    )
    assert (
        collect_sorted_column(
            sampling.sample_rows(spark.read.parquet(path), seed=1), "number"
        )
        != baseline
    )


@pytest.mark.parametrize("tables", ["odd_dir", "data_dir"])
def test_random_split_is_reproducible_with_expected_proportions(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    split_df = labelled.split_rows_by_chance(spark, input_dir)
    expected = brute_force.split_rows(input_dir)
    schema = "id string, cleaned_tweets string, cleaned_sentiment int"
    assert_rows(split_df.drop("split"), schema, expected)
    assert Counter(collect_tuples(split_df)) == Counter(
        collect_tuples(labelled.split_rows_by_chance(spark, input_dir))
    )
    split_sizes = Counter(collect_sorted_column(split_df, "split"))
    for name in ("validation", "test"):
        assert abs(split_sizes[name] - len(expected) / 100) <= 3 * math.sqrt(
            len(expected) / 100
        )


def test_random_split_is_independent_of_partitioning(spark, skewed, monkeypatch):
    split_config = sampling.SplitConfig(0.5, 0.75)
    keys_df = skewed.select("key")
    baseline = Counter(
        collect_tuples(sampling.split_randomly(keys_df.coalesce(1), split_config))
    )
    monkeypatch.setattr("moodmill.operators.rows._COPIES_PER_TASK", 100)
    assert (
        Counter(
            collect_tuples(
                sampling.split_randomly(keys_df.repartition(13), split_config)
            )
        )
        == baseline
    )
    assert baseline.total() == 3000 and len(baseline) == 15


def test_rejects_invalid_fraction_and_split_thresholds():
    with pytest.raises(ValueError):
        sampling.is_sampled(fraction=50)
    with pytest.raises(ValueError):
        sampling.SplitConfig(train_below=0.9, validation_below=0.1)
