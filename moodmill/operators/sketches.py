"""Single-pass, fixed-memory approximate aggregations that shuffle only mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    length,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
    zeroifnull,
)

from moodmill.functions.text import word_count
from moodmill.functions.values import parse_day
from moodmill.operators.cleaning import with_cleaned_text
from moodmill.operators.rows import fill_missing_keys
from moodmill.operators.terms import cleaned_words

# 2**14 registers have a standard error of 0.8%, and count small sets almost exactly.
_HLL_BITS = 14
_MERGE_BUCKETS = 64


def estimate_daily_reach(posts: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct posts, authors and words, per day and overall.

    Posts without a valid timestamp fall in the "unknown" period. Daily sketches are merged for
    the "all" period, so the posts are scanned only once.
    """
    dated = posts.withColumn("day", parse_day(col("created_at")))
    tokens = dated.select("day", "id", "user_id", posexplode_outer(cleaned_words()))
    is_first_token = zeroifnull("pos") == 0
    metrics = {
        "posts": when(is_first_token, col("id")),
        "authors": when(is_first_token, col("user_id")),
        "distinct_words": col("col"),
    }
    values = tokens.select(
        "day",
        _merge_bucket(),
        is_first_token.alias("first_use"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    partial_sketches = values.groupBy("day", "lane").agg(
        count_if("first_use").alias("row_count"),
        *(hll_sketch_agg(name, _HLL_BITS).alias(name) for name in metrics),
    )
    periods = array(coalesce(col("day").cast("string"), lit("unknown")), lit("all"))
    total_placeholder = posts.sparkSession.range(1).select(lit("all").alias("period"))
    merged = (
        partial_sketches.withColumn("period", explode(periods))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            *(hll_union_agg(name, True).alias(name) for name in metrics),
        )
    )
    # An unmerged sketch's estimate depends on input order. After a union with itself, the estimate
    # depends only on its contents, so duplicates and file layout do not affect the result.
    estimates = (
        hll_sketch_estimate(hll_union(name, name)).alias(name) for name in metrics
    )
    return merged.select("period", "row_count", *estimates)


def estimate_frequent_words(posts: DataFrame, support: float = 0.002) -> DataFrame:
    """Estimate counts for all words with a relative frequency of at least `support`.

    Words below half of `support` are never returned. The maximum error in a count is about
    `0.1 * support * total_words`.
    """
    max_items_tracked = ceil(20 / support)
    top_k = ceil(2 / support)
    tokens = posts.select(explode(cleaned_words()).alias("word")).select(
        "word", _merge_bucket()
    )
    partial_sketches = tokens.groupBy("lane").agg(
        count("*").alias("uses"),
        expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that input with no words produces no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("uses").alias("total_words"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(top_words.alias("word", "estimated_count"), "total_words")
    return estimates.filter(
        col("estimated_count") >= 0.75 * support * col("total_words")
    )


def compute_length_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute quantiles of `tweet` length in raw characters and in cleaned words.

    Lengths are low-cardinality integers, so a histogram serves as a lossless sketch. Each estimate
    is the smallest length whose cumulative frequency reaches the percentile.
    """
    cleaned = with_cleaned_text(df.filter(col("tweet").isNotNull()))
    measures = {
        "raw_chars": length("tweet"),
        "clean_words": word_count(col("cleaned_tweets")),
    }
    lengths = cleaned.withColumns(measures).unpivot(
        [], list(measures), "measure", "length"
    )
    counts = lengths.groupBy("measure", "length").count()
    histogram = fill_missing_keys(counts, "measure", list(measures), zeros=["count"])
    measure_window = Window.partitionBy("measure")
    cumulative = histogram.withColumns(
        {
            "texts": F.sum("count").over(measure_window),
            "covered": F.sum("count").over(measure_window.orderBy("length")),
        }
    )
    reaches_percentile = col("covered") * 100 >= col("texts") * col("percentile")
    return (
        cumulative.withColumn("percentile", explode(lit(list(percentiles))))
        .groupBy("measure", "percentile", "texts")
        .agg(
            F.min(when(reaches_percentile, col("length")))
            .cast("bigint")
            .alias("estimate")
        )
    )


def _merge_bucket() -> Column:
    """Bucket rows by partition ID to distribute sketch merging across tasks."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
