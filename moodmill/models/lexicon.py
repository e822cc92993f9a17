"""A sentiment lexicon built from word counts, and a baseline scorer for model comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, log

from moodmill.operators.term_weights import with_term_weights
from moodmill.operators.terms import (
    TOTALS_TERM,
    cleaned_words,
    compute_doc_frequencies,
    total,
)

_POINTS_PER_LOG_ODDS = 100


def compute_word_odds(train: DataFrame) -> DataFrame:
    """Compute each vocabulary word's row counts by sentiment, smoothed odds ratio and `points`."""
    counts = compute_doc_frequencies(train, cleaned_words()).select(
        col("term").alias("word"),
        col("positive_doc_freq").alias("positive_rows"),
        (col("doc_freq") - col("positive_doc_freq")).alias("negative_rows"),
    )

    def smoothed_odds(count_col: str) -> Column:
        return (col(count_col) + 0.5) / (
            total(counts, count_col) - col(count_col) + 0.5
        )

    return (
        counts.filter(col("word") != TOTALS_TERM)
        .withColumn(
            "odds_ratio",
            smoothed_odds("positive_rows") / smoothed_odds("negative_rows"),
        )
        .withColumn(
            "points", F.round(_POINTS_PER_LOG_ODDS * log("odds_ratio")).cast("int")
        )
    )


def score_with_lexicon(
    posts: DataFrame, lexicon: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and each post's `score`, the sum of points over its distinct words."""
    words = posts.select(*keep_cols, array_distinct(cleaned_words()).alias("terms"))
    scored = with_term_weights(
        words, lexicon.select("word", "points").toDF("term", "weight")
    )
    return scored.select(*keep_cols, col("total_weight").cast("long").alias("score"))
