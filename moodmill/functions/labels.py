"""Sentiment labels and deterministic hashing for sampling and splitting labelled posts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, conv, lit, md5, when

NEGATIVE = 0
POSITIVE = 1
NEUTRAL = 2

# Positive label as encoded in the raw labelled files.
RAW_POSITIVE = 4

_SAMPLE_HASH_DIGITS = 6


def recode_sentiment(sentiment: Column) -> Column:
    """Map `RAW_POSITIVE` to `POSITIVE`, leaving other values and nulls unchanged."""
    return when(sentiment == RAW_POSITIVE, POSITIVE).otherwise(sentiment)


def draw(key: Column, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1).

    The result is independent of file layout, row order and task retries. A null key is treated as
    an empty string.
    """
    digest = md5(concat(lit(f"{seed}:"), coalesce(key, lit(""))))
    return (
        conv(digest.substr(1, _SAMPLE_HASH_DIGITS), 16, 10).cast("bigint")
        / 16**_SAMPLE_HASH_DIGITS
    )
