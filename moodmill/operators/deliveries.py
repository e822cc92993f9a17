"""Deduplicate nested posts to their latest delivery and flatten them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from moodmill.functions.values import format_time
from moodmill.operators.cleaning import with_cleaned_text, drop_empty_text
from moodmill.operators.rows import latest_per_key

# Replaces a null source or location in a flattened post.
MISSING_PLACEHOLDER = "None"


def get_latest_deliveries(
    statuses: DataFrame, columns: Sequence[str | Column]
) -> DataFrame:
    """Return `id`, `received_at` and the given columns for each post's latest delivery."""
    return latest_per_key(
        statuses.select("id", "received_at", *columns), ["id"], ["received_at"]
    )


def filter_to_latest_deliveries(
    matches: DataFrame, statuses: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the `matches` from each post's latest delivery, deduplicated by `id` and `per`.

    Applying this after a search is equivalent to searching only the latest deliveries, but allows
    predicate pushdown and shuffles only the id and timestamp of non-matching posts.
    """
    latest = statuses.groupBy(col("id").alias("newest_id")).agg(
        F.max("received_at").alias("newest_at")
    )
    is_latest = (col("id") == col("newest_id")) & (
        col("received_at") >= col("newest_at")
    )
    return latest_per_key(matches, ["id", *per], ["received_at"]).join(
        latest, is_latest, "left_semi"
    )


def filter_to_id_range(statuses: DataFrame, predicate: Column) -> DataFrame:
    """Keep deliveries within the id range of the rows matching `predicate`.

    The range includes every delivery that could supersede a match. Ids tend to increase over time,
    so selecting a few days lets the scan skip the rest of the store. If ids are unordered, nothing
    is skipped but the result is still correct.
    """
    min_id, max_id = statuses.filter(predicate).agg(F.min("id"), F.max("id")).first()
    return statuses.filter(col("id").between(min_id, max_id))


def flat_post_columns() -> list[Column]:
    """Flatten `id`, `created_at`, `text`, `source` and `author` into eight string columns."""
    return [
        col("id").cast("string").alias("id"),
        format_time(col("created_at")).alias("created_at"),
        col("text").alias("tweet"),
        coalesce("source", lit(MISSING_PLACEHOLDER)).alias("source"),
        col("author.id").cast("string").alias("user_id"),
        col("author.name").alias("user_name"),
        col("author.screen_name").alias("user_screen_name"),
        coalesce("author.location", lit(MISSING_PLACEHOLDER)).alias("user_location"),
    ]


def get_scorable_statuses(
    statuses: DataFrame, columns: Sequence[str | Column] = (), lang: str = "en"
) -> DataFrame:
    """Return the latest deliveries in the model's language with non-empty `cleaned_tweets`."""
    # Text in other languages is never scored, so null it out to reduce shuffle size.
    scorable_text = when(col("lang") == lang, col("text")).alias("text")
    latest = get_latest_deliveries(statuses, [*columns, scorable_text])
    return drop_empty_text(with_cleaned_text(latest, source="text")).drop("text")
