"""Queries for the text cleaning pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, length, lit, zeroifnull

from moodmill.functions import markup, text
from moodmill.operators.cleaning import (
    audit_cleaning,
    count_contractions,
    find_markup_mismatches,
    with_cleaned_text,
    with_cleaning_trace,
)
from moodmill.plans.inputs import union_dataset_reports
from moodmill.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise labelled posts into model input: lowercase words with negations expanded."""
    labelled_posts = read_table(spark, data_dir, "raw_training", spread=True)
    return with_cleaned_text(labelled_posts).select("id", "cleaned_tweets")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from captured posts and decode common HTML entities."""
    posts = read_table(spark, data_dir, "raw_posts")
    return posts.select("id", markup.html_to_text(col("tweet")).alias("plain_text"))


def clean_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the post cleaning steps to full web pages so they can be scored like posts."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    cleaned_pages = with_cleaned_text(pages, source="html", target="cleaned_text")
    word_count = text.word_count(col("cleaned_text"))
    return cleaned_pages.select(
        "page_id", "cleaned_text", word_count.alias("word_count")
    )


def decode_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all named and numeric HTML5 entities in captured posts, preserving tags."""
    posts = read_table(spark, data_dir, "raw_posts")
    return posts.select(
        "id", markup.decode_entities(col("tweet")).alias("decoded_text")
    )


def parse_broken_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text from well-formed pages, malformed pages and posts with a lenient HTML parser."""
    pages, broken_pages = (
        read_table(spark, data_dir, name, spread=True).select(
            lit(name).alias("dataset"),
            col("page_id").cast("string").alias("id"),
            "html",
        )
        for name in ("pages", "broken_pages")
    )
    posts = read_table(spark, data_dir, "raw_posts").select(
        lit("raw_posts").alias("dataset"), "id", col("tweet").alias("html")
    )
    plain_text = markup.lenient_html_to_text(col("html"))
    return (
        pages.union(broken_pages)
        .union(posts)
        .select("dataset", "id", plain_text.alias("plain_text"))
    )


def compare_markup_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captured posts where the lenient parser and the fast rules produce different words."""
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    return find_markup_mismatches(posts.select("id", "tweet"))


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair encoding errors in captured posts and report the errors found in each."""
    tweet = col("tweet")
    return read_table(spark, data_dir, "raw_posts").select(
        "id",
        text.repair_encoding(tweet).alias("repaired_text"),
        tweet.startswith(text.BYTE_ORDER_MARK).eqNullSafe(True).alias("had_bom"),
        zeroifnull(text.occurrences(tweet, text.REPLACEMENT_CHARACTER)).alias(
            "replaced"
        ),
    )


def word_punct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise raw posts into words and punctuation, preserving emoticons and non-Latin scripts.

    `token_count` counts all tokens; `tokens` lists those longer than one character.
    """
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    return posts.withColumn("tokens", text.word_punct_tokens(col("tweet"))).select(
        "id",
        array_size("tokens").alias("token_count"),
        F.filter("tokens", lambda token: length(token) > 1).alias("tokens"),
    )


def cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured post's text after every cleaning step, for debugging."""
    posts = read_table(spark, data_dir, "raw_posts", spread=True)
    return with_cleaning_trace(posts.select("id", "tweet"))


def cleaning_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many captured and labelled posts each cleaning step changes, and by how much."""
    return union_dataset_reports(
        audit_cleaning(read_table(spark, data_dir, "raw_posts", spread=True)),
        audit_cleaning(read_table(spark, data_dir, "raw_training", spread=True)),
    )


def negation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative contractions in captured posts and flag whether the cleaner expands each."""
    return count_contractions(read_table(spark, data_dir, "raw_posts", spread=True))
