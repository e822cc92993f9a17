"""Exact vocabulary tables with one row per term, no feature hashing and no size limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    try_divide,
)

from moodmill.functions.labels import POSITIVE
from moodmill.functions.scores import MIN_DOC_FREQ, idf
from moodmill.functions.text import words
from moodmill.functions.values import parse_day
from moodmill.operators.lookup import LookupTable
from moodmill.operators.ranking import with_index
from moodmill.operators.term_weights import term_counts, with_term_weights
from moodmill.sources.scratch import checkpoint_rows

# Sentinel that never occurs in cleaned text. It is appended to every document so that documents
# and terms are counted in the same pass.
TOTALS_TERM = "*"


def cleaned_words() -> Column:
    """Split the `cleaned_tweets` column into words."""
    return words(col("cleaned_tweets"))


def compute_doc_frequencies(labelled: DataFrame, terms: Column) -> DataFrame:
    """Compute `doc_freq` and `positive_doc_freq` for terms in at least `MIN_DOC_FREQ` documents.

    The `TOTALS_TERM` row holds the totals. The result is checkpointed, so it is cheap to reuse.
    """
    exploded_terms = explode(array_append(array_distinct(terms), TOTALS_TERM))
    frequencies = (
        labelled.select("cleaned_sentiment", exploded_terms.alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("doc_freq"),
            count_if(col("cleaned_sentiment") == POSITIVE).alias("positive_doc_freq"),
        )
    )
    return _filter_by_min_doc_freq(frequencies)


def total(frequencies: DataFrame, count_col: str) -> Column:
    """Return `count_col` for the `TOTALS_TERM` row, which is always the column's maximum."""
    return frequencies.select(F.max(count_col)).scalar()


def vocabulary(documents: DataFrame) -> DataFrame:
    """Compute `occurrences`, `doc_freq` and `idf` for words in at least `MIN_DOC_FREQ` documents."""
    counts = term_counts(documents, array_append(cleaned_words(), TOTALS_TERM))
    frequent_terms = _filter_by_min_doc_freq(
        counts.groupBy("term").agg(
            F.sum("term_count").alias("occurrences"), count("*").alias("doc_freq")
        )
    )
    weight = idf(total(frequent_terms, "doc_freq"), col("doc_freq"))
    return frequent_terms.filter(col("term") != TOTALS_TERM).select(
        col("term").alias("word"), "occurrences", "doc_freq", weight.alias("idf")
    )


def build_indexed_vocabulary(documents: DataFrame) -> DataFrame:
    """Build the `vocabulary` with a zero-based `term_index`, by descending frequency, then word."""
    order_by = [desc("occurrences"), asc("word")]
    indexed = with_index(vocabulary(documents), [], order_by, "term_index")
    return indexed.select(
        "word", col("term_index").cast("int"), "occurrences", "doc_freq", "idf"
    )


def compute_vocabulary_tfidf(posts: DataFrame, indexed_vocab: DataFrame) -> DataFrame:
    """Compute TF-IDF weights, with one row per post and distinct in-vocabulary word."""
    lookup = LookupTable(
        checkpoint_rows(indexed_vocab.select("word", "term_index", "idf")), "word"
    )
    counts = term_counts(posts, cleaned_words(), keep=["id"]).withColumnRenamed(
        "term", "word"
    )
    weight = (col("term_count") * col("idf")).alias("weight")
    return lookup.join(counts).select("id", "word", "term_index", "term_count", weight)


def count_oov_words_per_day(posts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Count out-of-vocabulary (OOV) word occurrences and posts with only OOV words, per day."""
    day = parse_day(col("created_at")).alias("post_day")
    tokenized = posts.select(day, cleaned_words().alias("terms")).withColumn(
        "words", size("terms")
    )
    unit_weights = vocab.select(col("word").alias("term"), lit(1).alias("weight"))
    weighted = with_term_weights(tokenized.filter(col("words") > 0), unit_weights)
    per_post = weighted.withColumn("known", col("total_weight").cast("long"))
    per_day = per_post.groupBy("post_day").agg(
        count("*").alias("posts"),
        F.sum("words").alias("word_count"),
        F.sum(col("words") - col("known")).alias("unseen_words"),
        count_if(col("known") == 0).alias("blind_posts"),
    )
    oov_rate = try_divide("unseen_words", "word_count").alias("unseen_rate")
    return per_day.select(
        "post_day", "posts", "word_count", "unseen_words", oov_rate, "blind_posts"
    )


def _filter_by_min_doc_freq(frequencies: DataFrame) -> DataFrame:
    return checkpoint_rows(
        frequencies.filter(
            (col("doc_freq") >= MIN_DOC_FREQ) | (col("term") == TOTALS_TERM)
        )
    )
