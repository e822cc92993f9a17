"""Feature hashing. Words map to a fixed number of buckets, which bounds weight table sizes."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    broadcast,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    sort_array,
    try_divide,
    when,
)

from moodmill.functions.scores import idf, vector_indices, vector_values
from moodmill.operators.rows import fill_missing_keys
from moodmill.operators.terms import cleaned_words, total
from moodmill.sources.scratch import checkpoint_rows

NUM_BUCKETS = 2**16

# Sentinel bucket that no word hashes to. Added to every document to count totals in the same pass.
TOTALS_BUCKET = -1


def with_bucket_counts(
    df: DataFrame, terms: Column, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Add each row's distinct `buckets` in ascending order and their term `counts`.

    A term's bucket is its 32-bit MurmurHash3 modulo `num_buckets`. SQL's `hash` is not equivalent.
    """
    hasher = HashingTF(inputCol="_terms", outputCol="_vector", numFeatures=num_buckets)
    vector = F.col("_vector")
    return hasher.transform(df.withColumn("_terms", terms)).select(
        *df.columns,
        vector_indices(vector).alias("buckets"),
        vector_values(vector).cast("array<int>").alias("counts"),
    )


def with_word_bucket(df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the `bucket` of each row's `word`."""
    hashed = with_bucket_counts(df, array("word"), num_buckets)
    return hashed.select(*df.columns, F.col("buckets")[0].alias("bucket"))


def compute_bucket_frequencies(documents: DataFrame, **conditions: Column) -> DataFrame:
    """For each `bucket`, count the documents that contain it and meet each named condition.

    The `TOTALS_BUCKET` row holds the totals. Documents are hashed unless they already have a
    `buckets` column. Also supports streaming input, keeping one state entry per bucket.
    """
    if "buckets" not in documents.columns:
        documents = with_bucket_counts(documents, cleaned_words())
    flags = [condition.alias(name) for name, condition in conditions.items()]
    exploded_buckets = explode(array_append("buckets", TOTALS_BUCKET))
    return (
        documents.select("buckets", *flags)
        .select(*conditions, exploded_buckets.alias("bucket"))
        .groupBy("bucket")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )


def with_idf(frequencies: DataFrame, **freq_cols: str) -> DataFrame:
    """Add IDF weights to the materialized output of `compute_bucket_frequencies`.

    Each keyword maps an output IDF column to its document frequency column.
    """
    weights = {
        name: idf(total(frequencies, col), F.col(col))
        for name, col in freq_cols.items()
    }
    return frequencies.filter(F.col("bucket") != TOTALS_BUCKET).withColumns(weights)


def fit_bucket_idf(documents: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_freq` and `idf` for every bucket that occurs in the documents."""
    frequencies = checkpoint_rows(
        compute_bucket_frequencies(documents, doc_freq=lit(True))
    )
    return with_idf(frequencies, idf="doc_freq")


def compute_bucket_tfidf(
    hashed: DataFrame, bucket_idf: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `term_count` and TF-IDF `weight` per input row and `bucket` with a positive IDF."""
    entries = inline(arrays_zip("buckets", "counts")).alias("bucket", "term_count")
    # Safe to broadcast: at most one 12-byte row per bucket, regardless of input size.
    weights = broadcast(bucket_idf.filter(F.col("idf") > 0).select("bucket", "idf"))
    tfidf = (F.col("term_count") * F.col("idf")).alias("weight")
    joined = hashed.select(*keep_cols, entries).join(weights, "bucket")
    return joined.select(*keep_cols, "bucket", "term_count", tfidf)


def compare_bucket_idf(train: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare each bucket's document frequency and IDF across both datasets in a single shuffle."""
    documents = train.select("cleaned_tweets", lit(True).alias("trained")).unionByName(
        incoming.select("cleaned_tweets", lit(False).alias("trained"))
    )
    frequencies = compute_bucket_frequencies(
        documents, train_doc_freq=F.col("trained"), incoming_doc_freq=~F.col("trained")
    )
    weights = with_idf(
        checkpoint_rows(frequencies),
        train_idf="train_doc_freq",
        incoming_idf="incoming_doc_freq",
    )
    return weights.withColumn("idf_ratio", try_divide("incoming_idf", "train_idf"))


def count_word_occurrences(documents: DataFrame) -> DataFrame:
    """Count the `occurrences` of each distinct `word`, with no minimum frequency."""
    words = documents.select(explode(cleaned_words()).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def collect_words_per_bucket(documents: DataFrame, num_buckets: int) -> DataFrame:
    """Collect the sorted, distinct `words` in each `bucket`. Hashing keeps list sizes balanced."""
    hashed = with_word_bucket(count_word_occurrences(documents), num_buckets)
    return hashed.groupBy("bucket").agg(sort_array(collect_list("word")).alias("words"))


def build_collision_report(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Report hash collisions per width (number of buckets). Every width must divide the largest."""
    max_width = max(widths)
    if any(max_width % width for width in widths):
        raise ValueError(f"every width must divide {max_width}: {list(widths)}")
    hashed = with_word_bucket(count_word_occurrences(documents), max_width)
    per_bucket = (
        hashed.withColumn("width", explode(lit(list(widths))))
        .groupBy("width", F.col("bucket") % F.col("width"))
        .agg(count("*").alias("words"), F.sum("occurrences").alias("occurrences"))
    )
    has_collision = F.col("words") > 1
    report = per_bucket.groupBy("width").agg(
        F.sum("words").alias("distinct_words"),
        count("*").alias("used_buckets"),
        F.sum(when(has_collision, F.col("words"))).alias("colliding_words"),
        F.sum(when(has_collision, F.col("occurrences"))).alias("colliding_occurrences"),
        F.max("words").alias("largest_bucket"),
    )
    return fill_missing_keys(report, "width", widths, zeros=report.columns[1:])
