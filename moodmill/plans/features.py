"""Queries on hashed and exact-vocabulary features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.models.lexicon import compute_word_odds
from moodmill.operators import buckets, terms
from moodmill.operators.sampling import train_rows, with_binary_label
from moodmill.plans.inputs import load_scorable_posts, load_split_rows, load_train_split
from moodmill.sources.scratch import materialize

COLLISION_WIDTHS = (2**12, 2**14, 2**16, 2**18, 2**20)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable labelled post's words and their counts in 65,536 hash buckets."""
    words = load_split_rows(spark, data_dir).select(
        "id", terms.cleaned_words().alias("words")
    )
    return buckets.with_bucket_counts(words, col("words"))


def bucket_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's document frequency and IDF (0 if rare) on the train split."""
    return buckets.fit_bucket_idf(load_train_split(spark, data_dir))


def hashed_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-zero TF-IDF weights and label indices for all splits, fitting on train only."""
    hashed = buckets.with_bucket_counts(
        load_split_rows(spark, data_dir), terms.cleaned_words()
    )
    counts = materialize(
        hashed.select("id", "split", "cleaned_sentiment", "buckets", "counts")
    )
    train = train_rows(counts)
    return buckets.compute_bucket_tfidf(
        with_binary_label(counts, train),
        buckets.fit_bucket_idf(train),
        ["id", "split", "label"],
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a collision-free vocabulary, with index and IDF, of words in at least 5 train rows."""
    return terms.build_indexed_vocabulary(load_train_split(spark, data_dir))


def vocabulary_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for the captured posts using the training vocabulary."""
    vocabulary = build_vocabulary(spark, data_dir)
    return terms.compute_vocabulary_tfidf(
        load_scorable_posts(spark, data_dir), vocabulary
    )


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions among training words at several feature widths, to help choose one."""
    return buckets.build_collision_report(
        load_train_split(spark, data_dir), COLLISION_WIDTHS
    )


def unseen_word_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate of captured posts, to signal when to retrain."""
    vocabulary = terms.vocabulary(load_train_split(spark, data_dir))
    return terms.count_oov_words_per_day(
        load_scorable_posts(spark, data_dir), vocabulary
    )


def idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bucket's training IDF with the IDF fitted on the captured posts."""
    return buckets.compare_bucket_idf(
        load_train_split(spark, data_dir), load_scorable_posts(spark, data_dir)
    )


def word_sentiment_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lexicon of each vocabulary word's sentiment odds ratio in the train split."""
    return compute_word_odds(load_train_split(spark, data_dir))
