"""DuckDB reference SQL for the feature queries."""

from moodmill.plans.inputs_sql import (
    SCORABLE_POSTS,
    SPLIT_ROWS,
    TRAIN_ROWS,
    idf,
    parse_timestamp,
    word_hashes,
    explode_words,
)


def explode_word_buckets(documents: str) -> str:
    """Return SQL that adds each word's hash `bucket` to the output of `explode_words`."""
    return f"""(
        WITH uses AS MATERIALIZED {explode_words(documents)}
        SELECT uses.*, (hash % 65536)::INT AS bucket
        FROM uses JOIN {word_hashes("uses")} USING (word))"""


def _bucket_idf(documents: str) -> str:
    return f"""
        SELECT bucket, count(DISTINCT doc) AS doc_freq,
            {idf(f"(SELECT count(*) FROM {documents})", "doc_freq")} AS idf
        FROM {explode_word_buckets(documents)} GROUP BY bucket"""


_BUCKET_COUNTS = f"""(
    SELECT doc, id, split, cleaned_tweets, cleaned_sentiment, bucket, count(*)::INT AS term_count
    FROM {explode_word_buckets(SPLIT_ROWS)} GROUP BY ALL)"""

HASHED_TERM_COUNTS = f"""
SELECT id, string_split(cleaned_tweets, ' ') AS words, list(bucket ORDER BY bucket) AS buckets,
    list(term_count ORDER BY bucket) AS counts
FROM {_BUCKET_COUNTS} GROUP BY doc, id, cleaned_tweets"""

BUCKET_IDF = _bucket_idf(TRAIN_ROWS)

HASHED_TFIDF_FEATURES = f"""
SELECT id, split,
    (cleaned_sentiment <> (
        SELECT cleaned_sentiment FROM {TRAIN_ROWS}
        GROUP BY cleaned_sentiment ORDER BY count(*) DESC, cleaned_sentiment LIMIT 1
    ))::DOUBLE AS label,
    bucket, term_count, term_count * idf AS weight
FROM {_BUCKET_COUNTS} JOIN ({BUCKET_IDF}) USING (bucket)
WHERE idf > 0"""

BUILD_VOCABULARY = f"""
SELECT word, (row_number() OVER (ORDER BY occurrences DESC, word) - 1)::INT AS term_index,
    occurrences, doc_freq, {idf(f"(SELECT count(*) FROM {TRAIN_ROWS})", "doc_freq")} AS idf
FROM (
    SELECT word, count(*) AS occurrences, count(DISTINCT doc) AS doc_freq
    FROM {explode_words(TRAIN_ROWS)} GROUP BY word HAVING doc_freq >= 5)"""

VOCABULARY_TFIDF = f"""
SELECT id, word, term_index, count(*)::INT AS term_count, count(*) * idf AS weight
FROM {explode_words(SCORABLE_POSTS)} JOIN ({BUILD_VOCABULARY}) USING (word)
GROUP BY doc, id, word, term_index, idf"""

HASH_COLLISION_REPORT = f"""
WITH counted AS (SELECT word, count(*) AS uses FROM {explode_words(TRAIN_ROWS)} GROUP BY word),
widths AS (SELECT unnest([4096, 16384, 65536, 262144, 1048576]) AS width),
buckets AS (
    SELECT width, count(*) AS words, sum(uses) AS uses
    FROM (
        SELECT hash, uses, unnest((SELECT list(width) FROM widths)) AS width
        FROM counted JOIN {word_hashes("counted")} USING (word))
    GROUP BY width, hash % width)
SELECT width, coalesce(sum(words), 0)::BIGINT AS distinct_words, count(words) AS used_buckets,
    coalesce(sum(words) FILTER (words > 1), 0)::BIGINT AS colliding_words,
    coalesce(sum(uses) FILTER (words > 1), 0)::BIGINT AS colliding_occurrences,
    coalesce(max(words), 0) AS largest_bucket
FROM widths LEFT JOIN buckets USING (width) GROUP BY width"""

UNSEEN_WORD_RATE = f"""
SELECT ({parse_timestamp("created_at")})::DATE AS post_day, count(DISTINCT doc) AS posts,
    count(*) AS word_count, count(*) - count(idf) AS unseen_words,
    unseen_words / word_count AS unseen_rate,
    posts - count(DISTINCT doc) FILTER (idf IS NOT NULL) AS blind_posts
FROM {explode_words(SCORABLE_POSTS)} LEFT JOIN ({BUILD_VOCABULARY}) USING (word)
GROUP BY post_day"""

IDF_DRIFT = f"""
SELECT bucket, coalesce(train.doc_freq, 0) AS train_doc_freq,
    coalesce(incoming.doc_freq, 0) AS incoming_doc_freq, coalesce(train.idf, 0) AS train_idf,
    coalesce(incoming.idf, 0) AS incoming_idf, incoming_idf / nullif(train_idf, 0) AS idf_ratio
FROM ({BUCKET_IDF}) train FULL JOIN ({_bucket_idf(SCORABLE_POSTS)}) incoming USING (bucket)"""

WORD_SENTIMENT_ODDS = f"""
WITH train AS {TRAIN_ROWS},
counted AS (
    SELECT word, count(DISTINCT doc) FILTER (cleaned_sentiment = 1) AS positive_rows,
        count(DISTINCT doc) FILTER (cleaned_sentiment = 0) AS negative_rows,
        (SELECT count(*) FROM train WHERE cleaned_sentiment = 1) AS positives,
        (SELECT count(*) FROM train WHERE cleaned_sentiment = 0) AS negatives
    FROM {explode_words("train")} GROUP BY word)
SELECT word, positive_rows, negative_rows,
    ((positive_rows + 0.5e0) / (positives - positive_rows + 0.5e0))
        / ((negative_rows + 0.5e0) / (negatives - negative_rows + 0.5e0)) AS odds_ratio,
    round(100 * ln(odds_ratio))::INT AS points
FROM counted WHERE positive_rows + negative_rows >= 5"""
