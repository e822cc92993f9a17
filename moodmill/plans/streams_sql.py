"""DuckDB batch SQL equivalents of the streaming queries' final results."""

from moodmill.plans.features_sql import BUCKET_IDF, explode_word_buckets
from moodmill.plans.inputs_sql import KEYWORDS, TRAIN_ROWS, contains_keyword
from moodmill.plans.intake_sql import CLEANED_CAPTURE_FILES
from moodmill.plans.searches_sql import POST_MATCHES_SEARCH

STREAM_CAPTURE = f"""
SELECT search_id, id, created_at, text AS tweet, author.id AS user_id, received_at
FROM api_statuses post JOIN saved_searches search ON {POST_MATCHES_SEARCH}
QUALIFY row_number() OVER (PARTITION BY search_id, id ORDER BY received_at) = 1"""

STREAM_KEYWORD_WINDOWS = f"""
SELECT keyword, quarter - to_minutes(back) AS window_start, count(DISTINCT id) AS posts
FROM (
    SELECT keyword, id, time_bucket(INTERVAL 15 MINUTE, created_at) AS quarter,
        unnest([0, 15, 30, 45]) AS back
    FROM api_statuses JOIN {KEYWORDS} ON {contains_keyword("text", "keyword")}
    WHERE received_at <= created_at + INTERVAL 1 HOUR)
GROUP BY ALL"""

STREAM_CLEAN_POSTS = CLEANED_CAPTURE_FILES

STREAM_DOCUMENT_FREQUENCIES = f"""
SELECT bucket, doc_freq,
    count(DISTINCT doc) FILTER (cleaned_sentiment = 1) AS positive_doc_freq, idf
FROM {explode_word_buckets(TRAIN_ROWS)} JOIN ({BUCKET_IDF}) USING (bucket)
GROUP BY ALL"""
