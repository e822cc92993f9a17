"""DuckDB reference SQL for the queries on labelled posts."""

from moodmill.plans.inputs_sql import RECODED_SENTIMENT, SPLIT_ROWS, cleaned, draw

PREPARE_TRAINING_SET = f"""
SELECT *, {cleaned("tweet")} AS cleaned_tweets, {RECODED_SENTIMENT} AS cleaned_sentiment
FROM (SELECT sentiment, nullif(COLUMNS(* EXCLUDE sentiment), '') FROM raw_training)
WHERE {draw(0)} < 0.5"""

SPLIT_TRAINING_SET = (
    f"SELECT id, cleaned_tweets, cleaned_sentiment, split FROM {SPLIT_ROWS}"
)

INDEX_LABELS = f"""
SELECT cleaned_sentiment,
    (row_number() OVER (ORDER BY row_count DESC, cleaned_sentiment::VARCHAR) - 1)::DOUBLE AS label,
    row_count, row_count / sum(row_count) OVER () AS share
FROM (
    SELECT {RECODED_SENTIMENT} AS cleaned_sentiment, count(*) AS row_count
    FROM raw_training WHERE sentiment IS NOT NULL GROUP BY ALL)"""
