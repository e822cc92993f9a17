"""DuckDB reference SQL for evaluating the lexicon baseline, computing AUC from rank sums."""

from moodmill.plans.features_sql import WORD_SENTIMENT_ODDS
from moodmill.plans.inputs_sql import SPLIT_ROWS, explode_words


def _ranked(partition_by: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
        FROM (
            SELECT doc, split, type AS topic, cleaned_sentiment = 1 AS positive,
                coalesce(sum(points), 0) AS score
            FROM (SELECT DISTINCT doc, split, type, cleaned_sentiment, word
                FROM {explode_words(SPLIT_ROWS)})
            LEFT JOIN ({WORD_SENTIMENT_ODDS}) USING (word)
            GROUP BY ALL))"""


_CLASS_COUNTS = "count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives"
_AUC = """(sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
    / nullif(positives * negatives, 0) AS auc"""

BASELINE_AUC = f"""
SELECT split, {_CLASS_COUNTS}, count(*) FILTER (positive AND score > 0) AS true_positives,
    count(*) FILTER (NOT positive AND score > 0) AS false_positives, {_AUC}
FROM (SELECT unnest(['train', 'validation', 'test']) AS split)
LEFT JOIN {_ranked("split")} USING (split)
GROUP BY split"""

APPROX_AUC_BY_TOPIC = f"""
SELECT split, topic, {_CLASS_COUNTS}, {_AUC} FROM {_ranked("split, topic")} GROUP BY split, topic"""
