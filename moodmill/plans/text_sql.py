"""DuckDB SQL equivalents of the text queries."""

from moodmill.plans.inputs_sql import CLEANING_STEPS, cleaned, plain_text

CLEAN_TEXT = f"SELECT id, {cleaned('tweet')} AS cleaned_tweets FROM raw_training"

HTML_TO_TEXT = f"SELECT id, {plain_text('tweet')} AS plain_text FROM raw_posts"

CLEAN_WEB_PAGES = f"""
SELECT page_id, {cleaned("html")} AS cleaned_text,
    len(regexp_extract_all(cleaned_text, '[a-z]+'))::INT AS word_count
FROM pages"""

REPAIR_ENCODING = """
SELECT id,
    replace(regexp_replace(tweet, '^' || chr(65279), ''), chr(65533), '?') AS repaired_text,
    coalesce(starts_with(tweet, chr(65279)), false) AS had_bom,
    coalesce(len(string_split(tweet, chr(65533))) - 1, 0)::INT AS replaced
FROM raw_posts"""

WORD_PUNCT_TOKENS = r"""
SELECT id, len(found)::INT AS token_count, list_filter(found, lambda t: length(t) > 1) AS tokens
FROM (
    SELECT id, regexp_extract_all(tweet, '[\pL\pN_]+|[^\pL\pN_\pZ\t-\r\x85]+') AS found
    FROM raw_posts)"""

CLEANING_TRACE = f"""
SELECT id, tweet, {cleaned("tweet", 1)} AS plain_text, {cleaned("tweet", 2)} AS without_links,
    {cleaned("tweet", 3)} AS without_www, {cleaned("tweet", 4)} AS lower_case,
    {cleaned("tweet", 5)} AS negations_expanded, {cleaned("tweet")} AS cleaned_tweets
FROM raw_posts"""

CLEANING_STEP_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, {step} AS step_no, count(*) AS texts,
        count(*) FILTER (was <> now) AS changed,
        count(*) FILTER (was <> '' AND now = '') AS emptied,
        coalesce(sum(length(was)), 0)::BIGINT AS chars_before,
        coalesce(sum(length(now)), 0)::BIGINT AS chars_after
    FROM (
        SELECT {cleaned("tweet", step)} AS was, {cleaned("tweet", step + 1)} AS now
        FROM {table} WHERE tweet IS NOT NULL)"""
    for table in ("raw_posts", "raw_training")
    for step in range(len(CLEANING_STEPS))
)

NEGATION_COVERAGE = rf"""
SELECT contraction, count(*) AS occurrences, count(DISTINCT post) AS posts,
    {CLEANING_STEPS[4]("contraction")} <> contraction AS expanded
FROM (
    SELECT post,
        unnest(regexp_extract_all({cleaned("tweet", 4)}, '\b[a-z]+n[''’]t\b')) AS contraction
    FROM (SELECT row_number() OVER () AS post, tweet FROM raw_posts))
GROUP BY contraction"""
