"""DuckDB reference SQL for the ingestion queries."""

from moodmill.plans.inputs_sql import (
    CLEANED_POSTS,
    LABELLED_COLUMNS,
    POST_COLUMNS,
    cleaned,
    complete,
    draw,
    parse_timestamp,
)


def _build_record_pattern(columns: list[str], unquoted_pattern: str) -> str:
    return ",".join([f'("(?:[^"]|"")*"|{unquoted_pattern})'] * len(columns))


def _fields(record: str, pattern: str, columns: list[str]) -> str:
    select_exprs = []
    for group_index, name in enumerate(columns, 1):
        field = f"regexp_extract({record}, '^{pattern}$', {group_index})"
        unquoted = f"""regexp_replace({field}, '(?s)^"(.*)"$', '\\1')"""
        select_exprs.append(f"""nullif(replace({unquoted}, '""', '"'), '') AS {name}""")
    return ", ".join(select_exprs)


def _parse_id(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d+') THEN try_cast({text} AS BIGINT) END"


def _build_funnel_queries(table: str, stages: dict[str, str]) -> list[str]:
    queries, previous_filter = [], "true"
    for stage, condition in {"read": "true", **stages}.items():
        current_filter = f"{previous_filter} AND {condition}"
        queries.append(f"""
            SELECT '{table}' AS dataset, '{stage}' AS stage, count(*) FILTER ({current_filter}) AS row_count,
                count(*) FILTER ({previous_filter}) - row_count AS dropped
            FROM {table}""")
        previous_filter = current_filter
    return queries


_POST_PATTERN = _build_record_pattern(POST_COLUMNS, '[^",]*')
_LINE_PATTERN = _build_record_pattern(LABELLED_COLUMNS, r'[^",\r\n]*')
_POST_FIELD_PATTERN = _build_record_pattern(["any"], '[^",]*')

_RECORDS = r"""(
    SELECT file_id, regexp_replace(
        unnest(regexp_extract_all(
            regexp_replace(content, '^' || chr(65279), ''), '(?:[^"\n]|"[^"]*(?:"|$))+\n?')),
        '\r?\n$', '') AS record
    FROM capture_files)"""

READ_CAPTURE_FILES = f"""
SELECT * FROM (
    SELECT file_id, {_fields("record", _POST_PATTERN, POST_COLUMNS)}
    FROM {_RECORDS} WHERE regexp_full_match(record, '{_POST_PATTERN}'))
WHERE [{", ".join(POST_COLUMNS)}] IS DISTINCT FROM {POST_COLUMNS}"""

CAPTURE_FILE_DAMAGE = f"""
WITH sound AS ({READ_CAPTURE_FILES}),
broken AS (
    SELECT file_id, regexp_full_match(record, '{_POST_FIELD_PATTERN}(,{_POST_FIELD_PATTERN})*') AS well_quoted
    FROM {_RECORDS} WHERE record <> '' AND NOT regexp_full_match(record, '{_POST_PATTERN}'))
SELECT file_id, file_path,
    (SELECT count(*) FROM sound WHERE file_id = f.file_id) AS sound_records,
    (SELECT count(*) FROM broken WHERE file_id = f.file_id AND well_quoted) AS wrong_field_counts,
    (SELECT count(*) FROM broken WHERE file_id = f.file_id AND NOT well_quoted) AS bad_quotes
FROM capture_files f"""

CLEANED_CAPTURE_FILES = f"""
SELECT *, {cleaned("tweet")} AS cleaned_tweets
FROM ({READ_CAPTURE_FILES}) WHERE {complete(POST_COLUMNS)}"""

CLEAN_NEW_FILES = f"""
SELECT file_path, posts.*
FROM ({CLEANED_CAPTURE_FILES}) posts JOIN (
    FROM capture_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, file_id DESC) = 1
) USING (file_id)"""

READ_TRAINING_LINES = rf"""
WITH lines AS (
    SELECT line_id, {_fields("line", _LINE_PATTERN, LABELLED_COLUMNS)},
        CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(line, '{_LINE_PATTERN}') THEN 'malformed'
            WHEN sentiment IS NULL THEN 'ok'
            WHEN regexp_full_match(sentiment, '[+-]?\d+')
                AND try_cast(sentiment AS INT) IS NOT NULL THEN 'ok'
            ELSE 'bad_label' END AS verdict
    FROM training_lines)
SELECT line_id, lines.verdict, try_cast(ok.sentiment AS INT) AS sentiment, ok.id, ok.created_at,
    ok.type, ok.username, ok.tweet
FROM lines LEFT JOIN (FROM lines WHERE verdict = 'ok') ok USING (line_id)"""

VALIDATE_POSTS = f"""
SELECT id, created_at, user_id, {_parse_id("id")} AS post_id,
    {parse_timestamp("created_at")} AS posted_at, {_parse_id("user_id")} AS author_id,
    CASE WHEN NOT ({complete(POST_COLUMNS)}) THEN 'missing_value'
        WHEN post_id IS NULL THEN 'bad_id'
        WHEN posted_at IS NULL THEN 'bad_time'
        WHEN author_id IS NULL THEN 'bad_user_id'
        ELSE 'ok' END AS verdict
FROM raw_posts"""

INFER_CAPTURE_TYPES = rf"""
WITH kinds AS (
    SELECT column_name,
        CASE WHEN text IS NULL THEN 'null'
            WHEN regexp_full_match(text, '[+-]?\d+')
                AND try_cast(text AS INT) IS NOT NULL THEN 'int'
            WHEN regexp_full_match(text, '[+-]?\d+')
                AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
            WHEN {parse_timestamp("text")} IS NOT NULL THEN 'timestamp'
            ELSE 'string' END AS kind
    FROM (
        SELECT unnest({POST_COLUMNS}) AS column_name, unnest([{", ".join(POST_COLUMNS)}]) AS text
        FROM ({READ_CAPTURE_FILES})))
SELECT column_name,
    count(*) FILTER (kind = 'null') AS null_values,
    count(*) FILTER (kind = 'int') AS int_values,
    count(*) FILTER (kind = 'bigint') AS bigint_values,
    count(*) FILTER (kind = 'double') AS double_values,
    count(*) FILTER (kind = 'timestamp') AS timestamp_values,
    count(*) FILTER (kind = 'string') AS string_values,
    CASE count(*) FILTER (kind <> 'null')
        WHEN 0 THEN 'string'
        WHEN int_values THEN 'int'
        WHEN int_values + bigint_values THEN 'bigint'
        WHEN int_values + bigint_values + double_values THEN 'double'
        WHEN timestamp_values THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM (SELECT unnest({POST_COLUMNS}) AS column_name) LEFT JOIN kinds USING (column_name)
GROUP BY column_name"""

CSV_ROUND_TRIP = "SELECT nullif(COLUMNS(*), '') FROM raw_posts"

CLEAN_INCOMING_POSTS = f"SELECT * FROM {CLEANED_POSTS}"

CLEAN_PARTIAL_POSTS = f"""
SELECT *, {cleaned("tweet")} AS cleaned_tweets FROM raw_posts WHERE id <> '' AND tweet <> ''"""

MISSING_VALUE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS dataset, '{name}' AS column_name, count(*) AS total_rows,
        count(*) FILTER ({name} IS NULL) AS null_values,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_values,
        count(*) FILTER (
            NOT {complete([name])} AND {complete([other for other in columns if other != name])}
        ) AS sole_cause,
        count(*) FILTER ({complete(columns)}) AS complete_rows
    FROM {table}"""
    for table, columns in (
        ("raw_posts", POST_COLUMNS),
        ("raw_training", LABELLED_COLUMNS),
    )
    for name in columns
)

_HAS_WORDS = f"{cleaned('tweet')} <> ''"

STAGE_ROW_COUNTS = " UNION ALL ".join(
    _build_funnel_queries(
        "raw_posts", {"complete": complete(POST_COLUMNS), "with_words": _HAS_WORDS}
    )
    + _build_funnel_queries(
        "raw_training",
        {
            "sampled": f"{draw(0)} < 0.5",
            "complete": complete(LABELLED_COLUMNS),
            "with_words": _HAS_WORDS,
            "binary": "sentiment IN (0, 1, 4)",
            "train": f"{draw(2000)} < 0.98",
        },
    )
)
