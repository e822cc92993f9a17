"""DuckDB reference SQL for the capture queries."""

from moodmill.plans.inputs_sql import LATEST_DELIVERIES, distance_km, contains_keyword

_FLAT_POST_COLUMNS = """
    post.id::VARCHAR AS id, strftime(post.created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
    text AS tweet, coalesce(source, 'None') AS source, author.id::VARCHAR AS user_id,
    author.name AS user_name, author.screen_name AS user_screen_name,
    coalesce(author.location, 'None') AS user_location"""

_HEALTH_POSTS = f"""(
    FROM {LATEST_DELIVERIES}
    WHERE lang = 'en' AND {contains_keyword("text", "'health'")}
        AND {distance_km("43.672267", "(-79.390415)")} <= 100)"""

CAPTURE_POSTS = f"""
SELECT {_FLAT_POST_COLUMNS}
FROM {_HEALTH_POSTS} post
WHERE post.created_at >= '2018-03-14' AND post.created_at < '2018-03-16'
ORDER BY post.created_at DESC, post.id DESC
LIMIT 1000"""

BACKFILL_DAILY_CAPTURES = f"""
SELECT post.created_at::DATE AS capture_day, ceil(place / 100)::INT AS page_no, {_FLAT_POST_COLUMNS}
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY created_at::DATE ORDER BY created_at DESC, id DESC) AS place
    FROM {_HEALTH_POSTS}) post
WHERE place <= 1000"""

UPSERT_STATUS_ARCHIVE = f"""
SELECT {_FLAT_POST_COLUMNS},
    (SELECT min(received_at) FROM api_statuses other WHERE other.id = post.id) AS first_received_at,
    received_at AS last_received_at
FROM {LATEST_DELIVERIES} post"""

_LATEST_SUCCESSFUL_FETCHES = """(
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.statuses') END AS statuses
    FROM search_pages
    WHERE http_status = 200 AND page_no BETWEEN 1 AND 10 AND json_type(statuses) = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

CAPTURE_RUN_GAPS = f"""
WITH pages AS (
    SELECT run_id, page_no, count(*) AS tries,
        count(*) FILTER (http_status = 200
            AND CASE WHEN json_valid(body) THEN json_type(body, '$.statuses') END = 'ARRAY') AS good
    FROM search_pages WHERE page_no BETWEEN 1 AND 10 GROUP BY ALL)
SELECT run_id, count(*) AS pages, sum(tries)::BIGINT AS fetches,
    sum(tries - good)::BIGINT AS failed_fetches,
    coalesce(sum(json_array_length(statuses)), 0)::BIGINT AS posts,
    coalesce(list(page_no ORDER BY page_no) FILTER (good = 0), []) AS lost_pages
FROM pages LEFT JOIN {_LATEST_SUCCESSFUL_FETCHES} USING (run_id, page_no)
GROUP BY run_id"""

CAPTURE_FROM_PAGES = f"""
WITH items AS (
    SELECT run_id, page_no, unnest(statuses::JSON[]) AS status,
        generate_subscripts(statuses::JSON[], 1)::INT AS item_no
    FROM {_LATEST_SUCCESSFUL_FETCHES})
SELECT run_id, page_no, item_no, status ->> 'id' AS id,
    strftime(
        make_timestamp(epoch_us(
            try_strptime((status ->> 'created_at')[5:], '%b %d %H:%M:%S %z %Y'))),
        '%Y-%m-%d %H:%M:%S') AS created_at,
    status ->> 'text' AS tweet,
    coalesce(status ->> 'source', 'None') AS source,
    status ->> '$.user.id' AS user_id,
    status ->> '$.user.name' AS user_name,
    status ->> '$.user.screen_name' AS user_screen_name,
    coalesce(status ->> '$.user.location', 'None') AS user_location
FROM items"""
