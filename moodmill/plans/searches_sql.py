"""DuckDB reference SQL for the search queries, evaluating every search against every post."""

from moodmill.plans.inputs_sql import (
    KEYWORDS,
    LATEST_DELIVERIES,
    distance_km,
    contains_keyword,
)

_CONTAINS_KEYWORD = contains_keyword("text", "keyword")
_MATCHES_LANGUAGE = "(search.lang IS NULL OR post.lang = search.lang)"
_IN_DATE_RANGE = "coalesce(created_at >= since_date, true) AND coalesce(created_at < until_date, true)"
_WITHIN_RADIUS = (
    f"(lat + lon + radius_km IS NULL OR {distance_km('lat', 'lon')} <= radius_km)"
)

POST_MATCHES_SEARCH = f"{_CONTAINS_KEYWORD} AND {_MATCHES_LANGUAGE} AND {_IN_DATE_RANGE} AND {_WITHIN_RADIUS}"

RUN_SAVED_SEARCHES = f"""
SELECT search_id, id, result_rank::INT AS result_rank,
    ceil(result_rank / page_size)::INT AS page_no, created_at, text AS tweet
FROM (
    SELECT search_id, id, created_at, text, page_size, max_pages,
        row_number() OVER (PARTITION BY search_id ORDER BY created_at DESC, id DESC) AS result_rank
    FROM {LATEST_DELIVERIES} post JOIN saved_searches search ON {POST_MATCHES_SEARCH})
WHERE page_size > 0 AND result_rank <= page_size::BIGINT * max_pages"""

SEARCH_COVERAGE = f"""
SELECT search_id, count(id) AS keyword_hits,
    count(id) FILTER ({_MATCHES_LANGUAGE}) AS in_language,
    count(id) FILTER ({_MATCHES_LANGUAGE} AND {_IN_DATE_RANGE}) AS in_dates,
    count(id) FILTER ({_MATCHES_LANGUAGE} AND {_IN_DATE_RANGE} AND {_WITHIN_RADIUS}) AS matches,
    coalesce(any_value(results), 0) AS captured, matches - captured AS missed
FROM saved_searches search
LEFT JOIN (SELECT search_id, count(*) AS results FROM ({RUN_SAVED_SEARCHES}) GROUP BY search_id)
    USING (search_id)
LEFT JOIN {LATEST_DELIVERIES} post ON {_CONTAINS_KEYWORD}
GROUP BY search_id"""

NEAREST_SEARCH_CIRCLE = f"""
SELECT id, count(search_id)::INT AS circles, first(search_id ORDER BY km, search_id) AS search_id,
    min(km) FILTER (search_id IS NOT NULL) AS distance_km
FROM (
    SELECT id, search_id, {distance_km("lat", "lon")} AS km
    FROM {LATEST_DELIVERIES} LEFT JOIN saved_searches
        ON lat + lon IS NOT NULL AND {distance_km("lat", "lon")} <= radius_km
    WHERE abs(coordinates.lat) <= 90 AND abs(coordinates.lon) <= 180)
GROUP BY id"""

KEYWORD_DAILY_VOLUME = f"""
WITH daily AS (
    SELECT keyword, created_at::DATE AS post_day, count(*) AS posts,
        count(DISTINCT author.id) AS authors
    FROM {LATEST_DELIVERIES} JOIN {KEYWORDS} ON {_CONTAINS_KEYWORD}
    GROUP BY ALL)
SELECT today.*, coalesce(yesterday.posts, 0) AS previous_posts
FROM daily today LEFT JOIN daily yesterday
    ON yesterday.keyword = today.keyword AND yesterday.post_day = today.post_day - 1"""
