"""Brute-force DuckDB reference SQL for two of the queries. Suitable for small tables only."""

SUFFIX_ARRAY_DEDUP = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
blocks AS (
    SELECT doc_id, first, bytes[first : first + 1098] AS bytes
    FROM (SELECT *, unnest(range(1, octet_length(bytes) + 1, 1000)) AS first FROM texts)
),
places AS (
    SELECT doc_id, first + shift AS place, bytes[shift + 1 : shift + 100] AS ahead
    FROM (SELECT *, unnest(range(least(octet_length(bytes), 1000))) AS shift FROM blocks)
),
judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte, octet_length(ahead) = 100
        AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM places
),
covered AS (
    SELECT *,
        bool_or(repeats) OVER (along ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS removed,
        bool_or(repeats) OVER (along ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS after_removed
    FROM judged
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND after_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

EMBEDDING_NEAR_DEDUP = """
WITH RECURSIVE sound AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM sound a JOIN sound b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reached(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
),
components AS (SELECT vec_id, min(root) AS component_id FROM reached GROUP BY vec_id)
SELECT vec_id, count(other) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id)
GROUP BY vec_id, component_id"""
