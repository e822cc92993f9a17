"""DuckDB reference SQL for the rules and inputs shared by multiple queries.

The SQL favours readability over scalability. It shares no regex or formula with the Spark code,
so that comparing their results is an independent check.
"""

POST_COLUMNS = (
    "id created_at tweet source user_id user_name user_screen_name user_location"
).split()
LABELLED_COLUMNS = "sentiment id created_at type username tweet".split()


def _replace(text: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, $re${pattern}$re$, $re${replacement}$re$, 'g')"
    return text


def plain_text(text: str) -> str:
    """Return SQL that strips HTML markup and decodes entities.

    DuckDB regexes have no lookahead, so "&amp;" is temporarily escaped as "&&amp&;" while unknown
    entities are replaced.
    """
    return _replace(
        text,
        (r"(?s)<!--.*?-->", ""),
        (r"(?is)<script\b.*?</script\s*>", ""),
        (r"(?is)<style\b.*?</style\s*>", ""),
        (r"<![^>]*>", ""),
        (r"</?[a-zA-Z][^>]*>", ""),
        ("&amp;", "&&amp&;"),
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&quot;", '"'),
        ("&apos;|&#39;", "'"),
        ("&[A-Za-z][A-Za-z0-9]*;", chr(0xA0)),
        ("&&amp&;", "&"),
    )


def _expand_negations(text: str) -> str:
    verbs = "is|are|was|were|have|has|had|would|do|does|did|could|should|might|must"
    return _replace(
        text,
        (rf"\b({verbs})n't\b", r"\1 not"),
        (r"\bwon't\b", "will not"),
        (r"\bcan't\b", "can not"),
    )


def _keep_words(text: str) -> str:
    normalized = _replace(text, ("[^a-z]", " "), (r"\b[a-z]\b", ""), (" +", " "))
    return f"trim({normalized})"


CLEANING_STEPS = (
    plain_text,
    lambda text: _replace(text, (r"@\w+|https?://[^ ]+", "")),
    lambda text: _replace(text, (r"www.[^ ]+", "")),
    lambda text: f"lower({text})",
    _expand_negations,
    _keep_words,
)


def cleaned(text: str, num_steps: int = len(CLEANING_STEPS)) -> str:
    """Return SQL that applies the first `num_steps` cleaning steps (all by default) to `text`."""
    for step in CLEANING_STEPS[:num_steps]:
        text = step(text)
    return text


def complete(columns: list[str]) -> str:
    """Return a SQL predicate that is true when none of the columns is null or empty."""
    return " AND ".join(f"coalesce({name}::VARCHAR, '') <> ''" for name in columns)


def draw(seed: int) -> str:
    """Return SQL that hashes `seed` and a row's `id` to a deterministic value in [0, 1)."""
    return f"('0x' || md5('{seed}:' || coalesce(id, ''))[:6])::BIGINT / 16777216"


def parse_timestamp(text: str) -> str:
    """Return SQL that strictly parses a `yyyy-MM-dd HH:mm:ss` timestamp (null if invalid)."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN try_cast({text} AS TIMESTAMP) END"""


def idf(num_docs: str, doc_freq: str) -> str:
    """Return SQL for a term's IDF, which is 0 if it appears in fewer than five documents."""
    return f"CASE WHEN {doc_freq} >= 5 THEN ln(({num_docs} + 1) / ({doc_freq} + 1)) ELSE 0 END"


def word_hashes(words_table: str) -> str:
    """Return SQL for each distinct ASCII `word` and its `hash` (32-bit MurmurHash3, seed 42)."""

    def mul32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"

    def rotl32(value: str, bits: int) -> str:
        return f"({mul32(value, 2**bits)} + ({value} >> {32 - bits}))"

    def mix_block(start: str) -> str:
        block = " + ".join(
            f"ascii(word[{start} + {i}])::BIGINT * {256**i}" for i in range(4)
        )
        return mul32(rotl32(mul32(block, 0xCC9E2D51), 15), 0x1B873593)

    mixed_state = mul32(f"{rotl32('xor(state, next)', 13)} * 5 + {0xE6546B64}", 1)
    return f"""(
        SELECT word, xor(h3, h3 >> 16)::BIGINT AS hash FROM (
            SELECT word,
                list_transform(range(1, length(word) - 2, 4), lambda i: {mix_block("i")}) AS blocks,
                list_reduce([42::UBIGINT] || blocks, lambda state, next: {mixed_state}) AS h0,
                xor(xor(h0, {mix_block("length(word) // 4 * 4 + 1")}), length(word)::UBIGINT) AS h1,
                {mul32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
                {mul32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3
            FROM (SELECT DISTINCT word FROM {words_table})))"""


def explode_words(documents: str) -> str:
    """Return SQL with one row per `word` occurrence and the source row number as `doc`."""
    return f"""(
        SELECT *, unnest(string_split(cleaned_tweets, ' ')) AS word
        FROM (SELECT row_number() OVER () AS doc, * FROM {documents}))"""


def contains_keyword(text: str, keyword: str) -> str:
    """Return a SQL predicate for a case-insensitive, whole-word match of `keyword` in `text`."""
    pattern = rf"'(^|\W)' || regexp_escape(lower({keyword})) || '(\W|$)'"
    return f"""CASE WHEN {keyword} <> '' AND contains(lower({text}), lower({keyword}))
        THEN regexp_matches(lower({text}), {pattern}) ELSE false END"""


def distance_km(lat: str, lon: str) -> str:
    """Return SQL for the haversine distance to a post (null if its coordinates are invalid)."""
    return f"""CASE WHEN abs(coordinates.lat) <= 90 AND abs(coordinates.lon) <= 180
        THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(coordinates.lat - {lat}) / 2) ^ 2
            + cos(radians(coordinates.lat)) * cos(radians({lat}))
            * sin(radians(coordinates.lon - {lon}) / 2) ^ 2))) END"""


RECODED_SENTIMENT = "CASE WHEN sentiment = 4 THEN 1 ELSE sentiment END"

CLEANED_POSTS = f"""(
    SELECT *, {cleaned("tweet")} AS cleaned_tweets FROM raw_posts WHERE {complete(POST_COLUMNS)})"""

SCORABLE_POSTS = f"(FROM {CLEANED_POSTS} WHERE cleaned_tweets <> '')"

SPLIT_ROWS = f"""(
    SELECT *, {cleaned("tweet")} AS cleaned_tweets, {RECODED_SENTIMENT} AS cleaned_sentiment,
        CASE WHEN {draw(2000)} < 0.98 THEN 'train' WHEN {draw(2000)} < 0.99 THEN 'validation'
            ELSE 'test' END AS split
    FROM raw_training
    WHERE {complete(LABELLED_COLUMNS)} AND cleaned_tweets <> '' AND cleaned_sentiment IN (0, 1))"""

TRAIN_ROWS = f"(FROM {SPLIT_ROWS} WHERE split = 'train')"

LATEST_DELIVERIES = """(
    FROM api_statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"""

KEYWORDS = "(SELECT DISTINCT lower(keyword) AS keyword FROM saved_searches)"
