"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Texts are normalised to *templates* that replace those tokens with typed slots: "Ann walks 3 km" and
"Bob walks 12 miles" both become `<name> walks <number> <unit>`. Sliding windows (n-grams) of the
templates are joined by hash. This module uses only built-in DataFrame functions and runs in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from moodmill.llm.common.frames import select_id_and_text, settle, sanitize_text
from moodmill.operators.lookup import LookupTable, estimate_table_bytes

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Words treated as units of measure when they follow a number.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons pint pints cup cups acre acres hectare hectares
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years dollar dollars cent cents euro euros yen rupee rupees usd eur percent degree degrees
    watt watts volt volts joule joules kb mb gb tb
""".split()

_LETTER = r"[\p{L}\p{M}]"
_DIGITS = r"[0-9]++(?:[.,][0-9]++){0,8}"
_CAPITALISED = r"\p{Lu}\p{M}*\p{Ll}"
_TOKEN = f"{_LETTER}++|{_DIGITS}"

# Rejects most words by their first three letters before the full alternation is tried.
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(sorted({word[n] for word in NUMBER_WORDS}))}]" for n in range(3)
)
_SPELLED_NUMBER = (
    f"(?i:(?={_NUMBER_WORD_PREFIX})(?:{'|'.join(NUMBER_WORDS)}))(?!{_LETTER})"
)
_NUMBER_CONTINUATION = (
    f"(?: |(?<=hundred|thousand) and ){_SPELLED_NUMBER}|[/:]{_DIGITS}"
)
_NAME_WORD = f"{_CAPITALISED}{_LETTER}*+"
# Like `_TOKEN`, but matches a multi-word name or number as a single token.
_PHRASE_TOKEN = (
    f"(?:{_DIGITS}|{_SPELLED_NUMBER})(?:{_NUMBER_CONTINUATION}){{0,8}}"
    f"|{_NAME_WORD}(?: {_NAME_WORD}){{0,4}}|{_TOKEN}"
)
# Cheap pre-check that matches every text that `_TOKEN` and `_PHRASE_TOKEN` tokenise differently.
_PHRASE_HINT = (
    f"[ /:-](?:(?={_CAPITALISED})(?<={_LETTER}.)|[0-9](?<=[/:].)|{_SPELLED_NUMBER})"
)

# Caps the broadcast size. The false positive rate is about 1% with five million benchmark windows.
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for reporting a match as a leak.

    Each window has `window` tokens. Aligned windows must cover `min_tokens` tokens of an item, or
    the whole item if it is shorter. Items shorter than `min_item_tokens` are ignored because they
    can match by chance. A window with fewer than `min_fixed_words` non-slot words matches only if
    its slot values are identical.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_fixed_words: int = 3

    def __post_init__(self):
        if not 1 <= self.min_item_tokens <= self.window <= self.min_tokens:
            raise ValueError("need 1 <= min_item_tokens <= window <= min_tokens")


def template(tokens: Column) -> Column:
    """Lowercase tokens, replacing numbers, units and capitalised words with typed slots."""
    return _canonicalise_tokens(
        tokens, lambda word, is_name: lit(NAME) if is_name else word
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    Matching windows with the same shift between document and item form an alignment. An alignment
    is a leak if enough tokens match verbatim, or if enough match the template with consistent
    slots: values that are equal in the item are equal in the document, and distinct names stay
    distinct. Verbatim matching ignores case, punctuation and whitespace. Texts with multi-word
    values, such as "Mary Ann" or "twenty-five", are tokenised a second time with each such value
    as a single token.

    Returns `doc_id`, `item_id` and, for the best alignment, `matched_tokens`, `verbatim` (no slot
    value was changed), `item_tokens` and `first_token` (its start position in the document).

    Null and empty texts on either side never match, and rows with a null id are dropped. All texts
    that share an id are searched, and duplicate rows do not affect the result.

    The corpus is read once and not shuffled: a fixed-size Bloom filter drops most non-matching
    windows before the join. A common phrase that is too short to be a leak never causes a join
    fan-out between the documents and items that use it. An alignment is never larger than its item.
    """
    index, windows = _build_index_and_windows(
        select_id_and_text(docs, id_col, text_col), benchmark, config
    )
    return _match_windows(windows, index, config)


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate leaks per contaminated `doc_id`, handling edge cases as in `find_leaks`.

    Returns `doc_id`, `n_items`, `n_reparameterised` (items with changed slots) and `item_ids`.

    Documents with the same match signature are evaluated through one representative. A passage that
    occurs in a third of the corpus and in thousands of items is therefore aligned once per item,
    not once per document-item pair.
    """
    index, windows = _build_index_and_windows(
        select_id_and_text(docs, id_col, text_col), benchmark, config
    )
    signatures = settle(_match_signatures(windows, index))
    representatives = signatures.groupBy("evidence").agg(
        F.min("doc_id").alias("doc_id")
    )
    leaks = _match_windows(
        windows.join(representatives, "doc_id", "left_semi"), index, config
    )
    totals = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        count_if(~F.col("verbatim")).alias("n_reparameterised"),
        sort_array(collect_list("item_id")).alias("item_ids"),
    )
    totals_by_signature = settle(totals.join(representatives, "doc_id").drop("doc_id"))
    return (
        LookupTable(totals_by_signature, "evidence").join(signatures).drop("evidence")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag.

    Also includes the columns of `find_contaminated_documents`. An empty benchmark flags no
    documents, and an empty corpus produces no rows.
    """
    ids = docs.select(F.col(id_col).alias("doc_id")).filter(F.col("doc_id").isNotNull())
    contaminated_docs = find_contaminated_documents(
        docs, benchmark, config, id_col, text_col
    )
    return (
        ids.distinct()
        .join(contaminated_docs, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            *(
                zeroifnull(column).alias(column)
                for column in ("n_items", "n_reparameterised")
            ),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _build_index_and_windows(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialise the benchmark window index and the corpus windows that may match it."""
    index = settle(_with_triggers(_item_windows(benchmark, config), config))
    return index, settle(
        _corpus_windows(texts.filter(F.col("doc_id").isNotNull()), index, config)
    )


def _match_signatures(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Hash each document's matching windows, values and offsets, which determine its leaks."""
    matched = LookupTable(index.select("hash").distinct(), "hash").join(
        windows, "left_semi"
    )
    matched = matched.withColumn("values", xxhash64("values")).distinct()
    offset = F.col("start") - F.min("start").over(
        Window.partitionBy("doc_id", "version")
    )
    by_version = matched.withColumn("offset", offset).groupBy("doc_id", "version")
    digests = by_version.agg(
        _unordered_digest("offset", "hash", "values").alias("reading")
    )
    return digests.groupBy("doc_id").agg(_unordered_digest("reading").alias("evidence"))


def _unordered_digest(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent 128-bit hash of the rows."""
    hashes = {half: xxhash64(lit(half), *columns) for half in ("high", "low")}
    return struct(
        *(F.sum(col.cast("decimal(20)")).alias(half) for half, col in hashes.items())
    )


def _match_windows(
    windows: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    verbatim = _lowercase_tokens(F.col("values")) == F.col("item_values")
    hits = _hits(windows, index).withColumn("verbatim", verbatim)
    alignments = _alignments(hits.filter(F.col("distinctive") | F.col("verbatim")))
    required_tokens = _required_tokens(config)
    leaks = alignments.filter(
        (F.col("verbatim_tokens") >= required_tokens)
        | ((F.col("matched_tokens") >= required_tokens) & F.col("consistent"))
    )
    is_verbatim = (F.col("verbatim_tokens") == F.col("matched_tokens")).alias(
        "verbatim"
    )
    best_alignment = F.max(
        struct("matched_tokens", is_verbatim, "item_tokens", "first_token")
    )
    by_item = leaks.groupBy("doc_id", "item.item_id").agg(best_alignment.alias("best"))
    return by_item.select("doc_id", "item_id", "best.*")


def _required_tokens(config: MatchConfig) -> Column:
    return least("item_tokens", lit(config.min_tokens))


def _lowercase_tokens(tokens: Column) -> Column:
    return split(F.lower(array_join(tokens, ";")), ";")


def _canonicalise_tokens(
    tokens: Column, encode: Callable[[Column, bool], Column]
) -> Column:
    """Apply `encode(word, is_name)` to each token's number slot, unit slot or lowercase form."""
    number_words = [
        case(word)
        for word in NUMBER_WORDS
        for case in (str.lower, str.title, str.upper)
    ]

    def is_number(token: Column) -> Column:
        # Only tokens that start with a digit sort before ":".
        return (token < ":") | substring_index(token, " ", 1).isin(number_words)

    def canonicalise(token: Column, index: Column) -> Column:
        lower = F.lower(token)
        is_unit = (index > 0) & is_number(get(tokens, index - 1)) & lower.isin(UNITS)
        return (
            when(is_number(token), encode(lit(NUMBER), False))
            .when(is_unit, encode(lit(UNIT), False))
            .when(
                ~token.between("a", "{") & token.rlike(f"^{_CAPITALISED}"),
                encode(lower, True),
            )
            .otherwise(encode(lower, False))
        )

    return transform(tokens, canonicalise)


def _tokenise(texts: DataFrame) -> DataFrame:
    """Replace `text` with `tokens`, `codes` and `version`, emitting one row per tokenisation.

    A code is the hash of a token's canonical form, with the lowest bit set for names. The version
    distinguishes texts and tokenisations that share an id.
    """
    words = regexp_extract_all("text", lit(_TOKEN), 0)
    unhyphenated = replace("text", lit("-"), lit(" "))
    phrases = regexp_extract_all(unhyphenated, lit(_PHRASE_TOKEN), 0)
    variants = when(
        F.col("text").rlike(_PHRASE_HINT), array_distinct(array(words, phrases))
    )
    tokenisations = posexplode(variants.otherwise(array(words))).alias(
        "reading", "tokens"
    )
    rows = texts.withColumn("version", xxhash64("text")).select("*", tokenisations)
    rows = rows.withColumn("version", xxhash64("version", "reading")).drop(
        "text", "reading"
    )

    def encode_token(word: Column, is_name: bool) -> Column:
        return shiftleft(xxhash64(word), 1).bitwiseOR(int(is_name))

    return rows.withColumn("codes", _canonicalise_tokens(F.col("tokens"), encode_token))


def _windows(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode rows into sliding windows of `width` tokens, with `start`, `hash` and `folded_hash`.

    `hash` treats names as slots. `folded_hash` treats them as ordinary words, as if the text were
    lowercased.
    """
    last_start = size("codes") - F.col("width")
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    codes = {
        f"code_{n}": when(F.col("width") > n, get("codes", F.col("start") + n))
        for n in range(config.window)
    }
    template_codes = (code.bitwiseOR(-code.bitwiseAND(1)) for code in map(F.col, codes))
    casefolded_codes = (code.bitwiseAND(-2) for code in map(F.col, codes))
    hashes = {
        "hash": xxhash64(*template_codes),
        "folded_hash": xxhash64(*casefolded_codes),
    }
    return rows.withColumn("start", starts).withColumns(codes).withColumns(hashes)


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _corpus_windows(
    texts: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return windows that pass the Bloom filter on either hash, with their token `values`."""
    widths = index.agg(collect_set(size("slots"))).first()[0] or [config.window]
    rows = _tokenise(texts).withColumn("width", explode(lit(sorted(widths))))
    hashes = explode(array("hash", nullif("folded_hash", "hash")))
    candidates = _apply_bloom_filter(
        _windows(rows, config).withColumn("hash", hashes), index
    )
    return candidates.select(
        "hash", "doc_id", "version", "start", _slice_window("tokens").alias("values")
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    text = sanitize_text("text")
    casings = explode(array_distinct(array(text, F.lower(text), upper(text))))
    items = benchmark.filter(F.col("item_id").isNotNull()).select(
        "item_id", casings.alias("text")
    )
    items = _tokenise(items.distinct()).filter(size("tokens") >= config.min_item_tokens)
    width = least(size("tokens"), lit(config.window))
    items = items.withColumns({"width": width, "template": template(F.col("tokens"))})
    windows = _windows(items, config).withColumn("slots", _slice_window("template"))
    num_fixed_words = size(
        F.filter("slots", lambda slot: ~slot.isin(NUMBER, NAME, UNIT))
    )
    return windows.select(
        "hash",
        struct("item_id", "version").alias("item"),
        size("tokens").alias("item_tokens"),
        F.col("start").alias("item_start"),
        _lowercase_tokens(_slice_window("tokens")).alias("item_values"),
        "slots",
        (num_fixed_words >= config.min_fixed_words).alias("distinctive"),
    )


def _with_triggers(index: DataFrame, config: MatchConfig) -> DataFrame:
    """Add a `trigger` flag that is true for all but an item's most frequent windows.

    Frequent windows are excluded only while their combined token coverage is below the leak
    threshold, so every leak contains at least one trigger.
    """
    start = F.col("item_start")
    by_frequency = Window.partitionBy("item").orderBy(desc("count"), start)
    # This many windows always cover enough tokens. Bounding the frame keeps cost linear in item size.
    frame = by_frequency.rowsBetween(-config.min_tokens, Window.currentRow)
    positions = collect_list(sequence(start, start + size("slots") - 1)).over(frame)
    coverage = size(array_distinct(flatten(positions)))
    with_counts = index.join(index.groupBy("hash").count(), "hash")
    return with_counts.select(
        *index.columns, (coverage >= _required_tokens(config)).alias("trigger")
    )


def _hits(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Return matching window pairs and their `shift` for all alignments containing a trigger.

    Only triggers are joined on hash alone. Other windows are also joined on the document position
    implied by a trigger match.
    """
    trigger = F.col("trigger")
    shift = F.col("start") - F.col("item_start")
    size_bytes = index.select(estimate_table_bytes()).first()[0]
    trigger_hits = (
        LookupTable(index.filter(trigger), "hash", size_bytes)
        .join(windows)
        .withColumn("shift", shift)
    )
    alignment_keys = trigger_hits.select(
        "doc_id", "version", "item", "shift"
    ).distinct()
    non_triggers = index.filter(~trigger)
    join_keys = ["doc_id", "version", "start", "hash"]
    expected_windows = LookupTable(non_triggers, "item", size_bytes).join(
        alignment_keys
    )
    probes = expected_windows.withColumn("start", F.col("item_start") + F.col("shift"))
    candidates = LookupTable(non_triggers.select("hash"), "hash", size_bytes).join(
        windows, "left_semi"
    )
    return trigger_hits.unionByName(
        probes.join(candidates.dropDuplicates(join_keys), join_keys)
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a blocked Bloom filter of the index (one 64-bit word per hash)."""
    word_index = pmod("hash", lit(_BLOOM_FILTER_WORDS))
    mask = expr(
        " | ".join(f"shiftleft(1L, int(hash >> {shift}))" for shift in (40, 46, 52))
    )
    bloom_filter = index.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    joined = windows.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word"
    )
    return joined.filter(F.col("bits").bitwiseAND(mask) == mask)


def _alignments(hits: DataFrame) -> DataFrame:
    """Count matched tokens and check slot consistency per document, item and shift."""
    tokens = hits.select("*", posexplode("slots").alias("offset", "slot"))
    offset, slot = F.col("offset"), F.col("slot")
    position = F.col("item_start") + offset
    binding = struct(
        struct(slot, F.col("item_values")[offset].alias("value")).alias("old"),
        F.lower(F.col("values")[offset]).alias("new"),
    )
    aligned = tokens.groupBy("doc_id", "version", "item", "item_tokens", "shift").agg(
        size(collect_set(position)).alias("matched_tokens"),
        size(collect_set(when(F.col("verbatim"), position))).alias("verbatim_tokens"),
        F.min("start").alias("first_token"),
        collect_set(when(slot.isin(NUMBER, NAME, UNIT), binding)).alias("bindings"),
    )
    name_bindings = F.filter("bindings", lambda x: x["old"]["slot"] == NAME)
    is_consistent = _all_distinct(F.col("bindings.old")) & _all_distinct(
        name_bindings["new"]
    )
    return aligned.withColumn("consistent", is_consistent)


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
