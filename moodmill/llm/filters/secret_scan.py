"""Detect and mask credentials using regex patterns, plus a sequence tagger for what they miss."""

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from moodmill.llm.common.batches import Columns, Texts, map_text_slices
from moodmill.llm.common.frames import sanitize_text
from moodmill.llm.filters.crf import BEGIN, INSIDE, OUTSIDE, ChainField
from moodmill.llm.filters.secret_examples import Example, generate_synthetic_examples
from moodmill.llm.filters.secret_tokens import FEATURE_WIDTH, Tokens

MASK = "[SECRET]"
TAGGED = "tagged"

# Maps each kind to (regex that captures the secret, minimum length of the captured value).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_MIN_TAGGED_LENGTH = 6
_BACKGROUND_CHARS = 1000
_EPOCHS = 6


class Span(NamedTuple):
    """The kind and end-exclusive code point offsets of a match.

    For an assignment, `start` points to the keyword and the secret spans `value_start` to `end`.
    """

    kind: str
    start: int
    end: int
    value_start: int

    @property
    def value(self) -> tuple[int, int]:
        """The start and end offsets of the secret value."""
        return self.value_start, self.end


def fit_tagger(examples: Sequence[Example]) -> ChainField:
    """Train the token tagger on labelled examples, also labelling regex matches as secrets."""
    texts, labelled_spans, file_names = zip(*examples, strict=True)
    tokens = _tokenise(pa.array(texts), file_names)
    token_indices = np.flatnonzero(~tokens.is_border)
    starts, _ = tokens.code_points(token_indices, token_indices)
    bounds = np.searchsorted(tokens.owners[token_indices], np.arange(len(texts) + 1))
    tags = np.full(len(tokens.owners), OUTSIDE)
    for text, spans, low, high in zip(
        texts, labelled_spans, bounds, bounds[1:], strict=False
    ):
        for span in _merge_spans(
            [*spans, *(match.value for match in _pattern_spans(text))]
        ):
            first, stop = low + np.searchsorted(starts[low:high], span)
            span_indices = token_indices[first:stop]
            tags[span_indices], tags[span_indices[:1]] = INSIDE, BEGIN
    return ChainField.fit(
        np.stack(list(tokens.features())), tags, FEATURE_WIDTH, _EPOCHS
    )


def fit_tagger_to_corpus(
    docs: DataFrame,
    max_documents: int = 600,
    examples: int = 1800,
    seed: int = 0,
    text_col: str = "text",
) -> ChainField:
    """Train the tagger on an unlabelled corpus by injecting synthetic secrets and hard negatives.

    Up to `max_documents` distinct texts are sampled by hash, and a 1,000-character excerpt of each
    is used as background text. If the corpus is empty, only the built-in backgrounds are used.
    """
    text = col("text")
    text_hash = xxhash64(lit(seed), "text")
    start = pmod(text_hash, greatest(length(text) - _BACKGROUND_CHARS, lit(1))) + 1
    texts = docs.select(sanitize_text(text_col).alias("text")).withColumn(
        "draw", text_hash
    )
    sampled_hashes = (
        texts.select("draw").distinct().orderBy("draw").limit(max_documents)
    )
    excerpt = substring(text, start, _BACKGROUND_CHARS)
    excerpts = texts.join(broadcast(sampled_hashes), "draw").select(excerpt)
    backgrounds = sorted(excerpt for (excerpt,) in excerpts.distinct().collect())
    return fit_tagger(list(generate_synthetic_examples(backgrounds, examples, seed)))


def scan_secrets(
    docs: DataFrame,
    tagger: ChainField,
    text_col: str = "text",
    file_name_col: str | None = None,
) -> DataFrame:
    """Add `secrets` (an array of `Span`s) and `masked` (the text with secret values masked).

    Each regex in `PATTERNS` is matched left to right without overlap, then matches below its
    minimum length are dropped. The tagger adds "tagged" spans of at least six characters, unless
    the matched values already cover them; it never removes a regex match. Spans are sorted by start
    offset, then by kind.

    Null text has no secrets and stays null. Each text is tagged as one sequence, regardless of
    length. Duplicate rows are preserved, empty input yields empty output, and existing columns with
    these names are overwritten. No shuffle is required, and the broadcast tagger has a fixed size.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan_batch(texts: pa.Array, file_names: pa.Array) -> Columns:
        spans_by_row = find_secrets(
            broadcast_tagger.value, texts, file_names.to_pylist()
        )
        pairs = zip(texts, spans_by_row, strict=True)
        return spans_by_row, [
            _mask_spans(text.as_py(), spans) if spans else None for text, spans in pairs
        ]

    span_type = "struct<kind: string, start: long, end: long, value_start: long>"
    schema = f"secrets array<{span_type}>, masked string"
    file_name = (col(file_name_col) if file_name_col else lit(None)).cast("string")
    output_cols = map_text_slices(
        docs, scan_batch, schema, sanitize_text(text_col), file_name
    )
    return docs.withColumns(
        {**output_cols, "masked": coalesce(output_cols["masked"], text_col)}
    )


def find_secrets(
    tagger: ChainField, texts: pa.Array, file_names: Sequence[str | None]
) -> list[list[Span]]:
    """Return the secret spans in each text. See `scan_secrets` for the matching rules."""
    # Prefilter with Arrow's regex engine, which rejects non-matching texts much faster than `re`.
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    match_mask = pc.match_substring_regex(texts, combined_pattern)
    pairs = zip(texts, match_mask.to_pylist(), strict=True)
    spans_by_row = [
        _pattern_spans(text.as_py()) if has_match else [] for text, has_match in pairs
    ]
    covered_ranges = [
        _merge_spans(span.value for span in spans) for spans in spans_by_row
    ]

    tokens = _tokenise(texts, file_names)
    tags = tagger.decode(tokens.features(), tokens.is_border)
    continues_span = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    first_tokens = np.flatnonzero((tags != OUTSIDE) & ~continues_span)
    last_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(continues_span, -1))
    tagged_spans = np.column_stack(
        (tokens.owners[first_tokens], *tokens.code_points(first_tokens, last_tokens))
    )
    for row, start, end in tagged_spans.tolist():
        insert_index = bisect_right(
            covered_ranges[row], start, key=lambda span: span[0]
        )
        is_new = not insert_index or covered_ranges[row][insert_index - 1][1] < end
        if is_new and end - start >= _MIN_TAGGED_LENGTH:
            spans_by_row[row].append(Span(TAGGED, start, end, start))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _pattern_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def _tokenise(texts: pa.Array, file_names: Sequence[str | None]) -> Tokens:
    extensions = ((name or "").rpartition(".")[2].lower() for name in file_names)
    return Tokens(
        Texts.of(texts), np.array([zlib.crc32(ext.encode()) for ext in extensions])
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into a sorted list of disjoint spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    starts, ends = zip(*_merge_spans(span.value for span in spans), strict=True)
    return MASK.join(
        text[a:b] for a, b in zip((0, *ends), (*starts, len(text)), strict=True)
    )
