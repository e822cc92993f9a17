"""Tests for suffix arrays against naive sorting, and substring dedup against a sliding window."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import queries
from moodmill.llm.dedup.induced_sorting import permuted_common_prefixes, suffix_array
from moodmill.llm.dedup.repeated_strings import remove_repeated_strings
from moodmill.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, prose


def brute_force_deduplicate_substrings(texts: dict, width: int) -> dict:
    """Return the retained bytes and the number of removed spans for each document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        dup_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                dup_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        retained = bytes(
            byte for byte, is_dup in zip(data, dup_mask, strict=True) if not is_dup
        )
        result[doc_id] = retained, (b"\0" + dup_mask).count(b"\0\1")
    return result


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    symbols = [*pattern * repeats, 0]
    suffixes = suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert permuted_common_prefixes(np.array(symbols), suffixes)[suffixes].tolist() == [
        0,
        *lcp,
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    passage = prose(60, 1)
    long_text = prose(30_000, 2)
    digits = "".join(rng.choices("0123456789", k=100))
    samples = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(n, 10 + n)} {passage} {prose(9, 60 + n)}" for n in range(30)),
        *[passage] * 3,
        long_text,
        long_text[:50_000] + "!" + long_text[50_000:],
        f"<{digits}>",
        f"[{digits}]",
        f"({digits[:99]})",
        digits[:50],
        digits[50:],
        "é" + digits[::-1],
        "©" + digits[::-1],
    ]
    return dict(
        zip(rng.sample(range(-(2**40), 2**40), len(samples)), samples, strict=True)
    )


@pytest.mark.parametrize(
    ("width", "max_anchor_segments"), [(100, 8192), (100, 2), (3, 50)]
)
def test_removes_exactly_the_duplicate_bytes(spark, texts, width, max_anchor_segments):
    docs = documents(spark, texts.values(), texts)
    actual = index_by_id(
        remove_repeated_strings(docs, width, max_anchor_segments=max_anchor_segments)
    )
    assert {
        key: (row.kept, row.n_spans) for key, row in actual.items()
    } == brute_force_deduplicate_substrings(texts, width)
    for row in actual.values():
        assert row.n_removed == sum(span.end - span.start for span in row.spans)
        assert row.n_bytes == row.n_removed + len(row.kept)


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: (
            len(texts[doc_id].encode()) - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, n_spans) in brute_force_deduplicate_substrings(
            texts, 100
        ).items()
    }
    actual = index_by_id(queries.suffix_array_dedup(spark, data_dir))
    assert {key: row[2:] for key, row in actual.items()} == expected


def test_suffix_array_sorts_long_input_with_large_buckets_and_runs():
    rng = random.Random(1)
    runs = (bytes([rng.randint(1, 3)]) * rng.randint(1, 9) for _ in range(500))
    text = b"".join(runs) * 3 + b"\0"
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(list(text))).tolist() == expected
