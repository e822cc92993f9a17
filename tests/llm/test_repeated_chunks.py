"""Tests for content-defined chunking, and for chunk deduplication against a set-based reference."""

from itertools import groupby, pairwise

import numpy as np

from moodmill.llm import queries
from moodmill.llm.dedup.repeated_chunks import (
    ChunkingConfig,
    gear_hashes,
    remove_repeated_chunks,
)
from moodmill.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, prose


def chunks(text: str | None) -> list[str]:
    data = (text or "").encode()
    return [
        data[start:end].decode() for start, end in pairwise(ChunkingConfig().cuts(data))
    ]


def brute_force_deduplicate_chunks(texts: dict) -> dict:
    seen, result = set(), {}

    def is_duplicate(chunk):
        return chunk in seen or bool(seen.add(chunk))

    for doc_id, text in sorted(texts.items()):
        spans = [
            (is_dup, "".join(run))
            for is_dup, run in groupby(chunks(text), is_duplicate)
        ]
        result[doc_id] = "".join(
            s for is_dup, s in spans if not is_dup or len(s.encode()) < 100
        )
    return result


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(prose(50, 1).encode(), np.uint8)
    expected, state = [], 0
    for position in range(len(data)):
        state = (
            (state << 2) + int(gear_hashes(data[position : position + 1])[0])
        ) % 2**32
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_chunks_reconstruct_text_and_respect_size_limit():
    for text in [*EDGE_CASE_TEXTS, prose(3000, 1)]:
        assert "".join(chunks(text)) == (text or "")
        assert all(
            0 < len(chunk.encode()) <= ChunkingConfig().max_bytes + 3
            for chunk in chunks(text)
        )


def test_insertion_changes_only_nearby_chunks():
    text = prose(2000, 1)
    before = chunks(text)
    after = chunks(f"{text[:900]}x{text[900:]}")
    assert len(set(before) - set(after)) <= 3 < len(before)


def test_removes_shifted_duplicate_passages_and_preserves_clean_documents(spark):
    passages = [prose(51, seed) for seed in range(200)]
    clean = [
        f"{prose(40, 1000 + n)} {p} {prose(40, 2000 + n)}"
        for n, p in enumerate(passages)
    ]
    shifted = [
        f"{prose(n, 3000 + n)} {p} {prose(30, 4000 + n)}"
        for n, p in enumerate(passages)
    ]
    texts = dict(
        enumerate([*clean, *shifted, *EDGE_CASE_TEXTS, *[prose(200_000, 5000)] * 2])
    )
    actual = index_by_id(remove_repeated_chunks(documents(spark, texts.values())))
    assert {
        key: row.text for key, row in actual.items()
    } == brute_force_deduplicate_chunks(texts)
    for n, passage in enumerate(passages):
        assert actual[n].n_removed == 0
        assert 100 <= actual[len(clean) + n].n_removed <= len(passage.encode()) + 2
    assert actual[len(texts) - 1].text == ""


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    actual = index_by_id(queries.substring_dedup(spark, data_dir))
    assert {
        key: row.text for key, row in actual.items()
    } == brute_force_deduplicate_chunks(texts)
