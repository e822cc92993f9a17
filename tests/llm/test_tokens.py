"""Tests for token counts against `tokenizers`, and for SentencePiece sampling and round trips."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from moodmill.llm import queries
from moodmill.llm.common.batches import Texts
from moodmill.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    get_tokenizer_path,
)
from moodmill.llm.tokens.counting import TokenCounter, count_tokens
from moodmill.llm.tokens.piece_model import PieceModel
from moodmill.llm.tokens.pieces import decode_pieces, encode_pieces, sample_ids
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 2024; they'll WE'RE x's 's",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s></s><unk><0x41>",
    "  leading, trailing and ▁marked▁ spaces  ",
    "e \u0301 \u1100\u1161 ﬁ",
    "x" * 5000,
    " " * 3000,
    prose(200_000, 1),
]


@pytest.fixture(scope="module")
def pieces():
    return PieceModel.from_file(get_tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    alphabet = [chr(code) for code in [*range(0x3000), *range(0x1F000, 0x1FB00)]] + [
        " "
    ] * 3000
    texts = [*TEXTS, *("".join(rng.choices(alphabet, k=60)) for _ in range(500))]
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    counts_df = count_tokens(
        documents(spark, texts), TokenCounter.from_file(get_tokenizer_path(name))
    )
    for row in counts_df.collect():
        n_tokens = len(reference.encode(row.text or "", add_special_tokens=False))
        assert row[2:] == (len((row.text or "").encode()), n_tokens, n_tokens > 2048)


def test_vocabulary_entry_unreachable_by_bpe_merges_is_not_counted_as_one_token(
    tmp_path,
):
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c bc ab abc".split())
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    counter = TokenCounter.from_file(str(tmp_path / "tiny.json"))
    assert counter.whole == {"a", "b", "c", "bc", "ab"}
    assert counter.count(b"abc ab") == 3


def test_token_count_query_matches_reference_tokenizer(spark, data_dir):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    actual = index_by_id(queries.token_counts(spark, data_dir))
    assert {key: row.n_tokens for key, row in actual.items()} == {
        row.doc_id: len(reference.encode(row.text, add_special_tokens=False))
        for row in read_table(spark, data_dir, "documents").collect()
    }


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_sampled_segmentations_follow_expected_distribution(pieces, alpha):
    ids = {pieces.spellings[i]: i for i in np.flatnonzero(pieces.ordinary)}

    def list_paths(rest: bytes) -> list[tuple]:
        prefix_lens = [size for size in range(1, len(rest) + 1) if rest[:size] in ids]
        return (
            [
                (ids[rest[:n]], *tail)
                for n in prefix_lens
                for tail in list_paths(rest[n:])
            ]
            if rest
            else [()]
        )

    scores = alpha * pieces.log_probabilities
    weights = {
        path: math.exp(scores[list(path)].sum()) for path in list_paths(b" then a")
    }
    draws = 40_000
    sampled = sample_ids(
        pieces, Texts.of(pa.array(["then a"] * draws)), np.arange(draws), alpha
    )
    observed = Counter(map(tuple, sampled.to_pylist()))
    assert set(observed) <= set(weights)
    for path, weight in weights.items():
        expected = draws * weight / sum(weights.values())
        assert abs(observed[path] - expected) <= 5 * math.sqrt(expected) + 1


@pytest.mark.parametrize(
    "before", ["7" * 1021, "漢" * 340 + "7"], ids=["digits", "ideographs"]
)
def test_long_text_without_spaces_does_not_force_split_inside_piece(pieces, before):
    def get_unsplit_rate(prefix: str) -> float:
        texts = Texts.of(pa.array([f"{prefix}then"] * 1000))
        sampled = sample_ids(pieces, texts, np.arange(1000), 0.5).to_pylist()
        return np.mean([pieces.spellings[ids[-1]] == b"then" for ids in sampled])

    assert (
        0.1 < get_unsplit_rate(before) == pytest.approx(get_unsplit_rate("7"), abs=0.08)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=4))
def test_arbitrary_text_round_trips_exactly(pieces, texts):
    ids = sample_ids(pieces, Texts.of(pa.array(texts)), np.arange(len(texts)), 0.1)
    assert [text.decode() for text in pieces.decode(ids).to_pylist()] == texts


def test_edge_case_texts_round_trip_through_decode_pieces_and_sentencepiece(
    spark, pieces
):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(documents(spark, TEXTS), pieces)
    expected = {key: text or "" for key, text in enumerate(TEXTS)}
    assert dict(decode_pieces(encoded, pieces).collect()) == expected
    for row in encoded.collect():
        assert reference.decode(row.ids) == expected[row.doc_id]
        assert row.round_trip and row.n_pieces == len(row.ids)


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, pieces):
    docs = documents(spark, [prose(300, 1)] * 6 + EDGE_CASE_TEXTS)
    baseline = index_by_id(encode_pieces(docs, pieces))
    assert (
        index_by_id(encode_pieces(docs.orderBy(docs.doc_id.desc()).coalesce(1), pieces))
        == baseline
    )
    assert baseline[0].ids != baseline[1].ids
    assert index_by_id(encode_pieces(docs, pieces, seed=1))[0].ids != baseline[0].ids


def test_decode_skips_invalid_ids_and_replaces_truncated_utf8(spark, pieces):
    word_id = pieces.spellings.index(b" the")
    lead_byte_id = int(pieces.byte_ids[0xC3])
    rows = [
        None,
        [],
        [1, word_id, None, -5, 2**40, 99_999, word_id, 2],
        [word_id, lead_byte_id],
    ]
    encoded = spark.createDataFrame(enumerate(rows), "doc_id long, ids array<long>")
    expected = ["", "", "the the", "the\N{REPLACEMENT CHARACTER}"]
    assert sorted(decode_pieces(encoded, pieces).collect()) == [*enumerate(expected)]
    assert decode_pieces(encoded.limit(0), pieces).collect() == []


def test_sampling_query_round_trips_every_document(spark, data_dir, pieces):
    decoded = decode_pieces(queries.sentencepiece_sampling(spark, data_dir), pieces)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    assert sorted(decoded.collect()) == sorted(docs.collect())
