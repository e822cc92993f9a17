"""Tests for every operator on empty tables, duplicate and null ids, and column name collisions."""

from functools import partial

import pytest

from moodmill.llm.dedup.embeddings import near_duplicate_vectors
from moodmill.llm.dedup.repeated_chunks import remove_repeated_chunks
from moodmill.llm.dedup.repeated_strings import remove_repeated_strings
from moodmill.llm.dedup.simhash import near_duplicate_texts
from moodmill.llm.filters.decontamination import flag_contaminated
from moodmill.llm.filters.quality import fit_quality, score_quality
from moodmill.llm.filters.secret_scan import fit_tagger_to_corpus, scan_secrets
from moodmill.llm.pages.extraction import extract_main_text, general_extractor
from moodmill.llm.tables import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from moodmill.llm.tokens.counting import TokenCounter, count_tokens
from moodmill.llm.tokens.piece_model import PieceModel
from moodmill.llm.tokens.pieces import encode_pieces
from tests.llm.support import documents, prose, with_clashing_columns

TEXT = prose(60, 1)
ROWS = [(1, TEXT), (1, TEXT), (2, TEXT), (2, ""), (None, TEXT), (3, None), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        spark.createDataFrame(ROWS, "doc_id long, text string")
    )


@pytest.fixture(scope="module")
def operators(spark, docs):
    labels = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(9, TEXT)], "item_id long, text string")
    counter = TokenCounter.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return {
        "strings": remove_repeated_strings,
        "chunks": remove_repeated_chunks,
        "simhash": near_duplicate_texts,
        "leaks": partial(flag_contaminated, benchmark=with_clashing_columns(benchmark)),
        "pages": partial(extract_main_text, trees=general_extractor(), html_col="text"),
        "counts": partial(count_tokens, counter=counter),
        "pieces": partial(
            encode_pieces, model=PieceModel.from_file(get_tokenizer_path(PIECE_MODEL))
        ),
        "quality": partial(score_quality, network=fit_quality(docs, labels, steps=20)),
        "secrets": partial(
            scan_secrets, tagger=fit_tagger_to_corpus(docs.limit(0), examples=60)
        ),
    }


@pytest.mark.parametrize("name", ["strings", "chunks", "simhash", "leaks"])
def test_cross_document_operators_return_one_row_per_id(spark, docs, operators, name):
    clean_df = documents(spark, [TEXT, TEXT, ""], [1, 2, 3])
    assert sorted(operators[name](docs).collect()) == sorted(
        operators[name](clean_df).collect()
    )
    assert operators[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["pages", "counts", "pieces", "quality", "secrets"])
def test_row_wise_operators_preserve_all_rows_without_shuffle(docs, operators, name):
    baseline_df = operators[name](docs.select("doc_id", "text"))
    rows = baseline_df.collect()
    assert [row.doc_id for row in rows] == [key for key, _ in ROWS] and rows[0] == rows[
        1
    ]
    assert operators[name](docs).select(baseline_df.columns).collect() == rows
    assert operators[name](docs.limit(0)).collect() == []
    plan = baseline_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("Arrow") == 1


def test_vector_dedup_returns_one_row_per_id(spark):
    unit_x = [1.0, 0.0]
    rows = [
        (1, unit_x, 0),
        (1, unit_x, 0),
        (2, [2.0, 0.1], 0),
        (2, None, 0),
        (None, unit_x, 0),
    ]
    vectors = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    actual = near_duplicate_vectors(with_clashing_columns(vectors))
    assert sorted(actual.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []
