"""Tests for benchmark decontamination: verbatim leaks, re-parameterised leaks and near misses."""

import pytest
from pyspark.sql.functions import array_join, lit

from moodmill import limits
from moodmill.llm import queries
from moodmill.llm.filters import decontamination
from moodmill.llm.filters.decontamination import find_leaks, flag_contaminated, template
from moodmill.llm.tables import read_table
from tests.helpers import group_rows
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, prose

# Synthetic questions written for these tests.
QUESTION_TEMPLATE = "{a} rides {x} {unit} with {b}, then {a} rides {y} {unit} more. How far beyond {x} did {a} get?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(a="Alice", b="Bob", x=12, y=5, unit="km")
SHORT_QUESTION = "what colour is a ripe lemon"
NUMERIC_QUESTION = "Add 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233 and 377."
LONG_TEXT = prose(60, 1)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        ORIGINAL_QUESTION,
        SHORT_QUESTION,
        NUMERIC_QUESTION,
        LONG_TEXT,
        "too short",
        "",
        None,
    ]
    rows = [*enumerate(items), (0, ORIGINAL_QUESTION), (None, prose(20, 2))]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_template_replaces_numbers_names_and_units_with_placeholders(spark):
    tokens = lit(
        ["Émile", "ran", "3.5", "KM", "in", "HOURS", "m", "Twelve", "Miles", "A"]
    )
    assert spark.range(1).select(array_join(template(tokens), " ")).first()[0] == (
        "<name> ran <number> <unit> in hours m <number> <unit> a"
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_distinguishes_leaks_from_near_misses(
    spark, benchmark, configure, broadcast_bytes
):
    configure(limits.BROADCAST_BYTES.key, broadcast_bytes)
    variant = QUESTION_TEMPLATE.format(a="Zoë", b="Kim", x="1,200", y=7.5, unit="miles")
    cases = {
        ORIGINAL_QUESTION: (0, True),
        ORIGINAL_QUESTION.upper(): (0, True),
        ORIGINAL_QUESTION.lower().replace(" ", " |\n"): (0, True),
        variant: (0, False),
        variant.replace("7.5", "seven"): (0, False),
        variant.replace("then Zoë", "then Uma"): None,
        variant.replace("beyond 1,200", "beyond 3"): None,
        variant.replace("7.5 miles", "7.5 hours"): None,
        variant.replace("Kim", "Zoë"): None,
        SHORT_QUESTION: (1, True),
        SHORT_QUESTION.capitalize().replace("lemon", "Lemon"): (1, True),
        ORIGINAL_QUESTION.title(): (0, True),
        SHORT_QUESTION.replace("ripe", "green"): None,
        SHORT_QUESTION.replace("ripe", "Green"): None,
        NUMERIC_QUESTION: (2, True),
        "Add 9, 8, 7, 6, 5, 4, 3, 2, 1, 10, 11, 12 and 13.": None,
        " ".join(LONG_TEXT.split()[20:33]): (3, True),
        " ".join(LONG_TEXT.split()[20:32]): None,
        "too short": None,
        prose(20, 2): None,
    }
    texts = [
        f"{prose(n, 10 + n)} qq {case} qq {prose(20, 50 + n)}"
        for n, case in enumerate(cases)
    ]
    actual = index_by_id(
        find_leaks(documents(spark, [*texts, *EDGE_CASE_TEXTS]), benchmark)
    )
    expected = {n: leak for n, leak in enumerate(cases.values()) if leak}
    assert {
        doc_id: (row.item_id, row.verbatim) for doc_id, row in actual.items()
    } == expected
    assert (actual[3].first_token, actual[3].matched_tokens, actual[3].item_tokens) == (
        4,
        19,
        19,
    )


def test_multiword_value_matches_single_placeholder(spark):
    multiword = QUESTION_TEMPLATE.format(
        a="Mary Ann Lee", b="Jean-Luc", x="twenty-five", y="3/4", unit="miles"
    )
    cases = {
        ORIGINAL_QUESTION: [(0, True), (1, False)],
        multiword: [(0, False), (1, True)],
        multiword.lower(): [(1, True)],
        multiword.replace("twenty-five", "two hundred and six"): [
            (0, False),
            (1, False),
        ],
        multiword.replace("twenty-five", "1.5 million"): [(0, False), (1, False)],
        f"Question {ORIGINAL_QUESTION}": [(0, True), (1, False)],
        multiword.replace("then Mary Ann Lee", "then Uma Sue Ray"): [(1, False)],
        ORIGINAL_QUESTION.replace("Alice", "Uma Ray").replace(
            "then Uma Ray", "then Uma Kay"
        ): [],
        ORIGINAL_QUESTION.replace("Alice", "Uma Ray").replace("Bob", "Uma Ray"): [],
    }
    items_df = documents(spark, [ORIGINAL_QUESTION, multiword]).toDF("item_id", "text")
    leaks_df = find_leaks(documents(spark, cases), items_df).select(
        "doc_id", "item_id", "verbatim"
    )
    expected = [(n, *leak) for n, leaks in enumerate(cases.values()) for leak in leaks]
    assert sorted(leaks_df.collect()) == expected


def test_boilerplate_counts_towards_match_but_yields_no_candidates_alone(
    spark, monkeypatch
):
    boilerplate = "which of the following statements best describes the main idea of"
    items_df = documents(
        spark, [f"{boilerplate} {prose(9, n)}" for n in range(300)]
    ).toDF("item_id", "text")
    texts = [
        f"{boilerplate} {prose(2, 7)}",
        *(f"{boilerplate} qq {prose(9, n)}" for n in range(1000, 1300)),
    ]
    candidate_counts = []
    original_alignments = decontamination._alignments

    def alignments_spy(hits_df):
        candidate_counts.append(hits_df.where("doc_id > 0").count())
        return original_alignments(hits_df)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    assert find_leaks(documents(spark, texts), items_df).collect() == [
        (0, 7, 13, True, 20, 0)
    ]
    assert candidate_counts == [0]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_deduplicates_identical_matches_before_alignment(
    spark, monkeypatch, configure, broadcast_bytes
):
    configure(limits.BROADCAST_BYTES.key, broadcast_bytes)
    preamble = prose(16, 5)
    items = [f"{preamble} {prose(9, n)}" for n in range(100, 140)] + [ORIGINAL_QUESTION]
    variant = QUESTION_TEMPLATE.format(a="Zoë", b="Kim", x=3, y=7, unit="miles")
    split_preamble = " qq ".join(
        [" ".join(preamble.split()[:8]), " ".join(preamble.split()[8:])]
    )
    other_texts = [
        items[3],
        ORIGINAL_QUESTION,
        variant,
        variant.replace("then Zoë", "then Uma"),
        split_preamble,
    ]
    texts = [
        *(f"{prose(n, 1000 + n)} qq {preamble} qq" for n in range(300)),
        *other_texts,
        *other_texts,
    ]
    docs_df = documents(spark, texts)
    items_df = documents(spark, items).toDF("item_id", "text")
    leaks_by_doc = group_rows(
        find_leaks(docs_df, items_df).collect(), lambda leak: leak.doc_id
    )
    aligned_doc_counts = []
    original_alignments = decontamination._alignments

    def alignments_spy(hits_df):
        aligned_doc_counts.append(hits_df.select("doc_id").distinct().count())
        return original_alignments(hits_df)

    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)
    actual = index_by_id(flag_contaminated(docs_df, items_df))
    assert aligned_doc_counts == [1 + len(other_texts)] and len(actual) == len(texts)
    assert [actual[299 + n].n_items for n in range(6)] == [40, 40, 1, 1, 0, 0]
    for doc_id, row in actual.items():
        assert row.item_ids == sorted(leak.item_id for leak in leaks_by_doc[doc_id])
        assert row.n_reparameterised == sum(
            not leak.verbatim for leak in leaks_by_doc[doc_id]
        )


def test_returns_one_row_per_document_including_very_long_ones(spark, benchmark):
    texts = [
        f"{prose(150_000, 3)} {ORIGINAL_QUESTION} {SHORT_QUESTION} {ORIGINAL_QUESTION}",
        None,
        "clean",
    ]
    docs_df = documents(spark, texts * 2, [0, 1, 2] * 2)
    assert sorted(flag_contaminated(docs_df, benchmark).collect()) == [
        (0, True, 2, 0, [0, 1]),
        (1, False, 0, 0, []),
        (2, False, 0, 0, []),
    ]
    assert (
        not flag_contaminated(docs_df, benchmark.limit(0)).where("contaminated").count()
    )


def test_query_matches_substring_search_without_python_udfs(spark, data_dir):
    result_df = queries.benchmark_decontamination(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"):
        assert operator not in plan
    benchmark_rows = read_table(spark, data_dir, "benchmark").collect()
    items = [(item_id, text.upper()) for item_id, text in benchmark_rows]
    expected = {
        row.doc_id: [
            item_id
            for item_id, item_text in sorted(items)
            if item_text in row.text.upper()
        ]
        for row in read_table(spark, data_dir, "documents").collect()
    }
    assert any(expected.values())
    assert {
        doc_id: row.item_ids for doc_id, row in index_by_id(result_df).items()
    } == expected
