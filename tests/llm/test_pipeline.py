"""Per-stage and end-to-end tests for the corpus pipeline."""

from functools import partial

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from moodmill import limits
from moodmill.llm.tables import PIECE_MODEL, SCHEMAS, read_table, get_tokenizer_path
from moodmill.llm.tokens.piece_model import PieceModel
from moodmill.llm.tokens.pieces import decode_pieces
from moodmill.sources.versions import VersionStore
from tests.helpers import collect_sorted_column
from tests.llm.support import prose, with_clashing_columns

# Fake credential for testing.
SECRET = 'token = "0123456789abcdef0123456789abcdef"'


def table(spark, id_text_pairs):
    rows = [
        (key, text, None, "web", text and len(text) or None)
        for key, text in id_text_pairs
    ]
    return with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))


def run_stage(stage, spark, data_dir, id_text_pairs) -> list:
    """Run a stage, assert it preserves all other columns, and return sorted (id, text) pairs."""
    result_df = stage(spark, table(spark, id_text_pairs), data_dir)
    rows = result_df.collect()
    output_pairs = [row[:2] for row in rows]
    expected_df = table(spark, output_pairs)
    assert result_df.dtypes == expected_df.dtypes and rows == expected_df.collect()
    return sorted(output_pairs, key=repr)


def test_quality_stage_filters_out_low_quality_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = docs.join(labels, "doc_id").select("doc_id", "text", "quality").collect()
    edge_cases = [(None, rows[0].text), (-1, None), (-2, "")]
    actual = run_stage(
        corpus_pipeline.keep_good_quality,
        spark,
        data_dir,
        [r[:2] for r in rows] + edge_cases,
    )
    assert sum((row[:2] in actual) == row.quality for row in rows) >= 0.97 * len(rows)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_dedup_stage_keeps_one_document_per_cluster(
    spark, data_dir, configure, broadcast_bytes
):
    configure(limits.BROADCAST_BYTES.key, broadcast_bytes)
    long, other = prose(9000, 1), prose(50, 2)
    rows = [
        (5, long),
        (2, long + " more"),
        (7, long),
        (3, other),
        (3, other),
        (None, "lost"),
    ]
    rows += [(8, None), (9, "")]
    actual = run_stage(corpus_pipeline.drop_near_duplicates, spark, data_dir, rows)
    assert actual == [(2, long + " more"), (3, other), (8, None)]


def test_drops_documents_containing_benchmark_items(spark, data_dir):
    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    clean = [(2, prose(50, 2)), (2, prose(50, 2)), (3, None), (4, "")]
    rows = [(1, f"{prose(9000, 1)} {benchmark_text}"), (None, benchmark_text), *clean]
    assert (
        run_stage(corpus_pipeline.drop_benchmark_leaks, spark, data_dir, rows) == clean
    )


def test_masks_secrets_without_dropping_rows(spark, data_dir):
    clean = [(2, prose(50, 2)), (2, prose(50, 2)), (3, None), (None, "")]
    actual = run_stage(
        corpus_pipeline.mask_secrets, spark, data_dir, [(1, f"é {SECRET} b"), *clean]
    )
    assert actual == [(1, 'é token = "[SECRET]" b'), *clean]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, table(spark, []), data_dir).collect() == []


def test_interrupted_run_resumes_from_uncommitted_stage(
    spark, data_dir, tmp_path, monkeypatch, fail_once, capsys
):
    stage_calls = []

    def keep_multiples(factor, spark, docs, sf_dir):
        stage_calls.append(factor)
        return docs.filter(docs.doc_id % factor == 0)

    stages = [(f"by_{factor}", partial(keep_multiples, factor)) for factor in (2, 3, 5)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    fail_once(VersionStore, "commit", call=2)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    corpus_pipeline.main(["--data", data_dir, "--out", str(tmp_path)])
    assert stage_calls == [2, 3, 3, 5]

    ids = collect_sorted_column(read_table(spark, data_dir, "documents"), "doc_id")
    expected = [key for key in ids if key % 30 == 0]
    stage_name, row_count, path = capsys.readouterr().out.splitlines()[-1].split("\t")
    assert (stage_name, int(row_count)) == ("by_5", len(expected))
    assert collect_sorted_column(spark.read.parquet(path), "doc_id") == expected
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run_with_checkpoints(spark, f"{data_dir}-other", str(tmp_path))


def test_end_to_end_run_produces_deduplicated_clean_texts(spark, data_dir):
    encoded = corpus_pipeline.run(spark, data_dir)
    assert encoded.filter(~col("round_trip")).isEmpty()
    model = PieceModel.from_file(get_tokenizer_path(PIECE_MODEL))
    texts = dict(decode_pieces(encoded, model).collect())
    inputs = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert (
        0.7 * len(inputs) < len(set(texts.values())) == len(texts) < 0.9 * len(inputs)
    )
    assert all(text == inputs[key] or "[SECRET]" in text for key, text in texts.items())
    corpus_text = "\0".join(texts.values())
    assert corpus_text.count('token = "') == corpus_text.count('token = "[SECRET]"') > 0
    benchmark = read_table(spark, data_dir, "benchmark").collect()
    assert not any(item.text in corpus_text for item in benchmark)
