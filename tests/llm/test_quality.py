"""Tests for the quality classifier: gradients, attention weights, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import when

from moodmill.llm import queries
from moodmill.llm.common.batches import Texts
from moodmill.llm.filters.attention import AttentionNetwork
from moodmill.llm.filters.passages import PASSAGE_WORDS, Bags, passage_bags
from moodmill.llm.filters.quality import fit_quality, is_held_out, score_quality
from moodmill.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, prose


def make_passage_bags(texts) -> Bags:
    return passage_bags(Texts.of(pa.array([text or "" for text in texts])))


def make_text_with_bad_passage(seed: int, bad_index: int) -> str:
    """Build a text of eight synthetic passages, deliberately corrupting the one at `bad_index`."""
    passages = [prose(PASSAGE_WORDS, 100 * seed + n) for n in range(8)]
    passages[bad_index] = passages[bad_index].replace(" ", "$$ ")
    return " ".join(passages)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bags = Bags(rng.normal(size=(9, 5)), np.array([4, 1, 4]))
    labels = np.array([1.0, 0, 0])
    untrained = AttentionNetwork.fit(bags, labels, steps=0, seed=0)
    network = AttentionNetwork(
        *(rng.normal(0, 0.4, param.shape) for param in untrained)
    )

    def loss(model: AttentionNetwork) -> float:
        return -np.log(np.abs(1 - labels - model.forward(bags).scores)).mean()

    for name, grad in network.gradient(bags, labels)._asdict().items():
        eps = 1e-6 * rng.normal(size=grad.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s}) for s in (eps, -eps)
        )
        assert (loss(plus) - loss(minus)) / 2 == pytest.approx(
            (grad * eps).sum(), rel=1e-4
        )


def test_attention_learns_to_locate_bad_passage_from_document_labels():
    texts = [make_text_with_bad_passage(n, n % 8) for n in range(40)] + [
        prose(384, n) for n in range(40)
    ]
    network = AttentionNetwork.fit(
        make_passage_bags(texts), np.repeat([0.0, 1.0], 40), steps=200, seed=0
    )
    result = network.forward(
        make_passage_bags([make_text_with_bad_passage(99, 7), prose(384, 99)])
    )
    assert result.scores[0] < 0.1 and result.scores[1] > 0.9
    assert result.attention[7] > 0.5 and result.attention[:8].sum() == pytest.approx(1)


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, prose(500, 1), prose(500, 1)]
    unbatched_features = np.concatenate(
        [make_passage_bags([text]).features for text in texts]
    )
    assert np.array_equal(make_passage_bags(texts).features, unbatched_features)


def test_fit_ignores_invalid_labels_and_respects_sample_limits(spark, monkeypatch):
    docs = documents(spark, [prose(100, n) for n in range(30)] + [prose(9000, 1)])
    rows = [
        *((n, n % 2) for n in range(31)),
        (0, 0),
        (None, 1),
        (5, None),
        (6, 7),
        (99, 1),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    monkeypatch.setattr(
        AttentionNetwork, "fit", lambda bags, labels, *_: (bags.sizes, labels)
    )
    bag_sizes, train_labels = fit_quality(docs.union(docs), labels, max_passages=100)
    assert bag_sizes.tolist() == [3] * 30 and train_labels.tolist() == [0, 1] * 15
    assert len(fit_quality(docs, labels, max_documents=7)[0]) == 7


def test_all_scores_are_one_half_without_labels(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(200_000, 1)])
    network = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert set(score_quality(docs, network).select("score", "predicted").collect()) == {
        (0.5, 1)
    }


def test_held_out_accuracy_is_high_without_label_leakage(spark, data_dir, tmp_path):
    actual = index_by_id(queries.quality_classifier(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % key) % 3 == 1)
        for key, row in actual.items()
    )
    labels = read_table(spark, data_dir, "labels")
    for quality in (0, 1):
        rows = [
            actual[row.doc_id]
            for row in labels.filter(labels.quality == quality).collect()
        ]
        assert (
            np.mean([row.predicted == quality for row in rows if row.held_out]) >= 0.9
        )

    flipped = when(is_held_out(labels.doc_id), 1 - labels.quality).otherwise(
        labels.quality
    )
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, data_dir, "documents").drop("lang", "source")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun = index_by_id(queries.quality_classifier(spark, str(tmp_path)))
    assert all(
        rerun[key].score == pytest.approx(row.score) for key, row in actual.items()
    )
