"""Tests for the subspace similarity join against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from moodmill import limits
from moodmill.llm import queries
from moodmill.llm.dedup import embeddings
from moodmill.llm.dedup.embeddings import JoinLayout, near_duplicate_vectors
from moodmill.llm.tables import read_table
from tests.llm.support import index_by_id, components

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(rows, min_cosine: float) -> dict:
    valid_vectors = [
        (key, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for key, vector, label in rows
        if label is not None and vector and None not in vector
        if all(map(math.isfinite, vector)) and any(vector)
    ]
    edges = [
        (a, b)
        for (a, u, group_a), (b, v, group_b) in combinations(valid_vectors, 2)
        if group_a == group_b and u @ v >= min_cosine
    ]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = components([row[0] for row in rows], edges)
    return {
        key: (key, degree[key], root, root == key)
        for key, root in component_ids.items()
    }


@pytest.fixture(scope="module")
def rows():
    """Build clusters around the cosine threshold, exact duplicates, and unmatched vectors."""
    rng = np.random.default_rng(1)
    samples = []
    for dims, size, label in [
        (12, 150, 0),
        (12, 40, 1),
        (3, 30, 0),
        *[(12, 4, 0)] * 40,
    ]:
        centroid = rng.standard_normal(dims)
        noise = (
            rng.standard_normal((size, dims))
            * 0.14
            * np.linalg.norm(centroid)
            / dims**0.5
        )
        samples += [(vector.tolist(), label) for vector in centroid + noise]
    first = samples[0][0]
    samples += [(first, 0)] * 20 + [(first, 1), (first, None), (first, None)]
    samples += [
        ([value * scale for value in first], 0) for scale in (1e200, 1e-200, -1.0)
    ]
    invalid_vectors = [[value, *first[1:]] for value in (None, math.nan, math.inf)]
    samples += [(vector, 0) for vector in [None, [], [0.0] * 12, *invalid_vectors] * 2]
    keys = (rng.permutation(len(samples)) - 99).tolist()
    return [(key, *row) for key, row in zip(keys, samples, strict=True)]


@pytest.mark.parametrize(
    "layout", [JoinLayout(), JoinLayout(block_dims=4, cell_rows=50)]
)
def test_clusters_match_brute_force_with_and_without_grids_and_tiles(
    spark, rows, layout
):
    actual = index_by_id(
        near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), layout=layout)
    )
    assert actual == brute_force_clusters(rows, 0.98)
    assert len({row.n_links for row in actual.values()}) > 20


def test_clusters_match_brute_force_with_broadcast_disabled(spark, rows, configure):
    configure(limits.BROADCAST_BYTES.key, 0)
    actual = near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), layout=JoinLayout(4, 50)
    )
    assert index_by_id(actual) == brute_force_clusters(rows, 0.98)


def test_large_near_duplicate_cluster_skips_intra_cluster_comparisons(
    spark, rows, monkeypatch
):
    noisy = np.array(rows[0][1]) + np.random.default_rng(2).normal(0, 0.003, (900, 12))
    cluster = [
        (1000 + n, vec, 0) for n, vec in enumerate([*noisy.tolist(), noisy[0].tolist()])
    ]
    original_search = embeddings._search
    diagonal_row_counts = []

    def search_spy(tiles, *args):
        assert tiles.filter("node >= 1000 and ball = 0").isEmpty()
        diagonal_row_counts.append(tiles.filter("node >= 1000 and low = high").count())
        return original_search(tiles, *args)

    monkeypatch.setattr(embeddings, "_search", search_spy)
    vectors = spark.createDataFrame(rows + cluster, SCHEMA)
    actual = near_duplicate_vectors(
        vectors, layout=JoinLayout(cell_rows=200, sample_rows=100)
    )
    assert index_by_id(actual) == brute_force_clusters(rows + cluster, 0.98)
    assert diagonal_row_counts[0] < len(cluster) / 2


def test_compares_all_vectors_without_label_column(spark, rows):
    actual = near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), 0.9, label_col=None
    )
    assert index_by_id(actual) == brute_force_clusters(
        [(key, vector, 0) for key, vector, _ in rows], 0.9
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        read_table(spark, data_dir, "embeddings").collect(), 0.98
    )
    assert index_by_id(queries.embedding_near_dedup(spark, data_dir)) == expected
