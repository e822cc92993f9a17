"""Tests for SimHash fingerprints and near-duplicate pairs against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from moodmill import limits
from moodmill.llm import queries
from moodmill.llm.common.components import connected_components
from moodmill.llm.dedup.simhash import (
    build_chains,
    find_close_pairs,
    near_duplicate_texts,
)
from moodmill.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, components, documents, prose


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def groups(texts: dict) -> dict:
    hashes = {key: simhash(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    roots = components(hashes, edges)
    return {
        key: (key, f"{hashes[key]:016x}", root, root == key)
        for key, root in roots.items()
    }


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_every_close_pair_is_within_hamming_budgets_of_some_chain(distance):
    chains = list(build_chains(0, distance))
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & mask).bit_count() <= budget
                for budget, mask in enumerate(masks)
            )
            for masks in ([chain.key_mask, *chain.budget_masks] for chain in chains)
        )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 512), (2, 24), (3, 512)])
def test_finds_all_close_pairs_even_in_skewed_buckets(
    spark, configure, distance, max_bucket
):
    configure(limits.BROADCAST_BYTES.key, 1000)
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    clustered_hashes = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 150
    }
    hashes = dict(
        enumerate(clustered_hashes | {rng.getrandbits(64) for _ in range(100)})
    )
    df = spark.createDataFrame(
        enumerate(map(signed, hashes.values())), "node long, bits long"
    )
    distances = {
        (a, b): (hashes[a] ^ hashes[b]).bit_count() for a, b in combinations(hashes, 2)
    }
    expected = {pair for pair, hamming in distances.items() if hamming <= distance}
    assert set(find_close_pairs(df, distance, max_bucket).collect()) == expected


def test_connected_components_handles_paths_stars_and_cycles(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 140), 40)
    edges = [
        *((n, n + 1) for n in range(-20, 20)),
        *zip(shuffled, shuffled[1:], strict=False),
        *((2000, n) for n in range(1000, 2000)),
        *[(50, 50), (60, 61), (61, 60)],
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_case_texts_and_near_duplicates_match_brute_force(spark):
    base = prose(1500, 1)
    copies = [
        base,
        base,
        base.replace("a", "A"),
        *(f"{base} {prose(n, n)}" for n in range(1, 30)),
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *copies, prose(70_000, 2)]))
    actual = index_by_id(near_duplicate_texts(documents(spark, texts.values())))
    assert actual == groups(texts)
    assert any(
        row.fingerprint != actual[row.component_id].fingerprint
        for row in actual.values()
    )


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert index_by_id(queries.simhash_near_dedup(spark, data_dir)) == groups(texts)
