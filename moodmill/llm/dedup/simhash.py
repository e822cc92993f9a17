"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is
a segment from which every chain of l consecutive segments differs in at most l * d / m bits. The
longest chain whose distance budget is below one bit must match exactly, so it is the join key.
Longer chains prune the candidate pairs before the full 64-bit Hamming distance is computed.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, count, islice
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    from_json,
    inline,
    lit,
    lower,
    lpad,
    struct,
)

from moodmill.llm.common.batches import Batches, Columns, map_batches, slice_batches
from moodmill.llm.common.components import connected_components
from moodmill.llm.common.frames import TempTables, prepare_corpus, settle
from moodmill.operators.lookup import LookupTable, salted_join

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_MAX_DISTANCE = 7
_RINGS = (
    "map<string, array<struct<chain: int, key_mask: long, budget_masks: array<long>>>>"
)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for shingles in batched(
        map(b" ".join, zip(*shifted, strict=False)), _SHINGLE_BATCH_SIZE
    ):
        hashes = b"".join(
            [xxhash.xxh64_digest(shingle, _HASH_SEED) for shingle in shingles]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket: int = 512,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within `max_distance` bits.

    Returns `doc_id`, `fingerprint` (16 hex digits), `component_id` (the smallest id in the cluster)
    and `kept` (whether `doc_id` equals `component_id`).

    Null texts and texts with no words have fingerprint 0, so they cluster together. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Empty input
    produces empty output.

    Texts are read once and never shuffled, and fingerprints are deduplicated before the search.
    `max_bucket` limits the work per join key without affecting the result; see `find_close_pairs`.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].to_pylist()
            yield batch["doc_id"], [fingerprint(text, shingle_words) for text in texts]

    texts = prepare_corpus(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )
    doc_hashes = settle(
        map_batches(texts, fingerprint_batches, "doc_id long, bits long")
    )
    unique_hashes = settle(
        doc_hashes.groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_close_pairs(unique_hashes, max_distance, max_bucket)
    )
    clusters = unique_hashes.join(components, "node", "left").select(
        "bits", coalesce("component_id", "node").alias("component_id")
    )
    return salted_join(doc_hashes, clusters, "bits").select(
        "doc_id",
        lower(lpad(F.hex("bits"), _BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        (col("doc_id") == col("component_id")).alias("kept"),
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Find all `node` pairs `a < b` whose `bits` are within Hamming distance `max_distance`.

    The input `bits` must be distinct. The output may contain duplicate pairs.

    Buckets with more than `max_bucket` fingerprints are split instead of joined. Their members share
    the key bits, so a smaller ring is built from the remaining bits. This extends the keys until
    every bucket is within the limit, whether it was oversized due to near-duplicates or data volume.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE or max_bucket < 2**max_distance:
        raise ValueError(
            f"need max_distance in 0..{_MAX_DISTANCE}, max_bucket >= 2**max_distance"
        )
    pending = fingerprints.select("node", "bits", lit(0).cast("long").alias("agreed"))
    matched_masks, pairs = [0], None
    with TempTables() as temp_tables:
        while matched_masks:
            entries = _bucket_entries(pending, matched_masks, max_distance)
            bucket_sizes = entries.groupBy("bucket", "key_mask").count()
            oversized = temp_tables.settle(
                bucket_sizes.filter(col("count") > max_bucket)
            )
            hot_buckets = LookupTable(oversized.select("bucket"), "bucket")
            new_pairs = _pairs_in_buckets(
                hot_buckets.join(entries, "left_anti"), max_distance
            )
            pairs = new_pairs if pairs is None else pairs.union(new_pairs)
            # Safe to collect: the number of masks is bounded by the ring layout, not the data size.
            matched_masks = oversized.agg(collect_set("key_mask")).first()[0]
            if matched_masks:
                to_split = hot_buckets.join(entries, "left_semi").select(
                    "node", "bits", "key_mask"
                )
                pending = temp_tables.settle(
                    to_split.distinct().toDF("node", "bits", "agreed")
                )
        return settle(pairs)


class Chain(NamedTuple):
    """Masks for one chain: `key_mask` allows no differing bits, `budget_masks[i]` up to i + 1."""

    key_mask: int
    budget_masks: list[int]


def build_chains(matched_mask: int, max_distance: int) -> Iterator[Chain]:
    """Yield one chain per starting segment of the ring of bits not set in `matched_mask`."""
    free_bits = [-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in range(_BITS)]
    free_bits = [bit for bit in free_bits if not bit & matched_mask]
    m = min(3 * max_distance + 1, len(free_bits))
    ring = [
        sum(free_bits[i * len(free_bits) // m : (i + 1) * len(free_bits) // m])
        for i in range(m)
    ]
    for start in range(m):
        prefixes = list(accumulate(ring[start:] + ring[:start], initial=0))
        longest = {
            length * max_distance // m: mask for length, mask in enumerate(prefixes)
        }
        yield Chain(
            matched_mask | longest[0],
            [longest[bits] for bits in range(1, max_distance)],
        )


def _bucket_entries(
    pending: DataFrame, matched_masks: Sequence[int], distance: int
) -> DataFrame:
    """Explode each fingerprint into one row per chain in its ring, with a (chain, key) `bucket`."""
    chain_ids = count()
    rings = {
        mask: [
            {"chain": next(chain_ids), **chain._asdict()}
            for chain in build_chains(mask, distance)
        ]
        for mask in sorted(matched_masks)
    }
    ring = from_json(lit(json.dumps(rings)), _RINGS)[col("agreed").cast("string")]
    key = col("bits").bitwiseAND(col("key_mask")).alias("key")
    return pending.select("*", inline(ring)).withColumn("bucket", struct("chain", key))


def _pairs_in_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.select("bucket.*", col("node").alias("a"), "bits", "budget_masks")
    right = entries.select(
        "bucket.*", col("node").alias("b"), col("bits").alias("other")
    )
    diff_bits = col("bits").bitwiseXOR(col("other"))

    def is_within_budget(budget: int) -> Column:
        return (
            bit_count(diff_bits.bitwiseAND(col("budget_masks")[budget - 1])) <= budget
        )

    is_candidate = col("a") < col("b")
    for budget in range(1, max_distance):
        is_candidate &= is_within_budget(budget)
    is_close = is_candidate & (bit_count(diff_bits) <= max_distance)
    return left.join(right, ["chain", "key"]).filter(is_close).select("a", "b")
