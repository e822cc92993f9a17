"""Passage-level deduplication using content-defined chunking.

Chunk boundaries are placed at local maxima of the gear hash. Each boundary depends only on the
surrounding bytes, so an insertion changes only the chunks it touches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from moodmill.llm.common import arrays
from moodmill.llm.common.batches import Batches, Columns, map_batches, slice_batches
from moodmill.llm.common.frames import prepare_corpus, settle
from moodmill.llm.dedup import runs

# The 32-bit rolling hash is `(hash << 2) + _GEAR[byte]`, so it depends on the last 16 bytes only.
_GEAR = arrays.mix64(np.arange(256)).astype(np.uint32)
_GEAR_SHIFT, _GEAR_BYTES = 2, 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings.

    Boundaries are over `radius` bytes apart, twice that on average, and about `max_bytes` at most.
    """

    radius: int = 16
    max_bytes: int = 128

    def __post_init__(self):
        if not 4 <= self.radius <= self.max_bytes:
            raise ValueError("radius must lie between 4 and max_bytes")

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the start offset of each chunk of a UTF-8 text, followed by the text's length.

        Positions after whitespace take priority, to avoid splitting words where possible.
        """
        if not text:
            return np.zeros(1, np.int64)
        data = np.frombuffer(text, np.uint8)
        radius = self.radius
        padded_scores = np.zeros(len(data) + 2 * radius, np.uint32)
        scores = padded_scores[radius:-radius]
        scores[1:] = (
            gear_hashes(data[:-1]) >> 1
            | (data[:-1] <= ord(" ")).astype(np.uint32) << 31
        )
        scores[arrays.is_continuation(data)] = 0
        window_max = arrays.sliding_extreme(np.maximum, padded_scores, radius)
        peaks = np.flatnonzero(
            scores > np.maximum(window_max[: len(data)], window_max[radius + 1 :])
        )
        return arrays.subdivide_boundaries(
            np.concatenate(([0], peaks, [len(data)])), data, self.max_bytes
        )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash after each byte, by doubling instead of a per-byte loop."""
    hashes, width = _GEAR.take(data), 1
    while width < _GEAR_BYTES:
        hashes[width:] += hashes[:-width] << _GEAR_SHIFT * width
        width *= 2
    return hashes


def remove_repeated_chunks(
    docs: DataFrame,
    min_bytes: int = 100,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove chunks whose 128-bit digest occurs earlier, ordered by document id and position.

    Only runs of duplicate chunks totalling at least `min_bytes` are removed, which preserves common
    phrases. About one chunk at each end of a repeated passage is also kept, because it includes
    other text. Output columns match `runs.remove_spans`, and characters are never split.

    Null text is treated as empty, and empty text has no chunks. Rows with a null id are dropped,
    and only the greatest text is kept for each id. Empty input produces empty output.

    Digests are aggregated map-side before the shuffle, so frequent passages do not cause skew.
    """
    corpus = prepare_corpus(docs, id_col, text_col)
    first_occurrences = (
        _distinct_chunks(corpus, chunking)
        .groupBy("digest_high", "digest_low")
        .agg(F.min("doc_id").alias("doc_id"), min_by("run", "doc_id").alias("run"))
    )
    first_seen_by_doc = settle(
        runs.collect_by_document(first_occurrences.select("doc_id", "run"))
    )

    def find_duplicate_spans(first_seen_runs: np.ndarray, text_size: int) -> runs.Runs:
        starts, stops = runs.gaps(first_seen_runs, text_size)
        is_long_enough = stops - starts >= min_bytes
        return starts[is_long_enough], stops[is_long_enough]

    return runs.remove_spans(
        runs.join_to_texts(corpus, first_seen_by_doc), find_duplicate_spans
    )


def _distinct_chunks(corpus: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each document's distinct chunk digests, with the byte run where each first occurs."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            digests, first_runs, counts = [], [], []
            for text in batch["text"].to_pylist():
                boundaries = chunking.cuts(text)
                chunk_digests = [
                    xxhash.xxh3_128_digest(text[start:stop])
                    for start, stop in pairwise(boundaries.tolist())
                ]
                packed_runs = runs.pack(boundaries[:-1], np.diff(boundaries)).tolist()
                first_run_by_digest = dict(
                    zip(reversed(chunk_digests), reversed(packed_runs), strict=True)
                )
                digests += first_run_by_digest
                first_runs += first_run_by_digest.values()
                counts.append(len(first_run_by_digest))
            digest_high, digest_low = (
                np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            )
            yield digest_high, digest_low, np.repeat(
                batch["doc_id"].to_numpy(), counts
            ), first_runs

    binary_corpus = corpus.withColumn("text", col("text").cast("binary"))
    return map_batches(
        binary_corpus,
        process_batches,
        "digest_high long, digest_low long, doc_id long, run long",
    )
