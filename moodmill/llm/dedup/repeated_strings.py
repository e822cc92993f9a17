"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer, the smallest hash of
its n-grams, so identical windows have identical anchors. A *segment* is a run of consecutive
windows that share an anchor. Partitioning segments by anchor puts all copies of a window in the
same suffix array, so no cross-shard comparison is needed.
"""

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    sequence,
    struct,
    substring,
)

from moodmill.llm.common import arrays
from moodmill.llm.common.batches import (
    Batches,
    Columns,
    Texts,
    map_batches,
    slice_batches,
)
from moodmill.llm.common.frames import TempTables, prepare_corpus, settle
from moodmill.llm.dedup import runs
from moodmill.llm.dedup.induced_sorting import permuted_common_prefixes, suffix_array
from moodmill.operators.lookup import LookupTable

_BYTE_HASHES = arrays.mix64(np.arange(256))
_WINDOWS_PER_BLOCK = 2**15
_SHARD_BYTES = 2**18
_SEGMENT_CACHE_SIZE = 2**18

# Shard alphabet: 0 is the final sentinel, 1 terminates a segment, and byte values start at 2.
_SEGMENT_END, _FIRST_BYTE = 1, 2


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_anchor_segments: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier.

    Occurrences are ordered by document id, then by offset. Matches may overlap, never span
    documents, and are evaluated against the original input. Hashes are used only for partitioning;
    bytes are compared before anything is removed. Output columns match `runs.remove_spans`.

    Null text is treated as empty, and text shorter than `min_bytes` is kept intact. Rows with a
    null id are dropped, and only the greatest text is kept for each id. Empty input produces empty
    output.

    `max_anchor_segments` bounds the memory used per shard. Segments of hot anchors above this limit
    are exploded into windows and distributed across all tasks, with the same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = prepare_corpus(docs, id_col, text_col)
    with TempTables() as temp_tables:
        unique_runs = temp_tables.settle(
            runs.collect_by_document(_unique_segments(corpus, min_bytes))
        )
        segments = temp_tables.settle(
            _candidate_segments(runs.join_to_texts(corpus, unique_runs), min_bytes)
        )
        anchor_counts = segments.groupBy("anchor").count()
        over_limit = anchor_counts.filter(col("count") > max_anchor_segments).select(
            "anchor"
        )
        hot_anchors = LookupTable(temp_tables.settle(over_limit), "anchor")
        first_occurrences = _earliest_by_suffix_arrays(
            hot_anchors.join(segments, "left_anti"), min_bytes
        ).union(_earliest_by_window(hot_anchors.join(segments, "left_semi"), min_bytes))
        grouped_runs = unique_runs.union(
            runs.collect_by_document(first_occurrences)
        ).groupBy("doc_id")
        first_seen_by_doc = settle(
            grouped_runs.agg(flatten(collect_list("runs")).alias("runs"))
        )

    def find_duplicate_spans(first_seen_runs: np.ndarray, text_size: int) -> runs.Runs:
        starts, stops = runs.gaps(first_seen_runs, text_size - min_bytes + 1)
        stops = stops + min_bytes - 1
        merge_indices = np.flatnonzero(starts[1:] <= stops[:-1])
        return np.delete(starts, merge_indices + 1), np.delete(stops, merge_indices)

    return runs.remove_spans(
        runs.join_to_texts(corpus, first_seen_by_doc), find_duplicate_spans
    )


class _Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset in the text, window count and anchor."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def _split_into_segments(texts: Texts, window_size: int) -> _Segments:
    """Group the windows of each text into segments."""
    num_windows = len(texts.data) - window_size + 1
    if num_windows <= 0:
        return _Segments(*np.zeros((4, 0), np.int64))
    block_starts = range(0, num_windows, _WINDOWS_PER_BLOCK)
    blocks = [
        _anchor_changes(texts.data, block_start, window_size)
        for block_start in block_starts
    ]
    starts, anchor_positions, anchors = map(np.concatenate, zip(*blocks, strict=True))
    is_new_anchor = np.diff(anchor_positions, prepend=-1) > 0
    starts, text_indices, anchors = (
        starts[is_new_anchor],
        texts.owners(anchor_positions[is_new_anchor]),
        anchors[is_new_anchor],
    )
    stops = np.minimum(
        np.append(starts[1:], num_windows),
        texts.offsets[text_indices + 1] - window_size + 1,
    )
    starts = np.maximum(starts, texts.offsets[text_indices])
    columns = (
        text_indices,
        starts - texts.offsets[text_indices],
        stops - starts,
        anchors,
    )
    return _Segments(*(column[starts < stops] for column in columns))


def _anchor_changes(
    data: np.ndarray, block_start: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window start, anchor position and anchor hash at each anchor change in a block."""
    hashes = _BYTE_HASHES.take(
        data[block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1]
    )
    ngram_size = 1
    while 4 * ngram_size <= window_size:
        hashes = (
            hashes[:-ngram_size]
            * (_BYTE_HASHES[ngram_size.bit_length()] | np.uint64(1))
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    hashes = hashes.view(np.int64)
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    position_mask = (1 << (_WINDOWS_PER_BLOCK + window_size).bit_length()) - 1
    packed_hashes = hashes & ~position_mask | np.arange(len(hashes))
    minimizers = arrays.sliding_extreme(
        np.minimum, packed_hashes, window_size - ngram_size + 1
    )
    changes = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
    anchor_positions = minimizers[changes] & position_mask
    return (
        block_start + changes,
        block_start + anchor_positions,
        hashes[anchor_positions],
    )


def _unique_segments(corpus: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of windows that cannot repeat, as their anchor occurs once in the corpus."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            segments = _split_into_segments(Texts.of(batch["text"]), window_size)
            anchors, first_indices, counts = np.unique(
                segments.anchors, return_index=True, return_counts=True
            )
            packed_runs = np.where(
                counts == 1,
                runs.pack(segments.starts, segments.sizes)[first_indices],
                0,
            )
            yield anchors, batch["doc_id"].to_numpy()[
                segments.owners[first_indices]
            ], packed_runs

    anchors = map_batches(corpus, process_batches, "anchor long, doc_id long, run long")
    anchor_stats = anchors.groupBy("anchor").agg(
        count("*").alias("uses"),
        F.min("doc_id").alias("doc_id"),
        F.min("run").alias("run"),
    )
    return anchor_stats.filter((col("uses") == 1) & (col("run") != 0)).select(
        "doc_id", "run"
    )


def _candidate_segments(corpus_with_runs: DataFrame, window_size: int) -> DataFrame:
    """Return the non-unique segments with their bytes, skipping later copies seen within a task."""

    def iter_candidate_spans(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        doc_ids = batch["doc_id"].to_pylist()
        for doc_id, (text, unique_runs) in zip(
            doc_ids, runs.texts_with_runs(batch), strict=True
        ):
            starts, stops = runs.gaps(unique_runs, len(text) - window_size + 1)
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True):
                yield doc_id, start, text[start : stop + window_size - 1]

    def process_batches(batches: Batches) -> Iterator[Columns]:
        seen: dict[bytes, tuple[int, int]] = {}
        for batch in slice_batches(batches, "text"):
            spans, rows = list(iter_candidate_spans(batch)), []
            segments = _split_into_segments(
                Texts.of(pa.array([span[2] for span in spans], pa.binary())),
                window_size,
            )
            for span_index, start, size, anchor in zip(
                *map(memoryview, segments), strict=True
            ):
                doc_id, offset, span_bytes = spans[span_index]
                content = span_bytes[start : start + size + window_size - 1]
                location = doc_id, offset + start
                if location <= seen.get(content, location):
                    seen[content] = location
                    rows.append((anchor, *location, content))
            if len(seen) > _SEGMENT_CACHE_SIZE:
                seen.clear()
            if rows:
                yield list(zip(*rows, strict=True))

    return map_batches(
        corpus_with_runs,
        process_batches,
        "anchor long, doc_id long, start long, content binary",
    )


def _earliest_by_suffix_arrays(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of first-occurrence windows, using one suffix array per shard."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for candidates, singletons in _build_shards(rows):
            if candidates:
                doc_ids, starts, contents = zip(*candidates, strict=True)
                segment_indices, run_offsets, sizes = _first_windows(
                    Texts.of(pa.array(contents)), window_size
                )
                yield np.array(doc_ids)[segment_indices], runs.pack(
                    np.array(starts)[segment_indices] + run_offsets, sizes
                )
            if singletons:
                doc_ids, starts, sizes = np.array(singletons).T
                yield doc_ids, runs.pack(starts, sizes - window_size + 1)

    sorted_segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    return map_batches(sorted_segments, process_batches, "doc_id long, run long")


def _build_shards(rows: Iterable[tuple]) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """Pack segments into shards without splitting an anchor, keeping only the first of duplicates.

    If an anchor has only one distinct segment, no other suffix can share a window with it. These
    singletons are yielded in a second list, with their length instead of their bytes.
    """
    candidates, singletons, shard_bytes = [], [], 0
    for _, segments in itertools.groupby(rows, itemgetter(0)):
        first_locations = {}
        for _, doc_id, start, content in segments:
            first_locations.setdefault(content, (doc_id, start))
        if len(first_locations) == 1:
            singletons += [
                (*location, len(content))
                for content, location in first_locations.items()
            ]
        else:
            candidates += [
                (*location, content) for content, location in first_locations.items()
            ]
            shard_bytes += sum(map(len, first_locations))
        if shard_bytes + len(singletons) >= _SHARD_BYTES:
            yield candidates, singletons
            candidates, singletons, shard_bytes = [], [], 0
    yield candidates, singletons


def _first_windows(segments: Texts, window_size: int) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and size of a shard's runs of first-occurrence windows."""
    symbols = segments.data.astype(np.uint16) + _FIRST_BYTE
    symbols = np.append(
        np.insert(symbols, segments.offsets[1:], _SEGMENT_END), np.uint16(0)
    )
    shard = Texts(symbols, segments.offsets + np.arange(len(segments.offsets)))

    suffixes = suffix_array(symbols)
    group_starts = np.flatnonzero(
        permuted_common_prefixes(symbols, suffixes)[suffixes] < window_size
    )
    is_first, is_window = np.zeros((2, len(symbols)), bool)
    is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    is_window[
        arrays.concat_ranges(
            shard.offsets[:-1], np.diff(segments.offsets) - window_size + 1
        )
    ] = True
    starts, stops = arrays.true_runs(is_first & is_window)
    segment_indices = shard.owners(starts)
    return segment_indices, starts - shard.offsets[segment_indices], stops - starts


def _earliest_by_window(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the first occurrence of each window by grouping on its content, for hot anchors."""
    window_offsets = explode(sequence(lit(0), length("content") - window_size))
    windows = segments.withColumn("shift", window_offsets).select(
        substring("content", col("shift") + 1, window_size).alias("content"),
        "doc_id",
        runs.pack_position(col("start") + col("shift")).alias("run"),
    )
    first_occurrences = windows.groupBy("content").agg(
        F.min(struct("doc_id", "run")).alias("place")
    )
    return first_occurrences.select("place.*")
