"""Helpers for joining runs (contiguous position ranges) to documents and removing duplicate spans.

Both substring operators emit first occurrences and treat everything else as duplicated. A passage
has only one first occurrence however often it repeats, so no join back to its copies is needed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    make_valid_utf8,
    shiftleft,
)

from moodmill.llm.common.batches import Batches, Columns, map_batches, slice_batches

Runs = tuple[np.ndarray, np.ndarray]

_SIZE_BITS = 32


def pack(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack each run into one integer, which is cheaper to shuffle than two and sorts by start."""
    return starts << _SIZE_BITS | sizes


def pack_position(position: Column) -> Column:
    """Pack a single position as a run of length 1."""
    return shiftleft(position.cast("long"), _SIZE_BITS) + 1


def gaps(packed: np.ndarray, size: int) -> Runs:
    """Return the starts and ends of the maximal ranges in [0, size) not covered by any run.

    The packed runs must be disjoint.
    """
    starts, sizes = np.divmod(np.sort(packed), 1 << _SIZE_BITS)
    gap_starts = np.concatenate(([0], starts + sizes))
    gap_stops = np.concatenate((starts, [size]))
    non_empty = gap_starts < gap_stops
    return gap_starts[non_empty], gap_stops[non_empty]


def collect_by_document(runs: DataFrame) -> DataFrame:
    """Collect `run` values into one `runs` array per `doc_id`, bounded by the text's length."""
    # A document's runs are spread across partitions, so map-side aggregation would not help.
    return (
        runs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("run").alias("runs"))
    )


def join_to_texts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Left-join runs to texts, returning `doc_id`, binary `text` and possibly empty `runs`."""
    return texts.join(runs, "doc_id", "left").select(
        "doc_id",
        col("text").cast("binary").alias("text"),
        coalesce("runs", array().cast("array<long>")).alias("runs"),
    )


def texts_with_runs(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield the text and packed runs of each row in a batch of `join_to_texts` output."""
    for text, runs in zip(batch["text"].to_pylist(), batch["runs"], strict=True):
        yield text, runs.values.to_numpy()


def remove_spans(
    joined_df: DataFrame, find_spans: Callable[[np.ndarray, int], Runs]
) -> DataFrame:
    """Remove the byte ranges returned by `find_spans(runs, len(text))` from each text.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans`, the removed `spans` (byte offsets, end
    exclusive), the `kept` bytes, and their decoded `text`, with split characters replaced by U+FFFD.
    """

    def remove_from_text(text: bytes, runs: np.ndarray) -> tuple:
        starts, stops = (bounds.tolist() for bounds in find_spans(runs, len(text)))
        kept = b"".join(
            text[a:b] for a, b in zip([0, *stops], [*starts, len(text)], strict=True)
        )
        spans = list(zip(starts, stops, strict=True))
        return len(text), len(text) - len(kept), len(spans), spans, kept

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            rows = [
                remove_from_text(text, runs) for text, runs in texts_with_runs(batch)
            ]
            yield batch["doc_id"], *zip(*rows, strict=True)

    schema = (
        "doc_id long, n_bytes long, n_removed long, n_spans long, "
        "spans array<struct<start: long, end: long>>, kept binary"
    )
    result = map_batches(joined_df, process_batches, schema)
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))
