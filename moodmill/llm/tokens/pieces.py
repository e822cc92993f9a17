"""Reproducible, lossless SentencePiece subword sampling (Kudo, 2018)."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from moodmill.llm.common import arrays
from moodmill.llm.common.batches import (
    Batches,
    Columns,
    Texts,
    map_batches,
    slice_batches,
)
from moodmill.llm.common.frames import select_id_and_text
from moodmill.llm.tokens.lattice import Lattice
from moodmill.llm.tokens.piece_model import PieceModel

_LATTICE_BYTES = 2**20
_MAX_WORD_LENGTH = 1024
_IDS_PER_BATCH = 2**20


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample one segmentation per text, weighted by its probability ** `alpha`.

    Returns `doc_id`, the piece `ids`, `n_pieces` and `round_trip`, which is true if the ids decode
    to the original text. Texts are not normalised, and unknown characters fall back to bytes.

    Sampling depends only on the seed, row id and text, so it is deterministic across task retries
    and repartitioning; use a new seed for each epoch. Duplicate rows are kept and segmented
    identically, and null is a valid id. A null or empty text has no pieces. Long texts are never
    truncated; a split is forced only after 1,024 bytes with no guaranteed piece boundary, such as
    a run of one repeated letter. Empty input produces empty output.

    No shuffle is needed, and the broadcast size is bounded by the vocabulary.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary())
            ids = sample_ids(
                broadcast_model.value, Texts.of(texts), batch["key"].to_numpy(), alpha
            )
            round_trip = pc.equal(broadcast_model.value.decode(ids), texts)
            yield batch["doc_id"], ids, ids.value_lengths(), round_trip

    key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("string"))
    df = select_id_and_text(docs, id_col, text_col).withColumn("key", key)
    schema = (
        f"doc_id {df.dtypes[0][1]}, ids array<int>, n_pieces long, round_trip boolean"
    )
    return map_batches(df, encode_batches, schema)


def decode_pieces(
    encoded: DataFrame, model: PieceModel, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row of piece ids, returning `doc_id` and `text`.

    A null list is treated as empty. Null, control and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD. Duplicate rows are kept, and empty input produces empty output.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(replace(model))

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in arrays.size_bounded_slices(
                batch["ids"].offsets.to_numpy(), _IDS_PER_BATCH
            ):
                yield batch["doc_id"][chunk], broadcast_model.value.decode(
                    batch["ids"][chunk]
                )

    ids = col(ids_col).try_cast("array<int>").alias("ids")
    df = encoded.select(col(id_col).alias("doc_id"), ids)
    decoded = map_batches(df, decode_batches, f"doc_id {df.dtypes[0][1]}, text binary")
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def sample_ids(
    model: PieceModel, texts: Texts, keys: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample one list of piece ids per text, seeded by its key.

    No piece spans a word and the following space, so a text's lattice is a chain of word lattices.
    Forward filtering runs once per distinct word, and each occurrence is sampled independently.
    """
    texts = _add_prefix(texts, model.prefix)
    bounds = _find_word_boundaries(model, texts)
    text_idx = texts.owners(bounds[:-1])
    seeds = arrays.mix64(keys)[text_idx] + (
        bounds[:-1] - texts.offsets[text_idx]
    ).astype(np.uint64)

    piece_ids = np.empty(len(texts.data), np.int32)
    all_words = Texts(texts.data, bounds).to_arrow()
    for chunk in arrays.size_bounded_slices(bounds, _LATTICE_BYTES):
        words = all_words[chunk].dictionary_encode()
        start = bounds[chunk.start]
        lattice = Lattice(Texts.of(words.dictionary), model, alpha)
        word_idx = words.indices.to_numpy()
        ends = bounds[1:][chunk] - start
        piece_ids[start : bounds[chunk.stop]] = lattice.sample_backward(
            word_idx, ends, seeds[chunk]
        )
    ends = np.flatnonzero(piece_ids >= 0)
    list_offsets = np.searchsorted(ends, texts.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, piece_ids[ends])


def _find_word_boundaries(model: PieceModel, texts: Texts) -> np.ndarray:
    """Return word boundary offsets, splitting long words at positions that no piece spans."""
    is_space = texts.data == ord(" ")
    is_boundary = np.concatenate(([True], is_space[1:] & ~is_space[:-1], [False]))
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    long_word_idx = np.flatnonzero(np.diff(bounds) > _MAX_WORD_LENGTH)
    for start, stop in zip(
        bounds[long_word_idx], bounds[long_word_idx + 1], strict=True
    ):
        is_boundary[start + 1 : stop] = model.uncrossed(texts.data[start:stop])
    return arrays.subdivide_boundaries(
        np.flatnonzero(is_boundary), texts.data, _MAX_WORD_LENGTH
    )


def _add_prefix(texts: Texts, prefix: str) -> Texts:
    if not prefix:
        return texts
    is_non_empty = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][is_non_empty], ord(prefix))
    return Texts(data, texts.offsets + arrays.sizes_to_offsets(is_non_empty))
