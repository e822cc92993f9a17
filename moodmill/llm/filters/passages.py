"""Split texts into passages and extract a vocabulary-free feature vector for each."""

from typing import NamedTuple

import numpy as np

from moodmill.llm.common import arrays
from moodmill.llm.common.batches import Texts

PASSAGE_WORDS = 48

_MAX_WORD_LENGTH = 32
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_NUM_SUMMARY_FEATURES = 4

NUM_FEATURES = 256 + _WORD_LENGTHS + _WORD_BUCKETS + _NUM_SUMMARY_FEATURES


class Bags(NamedTuple):
    """Concatenated passage features for a batch of documents, and the passage count of each."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags of the documents at the given indices."""
        sizes = self.sizes[doc_indices]
        passage_ids = arrays.concat_ranges(
            arrays.sizes_to_offsets(self.sizes)[doc_indices], sizes
        )
        return Bags(self.features[passage_ids], sizes)


def passage_bags(texts: Texts) -> Bags:
    """Split each text evenly into passages of up to 48 words and compute their features.

    Features are the distributions of bytes, word lengths and hashed words, the passage length, and
    three repetition rates: consecutive duplicate words, duplicate words within the passage, and
    duplicate bigrams within the text. An empty text produces one empty passage.
    """
    is_space = texts.data <= ord(" ")
    is_boundary = np.concatenate(([True], is_space[:-1] & ~is_space[1:], [False]))
    is_boundary[texts.offsets] = True
    bounds = arrays.subdivide_boundaries(
        np.flatnonzero(is_boundary), texts.data, _MAX_WORD_LENGTH
    )
    hashes = arrays.word_hashes(texts.data, bounds[:-1], bounds[1:])
    lengths = np.diff(bounds)

    doc_idx = texts.owners(bounds[:-1])
    word_counts = np.bincount(doc_idx, minlength=len(texts.offsets) - 1)
    sizes = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    word_idx = arrays.concat_ranges(np.zeros_like(word_counts), word_counts)
    passage_ids = (
        arrays.sizes_to_offsets(sizes)[doc_idx]
        + word_idx * sizes[doc_idx] // word_counts[doc_idx]
    )
    num_passages = sizes.sum()

    def frequencies(groups: np.ndarray, values: np.ndarray, bins: int) -> np.ndarray:
        counts = np.bincount(
            groups * bins + values, minlength=num_passages * bins
        ).reshape(num_passages, bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    prev_hashes = np.where(word_idx > 0, np.roll(hashes, 1), 0)
    duplicate_flags = [
        hashes == prev_hashes,
        _is_duplicate_in_group(hashes, passage_ids),
        _is_duplicate_in_group(arrays.mix64(prev_hashes) + hashes, doc_idx),
    ]
    columns = [
        np.sqrt(frequencies(np.repeat(passage_ids, lengths), texts.data, 256)),
        np.sqrt(
            frequencies(
                passage_ids, np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            )
        ),
        np.sqrt(
            frequencies(
                passage_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
            )
        ),
        *(frequencies(passage_ids, flags, 2)[:, 1] for flags in duplicate_flags),
        np.bincount(passage_ids, minlength=num_passages) / PASSAGE_WORDS,
    ]
    return Bags(np.column_stack(columns), sizes)


def _is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once in their group."""
    keys = hashes + groups.astype(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
