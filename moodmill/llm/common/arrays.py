"""NumPy utilities for ragged ranges, sliding windows and hashing."""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def size_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group consecutive items into slices up to `max_size`; a larger item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def subdivide_boundaries(
    boundaries: np.ndarray, utf8: np.ndarray, step: int
) -> np.ndarray:
    """Subdivide sorted boundaries about every `step` bytes, without splitting a character."""
    split_counts = np.maximum(np.diff(boundaries) - 1, 0) // step
    oversized = np.flatnonzero(split_counts)
    splits = np.repeat(
        boundaries[oversized], split_counts[oversized]
    ) + step * concat_ranges(np.ones_like(oversized), split_counts[oversized])
    for _ in range(3):
        splits -= is_continuation(utf8[splits])
    return np.insert(
        boundaries, np.repeat(oversized + 1, split_counts[oversized]), splits
    )


def is_continuation(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return utf8 & 0xC0 == 0x80


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window `np.minimum` or `np.maximum` by repeated doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 constants."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each non-empty word to 64 bits from its length and its first and last eight bytes."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = stops - starts
    excess_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
    prefixes = uint64_windows[starts] << excess_bits
    suffixes = uint64_windows[np.maximum(stops - 8, starts)] << excess_bits
    return mix64(mix64(prefixes) + suffixes + sizes.astype(np.uint64))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
