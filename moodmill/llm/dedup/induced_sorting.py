"""Suffix array and longest common prefix (LCP) construction for a single shard.

Both public functions take an integer array terminated by a unique 0 sentinel.
"""

import numpy as np

from moodmill.llm.common.arrays import sizes_to_offsets, concat_ranges

_EMPTY_SLOT = 0
# Average bucket size at which a vectorized scan becomes faster than a per-suffix loop.
_LARGE_BUCKET_SIZE = 256


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009).

    A suffix is *S-type* if it sorts before the next one and *L-type* otherwise. An S-type suffix
    preceded by an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two
    scans induce the order of the rest.
    """
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type)

    partially_sorted = buckets.induce(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
    ranks = _name_substrings(symbols, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = suffix_array(ranks)
    return buckets.induce(lms_positions[order])


def permuted_common_prefixes(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the PLCP array: each suffix's LCP length with its sorted predecessor, in text order.

    Symbols are compared only where the two suffixes are preceded by different symbols. Elsewhere
    the value is one less than at the previous position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    active = np.flatnonzero(
        symbols[positions[:-1] - 1] != symbols[predecessors[:-1] - 1]
    )
    prefix_len = 0
    while len(active):
        active = active[
            symbols[active + prefix_len] == symbols[predecessors[active] + prefix_len]
        ]
        prefix_len += 1
        match_ends[active] += 1
    return np.maximum.accumulate(match_ends) - positions


def _classify(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols is classified by the next symbol."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign a dense rank to each LMS substring, given their sorted `order`."""
    starts = lms_positions[order]
    sizes = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = sizes[1:] != sizes[:-1]
    same_size = np.flatnonzero(~differs)
    if len(same_size):
        positions = concat_ranges(starts[same_size], sizes[same_size])
        next_positions = positions + np.repeat(
            starts[same_size + 1] - starts[same_size], sizes[same_size]
        )
        mismatches = symbols[positions] != symbols[next_positions]
        differs[same_size] = np.logical_or.reduceat(
            mismatches, sizes_to_offsets(sizes[same_size])[:-1]
        )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = sizes_to_offsets(differs)
    return ranks


class _Buckets:
    """Suffix array buckets: one contiguous range for each leading symbol."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self._symbols = symbols
        self._sizes = np.bincount(symbols)
        # The bucket of the preceding suffix at each position, or 0 if the other scan handles it.
        # The S-type scan runs right to left, so it numbers the buckets in reverse.
        self._larger_before = np.roll(symbols * ~is_s_type, 1)
        self._smaller_before = np.roll((len(self._sizes) - symbols) * is_s_type, 1)
        self._smaller_before[_EMPTY_SLOT] = 0

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Place sorted LMS suffixes at the ends of their buckets and induce the remaining ones."""
        first_symbols = self._symbols[sorted_lms]
        offsets = sizes_to_offsets(self._sizes)
        from_end = np.cumsum(np.bincount(first_symbols))[first_symbols] - np.arange(
            len(sorted_lms)
        )
        suffixes = np.full(len(self._symbols), _EMPTY_SLOT, np.int64)
        suffixes[offsets[1:][first_symbols] - from_end] = sorted_lms
        has_large_buckets = len(suffixes) >= _LARGE_BUCKET_SIZE * np.count_nonzero(
            self._sizes
        )
        scan = _scan_by_bucket if has_large_buckets else _scan_by_suffix
        scan(suffixes, self._larger_before, offsets)
        scan(
            suffixes[::-1],
            self._smaller_before,
            np.append(0, sizes_to_offsets(self._sizes[::-1])),
        )
        return suffixes


def _scan_by_suffix(
    suffixes: np.ndarray, before: np.ndarray, offsets: np.ndarray
) -> None:
    """For each suffix scanned, append the preceding suffix to its bucket to be scanned later."""
    slots = memoryview(suffixes)
    buckets = memoryview(before)
    heads = offsets.tolist()
    for start in slots:
        if bucket := buckets[start]:
            slots[heads[bucket]] = start - 1
            heads[bucket] += 1


def _scan_by_bucket(
    suffixes: np.ndarray, before: np.ndarray, offsets: np.ndarray
) -> None:
    """Run a vectorized `_scan_by_suffix`, processing all pending suffixes of a bucket at once."""
    heads = offsets[:-1].copy()
    for bucket in np.flatnonzero(np.diff(offsets)):
        cursor = offsets[bucket]
        while cursor < offsets[bucket + 1]:
            # Once a bucket has stopped growing, the rest of it was filled before the scan.
            stop = heads[bucket] if cursor < heads[bucket] else offsets[bucket + 1]
            starts, cursor = suffixes[cursor:stop], stop
            target_buckets = before[starts]
            counts = np.bincount(target_buckets, minlength=len(heads))
            order = np.argsort(target_buckets, kind="stable")[counts[0] :]
            counts[0] = 0
            suffixes[concat_ranges(heads, counts)] = starts[order] - 1
            heads += counts
