"""Tokenisation and feature extraction for the secret tagger.

A token is a run of letters and digits, or any other single visible character. A *value* is a run
of tokens not split by whitespace, quotes, brackets or separators, such as `sk-ab12_Cd`.
"""

import string
from collections.abc import Iterator

import numpy as np

from moodmill.llm.common import arrays
from moodmill.llm.common.batches import Texts

_SLOT_BITS = 13
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_NUM_FEATURE_KINDS = len(_NEIGHBOUR_OFFSETS) + 11

FEATURE_WIDTH = _NUM_FEATURE_KINDS << _SLOT_BITS

# 0xFF never occurs in UTF-8. Padding texts with it keeps context windows out of adjacent texts.
_BORDER_BYTE, _BORDER_TOKENS = 0xFF, 4

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _SYMBOL, _SEPARATOR = (
    1 << bit for bit in range(7)
)
_WORD = _LOWER | _UPPER | _DIGIT | _FOREIGN

# Bins for lengths and for the number of transitions between lowercase, uppercase and digits.
_BIN_LOOKUP = np.searchsorted([0, 1, 2, 3, 5, 7, 11, 15, 19, 27, 39], np.arange(41))
_DENSITY_BINS = 12


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    for characters, flags in [
        (string.punctuation, _SYMBOL),
        ("\"'`()[]{}<>,;:=", _SEPARATOR),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
        (string.digits, _DIGIT),
    ]:
        classes[list(characters.encode())] = flags
    classes[0x80:], classes[_BORDER_BYTE] = _FOREIGN | _LOWER, _SEPARATOR
    return classes


_CLASSES = _byte_classes()
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Tokens:
    """A flat token sequence for a batch of texts, with border tokens as padding around each text."""

    def __init__(self, texts: Texts, file_types: np.ndarray):
        border_offsets = np.repeat(texts.offsets, _BORDER_TOKENS)
        self._data = np.insert(texts.data, border_offsets, _BORDER_BYTE)
        self._text_starts = texts.offsets[:-1] + _BORDER_TOKENS * np.arange(
            1, len(texts.offsets)
        )
        self._continuations = np.flatnonzero(arrays.is_continuation(self._data))
        self._file_types = file_types

        self._classes = _CLASSES.take(self._data)
        in_word = self._classes & _WORD > 0
        is_visible = self._classes > 0
        is_boundary = np.concatenate(([True], ~(in_word[1:] & in_word[:-1]), [True]))
        self._starts = np.flatnonzero(is_visible & is_boundary[:-1])
        self._stops = np.flatnonzero(is_visible & is_boundary[1:]) + 1
        self.is_border = self._data[self._starts] == _BORDER_BYTE
        bounds = np.concatenate(([0], self._text_starts[1:], [len(self._data)]))
        self.owners = Texts(self._data, bounds).owners(self._starts)

    def code_points(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges to start and end code point offsets within their texts."""
        text_starts = self._text_starts[self.owners[first_tokens]]
        byte_offsets = np.stack(
            (text_starts, self._starts[first_tokens], self._stops[last_tokens])
        )
        base_offsets, starts, stops = byte_offsets - np.searchsorted(
            self._continuations, byte_offsets
        )
        return starts - base_offsets, stops - base_offsets

    def features(self) -> Iterator[np.ndarray]:
        """For each feature kind, yield the tokens' hashed feature indices in [0, `FEATURE_WIDTH`)."""
        for kind, codes in zip(range(_NUM_FEATURE_KINDS), self._codes(), strict=True):
            slots = codes.astype(np.uint32) * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS
            yield slots | kind << _SLOT_BITS

    def _codes(self) -> Iterator[np.ndarray]:
        starts = self._starts
        stops = self._stops
        classes = self._classes
        token_hashes = arrays.word_hashes(
            _LOWERCASE_TABLE.take(self._data), starts, stops
        ).astype(np.uint32)
        yield from (np.roll(token_hashes, -offset) for offset in _NEIGHBOUR_OFFSETS)

        token_flags = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
        is_word = token_flags & _WORD > 0
        first_bytes = self._data[starts].astype(np.int32)
        cum_transitions = arrays.sizes_to_offsets(
            np.diff(classes & (_LOWER | _UPPER | _DIGIT)) != 0
        )

        def encode_shapes(
            flags: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            transition_bin = _BIN_LOOKUP.take(
                cum_transitions[right - 1] - cum_transitions[left], mode="clip"
            )
            length_bin = _BIN_LOOKUP.take(right - left, mode="clip")
            return (flags << 8 | length_bin << 4 | transition_bin).astype(np.int32)

        token_shape = np.where(
            is_word, encode_shapes(token_flags, starts, stops), -first_bytes
        )
        is_adjacent = starts == np.roll(stops, 1)
        coarse_shape = (
            np.where(is_word, token_flags, -first_bytes) * 4
            + is_adjacent * 2
            + np.roll(is_adjacent, -1)
        )
        coarse_shape[self.is_border] = 0
        yield from (token_shape, coarse_shape)
        yield from (
            np.roll(token_shape, shift) * 4 + coarse_shape % 4 for shift in (1, -1)
        )

        is_separator = token_flags & _SEPARATOR > 0
        is_value_start = ~is_adjacent | is_separator | np.roll(is_separator, 1)
        first_tokens = np.flatnonzero(is_value_start)
        value_ids = np.cumsum(is_value_start) - 1
        last_tokens = np.append(first_tokens[1:], len(starts)) - 1
        value_shape = encode_shapes(
            np.bitwise_or.reduceat(token_flags, first_tokens),
            starts[first_tokens],
            stops[last_tokens],
        )
        last_word_index = np.maximum.accumulate(
            (is_word | self.is_border) * np.arange(len(starts))
        )
        prev_word_hash = token_hashes[last_word_index[first_tokens - 1]]
        yield value_shape[value_ids]
        yield (value_shape & 0xFF)[value_ids]
        yield token_hashes[first_tokens][value_ids]
        yield (prev_word_hash + is_separator[first_tokens])[value_ids]
        yield (prev_word_hash + (value_shape >> 8 & (_DIGIT | _SEPARATOR)))[value_ids]

        # Separator density and the file extension both indicate the file type.
        separator_counts = np.bincount(self.owners, is_separator & ~self.is_border)
        token_counts = np.bincount(self.owners, ~self.is_border)
        density = (
            _DENSITY_BINS * separator_counts // np.maximum(token_counts, 1)
        ).astype(int)
        yield density[self.owners] << 8 | token_flags
        yield self._file_types[self.owners] + token_flags
