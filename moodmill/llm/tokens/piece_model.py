"""Array-backed SentencePiece vocabulary for matching pieces in text and decoding piece ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from moodmill.llm.common.arrays import is_continuation, sizes_to_offsets
from moodmill.llm.common.batches import Texts

_SPACE_MARK = "▁"
_DEAD_END, _ROOT = 0, 1
# The trie branches on nibbles instead of bytes, making its transition table eight times smaller.
_HALF_BYTES = 16


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Bytes and log probability per piece id, a mask of normal pieces, and the byte fallback ids.

    `prefix` is the dummy prefix the model prepends to every text: a space or the empty string.
    """

    spellings: list[bytes]
    log_probabilities: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray
    prefix: str

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model with byte fallback from a local file.

        Unigram models provide piece probabilities. BPE models only provide ranks, so their
        probabilities are derived from the ranks using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = range(len(processor))
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode without loss"
            )
        type_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_normal = ~np.any([check(list(ids)) for check in type_checks], axis=0)
        piece_bytes = [
            (
                processor.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
                if is_normal[i]
                else b""
            )
            for i in ids
        ]
        for byte, i in enumerate(byte_ids):
            piece_bytes[i] = bytes([byte])

        scores = np.array(processor.get_score(list(ids)))
        if (scores == np.rint(scores)).all():
            ranked_ids = np.argsort(np.where(is_normal, -scores, np.inf), kind="stable")
            weights = 1 / (1 + np.argsort(ranked_ids))
            scores = np.log(weights / weights.sum())
        prefix = (
            " "
            if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
            else ""
        )
        return cls(piece_bytes, scores, is_normal, byte_ids, prefix)

    def matches(self, words: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Match pieces within words, yielding `(length, last byte positions, ids)` per length."""
        transitions, piece_by_state = self._trie
        positions = np.arange(len(words.data))
        is_word_end = np.zeros(len(positions), bool)
        is_word_end[words.offsets[1:] - 1] = True
        states, length = np.full(len(positions), _ROOT), 0
        while len(positions):
            for nibble in divmod(words.data[positions], _HALF_BYTES):
                states = transitions.take(states * _HALF_BYTES + nibble)
            piece_ids = piece_by_state[states]
            length = length + 1
            yield length, positions[piece_ids >= 0], piece_ids[piece_ids >= 0]
            is_active = (states != _DEAD_END) & ~is_word_end[positions]
            states = states[is_active]
            positions = positions[is_active] + 1

    def uncrossed(self, utf8: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries that no piece or UTF-8 character can span."""
        return ~self._neighbours[utf8[:-1], utf8[1:]] & ~is_continuation(utf8[1:])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping null, control and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.spellings)
        pieces = Texts.of(
            self._table.take(
                np.where((0 <= flat_ids) & (flat_ids < empty_id), flat_ids, empty_id)
            )
        )
        list_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = Texts(pieces.data, pieces.offsets[list_offsets]).to_arrow()
        without_prefix = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), without_prefix, texts)

    @cached_property
    def _table(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.large_binary())

    @cached_property
    def _neighbours(self) -> np.ndarray:
        """Boolean lookup table of the byte bigrams that occur in any piece."""
        pairs = {pair for piece in self.spellings for pair in pairwise(piece)}
        table = np.zeros((256, 256), bool)
        for pair in pairs:
            table[pair] = True
        return table

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Transition table by state and nibble, and the piece id ending at each state (or -1)."""
        edges: dict[int, int] = {}
        terminals = {}
        for piece_id in np.flatnonzero(self.ordinary).tolist():
            state = _ROOT
            for byte in self.spellings[piece_id]:
                for nibble in divmod(byte, _HALF_BYTES):
                    state = edges.setdefault(
                        state * _HALF_BYTES + nibble, _ROOT + len(edges) + 1
                    )
            terminals[state] = piece_id
        n_states = _ROOT + len(edges) + 1
        transitions = np.zeros(n_states * _HALF_BYTES, np.int32)
        piece_by_state = np.full(n_states, -1, np.int32)
        transitions[list(edges)] = list(edges.values())
        piece_by_state[list(terminals)] = list(terminals.values())
        return transitions, piece_by_state
