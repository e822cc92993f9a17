"""Forward filtering and backward sampling over all subword segmentations of a batch of words."""

from itertools import pairwise

import numpy as np

from moodmill.llm.common import arrays
from moodmill.llm.common.batches import Texts
from moodmill.llm.tokens.piece_model import PieceModel

_START_NODE = 0


class Lattice:
    """Segmentation lattices for a batch of non-empty words.

    There is one node after each byte, plus a shared start node. Each edge is a piece, with a byte
    fallback edge wherever no piece ends. Nodes are ordered by depth within their word and edges by
    target node, so each step of either pass is vectorized across all words.

    A path's weight is the product of its piece probabilities, raised to the power `alpha`.
    """

    def __init__(self, words: Texts, model: PieceModel, alpha: float):
        sizes = np.diff(words.offsets)
        depths = arrays.concat_ranges(np.ones_like(sizes), sizes)
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        nodes = np.empty_like(depth_order)
        nodes[depth_order] = np.arange(1, len(nodes) + 1)
        self._last_nodes = nodes[words.offsets[1:] - 1]

        matches = list(model.matches(words))
        in_degrees = np.bincount(
            np.concatenate([ends for _, ends, _ in matches]), minlength=len(nodes)
        )
        unmatched = np.flatnonzero(in_degrees == 0)
        matches.append((1, unmatched, model.byte_ids[words.data[unmatched]]))
        self._first_edges = arrays.sizes_to_offsets(
            np.append(0, np.maximum(in_degrees, 1)[depth_order])
        )
        self._pieces, self._lengths, self._sources = np.empty(
            (3, self._first_edges[-1]), np.int32
        )
        next_slots = self._first_edges[nodes]
        for length, ends, piece_ids in reversed(matches):
            edges = next_slots[ends]
            next_slots[ends] += 1
            self._pieces[edges], self._lengths[edges] = piece_ids, length
            self._sources[edges] = np.where(
                depths[ends] == length, _START_NODE, nodes[ends - length]
            )

        layer_offsets = np.cumsum(np.bincount(depths)) + 1
        self._chances = self._filter_forward(
            alpha * model.log_probabilities[self._pieces], layer_offsets
        )

    def _filter_forward(
        self, log_weights: np.ndarray, layer_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each edge's probability, conditional on the path reaching its target node."""
        log_forward = np.zeros(layer_offsets[-1])
        in_degrees = np.diff(self._first_edges)
        edge_probs = np.empty_like(log_weights)
        for start, end in pairwise(layer_offsets.tolist()):
            edges = slice(self._first_edges[start], self._first_edges[end])
            offsets = self._first_edges[start:end] - edges.start
            counts = in_degrees[start:end]
            scores = log_forward[self._sources[edges]] + log_weights[edges]
            max_scores = np.maximum.reduceat(scores, offsets)
            exp_scores = np.exp(scores - np.repeat(max_scores, counts))
            totals = np.add.reduceat(exp_scores, offsets)
            log_forward[start:end] = max_scores + np.log(totals)
            edge_probs[edges] = exp_scores / np.repeat(totals, counts)
        # Each node's last edge takes the remaining probability mass, so rounding cannot overrun it.
        edge_probs[self._first_edges[2:] - 1] = np.inf
        return edge_probs

    def sample_backward(
        self, word_ids: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a path per word occurrence and return the piece id ending at each byte, or -1.

        Occurrence `i` is word `word_ids[i]`, ends at byte offset `ends[i]` (exclusive), and uses
        `seeds[i]` as its only source of randomness.
        """
        sampled_ids = np.full(ends[-1], -1, np.int32)
        nodes = self._last_nodes[word_ids]
        while len(nodes):
            seeds = arrays.mix64(seeds)
            edges = self._first_edges[nodes]
            residuals = seeds * 2.0**-64 - self._chances[edges]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                edges[pending] += 1
                residuals[pending] -= self._chances[edges[pending]]
                pending = pending[residuals[pending] >= 0]
            sampled_ids[ends - 1] = self._pieces[edges]
            is_active = self._sources[edges] != _START_NODE
            edges, seeds = edges[is_active], seeds[is_active]
            nodes = self._sources[edges]
            ends = ends[is_active] - self._lengths[edges]
        return sampled_ids
