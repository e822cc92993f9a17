"""A linear-chain conditional random field (CRF) over hashed token features, with BIO tags."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = _TAGS = range(3)

# Weights are quantised to multiples of 1 / _UNIT, so decoding is exact in any evaluation order.
_UNIT = 1024
_FORBIDDEN = -1000 * _UNIT
_BLOCK_TOKENS = 256

_WINDOW_TOKENS, _WINDOWS_PER_STEP = 48, 192
_RATE, _PENALTY = 0.3, 0.02
# Start from a prior that spans are rare, which remains the default for features unseen in training.
_INITIAL_TRANSITIONS = [[0.0, -5.0, -9.0], [0.0, -5.0, 0.0], [0.0, -5.0, 0.0]]


class ChainField(NamedTuple):
    """CRF weights: emissions per (feature, tag) and transitions per (tag, next tag)."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, num_features: int, epochs: int
    ) -> "ChainField":
        """Maximise the L2-regularised likelihood of `tags` with AdaGrad on mini-batches of windows.

        `features` has one row per feature type and one column per token. Its values must be less
        than `num_features`.
        """
        rng = np.random.default_rng(0)
        params = [np.zeros((num_features, len(_TAGS))), np.array(_INITIAL_TRANSITIONS)]
        accumulators = [np.ones_like(param) for param in params]
        window_size = min(_WINDOW_TOKENS, len(tags))
        for _ in range(-(-epochs * len(tags) // (window_size * _WINDOWS_PER_STEP))):
            window_starts = rng.integers(
                len(tags) - window_size + 1, size=_WINDOWS_PER_STEP
            )
            token_indices = np.arange(window_size)[:, None] + window_starts
            grads = _gradient(*params, features[:, token_indices], tags[token_indices])
            for param, accumulator, grad in zip(
                params, accumulators, grads, strict=True
            ):
                grad += _PENALTY * param
                accumulator += grad**2
                param -= _RATE * grad / np.sqrt(accumulator)
        return cls(*(np.rint(param * _UNIT).astype(np.int32) for param in params))

    def decode(
        self, features: Iterable[np.ndarray], outside_mask: np.ndarray
    ) -> np.ndarray:
        """Predict tags from one array per feature type, forcing masked tokens to `OUTSIDE`."""
        scores = np.zeros((len(outside_mask), len(_TAGS)), np.int32)
        for feature_ids in features:
            scores += self.emissions.take(feature_ids, axis=0)
        scores[outside_mask, BEGIN:] = _FORBIDDEN
        return viterbi(scores, self.transitions)


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on `scores[token, chain, tag]`.

    Returns the marginal tag probabilities and the expected transition counts.
    """
    exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_trans = np.exp(transitions)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    normalisers = np.ones_like(exp_scores[:, :, :1])
    for token in range(len(exp_scores)):
        if token:
            alpha[token] *= alpha[token - 1] @ exp_trans
        normalisers[token] = alpha[token].sum(axis=1, keepdims=True)
        alpha[token] /= normalisers[token]
    weighted_beta = exp_scores / normalisers
    for token in range(len(exp_scores) - 1, 0, -1):
        weighted_beta[token] *= beta[token]
        beta[token - 1] = weighted_beta[token] @ exp_trans.T
    return alpha * beta, exp_trans * np.tensordot(
        alpha[:-1], weighted_beta[1:], ([0, 1], [0, 1])
    )


def _gradient(
    emissions: np.ndarray,
    transitions: np.ndarray,
    features: np.ndarray,
    tags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    probs, expected = marginals(
        emissions.take(features, axis=0).sum(axis=0), transitions
    )
    one_hot = np.eye(len(_TAGS))[tags]
    errors = (probs - one_hot).reshape(-1, len(_TAGS))
    emission_grads = [
        np.bincount(
            features.ravel(), np.tile(tag_errors, len(features)), len(emissions)
        )
        for tag_errors in errors.T
    ]
    observed = np.tensordot(one_hot[:-1], one_hot[1:], ([0, 1], [0, 1]))
    return np.column_stack(emission_grads), expected - observed


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Find the best tags for integer `scores[token, tag]`, with `OUTSIDE` as start and end state.

    The sequence is split into blocks and vectorised across them. A first pass computes each block's
    start-to-end transfer matrix, which gives the exact initial scores of every block. The result
    is identical to sequential Viterbi decoding.
    """
    tags = np.arange(len(_TAGS))
    num_blocks = len(scores) // _BLOCK_TOKENS + 1
    identity = np.where(tags[:, None] == tags, 0, _FORBIDDEN).astype(np.int32)
    padding = np.tile(identity[OUTSIDE], (num_blocks * _BLOCK_TOKENS - len(scores), 1))
    blocks = np.concatenate((scores, padding)).reshape(num_blocks, _BLOCK_TOKENS, -1)
    blocks = np.ascontiguousarray(blocks.transpose(1, 2, 0))
    trans_scores = transitions[:, :, None]

    transfer = identity[:, :, None]
    for token_scores in blocks:
        transfer = (transfer[:, :, None] + trans_scores).max(axis=1) + token_scores
    best = np.empty((len(tags), num_blocks), scores.dtype)
    best[:, 0] = identity[OUTSIDE]
    for block in range(num_blocks - 1):
        end_scores = (best[:, block, None] + transfer[:, :, block]).max(axis=0)
        best[:, block + 1] = end_scores - end_scores.max()

    trellis = np.empty_like(blocks)
    for token, token_scores in enumerate(blocks):
        trellis[token] = best = (best[:, None] + trans_scores).max(
            axis=0
        ) + token_scores

    # Backtrack through each block once per possible first tag of the next block.
    paths = np.empty(blocks.shape, np.int8)
    next_tags = np.repeat(tags[:, None], num_blocks, axis=1)
    for token in reversed(range(_BLOCK_TOKENS)):
        candidate_scores = trellis[token][:, None] + transitions.take(next_tags, axis=1)
        paths[token] = next_tags = candidate_scores.argmax(axis=0)
    exit_tags = np.full(num_blocks, OUTSIDE)
    for block in range(num_blocks - 1, 0, -1):
        exit_tags[block - 1] = paths[0, exit_tags[block], block]
    return paths[:, exit_tags, np.arange(num_blocks)].T.ravel()[: len(scores)]
