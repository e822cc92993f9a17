"""Gradient-boosted trees for binary classification of NumPy arrays inside Spark tasks.

Parsing, scoring and decoding all run in the same task. Using Spark ML's tree models would require
one row per node and a shuffle to regroup those rows by page.
"""

from typing import NamedTuple

import numpy as np

from moodmill.llm.common.arrays import sigmoid

_BINS = 32
_ROWS_PER_TREE = 6000
_RATE, _PENALTY = 0.3, 5.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, one per row. Node `n` has children `2n` and `2n + 1`."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit the ensemble using histogram-based Newton boosting on the log loss.

        Each tree's splits are chosen on a sample that favours rows with large gradients, with
        inverse probability weighting to correct the bias. Leaf values are then fitted on all rows.
        """
        rng = np.random.default_rng(0)
        binning_sample = features[rng.integers(len(features), size=_ROWS_PER_TREE)]
        bin_edges = np.quantile(
            binning_sample, np.linspace(0, 1, _BINS)[:-1], axis=0, method="lower"
        ).T
        binned = np.empty(features.shape, np.uint8)
        for column, edges in enumerate(bin_edges):
            binned[:, column] = np.searchsorted(edges, features[:, column])
        log_odds, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = sigmoid(log_odds)
            gradients, hessians = probs - labels, probs * (1 - probs)
            sample_probs = np.minimum(
                np.abs(gradients) * _ROWS_PER_TREE / np.abs(gradients).sum(), 1
            )
            sampled_rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            weighted_stats = (
                values[sampled_rows] / sample_probs[sampled_rows]
                for values in (gradients, hessians)
            )
            columns, bins = _find_splits(binned[sampled_rows], *weighted_stats, depth)
            thresholds = bin_edges[columns, bins]
            leaf_ids = _leaf_indices(features, columns, thresholds)
            grad_sum, hess_sum = (
                np.bincount(leaf_ids, v, 2**depth) for v in (gradients, hessians)
            )
            leaves = -_RATE * grad_sum / (hess_sum + _PENALTY)
            log_odds += leaves[leaf_ids]
            fitted_trees.append((columns, thresholds, leaves))
        return cls(*map(np.array, zip(*fitted_trees, strict=True)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        total = np.zeros(len(features))
        for columns, thresholds, leaves in zip(*self, strict=True):
            total += leaves[_leaf_indices(features, columns, thresholds)]
        return total


def _leaf_indices(
    features: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    row_offsets = np.arange(len(features)) * features.shape[1]
    nodes = np.ones(len(features), np.int64)
    for _ in range(len(columns).bit_length() - 1):
        nodes = 2 * nodes + (
            features.take(row_offsets + columns.take(nodes)) > thresholds.take(nodes)
        )
    return nodes - len(columns)


def _find_splits(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each internal node's best split (column and last bin sent left), level by level."""
    n_rows, n_features = binned.shape
    feature_bins = binned + np.arange(n_features) * _BINS
    repeated_stats = [np.repeat(values, n_features) for values in (gradients, hessians)]
    columns, bins = np.zeros((2, 2**depth), np.int64)
    nodes = np.ones(n_rows, np.int64)
    for level_start in 2 ** np.arange(depth):
        hist_indices = (
            feature_bins + ((nodes - level_start) * n_features * _BINS)[:, None]
        ).ravel()
        histograms = (
            np.bincount(hist_indices, values, level_start * n_features * _BINS)
            for values in repeated_stats
        )
        cum_grad, cum_hess = (
            hist.reshape(level_start, n_features, _BINS).cumsum(axis=2)
            for hist in histograms
        )
        gains = cum_grad**2 / (cum_hess + _PENALTY)
        gains += (cum_grad[:, :, -1:] - cum_grad) ** 2 / (
            cum_hess[:, :, -1:] - cum_hess + _PENALTY
        )
        level = slice(level_start, 2 * level_start)
        best_splits = gains[:, :, :-1].reshape(level_start, -1).argmax(axis=1)
        columns[level], bins[level] = divmod(best_splits, _BINS - 1)
        nodes = 2 * nodes + (binned[np.arange(n_rows), columns[nodes]] > bins[nodes])
    return columns, bins
