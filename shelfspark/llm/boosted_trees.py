"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, so node `i` has children `2i + 1` and `2i + 2` and needs no pointers.
A node with no positive split gain has an infinite threshold and routes every row to the left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation.

    Attributes:
        n_trees: Number of boosting rounds.
        depth: Number of splits from root to leaf.
        n_bins: Quantile bins per feature; their edges are the candidate split thresholds.
        learning_rate: Shrinkage applied to each Newton step.
        l2: L2 penalty on leaf values.
        min_leaf_rows: Minimum number of examples on each side of a split.
    """

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble: prior log odds, plus split features, thresholds and leaves, one row per tree."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all trees level by level."""
        trees = np.arange(len(self.leaves))
        n_splits = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), dtype=np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit an ensemble to 0/1 labels using log loss. With no examples, it always predicts 0.5."""
    n_trees = settings.n_trees if len(rows) else 0
    n_leaves = 2**settings.depth
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((n_trees, n_leaves - 1), dtype=np.int64),
        thresholds=np.zeros((n_trees, n_leaves - 1)),
        leaves=np.zeros((n_trees, n_leaves)),
    )
    if not n_trees:
        return model
    edges = np.stack([_compute_bin_edges(values, settings.n_bins) for values in rows.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
    )
    margins = np.full(len(rows), model.prior)
    for tree in range(n_trees):
        predicted = _logistic(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), dtype=np.int64)
        for width in 2 ** np.arange(settings.depth):
            features, split_bins = _find_best_splits(
                bins, nodes, width, gradients, hessians, settings
            )
            model.features[tree, width - 1 : 2 * width - 1] = features
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, stat, n_leaves) for stat in (gradients, hessians)
        )
        model.leaves[tree] = (
            -settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each quantile bin's upper edge, midway to the next value; the last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed left for each node in a level."""
    n_bins = settings.n_bins
    flat_indices = nodes * n_bins + bins

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, width * n_bins) for indices in flat_indices
        ]
        return (
            np.stack(histograms)
            .reshape(-1, width, n_bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    left = np.stack(
        [build_cumulative_histograms(stat) for stat in (gradients, hessians, None)]
    )
    parent = left[..., -1:]
    right = parent - left
    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        width, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
