"""Histogram gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017), stored as flat arrays.

Features are discretised into quantile bins once. Trees are grown level-wise: one pass builds gradient histograms per
node, feature and bin, and every candidate split is evaluated from their cumulative sums. All trees are complete and
stored in heap order, so scoring is vectorised across rows and trees, advancing one level per step.
"""

from typing import NamedTuple

import numpy as np

# Scoring batch size, which bounds the size of the rows-by-trees matrix of node indices.
_BLOCK_ROWS = 4096


class BoostingParams(NamedTuple):
    """Hyperparameters. ``min_leaf_weight`` is a Hessian sum; ``feature_share`` is the fraction sampled for each tree."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.2
    feature_share: float = 0.5
    seed: int = 0


class BoostedTrees(NamedTuple):
    """Ensemble with one array row per tree. Node ``i`` routes to ``2i + 2`` above its threshold, else to ``2i + 1``."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix ``X``."""
        margins = np.full(len(X), self.bias)
        for start in range(0, len(X), _BLOCK_ROWS):
            margins[start : start + _BLOCK_ROWS] += self._leaf_values(
                X[start : start + _BLOCK_ROWS]
            ).sum(axis=1)
        return _sigmoid(margins)

    def _leaf_values(self, X: np.ndarray) -> np.ndarray:
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(X), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                X, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = (
                2 * node_ids
                + 1
                + (feature_values > self.thresholds[tree_ids, node_ids])
            )
        return self.leaves[tree_ids, node_ids - n_internal_nodes]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values. The last bin and unused bins end at infinity."""
    values, counts = np.unique(column.astype(float), return_counts=True)
    cut_indices = np.arange(len(values) - 1)
    if len(values) > n_bins:
        quantile_indices = counts.cumsum().searchsorted(
            np.arange(1, n_bins) * len(column) / n_bins
        )
        cut_indices = np.unique(np.minimum(quantile_indices, len(values) - 2))
    return np.append(
        (values[cut_indices] + values[cut_indices + 1]) / 2,
        np.full(n_bins - len(cut_indices), np.inf),
    )


def _find_best_splits(
    X_binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    derivatives: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-hand bin for each node in a level. With no gain, all bins go left."""
    flat_indices = X_binned + node_ids * params.bins
    histogram_size = n_nodes * params.bins
    histograms = np.array(
        [
            [np.bincount(indices, weights, histogram_size) for indices in flat_indices]
            for weights in derivatives
        ]
    )
    left = (
        histograms.reshape(2, len(X_binned), n_nodes, params.bins)
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    total = left[..., -1:]
    right = total - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid_split = np.minimum(left[1], right[1]) >= params.min_leaf_weight
    gains = np.where(
        is_valid_split, leaf_score(left) + leaf_score(right) - leaf_score(total), 0
    ).reshape(n_nodes, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(gains.max(axis=1) > 0, split_bins, params.bins - 1)


def fit_trees(
    X: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees to ``labels`` in [0, 1] by Newton boosting on logistic loss. With no rows, the model predicts 0.5."""
    n_rows, n_features = X.shape
    bin_edges = np.array([compute_bin_edges(column, params.bins) for column in X.T])
    X_binned = np.array(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, X.T)]
    )

    n_leaves = 2**params.depth
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))),
        features=np.zeros((params.trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((params.trees, n_leaves - 1)),
        leaves=np.zeros((params.trees, n_leaves)),
    )
    margins = np.full(n_rows, model.bias)
    rng = np.random.default_rng(params.seed)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        predictions = _sigmoid(margins)
        derivatives = np.array([predictions - labels, predictions * (1 - predictions)])
        sampled_features = rng.permutation(n_features)[
            : max(1, round(n_features * params.feature_share))
        ]
        node_ids = np.zeros(n_rows, np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            split_features, split_bins = _find_best_splits(
                X_binned[sampled_features], node_ids, n_nodes, derivatives, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = (
                sampled_features[split_features],
                bin_edges[sampled_features[split_features], split_bins],
            )
            node_ids = 2 * node_ids + (
                X_binned[features[level][node_ids], np.arange(n_rows)]
                > split_bins[node_ids]
            )
        gradient, hessian = (
            np.bincount(node_ids, weights, n_leaves) for weights in derivatives
        )
        leaves[:] = -params.learning_rate * gradient / (hessian + params.l2)
        margins += leaves[node_ids]
    return model
