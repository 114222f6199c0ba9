"""Histogram-based gradient-boosted decision trees for binary classification."""

from typing import NamedTuple, Self

import numpy as np

from starsift.llm.kernels.network import sigmoid

NUM_TREES = 60
TREE_DEPTH = 5

_NUM_BINS = 32
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Ensemble of complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2."""

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the ensemble. Each tree takes one Newton step on the log loss of earlier trees."""
        num_rows, num_features = features.shape
        edges = np.stack([_bin_edges(column) for column in features.T])
        bins = np.column_stack(list(map(np.searchsorted, edges, features.T)))
        global_bins = bins + _NUM_BINS * np.arange(num_features)
        model = cls(
            np.zeros((NUM_TREES, 2**TREE_DEPTH - 1), int),
            np.zeros((NUM_TREES, 2**TREE_DEPTH - 1)),
            np.zeros((NUM_TREES, 2**TREE_DEPTH)),
        )
        logits = np.zeros(num_rows)
        for tree in range(NUM_TREES):
            probabilities = sigmoid(logits)
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            node = np.zeros(num_rows, int)
            for level in range(TREE_DEPTH):
                feature, split_bin = _find_best_splits(
                    global_bins, node, 2**level, derivatives
                )
                level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
                model.split_features[tree, level_nodes] = feature
                model.split_values[tree, level_nodes] = edges[feature, split_bin]
                node = 2 * node + (
                    bins[np.arange(num_rows), feature[node]] > split_bin[node]
                )
            residual, hessian = (
                np.bincount(node, derivative, 2**TREE_DEPTH)
                for derivative in derivatives
            )
            model.leaves[tree] = _LEARNING_RATE * residual / (hessian + _L2_PENALTY)
            logits += model.leaves[tree, node]
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        rows = np.arange(len(features))[:, None]
        trees = np.arange(NUM_TREES)
        node = np.zeros((len(features), NUM_TREES), int)
        for _ in range(TREE_DEPTH):
            value = features[rows, self.split_features[trees, node]]
            node = 2 * node + 1 + (value > self.split_values[trees, node])
        return self.leaves[trees, node - (2**TREE_DEPTH - 1)].sum(axis=1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. The last is infinite, so a split there is a no-op."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _NUM_BINS:
        edges = np.unique(np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS))
    return np.append(edges, np.full(_NUM_BINS - len(edges), np.inf))


def _find_best_splits(
    global_bins: np.ndarray, node: np.ndarray, num_nodes: int, derivatives: tuple
) -> tuple:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = global_bins.shape[1]
    histogram_indices = (
        global_bins + (node * num_features * _NUM_BINS)[:, None]
    ).ravel()
    residual, hessian = (
        np.bincount(
            histogram_indices,
            np.repeat(derivative, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for derivative in derivatives
    )
    gain = residual**2 / (hessian + _L2_PENALTY)
    gain += (residual[..., -1:] - residual) ** 2 / (
        hessian[..., -1:] - hessian + _L2_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
