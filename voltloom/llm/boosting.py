"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_HESSIAN = 0.25


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    The children of node i are 2i + 1 and 2i + 2. A sample goes to the right child when its feature
    value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.base + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> GradientBoostedTrees:
    """Fit boosted trees by minimizing logistic loss with Newton steps.

    With no training samples, the model always predicts 0.5.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_splits = 2**depth - 1
    features = np.zeros((n_trees, n_splits), np.int64)
    thresholds = np.full((n_trees, n_splits), np.inf)
    leaves = np.zeros((n_trees, n_splits + 1))
    if not len(labels):
        return GradientBoostedTrees(base_margin, features, thresholds, leaves)

    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    margins = np.full(len(labels), base_margin)
    sample_indices = np.arange(len(labels))
    for tree in range(n_trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for level in range(depth):
            width = 2**level
            feature, split_bin = _find_best_splits(
                binned, nodes, width, gradients, hessians
            )
            features[tree, width - 1 : 2 * width - 1] = feature
            thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], sample_indices] > split_bin[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, n_splits + 1)
            for weights in (gradients, hessians)
        )
        leaves[tree] = -learning_rate * grad_sums / (hess_sums + _L2_REGULARIZATION)
        margins += leaves[tree, nodes]
    return GradientBoostedTrees(base_margin, features, thresholds, leaves)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of equal-frequency bins.

    Each edge is the midpoint between a quantile and the next distinct value. The last is infinite.
    """
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, method="lower"
    )
    indices = np.searchsorted(distinct, quantiles)
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + binned

    def sum_by_side(weights: np.ndarray) -> np.ndarray:
        """Sum the weights left and right of each split, indexed by (side, node, feature, bin)."""
        histograms = [
            np.bincount(indices, weights, width * _NUM_BINS)
            for indices in histogram_indices
        ]
        left = (
            np.reshape(histograms, (-1, width, _NUM_BINS)).swapaxes(0, 1).cumsum(axis=2)
        )
        return np.array([left, left[..., -1:] - left])

    grad_sums = sum_by_side(gradients)
    hess_sums = sum_by_side(hessians)
    scores = (grad_sums**2 / (hess_sums + _L2_REGULARIZATION)).sum(axis=0)
    is_valid_split = hess_sums.min(axis=0) >= _MIN_LEAF_HESSIAN
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(width, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
