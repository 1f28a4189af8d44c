"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    ``ridge`` is the L2 penalty on leaf values; ``min_weight`` is the minimum Hessian sum per leaf.
    """

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 2.0
    min_weight: float = 0.2


@dataclass(frozen=True)
class Forest:
    """Complete binary trees concatenated in heap order: node n has children 2n and 2n + 1.

    A row goes right if its ``feature`` exceeds ``threshold``, which is infinite in a node that does
    not split. ``value`` holds the leaves' log-odds.
    """

    depth: int
    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over all rows and trees at each level."""
        tree_offsets = np.arange(0, len(self.value), 2 << self.depth)
        node = np.ones((len(features), len(tree_offsets)), np.int64)
        for _ in range(self.depth):
            flat_idx = tree_offsets + node
            node = 2 * node + (
                np.take_along_axis(features, self.feature[flat_idx], 1)
                > self.threshold[flat_idx]
            )
        return _sigmoid(self.prior + self.value[tree_offsets + node].sum(axis=1))


def fit_forest(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit a forest by Newton boosting on logistic loss. With no training rows, it predicts 0.5."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (config.trees if len(labels) else 0, 2 << config.depth)
    split_feature = np.zeros(shape, np.int64)
    threshold = np.full(shape, np.inf)
    value = np.zeros(shape)
    if len(labels):
        edges, binned = _bin_features(features, config.bins)
        margin = np.full(len(labels), prior)
        row_indices = np.arange(len(labels))
    for tree in range(shape[0]):
        probability = _sigmoid(margin)
        gradient = labels - probability
        hessian = probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 1 << np.arange(config.depth):
            best_feature, split_bin = _find_best_splits(
                binned, node, n_nodes, gradient, hessian, config
            )
            split_feature[tree, n_nodes : 2 * n_nodes] = best_feature
            threshold[tree, n_nodes : 2 * n_nodes] = edges[best_feature, split_bin]
            node = 2 * node + (
                binned[best_feature[node], row_indices] > split_bin[node]
            )
        n_leaves = 1 << config.depth
        gradient_sum = np.bincount(node, gradient, n_leaves)
        hessian_sum = np.bincount(node, hessian, n_leaves)
        value[tree, n_leaves:] = (
            config.learning_rate * gradient_sum / (hessian_sum + config.ridge)
        )
        margin += value[tree, n_leaves + node]
    return Forest(
        config.depth, prior, split_feature.ravel(), threshold.ravel(), value.ravel()
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _bin_features(features: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin each feature by quantile, returning the upper bin edges and each row's bin index.

    Each edge is the midpoint to the next observed value, so splits leave a gap on both sides.
    """
    edges = np.full((features.shape[1], n_bins), np.inf)
    binned = np.empty(features.T.shape, np.int16)
    for feature_idx, column in enumerate(features.T.astype(np.float64)):
        sorted_values = np.append(np.sort(column), np.inf)
        quantiles = sorted_values[np.arange(1, n_bins) * len(column) // n_bins]
        edges[feature_idx, :-1] = (
            quantiles
            + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
        ) / 2
        binned[feature_idx] = np.searchsorted(edges[feature_idx], column)
    return edges, binned


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = config.bins
    node_offsets = node * config.bins
    histograms = np.empty((2, len(binned), n_nodes * n_bins))
    for feature_idx, column in enumerate(binned):
        flat_bins = node_offsets + column
        histograms[:, feature_idx] = [
            np.bincount(flat_bins, w, n_nodes * n_bins) for w in (gradient, hessian)
        ]
    left = histograms.reshape(2, -1, n_nodes, n_bins).swapaxes(1, 2).cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def compute_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.ridge)

    is_valid_split = np.minimum(left[1], right[1]) >= config.min_weight
    gain = np.where(
        is_valid_split,
        compute_score(left) + compute_score(right) - compute_score(parent),
        0,
    ).reshape(n_nodes, -1)
    column, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return column, np.where(gain.max(axis=1) > 0, split_bin, n_bins - 1)
