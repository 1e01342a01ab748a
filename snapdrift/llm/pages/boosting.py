"""Gradient-boosted trees that can be evaluated inside the task that parses a page.

The trees are oblivious: all nodes at a level share the same split. Inference therefore takes only a
few vectorized comparisons and one leaf lookup per tree.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 32
# Split finding samples 1 in THINNING examples with error <= SETTLED_ERROR and upweights them.
SETTLED_ERROR, THINNING = 0.1, 20


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each example from a matrix of shape (n_features, n_examples)."""
        total = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(feature_matrix.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
            total += leaves[leaf_ids]
        return total


def _find_best_split(
    bins: np.ndarray, leaf_ids: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[int, int]:
    """Return the feature and last left-side bin of the split with the highest second-order gain."""
    hist_size = (leaf_ids.max() + 1) * N_BINS
    leaf_offsets = leaf_ids * N_BINS
    hist_indices = (leaf_offsets + row for row in bins)
    histograms = [
        [np.bincount(idx, stat, hist_size) for stat in (gradient, hessian)]
        for idx in hist_indices
    ]
    left = np.reshape(histograms, (len(bins), 2, -1, N_BINS)).cumsum(axis=-1)
    gain = sum(
        side[:, 0] ** 2 / (side[:, 1] + 1) for side in (left, left[..., -1:] - left)
    )
    return divmod(int(gain.sum(axis=1)[:, :-1].argmax()), N_BINS - 1)


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees to binary labels by Newton boosting on the logistic loss, using quantile bins."""
    edges = np.quantile(
        feature_matrix, np.arange(1, N_BINS) / N_BINS, axis=1, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(edge, row) for edge, row in zip(edges, feature_matrix)],
        np.uint8,
    )
    features, split_bins = np.zeros((2, n_trees, depth), int)
    leaves = np.zeros((n_trees, 1 << depth))
    log_odds = np.zeros(len(labels))
    for tree in range(n_trees):
        predicted = (1 + np.tanh(log_odds / 2)) / 2
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        is_hard = np.abs(gradient) > SETTLED_ERROR
        sampled = np.flatnonzero(
            is_hard | (np.arange(len(labels)) % THINNING == tree % THINNING)
        )
        weights = np.where(is_hard[sampled], 1, THINNING)
        sampled_bins = bins.take(sampled, 1)
        weighted_stats = (gradient[sampled] * weights, hessian[sampled] * weights)
        leaf_ids = np.zeros(len(labels), int)
        for level in range(depth):
            feature, split_bin = _find_best_split(
                sampled_bins, leaf_ids[sampled], *weighted_stats
            )
            features[tree, level], split_bins[tree, level] = feature, split_bin
            leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
        gradient_sum, hessian_sum = (
            np.bincount(leaf_ids, stat, 1 << depth) for stat in (gradient, hessian)
        )
        leaves[tree] = -learning_rate * gradient_sum / (hessian_sum + 1)
        log_odds += leaves[tree][leaf_ids]
    return BoostedTrees(features, edges[features, split_bins], leaves)
