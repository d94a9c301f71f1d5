"""Histogram-based gradient-boosted trees for binary classification, grown level by level."""

from typing import NamedTuple

import numpy as np

from trunkline.llm.calibration import sigmoid

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class TreeEnsemble(NamedTuple):
    """Complete binary trees, one per row, in heap order: the root is 1 and node n has children 2n and 2n + 1."""

    base: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted logit for each row."""
        num_trees, num_leaves = self.leaves.shape
        tree = np.arange(num_trees)
        node = np.ones((len(features), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            node = 2 * node + (
                np.take_along_axis(features, self.columns[tree, node], 1)
                > self.thresholds[tree, node]
            )
        return self.base + self.leaves[tree, node - num_leaves].sum(axis=1)


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between a feature's distinct values, padded with infinity, which never splits a node."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    depth: int = 3,
    rate: float = 0.25,
) -> TreeEnsemble:
    """Fit ``count`` boosted trees, minimising log loss with Newton steps."""
    num_rows, num_features = features.shape
    bin_edges = np.stack([_compute_split_thresholds(values) for values in features.T])
    bin_ids = (
        np.stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)], axis=1
        )
        + np.arange(num_features) * _NUM_BINS
    )
    base_logit = float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1)))
    shape = (count, 2**depth)
    trees = TreeEnsemble(
        base_logit, np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape)
    )
    logits = np.full(num_rows, base_logit)
    for columns, thresholds, leaves in zip(*trees[1:]):
        probabilities = sigmoid(logits)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node = np.ones(num_rows, np.intp)
        for num_nodes in (2**level for level in range(depth)):
            histogram_indices = (
                bin_ids + (node[:, None] - num_nodes) * num_features * _NUM_BINS
            ).ravel()
            histograms = [
                np.bincount(
                    histogram_indices,
                    np.repeat(stat, num_features),
                    num_nodes * num_features * _NUM_BINS,
                )
                for stat in (residuals, hessians)
            ]
            residual_sum, hessian_sum = np.reshape(
                histograms, (2, num_nodes, num_features, _NUM_BINS)
            ).cumsum(axis=-1)
            left_score = residual_sum**2 / (hessian_sum + _L2_PENALTY)
            right_score = (residual_sum[..., -1:] - residual_sum) ** 2 / (
                hessian_sum[..., -1:] - hessian_sum + _L2_PENALTY
            )
            gains = (left_score + right_score - left_score[..., -1:]).reshape(
                num_nodes, -1
            )
            best_split = gains.argmax(axis=1)
            columns[num_nodes : 2 * num_nodes] = best_split // _NUM_BINS
            thresholds[num_nodes : 2 * num_nodes] = np.where(
                gains.max(axis=1) > _MIN_GAIN, bin_edges.ravel()[best_split], np.inf
            )
            node = 2 * node + (
                features[np.arange(num_rows), columns[node]] > thresholds[node]
            )
        leaf = node - len(leaves)
        residual_sum, hessian_sum = (
            np.bincount(leaf, stat, len(leaves)) for stat in (residuals, hessians)
        )
        leaves[:] = rate * residual_sum / (hessian_sum + _L2_PENALTY)
        logits += leaves[leaf]
    return trees
