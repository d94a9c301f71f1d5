"""Probability calibration for raw classifier scores."""

from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the temperature (logit divisor) that minimises weighted log loss.

    Labels are smoothed with one pseudo-count per class, as in Platt scaling. Otherwise a sample that happens
    to be separable would drive the temperature to zero.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return weights @ (np.logaddexp(0, scaled_logits) - targets * scaled_logits)

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise-linear map from scores to probabilities, constant outside the fitted range."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> IsotonicCalibrator:
    """Fit a weighted least-squares isotonic regression with the pool adjacent violators algorithm."""
    distinct_scores, group_ids = np.unique(scores, return_inverse=True)
    pools = []
    for positive_weight, total_weight in zip(
        np.bincount(group_ids, weights * labels), np.bincount(group_ids, weights)
    ):
        pool = np.array([positive_weight, total_weight, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    positive_weights, total_weights, pool_sizes = np.transpose(pools)
    return IsotonicCalibrator(
        distinct_scores,
        np.repeat(positive_weights / total_weights, pool_sizes.astype(int)),
    )
