"""A two-layer neural network for binary classification."""

from typing import NamedTuple

import numpy as np

from trunkline.llm.calibration import sigmoid

_BATCH_SIZE = 128


class MultilayerPerceptron(NamedTuple):
    """A network with standardised inputs, one ReLU hidden layer and a single output.

    Inputs are clipped to the range seen in training, so one extreme feature cannot dominate the prediction.
    """

    lowest: np.ndarray
    highest: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (
            np.clip(features, self.lowest, self.highest) - self.centre
        ) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def __call__(self, features: np.ndarray) -> np.ndarray:
        """Return the logit for each row."""
        return self.layers(features)[-1]


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    units: int = 32,
    steps: int = 800,
    rate: float = 0.01,
    decay: float = 3e-4,
) -> MultilayerPerceptron:
    """Minimise the regularised log loss with Adam, using a fixed seed.

    The first layer has a group lasso penalty per input feature, to avoid overfitting small samples.
    """
    rng = np.random.default_rng(0)
    n_samples, n_features = features.shape
    parameters = [
        rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, units)),
        np.zeros(units),
        rng.normal(0, 1 / np.sqrt(units), units),
        np.zeros(1),
    ]
    feature_bounds = features.min(axis=0), features.max(axis=0)
    network = MultilayerPerceptron(
        *feature_bounds, features.mean(axis=0), features.std(axis=0) + 1e-6, *parameters
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(n_samples, size=_BATCH_SIZE)
        inputs, hidden, logits = network.layers(features[batch])
        error = (sigmoid(logits) - labels[batch]) / _BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        group_norms = (
            np.linalg.norm(network.hidden_weights, axis=1, keepdims=True) + 1e-9
        )
        gradients = (
            inputs.T @ hidden_error + decay * network.hidden_weights / group_norms,
            hidden_error.sum(axis=0),
            hidden.T @ error + decay * network.output_weights,
            error.sum(),
        )
        step_size = (
            rate * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
