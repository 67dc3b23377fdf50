"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 128
_STEPS = 4_000
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3

# Features with a lower standard deviation than this are mostly noise, which standardization must not amplify.
_MIN_SCALE = 0.2

# Every nth row is held out from training for calibration.
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.5, 20, 200)


class Network(NamedTuple):
    """Model parameters: feature mean and scale, the weights and biases of both layers, and the temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1 for each row."""
        return (
            _forward(self.layers, (features - self.centre) / self.scale)[1]
            / self.temperature
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features))


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int = 0
) -> Network:
    """Train the network and fit its temperature on a holdout set. With no training rows it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(
        0, (2 / num_features) ** 0.5, (num_features, hidden_units)
    )
    layers = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), layers)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATE_EVERY == 0
    network = Network(
        features.mean(axis=0), np.maximum(features.std(axis=0), _MIN_SCALE), layers
    )
    _optimize_with_adam(
        layers,
        (features[~is_holdout] - network.centre) / network.scale,
        labels[~is_holdout],
        rng,
    )
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the maximum-likelihood temperature by grid search, or return 1 if there are no labels.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _optimize_with_adam(
    layers: list[np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy with Adam, updating ``layers`` in place. The learning rate decays linearly to zero."""
    first_moments = [np.zeros_like(param) for param in layers]
    second_moments = [np.zeros_like(param) for param in layers]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(layers, features[batch])
        error = (_sigmoid(logits) - labels[batch]) / _BATCH_ROWS
        hidden_error = np.outer(error, layers[2]) * (hidden > 0)
        gradients = [
            features[batch].T @ hidden_error + _WEIGHT_DECAY * layers[0],
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * layers[2],
            error.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            layers, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward(
    layers: list[np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
