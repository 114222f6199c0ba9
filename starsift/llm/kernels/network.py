"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple, Self

import numpy as np

HIDDEN_UNITS = 32

_TRAINING_STEPS = 800
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_NUM_FOLDS = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def smoothed_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's targets, which keep calibration finite for perfectly separable classes."""
    positives = labels.sum()
    return np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes log loss on the smoothed labels."""
    targets = smoothed_targets(labels)
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


class Network(NamedTuple):
    """A multilayer perceptron with one ReLU hidden layer and a single output."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Train on all rows and fit the temperature on out-of-fold predictions.

        With no negative labels the model always predicts 1; with only negative labels, always 0.
        """
        if labels.all() or not labels.any():
            bias = np.array([np.inf if labels.all() else -np.inf])
            return cls(np.zeros((features.shape[1], 1)), np.zeros(1), np.zeros(1), bias)
        folds = np.empty(len(labels), int)
        logits = np.empty(len(labels))
        folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _NUM_FOLDS
        for fold in range(_NUM_FOLDS):
            is_holdout = folds == fold
            fold_model = cls(*_train(features[~is_holdout], labels[~is_holdout]))
            logits[is_holdout] = fold_model.logits(features[is_holdout])
        return cls(*_train(features, labels), fit_temperature(logits, labels))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated log odds. Unlike ``@``, ``einsum`` has batch-independent rounding."""
        hidden = np.einsum("rf,fh->rh", features.astype(float), self.hidden_weights)
        hidden = np.maximum(0, hidden + self.hidden_bias)
        return np.einsum("rh,h->r", hidden, self.output_weights) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def _train(features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Minimize log loss with Adam. Input scaling is folded into the first layer's parameters."""
    mean = features.mean(axis=0, dtype=float)
    scale = max(1e-6, features.std(axis=0).max())
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    parameters = [
        rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(1),
    ]
    w_hidden, b_hidden, w_output, b_output = parameters
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs = (features[batch] - mean) / scale
        hidden = np.maximum(0, inputs @ w_hidden + b_hidden)
        error = (sigmoid(hidden @ w_output + b_output) - labels[batch]) / _BATCH_SIZE
        hidden_error = np.outer(error, w_output) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error + _WEIGHT_DECAY * w_hidden,
            hidden_error.sum(axis=0),
            error @ hidden + _WEIGHT_DECAY * w_output,
            error.sum(keepdims=True),
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (m, v) in zip(
            parameters, gradients, moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= lr * m / (np.sqrt(v) + 1e-8)
    return [w_hidden / scale, b_hidden - mean @ w_hidden / scale, w_output, b_output]
