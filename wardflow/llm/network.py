"""A two-layer neural network for binary classification, with probabilities calibrated by temperature scaling.

The calibration follows Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks", 2017.
"""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.2, 10, 200)
# Prevents standardization from amplifying noise in low-variance features.
_MIN_SCALE = 0.2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives each row the same floating-point rounding regardless of batch size.
        hidden = (
            np.einsum(
                "rf,fh->rh", (features - self.centre) / self.scale, self.hidden_weights
            )
            + self.hidden_bias
        )
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on a stratified 80% split and calibrate the temperature on the remaining 20%.

    If either class is missing, the model always predicts the smoothed positive rate, or 0.5 if there are no examples.
    """
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        num_features = features.shape[1]
        odds = (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        return Network(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            np.log([odds]),
        )
    rng = np.random.default_rng(seed)
    holdout_mask = np.zeros(len(labels), dtype=bool)
    for indices in class_indices:
        holdout_mask[
            rng.permutation(indices)[: int(_CALIBRATION_SHARE * len(indices))]
        ] = True
    network = _train(features[~holdout_mask], labels[~holdout_mask], rng)
    return replace(
        network,
        temperature=calibrate_temperature(
            network.logits(features[holdout_mask]), labels[holdout_mask]
        ),
    )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature with the lowest log loss. Platt's label smoothing avoids overconfidence on small, easy samples."""
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Network:
    """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_SCALE)
    inputs = (features - centre) / scale
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS))
    hidden_bias = np.zeros(_HIDDEN_UNITS)
    output_weights = rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS)
    output_bias = np.zeros(1)
    parameters = [hidden_weights, hidden_bias, output_weights, output_bias]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            gradient = gradient + _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *parameters)
