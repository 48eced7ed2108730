"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.003
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, SECOND_MOMENTUM = 0.9, 0.999
# Every Nth example of each class is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.2, 20, 201)
# Floor on the standardisation scale, so that amplified noise in many weak features can't overwhelm a few strong ones.
MIN_SCALE = 0.25


class Network(NamedTuple):
    """An MLP with standardised inputs, one ReLU hidden layer and one output. `layers` is [W1, b1, W2, b2]."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.mean) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> Network:
    """Train on pre-shuffled rows. Unless both classes are present, the network predicts the smoothed class prior."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    prior_logit = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    hidden_weights = rng.standard_normal((num_features, hidden_units)) / np.sqrt(
        num_features
    )
    layers = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.array([prior_logit]),
    ]
    if len(np.unique(labels)) < 2:
        return Network(np.zeros(num_features), np.ones(num_features), layers)

    holdout = np.zeros(len(labels), bool)
    for is_positive in (True, False):
        holdout[
            np.flatnonzero((labels >= 0.5) == is_positive)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    network = Network(
        features[~holdout].mean(axis=0),
        np.maximum(features[~holdout].std(axis=0), MIN_SCALE),
        layers,
    )
    _train(
        layers,
        (features[~holdout] - network.mean) / network.scale,
        labels[~holdout],
        rng,
    )
    return network._replace(
        temperature=fit_temperature(network.logits(features[holdout]), labels[holdout])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Labels are smoothed with one pseudocount per class."""
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
            )
        ]
    )


def compute_gradients(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean log loss with respect to each array in `layers`."""
    hidden, logits = _forward(layers, inputs)
    logit_grads = (_sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, layers[2]) * (hidden > 0)
    return [
        inputs.T @ hidden_grads,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads,
        logit_grads.sum(keepdims=True),
    ]


def _train(
    layers: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update `layers` in place using Adam on random mini-batches, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in layers] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - SECOND_MOMENTUM**step)
            / (1 - MOMENTUM**step)
        )
        for param, grad, m, v in zip(
            layers,
            compute_gradients(layers, inputs[batch], labels[batch]),
            first_moments,
            second_moments,
        ):
            grad += WEIGHT_DECAY * param
            m += (1 - MOMENTUM) * (grad - m)
            v += (1 - SECOND_MOMENTUM) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
