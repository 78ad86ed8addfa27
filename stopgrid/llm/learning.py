"""Small models trained deterministically in NumPy on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 256
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    parameters: list[np.ndarray],
    grad_fn: Callable[[], list[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to 0."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, grad_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a perfectly classified sample.
    """
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    if not positives or not negatives:
        return 1.0
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
            )
        ]
    )


@dataclass(frozen=True)
class TwoLayerNetwork:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        units: int = 32,
        steps: int = 1500,
        weight_decay: float = 1e-3,
    ) -> TwoLayerNetwork:
        """Train on 80% of the rows and calibrate the temperature on the rest. With no rows, always predict 0.5."""
        rng = np.random.default_rng(0)
        n_features = inputs.shape[1]
        weights = [
            rng.normal(0, n_features**-0.5, (n_features, units)),
            np.zeros(units),
            np.zeros(units),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), *weights)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, *weights)
        is_holdout = np.arange(len(labels)) % 5 == 4
        train_indices = np.flatnonzero(~is_holdout)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.choice(train_indices, _BATCH_ROWS)
            standardised, hidden, logits = network._forward(inputs[batch_indices])
            logit_grad = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
            hidden_grad = np.outer(logit_grad, network.output_weights) * (hidden > 0)
            return [
                standardised.T @ hidden_grad + weight_decay * network.hidden_weights,
                hidden_grad.sum(axis=0),
                hidden.T @ logit_grad + weight_decay * network.output_weights,
                logit_grad.sum(keepdims=True),
            ]

        minimise_with_adam(weights, compute_gradients, steps, rate=0.01)
        *_, holdout_logits = network._forward(inputs[is_holdout])
        return replace(
            network, temperature=fit_temperature(holdout_logits, labels[is_holdout])
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(inputs)[2] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardised = (inputs - self.centre) / self.scale
        hidden = np.maximum(standardised @ self.hidden_weights + self.hidden_bias, 0)
        return standardised, hidden, hidden @ self.output_weights + self.output_bias
