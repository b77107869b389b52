"""A two-layer neural network for binary classification, implemented in NumPy."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from textpulse.llm.training import sigmoid, train_until_converged

BATCH_SIZE = 256
STEPS_PER_ROUND = 200
LEARNING_RATE = 0.01
# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
# L2 regularization strength. It is divided by the number of examples, so it weakens as the training set grows.
PENALTY = 0.05


@dataclass(frozen=True)
class FeedForwardNetwork:
    """A ReLU hidden layer followed by a linear output layer. The last row of each layer's weights is its bias."""

    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        units: int,
        seed: int,
        tolerance: float = 1e-4,
    ) -> FeedForwardNetwork:
        """Minimize the log loss with Adam until convergence. If the training set is empty, every logit is 0."""
        rng = np.random.default_rng(seed)
        network = cls(
            rng.normal(0, units**-0.5, (features.shape[1] + 1, units)),
            np.zeros(units + 1),
        )
        if not len(labels):
            return network
        layers = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in vars(network).values()
        ]
        steps = count(1)

        def train_round() -> float:
            for batch, step in zip(
                rng.integers(len(labels), size=(STEPS_PER_ROUND, BATCH_SIZE)), steps
            ):
                step_size = (
                    LEARNING_RATE
                    * (1 - SQUARE_DECAY**step) ** 0.5
                    / (1 - MEAN_DECAY**step)
                )
                for (weights, first_moment, second_moment), grad in zip(
                    layers, network.gradients(features[batch], labels[batch])
                ):
                    grad += PENALTY / len(labels) * weights
                    first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
                    second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
                    weights -= (
                        step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                    )
            return network.loss(features, labels)

        train_until_converged(train_round, tolerance)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._units(features) @ self.output[:-1] + self.output[-1]

    def loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the mean log loss."""
        return float(np.logaddexp(0, self.logits(features) * (1 - 2 * labels)).mean())

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of ``loss`` with respect to the hidden and output weights."""
        activations = self._units(features)
        logit_grads = (
            sigmoid(activations @ self.output[:-1] + self.output[-1]) - labels
        ) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output[:-1]) * (activations > 0)
        return np.vstack(
            [features.T @ hidden_grads, hidden_grads.sum(axis=0)]
        ), np.append(logit_grads @ activations, logit_grads.sum())

    def _units(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden[:-1] + self.hidden[-1], 0)
