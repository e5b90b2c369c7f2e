"""Gradient descent for small classifiers trained on a sample."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer that updates named weights in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *param.shape), param.dtype)
            for name, param in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, weights in self._weights.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
