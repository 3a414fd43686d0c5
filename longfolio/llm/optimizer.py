"""Optimizer shared by the neural models."""

import numpy as np

from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)


class Adam:
    """Adam optimizer (Kingma and Ba 2015) that updates a single weight array in place."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(
        self, gradient: np.ndarray, lr: float, rows: np.ndarray | slice = slice(None)
    ):
        """Apply one gradient update, optionally to a subset of ``rows``, which must be distinct."""
        self._steps += 1
        self._mean[rows] = first_moment = 0.9 * self._mean[rows] + 0.1 * gradient
        self._square[rows] = second_moment = (
            0.99 * self._square[rows] + 0.01 * gradient**2
        )
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights[rows] -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)
