"""Shared utilities for the numpy models: named weights in a flat vector, and an optimiser."""

from collections.abc import Mapping
from math import prod

import numpy as np


class Weights:
    """Named arrays stored as views of `flat`, so they can be updated or averaged in one step."""

    def __init__(
        self, shapes: Mapping[str, tuple[int, ...]], flat: np.ndarray | None = None
    ):
        self.shapes = dict(shapes)
        self._places, size = {}, 0
        for name, shape in shapes.items():
            self._places[name] = slice(size, size := size + prod(shape))
        self.flat = np.zeros(size, np.float32) if flat is None else flat

    def __getitem__(self, name: str) -> np.ndarray:
        return self.flat[self._places[name]].reshape(self.shapes[name])

    def __setitem__(self, name: str, values: np.ndarray | float) -> None:
        self[name][...] = values

    def zeros(self) -> "Weights":
        """Return zeroed weights with the same shapes and dtype, for use as a gradient buffer."""
        return Weights(self.shapes, np.zeros_like(self.flat))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay."""

    def __init__(
        self, weights: Weights, decay: float | np.ndarray = 0.0, epsilon: float = 1e-8
    ):
        self._values = weights.flat
        self._decay = decay
        self._epsilon = epsilon
        self._mean = np.zeros_like(weights.flat)
        self._square = np.zeros_like(weights.flat)
        self._steps = 0

    def step(self, gradient: Weights, learning_rate: float) -> None:
        """Apply one descent step to the weights in place, given the gradient of the loss."""
        self._steps += 1
        self._mean += 0.1 * (gradient.flat - self._mean)
        self._square += 0.01 * (gradient.flat**2 - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + self._epsilon
        update = self._mean / (1 - 0.9**self._steps) / denominator
        self._values -= learning_rate * (update + self._decay * self._values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    """Compute log(sum(exp(values))) along `axis` without overflow."""
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis=axis)) + max_value.squeeze(axis)
