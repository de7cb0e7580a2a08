"""Finite-difference helper for gradient checking."""

from collections.abc import Callable

import numpy as np


def numeric_gradient(loss_fn: Callable[[], float], params: np.ndarray) -> np.ndarray:
    """Estimate the gradient by central differences. `loss_fn` must read `params` in place."""
    gradient, epsilon = np.zeros(params.shape), 1e-6
    for index in np.ndindex(params.shape):
        original = params[index]
        params[index] = original + epsilon
        loss_plus = loss_fn()
        params[index] = original - epsilon
        gradient[index] = (loss_plus - loss_fn()) / (2 * epsilon)
        params[index] = original
    return gradient
