"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize with Adam, decaying the learning rate linearly from ``rate`` to zero. Updates are deterministic."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - (step - 1) / num_steps) * direction
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
