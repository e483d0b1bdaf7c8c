"""Full-batch gradient descent for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimise(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_weights: np.ndarray,
    n_steps: int,
    lr: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero so the final weights are stable."""
    weights = init_weights.copy()
    first_moment = np.zeros_like(init_weights)
    second_moment = np.zeros_like(init_weights)
    for step in range(1, n_steps + 1):
        grad = grad_fn(weights)
        first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        weights -= (
            lr * (1 - step / n_steps) * first_moment / (1 - _MEAN_DECAY**step) / scale
        )
    return weights
