"""The Adam optimiser (Kingma and Ba, 2015), for small models trained in numpy."""

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


class Adam:
    """Adam optimiser that updates parameter arrays in place."""

    def __init__(self, params: Sequence[np.ndarray], learning_rate: float):
        self._rate, self._steps = learning_rate, 0
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]

    def step(self, grads: Sequence[np.ndarray]) -> None:
        self._steps += 1
        bias_correction = (1 - SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), grad in zip(
            self._states, grads, strict=True
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            param -= (
                self._rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
