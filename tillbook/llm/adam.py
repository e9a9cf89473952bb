"""The Adam optimizer (Kingma and Ba, 2015) for numpy arrays."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.999, 1e-8


class Adam:
    """Adam optimizer that updates the arrays in ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self.weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _SMOOTHING**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient * gradient - second_moment)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )

    @contextmanager
    def only_rows(self, name: str, row_indices: np.ndarray) -> Iterator[None]:
        """Temporarily restrict one array to the distinct ``row_indices``, so that sparse updates skip other rows."""
        originals = [
            (state, state[name]) for state in (self.weights, self._means, self._squares)
        ]
        for state, full_array in originals:
            state[name] = full_array.take(row_indices, axis=0)
        try:
            yield
        finally:
            for state, full_array in originals:
                full_array[row_indices] = state[name]
                state[name] = full_array
