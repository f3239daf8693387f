"""A keyed permutation of ``range(size)`` that any task can evaluate without a lookup table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillwake.llm.arrays import mix64

_NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the smallest even bit width that holds ``size`` values.

    Out-of-range results are permuted again until they are in range (cycle-walking), which takes
    fewer than four passes on average. Suitable for shuffling, but not cryptographically secure.
    """

    size: int
    key: int

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(
            values, lambda block: self._network(block, range(_NUM_ROUNDS))
        )

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(
            values, lambda block: self._network(block, range(_NUM_ROUNDS)[::-1])
        )

    def _network(self, block: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        left, right = block >> half_bits, block & mask
        for round_index in rounds:
            left, right = (
                right,
                left ^ mix64(right, self.key * _NUM_ROUNDS + round_index) & mask,
            )
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only values from 0 to {self.size - 1} are permuted.")
        values = network(values)
        while len(out_of_range := np.flatnonzero(values >= self.size)):
            values[out_of_range] = network(values[out_of_range])
        return values.view(np.int64)
