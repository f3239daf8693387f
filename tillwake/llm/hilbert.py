"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60
_MAX_AXES = 15
_MAX_BITS = 16

# Maximum shift of each curve's grid, as a fraction of the data range.
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row per axis (Skilling, 2004)."""
    axes = cells.astype(np.uint16)
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= invert_mask | swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curves:
    """Hilbert orderings in which vectors with a large inner product tend to be close.

    An extra dimension maps all indexed vectors onto a sphere whose ``radius`` is the maximum norm.
    This reduces maximum inner product search to nearest-neighbour search.
    """

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, n_curves: int, seed: int
    ) -> "Curves":
        """Draw random orthogonal axes per curve, favouring the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        points = _lift_to_sphere(sample, radius)
        centre = points.mean(axis=0)
        points -= centre
        n_axes = min(_MAX_AXES, points.shape[1])
        sketches = points.T @ rng.normal(size=(n_curves, len(points), n_axes))
        directions = np.linalg.qr(sketches + 1e-9 * rng.normal(size=sketches.shape)).Q
        std_devs = np.maximum((points @ directions).std(axis=1, keepdims=True), 1e-6)
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, 1, n_axes))
        return cls(radius, centre, directions / std_devs, shifts)

    def keys(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        """Return the Hilbert key of each vector, with one row per curve."""
        if as_queries:
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        radius = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if as_queries
            else self.radius
        )
        # tanh maps roughly normal coordinates to a near-uniform distribution over the grid.
        uniform = (
            1
            + np.tanh(
                0.85
                * (_lift_to_sphere(vectors, radius) - self.centre)
                @ self.projections
            )
        ) / 2
        bits = min(_KEY_BITS // uniform.shape[2], _MAX_BITS)
        cells = np.minimum(
            (uniform + self.shifts) / (1 + _MAX_SHIFT) * 2**bits, 2**bits - 1
        )
        return hilbert_keys(np.ascontiguousarray(cells.transpose(2, 0, 1)), bits)


def _lift_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    extra_component = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_component])
