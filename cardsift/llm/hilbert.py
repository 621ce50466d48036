"""Shifted Hilbert curves over low-dimensional vector projections (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
_QUANTILES = 257


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            high_bit = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - high_bit)
            axes[0] ^= low_mask * high_bit ^ swap_mask
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it to binary with a running XOR.
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve defined by a projection, per-axis quantiles for uniform scaling, and a grid shift."""

    projection: np.ndarray
    quantiles: np.ndarray
    shift: np.ndarray

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        levels = np.linspace(0, 1, _QUANTILES)
        ranks = [
            np.interp(x, edges, levels)
            for x, edges in zip((unit_vectors @ self.projection).T, self.quantiles)
        ]
        bits = min(_KEY_BITS // len(ranks), 16)
        # Scale the data to half of each grid axis to leave room for the shift.
        cells = (np.column_stack(ranks) + self.shift) * 2 ** (bits - 1)
        return hilbert_index(np.minimum(cells, 2**bits - 1), bits)


def fit_curves(
    sample: np.ndarray,
    num_curves: int,
    curve_dimensions: int,
    seed: int,
    fixed_axis: int | None = None,
) -> list[Curve]:
    """Fit curves with different shifts, using random projections biased toward the sample's principal components.

    If ``fixed_axis`` is given, that input coordinate is used directly as the first axis of every curve.
    """
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    if not len(sample):
        sample = np.eye(1, dimensions)
    centred = sample - sample.mean(axis=0)
    curves = []
    for curve_index in range(num_curves):
        axes = rng.normal(
            size=(dimensions, min(curve_dimensions, dimensions, _KEY_BITS // 2))
        )
        projection = np.linalg.qr(centred.T @ (centred @ axes) + 1e-9 * axes)[0]
        if fixed_axis is not None:
            projection[:, 0] = np.arange(dimensions) == fixed_axis
        quantiles = np.quantile(
            sample @ projection, np.linspace(0, 1, _QUANTILES), axis=0
        ).T
        curves.append(
            Curve(
                projection,
                quantiles,
                np.full(len(quantiles), (curve_index + 0.5) / num_curves),
            )
        )
    return curves
