"""Binary vector codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), split into hash table keys."""

import math
from dataclasses import dataclass

import numpy as np

# Centring balances the bits but widens the angle between neighbours, so the norm of the centre is capped.
_MAX_CENTRE_NORM = 0.5
_SKETCH_BITS = 128


def learn_rotation(
    centred: np.ndarray, initial_rotation: np.ndarray, iterations: int
) -> np.ndarray:
    """Learn a rotation that minimises quantisation error by alternating binarisation and orthogonal Procrustes."""
    rotation = initial_rotation
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return rotation


def _max_bit_flips(bits: int, flip_prob: float, miss_rate: float) -> int:
    """Return the number of bit flips that is exceeded with a probability of at most ``miss_rate``."""
    pmf = [
        math.comb(bits, flips) * flip_prob**flips * (1 - flip_prob) ** (bits - flips)
        for flips in range(bits + 1)
    ]
    return min(bits, int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate)))


@dataclass(frozen=True)
class Quantiser:
    """Encodes each unit vector as one key per hash table and a short sketch for Hamming distance prefiltering."""

    centre: np.ndarray
    axes: np.ndarray
    tables: int
    key_bits: int
    sketch_radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        key_bits: int,
        miss_rate: float,
        iterations: int,
        seed: int,
    ) -> "Quantiser":
        """Fit on unit vectors, with enough hash tables to miss at most ``miss_rate`` of the pairs at the threshold.

        A rotation yields one bit per dimension, so longer codes use several randomly initialised rotations.
        In low dimensions these converge to similar results, so a near-duplicate falls back to its initial rotation.
        """
        dimensions = sample.shape[1]
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
        half_chord = math.sqrt(2 - 2 * threshold) / (2 - 2 * np.linalg.norm(centre))
        flip_prob = min(max(2 * math.asin(min(half_chord, 1)) / math.pi, 1e-6), 0.5)
        # Wide angles need short keys, otherwise the collision probability is too low.
        key_bits = max(
            1, min(key_bits, 32, int(math.log(0.05) / math.log(1 - flip_prob)))
        )
        num_tables = math.ceil(
            math.log(miss_rate) / math.log(1 - (1 - flip_prob) ** key_bits)
        )
        bits = max(num_tables * key_bits, _SKETCH_BITS)
        rng, rotations = np.random.default_rng(seed), []
        while len(rotations) * dimensions < bits:
            initial_rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[
                0
            ]
            learned = learn_rotation(
                sample - centre,
                initial_rotation,
                iterations if len(sample) > dimensions else 0,
            )
            is_duplicate = any(
                np.abs(learned.T @ previous).max(axis=1).mean() > 0.8
                for previous in rotations
            )
            rotations.append(initial_rotation if is_duplicate else learned)
        radius = _max_bit_flips(_SKETCH_BITS, flip_prob, miss_rate / 100)
        return cls(centre, np.hstack(rotations)[:, :bits], num_tables, key_bits, radius)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of hash table keys and a sketch of two 64-bit words for each vector."""
        codes = (unit_vectors - self.centre) @ self.axes > 0
        bands = codes[:, : self.tables * self.key_bits].reshape(
            len(codes), self.tables, self.key_bits
        )
        keys = bands @ (1 << np.arange(self.key_bits, dtype=np.uint32))
        return keys.astype(np.uint32).view(np.int32), np.packbits(
            codes[:, -_SKETCH_BITS:], axis=1
        ).view(np.int64)
