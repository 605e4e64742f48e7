"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
_MIN_WIDTH = 32
_TRIAL_PAIRS = 1_000


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column. Its length must be a power of two."""
    dimension, n_vectors = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, n_vectors) / math.sqrt(dimension)


@dataclass(frozen=True)
class CrossPolytope:
    """Hashes a unit vector into one of ``2 ** n_bits`` buckets in each of any number of tables.

    Each hash function rotates the vector by alternating random sign flips and Hadamard transforms,
    then returns the nearest signed axis. Hashes are concatenated to fill ``n_bits``, with the last
    one using fewer axes if needed.
    """

    n_bits: int
    n_probes: int
    seed: int

    def probes(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each row's probe sequence: its own bucket, then the next closest buckets."""
        n_vectors, dimension = unit_vectors.shape
        padded_dim = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        padded = np.pad(unit_vectors.T, [(0, padded_dim - dimension), (0, 0)])
        rng = np.random.default_rng([self.seed, table_index])
        buckets = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1))
        for bit_offset in range(0, self.n_bits, padded_dim.bit_length()):
            hash_bits = min(padded_dim.bit_length(), self.n_bits - bit_offset)
            rotated = padded
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_STEPS, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[: 1 << (hash_bits - 1)].T
            similarities = np.hstack([coordinates, -coordinates])
            vertices, vertex_costs = self._cheapest(
                (similarities.max(axis=1)[:, None] - similarities) ** 2
            )
            candidates = (buckets[:, :, None] << hash_bits | vertices[:, None]).reshape(
                n_vectors, -1
            )
            best_indices, costs = self._cheapest(
                (costs[:, :, None] + vertex_costs[:, None]).reshape(n_vectors, -1)
            )
            buckets = np.take_along_axis(candidates, best_indices, axis=1)
        return buckets

    def tables_needed(self, dimension: int, cosine: float, recall: float) -> int:
        """Estimate the number of hash tables needed to reach ``recall`` at similarity ``cosine``.

        After rotation, collision probability depends only on the angle, so random pairs are used.
        """
        noise = np.random.default_rng(self.seed).normal(
            size=(2, _TRIAL_PAIRS, max(2, dimension))
        )
        left = normalise_vectors(noise[0])
        orthogonal = normalise_vectors(
            noise[1] - left * (noise[1] * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        left_probes = self.probes(left, 0)
        right_probes = self.probes(right, 0)
        n_collisions = (
            (
                (left_probes == right_probes[:, :1])
                | (right_probes == left_probes[:, :1])
            )
            .any(axis=1)
            .sum()
        )
        return math.ceil(
            math.log1p(-recall) / math.log1p(-(n_collisions + 1) / (_TRIAL_PAIRS + 2))
        )

    def _cheapest(self, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
        return indices, np.take_along_axis(costs, indices, axis=1)
