"""A gap-weighted subsequence kernel (Lodhi et al., 2002) and a Nystroem-approximated SVM."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.batches import get_bytes_and_offsets, concat_ranges, find_run_starts

BUCKET_BITS = 22

_GAP_BITS = 4
_TERMS_PER_STEP = 1024
_NEWTON_STEPS = 25


class SparseFeatures(NamedTuple):
    """L2-normalised sparse vectors in COO format, sorted by row and then by hash bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that compares terms by shared subsequences, including start and end markers.

    A subsequence has ``shortest`` to ``longest`` characters and skips at most ``max_gaps`` others,
    each of which multiplies its weight by ``decay``. An inserted character thus weakens a match
    instead of breaking it. The kernel is normalised and uses feature hashing for subsequences.
    """

    shortest: int = 3
    longest: int = 4
    max_gaps: int = 2
    decay: float = 0.8

    def features(self, terms: pa.Array) -> SparseFeatures:
        """Return the feature vectors whose dot products give the kernel values."""
        delimited = pc.binary_join_element_wise("^", terms.cast(pa.string()), "$", "")
        padding = " " * (self.longest + self.max_gaps)
        text = get_bytes_and_offsets(delimited)[0].tobytes().decode() + padding
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(delimited).to_numpy()
        row_bits = np.repeat(
            np.arange(len(terms)) << (BUCKET_BITS + _GAP_BITS), lengths
        )
        n_remaining = np.repeat(lengths, lengths) - concat_ranges(lengths)

        entries = []
        for size in range(self.shortest, self.longest + 1):
            for offsets in combinations(range(1, size + self.max_gaps), size - 1):
                hashes = np.uint32(size)
                for offset in (0, *offsets):
                    hashes = (
                        hashes ^ code_points[offset : offset + len(n_remaining)]
                    ) * 0x9E3779B1
                gaps = offsets[-1] + 1 - size
                entry = row_bits | ((hashes >> (32 - BUCKET_BITS)) << _GAP_BITS | gaps)
                entries.append(entry[n_remaining > offsets[-1]])
        entries = np.sort(np.concatenate(entries))

        keys = entries >> _GAP_BITS
        gaps = entries & ((1 << _GAP_BITS) - 1)
        starts = find_run_starts(keys)
        values = np.add.reduceat(
            (self.decay ** np.arange(1 << _GAP_BITS))[gaps], starts
        )
        rows = keys[starts] >> BUCKET_BITS
        buckets = keys[starts] & ((1 << BUCKET_BITS) - 1)
        return SparseFeatures(
            rows, buckets, values / np.sqrt(np.bincount(rows, values**2))[rows]
        )

    def matrix(self, terms: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``terms`` (rows) and ``landmarks`` (columns)."""
        right = self.features(landmarks)
        right = SparseFeatures(
            *(field[np.argsort(right.buckets, kind="stable")] for field in right)
        )
        result = np.zeros((len(terms), len(landmarks)))
        batch_size = _TERMS_PER_STEP // 16
        for start in range(0, len(terms), batch_size):
            left = self.features(terms[start : start + batch_size])
            match_starts = np.searchsorted(right.buckets, left.buckets)
            counts = (
                np.searchsorted(right.buckets, left.buckets, "right") - match_starts
            )
            matches = np.repeat(match_starts, counts) + concat_ranges(counts)
            cells = (
                np.repeat(left.rows + start, counts) * len(landmarks)
                + right.rows[matches]
            )
            np.add.at(
                result.ravel(),
                cells,
                np.repeat(left.values, counts) * right.values[matches],
            )
        return result

    def expand(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the landmark feature vectors, for use with ``evaluate``."""
        rows, buckets, values = self.features(landmarks)
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        np.add.at(weights, buckets, (values * coefficients[rows]).astype(np.float32))
        return weights

    def evaluate(self, terms: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute each term's weighted kernel sum over all landmarks with a single dot product."""
        scores = np.zeros(len(terms))
        for start in range(0, len(terms), _TERMS_PER_STEP):
            rows, buckets, values = self.features(
                terms[start : start + _TERMS_PER_STEP]
            )
            np.add.at(scores, rows + start, values * weights[buckets])
        return scores


def fit_nystroem_svm(
    sample_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit an SVM with squared hinge loss and return its landmark coefficients and bias.

    Whitening with the landmark kernel matrix (Williams and Seeger, 2001) makes the problem
    linear. It is then solved in the primal with Newton's method (Chapelle, 2007).
    """
    eigvals, eigvecs = np.linalg.eigh(landmark_kernel)
    whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])
    design = np.column_stack([sample_kernel @ whitening, np.ones(len(labels))])
    design *= labels[:, None]

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(0, 1 - design @ weights) ** 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = design @ weights < 1
        sqrt_costs = np.sqrt(costs[is_support])
        support = design[is_support] * sqrt_costs[:, None]
        target = np.linalg.solve(
            support.T @ support + np.eye(len(weights)), sqrt_costs @ support
        )
        candidate = min(
            (weights + (target - weights) / 2**n for n in range(8)), key=loss
        )
        if loss(candidate) > loss(weights) * (1 - 1e-4):
            break
        weights = candidate
    return whitening @ weights[:-1], float(weights[-1])
