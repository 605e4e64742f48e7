"""Brute-force reference implementations of the library's optimised algorithms."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np


def distance(a: Sequence[float], b: Sequence[float]) -> float | None:
    """Return the NaN-aware Euclidean distance, or ``None`` if no coordinate is present in both."""
    squared_sum, n_shared = 0.0, 0
    for x, y in zip(a, b, strict=True):
        if not math.isnan(x - y):
            squared_sum = squared_sum + (x - y) * (x - y)
            n_shared = n_shared + 1
    return math.sqrt(len(a) / n_shared * squared_sum) if n_shared else None


def find_nearest_donors(
    point: Sequence[float], donors: Mapping, feature_index: int, k: int
) -> list[tuple]:
    """Return ``(distance, key)`` for the ``k`` nearest donors with a value at ``feature_index``."""
    candidates = [
        (distance(point, p), key)
        for key, p in donors.items()
        if not math.isnan(p[feature_index])
    ]
    return sorted(pair for pair in candidates if pair[0] is not None)[:k]


def auc(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, ties as half."""
    labels, probabilities = map(np.array, zip(*labelled_scores, strict=True))
    margins = probabilities[labels, None] - probabilities[~labels]
    return float(np.mean((margins > 0) + (margins == 0) / 2))


def numbers(rows: Sequence, columns: Sequence[str]) -> np.ndarray:
    """Return ``columns`` as a float matrix, with null and non-finite values replaced by NaN."""
    matrix = np.array([[row[name] for name in columns] for row in rows], dtype=float)
    return np.where(np.isfinite(matrix), matrix, np.nan)


def standardise(rows: Sequence, columns: Sequence[str]) -> np.ndarray:
    """Return per-column z-scores, with missing values set to 0."""
    matrix = numbers(rows, columns)
    return np.nan_to_num(
        (matrix - np.nanmean(matrix, axis=0)) / np.nanstd(matrix, axis=0)
    )
