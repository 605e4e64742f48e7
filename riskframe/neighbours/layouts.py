"""Alternative donor partitionings for requests with common missing-value patterns.

A request with a missing coordinate must probe both sides of every split on that coordinate. When
the requests with one missing-value pattern would need more extra probes than there are donors, the
index replicates the donors in a *layout* that avoids splitting on those coordinates.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_matrix
from riskframe.functions.draws import random_fraction

MAX_LAYOUTS = 8

_SAMPLE_POINTS = 8_192
_FEW_CELLS = 8


def plan_layouts(
    donors: DataFrame, n_donors: int, n_cells: float, width: int
) -> list[list[int]]:
    """Return the coordinates each layout avoids, using a donor sample as a proxy for requests."""
    layouts = [[]]
    if n_cells <= _FEW_CELLS:
        return layouts
    sample = donors.filter(
        random_fraction(0, "layouts", "key") * n_donors < _SAMPLE_POINTS
    )
    points = to_matrix(
        sample.orderBy("key").limit(2 * _SAMPLE_POINTS).toArrow()["point"], width
    )
    masked = np.ma.masked_invalid(points)
    spreads = abs(masked - np.ma.median(masked, axis=0)).mean(axis=0).filled(0.0)
    patterns, counts = np.unique(np.isnan(points), axis=0, return_counts=True)
    frequencies = counts / len(points) * ~patterns.all(axis=1)

    while len(layouts) < MAX_LAYOUTS:
        n_splits = np.min(
            [
                patterns @ _estimate_split_counts(spreads, layout, n_cells)
                for layout in layouts
            ],
            axis=0,
        )
        extra_probes = frequencies * (2.0**n_splits - 1)
        missing_slots = np.flatnonzero(patterns[extra_probes.argmax()]).tolist()
        if extra_probes.max() <= 1 or missing_slots in layouts:
            break
        layouts.append(missing_slots)
    return sorted(layouts, key=lambda avoided: spreads[avoided].sum())


def select_layout(layouts: list[list[int]]) -> Column:
    """Select the last layout whose avoided coordinates are all missing from ``point``.

    Every layout returns the same donors.
    """
    selected = F.lit(0)
    for index, avoided in enumerate(layouts[1:], start=1):
        all_missing = F.forall(
            F.lit(avoided), lambda slot: F.isnan(F.get("point", slot))
        )
        selected = F.when(all_missing, index).otherwise(selected)
    return selected


def _estimate_split_counts(
    spreads: np.ndarray, avoided: list[int], n_cells: float
) -> np.ndarray:
    """Estimate splits per coordinate from root to cell, assuming the widest is always halved."""
    remaining = spreads.copy()
    split_counts = np.zeros(len(spreads))
    remaining[avoided] = -1
    for _ in range(math.ceil(math.log2(n_cells))):
        widest = remaining.argmax()
        remaining[widest] /= 2
        split_counts[widest] += 1
    return split_counts
