"""A k-d tree with bounding boxes that supports points with missing (NaN) coordinates.

The distance between two ``d``-dimensional points is ``sqrt(d / m * sum of squared differences)``
over the ``m`` coordinates present in both. A bounding box only constrains the coordinates present
in all of its points, so it never prunes a true neighbour.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, fields
from functools import cached_property

import numpy as np

_LEAF = -1

# Prevents rounding error in a lower bound from excluding a point at exactly the radius.
ROUNDING_MARGIN = 1e-9
# Sentinel for a query that does not require donors to have any particular coordinate.
ANY_COORDINATE = -1


@dataclass(frozen=True)
class BoxTree:
    """A k-d tree stored as arrays indexed by node, with the root at index 0.

    Points with ``point[column] <= cut`` go to child ``left``, and all others to ``left + 1``.
    ``centre`` is the mean of the points that the node was built from. ``low`` and ``high`` are NaN
    for coordinates with missing values, and ``present`` counts the non-NaN values per coordinate.
    """

    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    low: np.ndarray
    high: np.ndarray
    present: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, leaf_size: int, avoid: Sequence[int] = ()
    ) -> tuple[BoxTree, dict[int, np.ndarray]]:
        """Split the points down to ``leaf_size`` and return the tree and each leaf's row indices.

        Coordinates in ``avoid`` are split last. Bounding boxes are empty until ``measure`` runs.
        """
        node_rows = [np.arange(len(points))]
        nodes = []
        leaves = {}
        is_avoided = np.isin(np.arange(points.shape[1]), avoid)
        for node, rows in enumerate(node_rows):
            centre, split = _centre_and_split(points[rows], is_avoided)
            if split is None or len(rows) <= leaf_size:
                nodes.append((_LEAF, np.nan, _LEAF, centre))
                leaves[node] = rows
            else:
                nodes.append((*split, len(node_rows), centre))
                goes_left = points[rows, split[0]] <= split[1]
                node_rows += [rows[goes_left], rows[~goes_left]]
        shape = (len(node_rows), points.shape[1])
        boxes = (np.full(shape, fill_value) for fill_value in (np.inf, -np.inf, 0.0))
        return cls(*map(np.array, zip(*nodes, strict=True)), *boxes), leaves

    @classmethod
    def from_bytes(cls, data: bytes) -> BoxTree:
        stream = io.BytesIO(data)
        return cls(*[np.load(stream) for _ in fields(cls)])

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in astuple(self):
            np.save(stream, array)
        return stream.getvalue()

    @property
    def width(self) -> int:
        return self.low.shape[1]

    @cached_property
    def leaves(self) -> np.ndarray:
        """Indices of the leaf nodes, in ascending order."""
        return np.flatnonzero(self.left == _LEAF)

    def measure(self, leaves: Sequence[int], low, high, present) -> None:
        """Set the bounds and counts of ``leaves``, one row each, and propagate them to the root."""
        stats = [
            (self.low, low, np.minimum),
            (self.high, high, np.maximum),
            (self.present, present, np.add),
        ]
        parents = np.flatnonzero(self.left != _LEAF)[::-1]
        for array, leaf_values, combine in stats:
            array[leaves] = leaf_values
            for node, child in zip(
                parents.tolist(), self.left[parents].tolist(), strict=True
            ):
                combine(array[child], array[child + 1], out=array[node])

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        nodes = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.left[nodes] != _LEAF)):
            curr = nodes[rows]
            nodes[rows] = self.left[curr] + ~(
                points[rows, self.column[curr]] <= self.cut[curr]
            )
        return nodes

    def promising_leaf(
        self, points: np.ndarray, slots: np.ndarray, min_count: int
    ) -> np.ndarray:
        """Return a nearby leaf for each point.

        Prefers subtrees where at least ``min_count`` points have the coordinate given in ``slots``.
        """
        nodes = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.left[nodes] != _LEAF)):
            curr = nodes[rows]
            left, value = self.left[curr], points[rows, self.column[curr]]
            side = value > self.cut[curr]
            missing = np.flatnonzero(np.isnan(value))
            left_dist, right_dist = (
                self._to_centre(points[rows[missing]], left[missing] + child)
                for child in (0, 1)
            )
            side[missing] = right_dist < left_dist
            n_near, n_far = (
                self.present[left + child, slots[rows]] for child in (side, ~side)
            )
            nodes[rows] = left + (side ^ ((n_near < min_count) & (n_far > n_near)))
        return nodes

    def within(
        self, points: np.ndarray, slots: np.ndarray, radii: np.ndarray, reach: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points that may have a neighbour in range there.

        The caller may shrink ``radii`` between leaves. A ``reach`` below 1 skips the leaves that
        are further away than that fraction of the radius.
        """
        n_present = np.count_nonzero(~np.isnan(points), axis=1)
        scale = n_present / points.shape[1] * reach**2 * (1 + ROUNDING_MARGIN)
        stack = [(0, np.flatnonzero(n_present))]
        while stack:
            node, rows = stack.pop()
            queries = points[rows]
            deltas = np.fmax(
                np.maximum(self.low[node] - queries, queries - self.high[node]), 0.0
            )
            is_near = (
                np.einsum("ij,ij->i", deltas, deltas) <= radii[rows] ** 2 * scale[rows]
            )
            has_coordinate = np.append(self.present[node] > 0, True)
            rows = rows[is_near & has_coordinate[slots[rows]]]
            if len(rows) and self.left[node] == _LEAF:
                yield node, rows
            elif len(rows):
                stack += [(self.left[node], rows), (self.left[node] + 1, rows)]

    def _to_centre(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.nansum((points - self.centre[nodes]) ** 2, axis=1)


def _centre_and_split(
    points: np.ndarray, is_avoided: np.ndarray
) -> tuple[np.ndarray, tuple[int, float] | None]:
    """Return the centroid and a split at the mean of the highest-variance coordinate.

    Avoided coordinates are tried last. The split is None if no coordinate varies.
    """
    is_present = ~np.isnan(points)
    counts = np.count_nonzero(is_present, axis=0)
    with np.errstate(all="ignore"):
        means = np.where(is_present, points, 0.0).sum(axis=0) / counts
        deviations = np.where(is_present, points - means, 0.0)
        variances = np.nan_to_num(
            np.einsum("ij,ij->j", deviations, deviations) / counts
        )
    for column in np.lexsort((-variances, is_avoided)):
        values = points[is_present[:, column], column]
        if len(values) and (low := values.min()) < (high := values.max()):
            return means, (
                column,
                means[column] if low <= means[column] < high else low,
            )
    return means, None
