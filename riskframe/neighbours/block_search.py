"""k-nearest-neighbour search over one block of donors, run within a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskframe.neighbours.box_tree import ANY_COORDINATE, ROUNDING_MARGIN, BoxTree

_LEAF_DONORS = 256
_POINTS_PER_BATCH = 512
_MAX_SQUARABLE_VALUE = 1e150


@dataclass(frozen=True)
class Requests:
    """Query points, each with a coordinate that its neighbours must have and a search radius."""

    points: np.ndarray
    needs: np.ndarray
    radii: np.ndarray


class BlockSearch:
    """Find the ``k`` nearest donors for each request, ordered by distance and then by key.

    After ``run``, ``distance`` and ``donor`` hold ``k`` entries per request. ``donor`` indexes
    ``keys`` and ``points``, and only the entries marked in ``is_found`` are valid.
    """

    def __init__(
        self, requests: Requests, keys: np.ndarray, points: np.ndarray, k: int
    ):
        self.by_key = np.argsort(keys)
        self.keys, self.points = keys[self.by_key], points[self.by_key]
        self.radii = requests.radii.copy()
        self.distance = np.full((len(requests.points), k), np.inf)
        self.donor = np.full((len(requests.points), k), len(keys))
        self.requests, self._k = requests, k

    @property
    def is_found(self) -> np.ndarray:
        return self.donor < len(self.keys)

    def run(self, reach: float) -> BlockSearch:
        """Search one nearby leaf per request to get a radius, then all other leaves within it."""
        if not len(self.keys):
            return self
        with np.errstate(all="ignore"):
            tree, leaves = self._index_donors()
            self._form_bundles(is_exact=reach >= 1)
            points = self._bundles.points
            slots = self._bundles.needs
            radii = self._bundles.radii
            home_leaves = tree.promising_leaf(
                points, self.requests.needs[self._firsts], self._k
            )
            for leaf in np.unique(home_leaves):
                self._compare(
                    np.flatnonzero(home_leaves == leaf), leaves[leaf], is_first=True
                )
            for leaf, rows in tree.within(points, slots, radii, reach):
                self._compare(
                    rows[home_leaves[rows] != leaf], leaves[leaf], is_first=False
                )
        return self

    def _form_bundles(self, is_exact: bool) -> None:
        """Bundle consecutive requests for the same point into one search with their largest radius.

        Requests for a coordinate that most donors lack are not bundled, as their radii may be huge.
        """
        points = self.requests.points
        slots = self.requests.needs
        eligible = is_exact & (np.isnan(self.points).mean(axis=0) < 0.5)[slots]
        is_same = (points[1:] == points[:-1]) | (
            np.isnan(points[1:]) & np.isnan(points[:-1])
        )
        joins_prev = np.zeros(len(points), bool)
        joins_prev[1:] = (
            is_same.all(axis=1) & eligible[1:] & eligible[:-1] & (np.diff(slots) > 0)
        )
        self._firsts = np.flatnonzero(~joins_prev)
        self._sizes = np.diff(self._firsts, append=len(points))
        self._bundles = Requests(
            points[self._firsts],
            np.where(self._sizes > 1, ANY_COORDINATE, slots[self._firsts]),
            np.maximum.reduceat(self.radii, self._firsts),
        )

    def _members(self, bundles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``bundles`` and the request index of each bundle member."""
        sizes = self._sizes[bundles]
        positions = np.repeat(np.arange(len(bundles)), sizes)
        offsets = self._firsts[bundles] - (np.cumsum(sizes) - sizes)
        return positions, offsets[positions] + np.arange(len(positions))

    def _index_donors(self) -> tuple[BoxTree, dict[int, np.ndarray]]:
        """Build a k-d tree of the donors, split on coordinates present in at least one request."""
        masked_points = np.where(
            np.isnan(self.requests.points).all(axis=0), np.nan, self.points
        )
        tree, leaves = BoxTree.grow(masked_points, _LEAF_DONORS)
        leaf_points = (self.points[rows] for rows in leaves.values())
        boxes = [(p.min(0), p.max(0), (~np.isnan(p)).sum(0)) for p in leaf_points]
        tree.measure(list(leaves), *zip(*boxes, strict=True))
        return tree, leaves

    def _compare(self, bundles: np.ndarray, donors: np.ndarray, is_first: bool) -> None:
        for start in range(0, len(bundles), _POINTS_PER_BATCH):
            batch = bundles[start : start + _POINTS_PER_BATCH]
            pair_bundles, pair_donors = self._shortlist(batch, donors, is_first)
            if not len(pair_bundles):
                continue
            dists = compute_distances(
                self._bundles.points[pair_bundles], self.points[pair_donors]
            )
            pairs, rows = self._members(pair_bundles)
            has_value = ~np.isnan(
                self.points[pair_donors[pairs], self.requests.needs[rows]]
            )
            # Points with no shared coordinate have a NaN distance, which fails the radius check.
            valid = has_value & (dists[pairs] <= self.radii[rows])
            self._keep_nearest(
                rows[valid], pair_donors[pairs[valid]], dists[pairs[valid]]
            )
            positions, rows = self._members(batch)
            self._bundles.radii[batch] = 0.0
            np.maximum.at(self._bundles.radii, batch[positions], self.radii[rows])

    def _shortlist(
        self, bundles: np.ndarray, donors: np.ndarray, is_first: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (bundle, donor) pairs not pruned by a cheap lower bound on their distance."""
        points = self._bundles.points[bundles]
        radii = self._bundles.radii[bundles]
        candidates = self.points[donors]
        if (
            len(to_init := np.flatnonzero(np.isinf(radii) | is_first))
            and len(donors) > self._k
        ):
            radii[to_init] = np.fmin(
                radii[to_init], self._radii_among(bundles[to_init], candidates)
            )
        is_near = ~(_compute_radius_excess(points, candidates, radii) > 0)
        pair_bundles, pair_donors = np.divmod(np.flatnonzero(is_near), len(donors))
        return bundles[pair_bundles], donors[pair_donors]

    def _radii_among(self, bundles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a radius per bundle that contains ``k`` eligible candidates, or NaN otherwise.

        A candidate is eligible if it has every coordinate that the bundle requires.
        """
        points, (positions, rows) = self._bundles.points[bundles], self._members(
            bundles
        )
        required_mask = np.zeros(points.shape, np.float32)
        required_mask[positions, self.requests.needs[rows]] = 1
        ineligible = required_mask @ np.isnan(candidates).T.astype(np.float32) > 0
        scores = np.where(
            ineligible,
            np.inf,
            _compute_radius_excess(points, candidates, np.zeros(len(points))),
        )
        top_k = np.argpartition(scores, self._k - 1, axis=1)[:, : self._k]
        dists = compute_distances(points[:, None], candidates[top_k])
        return np.where(
            np.take_along_axis(ineligible, top_k, axis=1), np.nan, dists
        ).max(axis=1)

    def _keep_nearest(
        self, rows: np.ndarray, donors: np.ndarray, distance: np.ndarray
    ) -> None:
        affected = np.unique(rows)
        rows = np.concatenate([np.repeat(affected, self._k), rows])
        donors = np.concatenate([self.donor[affected].ravel(), donors])
        distance = np.concatenate([self.distance[affected].ravel(), distance])
        order = np.lexsort((donors, distance, rows))
        top_k = order[
            np.searchsorted(rows[order], affected)[:, None] + np.arange(self._k)
        ]
        self.distance[affected], self.donor[affected] = distance[top_k], donors[top_k]
        self.radii[affected] = np.minimum(
            self.radii[affected], self.distance[affected, -1]
        )


def compute_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute paired distances, summing in coordinate order so that equal pairs tie exactly."""
    squares = np.square(np.moveaxis(points - others, -1, 0), order="C")
    n_shared = len(squares) - np.isnan(squares).sum(axis=0, dtype=np.int32)
    total = sum(np.fmax(squares, 0.0, out=squares))
    return np.sqrt(points.shape[-1] / n_shared * total)


def _compute_radius_excess(
    points: np.ndarray, donors: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a tight lower bound on each pair's sum of squares, minus the limit set by the radius.

    The result is positive only for donors outside the radius, and takes a single matrix product.
    """
    origin = np.nan_to_num(donors[0])
    has_a = ~np.isnan(points)
    has_b = ~np.isnan(donors)
    a = np.where(has_a, points - origin, 0.0)
    b = np.where(has_b, donors - origin, 0.0)
    # Use NaN where the bound would overflow, so that those pairs are never pruned.
    a[abs(a) > _MAX_SQUARABLE_VALUE] = b[abs(b) > _MAX_SQUARABLE_VALUE] = np.nan
    shrink = 1 - ROUNDING_MARGIN
    sq_radii = (1 + ROUNDING_MARGIN) * radii[:, None] ** 2
    if has_a.all() and has_b.all():
        a_terms, b_terms = (
            shrink * np.einsum("ij,ij->i", side, side)[:, None] for side in (a, b)
        )
        left = [a_terms - sq_radii, np.ones_like(a_terms)]
        right = [np.ones_like(b_terms), b_terms]
    else:
        a_terms = np.where(has_a, shrink * a * a - sq_radii / points.shape[1], 0.0)
        left = [a_terms, has_a]
        right = [has_b, shrink * b * b]
    return np.hstack([*left, -2 * a]) @ np.hstack([*right, b]).T
