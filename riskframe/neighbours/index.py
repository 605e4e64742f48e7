"""A distributed nearest-neighbour join that avoids a cross join.

Levels of k-d trees partition the donors into cells of bounded size. A search takes two shuffles.
The first sends each request to one nearby cell, its home cell, where the distance to its k-th
nearest donor sets a search radius. The second sends it only to the other cells that intersect this
radius, which for most requests are few or none.

Task size is bounded regardless of data volume or skew. A cell with too many donors is split again,
a cell with too many requests is replicated, and identical donors are deduplicated down to the few
that can win a tie-break.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_lists, to_matrix
from riskframe.functions.draws import random_bits
from riskframe.neighbours.answers import (
    merge_nearest,
    build_neighbour_lists,
    neighbours_type,
)
from riskframe.neighbours.block_search import BlockSearch, Requests
from riskframe.neighbours.box_tree import BoxTree
from riskframe.neighbours.cells import PartitionLevel, Step, root_cell, split_cells
from riskframe.neighbours.layouts import select_layout, plan_layouts
from riskframe.operators.joins import lookup_join, visit_blocks
from riskframe.operators.rows import first_per_key
from riskframe.workspace import create_local_dataframe, materialize, side_table

# Fraction of a request's radius that is searched for nearer donors. Below 1 the search is
# approximate: each donor found is at most 1 / reach times as far as the true neighbour of its rank.
EXACT_REACH = 1.0
APPROXIMATE_REACH = 0.6

# Up to this many donors, a group is a single cell and a search takes one shuffle.
UNDIVIDED_DONORS = 16_384
CELL_DONORS = 65_536
REQUESTS_PER_TASK = 32_768

_MIN_CELL_SIZE = 4_096
_MIN_CELLS = 4
_MAX_UNSPLIT_COPIES = 4
_MAX_SPLITS = 8
_TREES_SCHEMA = "block bigint, tree binary, level int"


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index for finding the ``k`` nearest donors to any point.

    Donors and requests have a ``key``, a ``point`` (doubles, with NaN for missing values) and a
    ``group``; neighbours always come from the same group. A cell is identified by its ``block`` ID.
    Donors may also have a ``tag``, which is then returned with every neighbour.
    """

    k: int
    width: int
    layouts: list[list[int]]
    n_cells: int
    n_levels: int
    trees: DataFrame
    donors: DataFrame

    @classmethod
    def build(
        cls, donors: DataFrame, n_donors: int, width: int, k: int
    ) -> NeighbourIndex:
        """Index about ``n_donors`` donors with unique keys and points of ``width`` dimensions."""
        cell_size = min(CELL_DONORS, max(_MIN_CELL_SIZE, n_donors // _MIN_CELLS))
        layouts = plan_layouts(donors, n_donors, n_donors / cell_size, width)

        tag_columns = [name for name in donors.columns if name == "tag"]
        deduped = _drop_excess_duplicates(
            donors.select("key", "group", "point", *tag_columns), k
        )
        replicated = deduped.withColumn(
            "layout", F.explode(F.lit(list(range(len(layouts)))))
        )
        partitioned = replicated.select(
            "key", "point", *tag_columns, "layout", root_cell()
        )

        trees = create_local_dataframe(donors.sparkSession, [], _TREES_SCHEMA)
        levels = []
        if n_donors > UNDIVIDED_DONORS:
            partitioned, levels = split_cells(
                partitioned, n_donors, cell_size, width, layouts
            )
        else:
            partitioned = materialize(partitioned, "donors")
        for depth, level in enumerate(levels):
            trees = trees.union(level.trees.withColumn("level", F.lit(depth)))
        n_cells = len(layouts) * math.ceil(n_donors / cell_size)
        return cls(
            k, width, layouts, n_cells, len(levels), trees, partitioned.drop("layout")
        )

    def search(self, requests: DataFrame, reach: float = EXACT_REACH) -> DataFrame:
        """Find each request's nearest donors that have a value at coordinate index ``slot``.

        Requests are unique by ``key`` and ``slot``. Returns these columns and ``neighbours``, up to
        ``k`` structs of ``distance``, ``donor`` (its key) and ``value`` (its coordinate), nearest
        first with ties broken by the smaller key. A request may list several ``slots`` instead.
        Each slot gets its own result, but the point is not shuffled separately for each.
        """
        result_type = f"struct<slot: int, neighbours: {neighbours_type(self.donors)}>"
        schema = f"key {dict(requests.dtypes)['key']}, answers array<{result_type}>"
        task = _SearchTask(self.k, self.width, reach)
        columns = ["key", F.inline("answers")]
        radii = F.array_repeat(F.lit(math.inf), F.size("slots")).alias("radii")
        at_root = _with_slots(requests).withColumn(
            "layout", select_layout(self.layouts)
        )
        at_root = at_root.select("key", "slots", "point", root_cell(), radii)
        if not self.n_levels:
            return self._visit(
                at_root, task.answer_all, schema, _MAX_UNSPLIT_COPIES
            ).select(columns)

        routed = self._route(
            at_root.withColumn("root", F.col("block")), task.to_home, store=True
        )
        state_ddl = "slots array<int>, point array<double>, radii array<double>, block long, home long"
        first_pass = materialize(
            self._visit(routed, task.at_home, f"{schema}, {state_ddl}"), "nearby"
        )
        probes = self._route(first_pass.drop("answers"), task.within_radius).filter(
            "block != home"
        )
        second_pass = self._visit(probes.drop("home"), task.elsewhere, schema).select(
            columns
        )
        second_pass = second_pass.filter(F.size("neighbours") > 0)
        return merge_nearest(first_pass.select(columns).union(second_pass), self.k)

    def search_distinct(
        self, requests: DataFrame, reach: float = EXACT_REACH
    ) -> DataFrame:
        """Run ``search`` on deduplicated requests, for inputs that may contain many duplicates.

        A point with very few coordinates probes every cell, but such points are mostly duplicates.
        """
        digest = request_digest("group", "point", "slots")
        hashed = _with_slots(requests).withColumns(
            {"asker": F.col("key"), "key": digest}
        )
        results = self.search(
            hashed.select("key", "slots", "group", "point").distinct(), reach
        )
        joined = lookup_join(hashed.select("asker", "key"), results, ["key"], "asker")
        return joined.select(F.col("asker").alias("key"), "slot", "neighbours")

    @cached_property
    def _levels(self) -> list[PartitionLevel]:
        return [
            PartitionLevel(self.trees.filter(F.col("level") == n))
            for n in range(self.n_levels)
        ]

    def _route(self, requests: DataFrame, step: Step, store: bool = False) -> DataFrame:
        """Route requests through each level, materializing after shuffles or if ``store`` is on."""
        for level in self._levels:
            requests = level.route(requests, step)
            if store or not level.is_in_memory:
                requests = materialize(requests, "visits")
        return requests

    def _visit(
        self, probes: DataFrame, func: Callable, schema: str, copies: int = 1
    ) -> DataFrame:
        """Apply ``func`` to each cell's donors and batches of the requests routed to it.

        With enough cells to distribute across tasks, each cell replica handles several batches.
        """
        batch_size = REQUESTS_PER_TASK
        n_batches = min(_MAX_SPLITS, max(1, self.n_cells // _MIN_CELLS))

        def apply_in_batches(requests: pa.Table, donors: pa.Table) -> pa.Table:
            size = math.ceil(len(requests) / max(1, round(len(requests) / batch_size)))
            requests, starts = requests.sort_by("key"), range(0, len(requests), size)
            return pa.concat_tables(
                func(requests.slice(start, size), donors) for start in starts
            )

        sizing_args = self.n_cells, n_batches * batch_size, copies
        return visit_blocks(probes, self.donors, apply_in_batches, schema, *sizing_args)


def _drop_excess_duplicates(donors: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` duplicates of each point by key, as the rest always lose the tie-break.

    Hashes are counted first, so that only points with more than ``k`` duplicates are shuffled.
    """
    hashed = donors.withColumn("_hash", F.xxhash64("group", "point"))
    repeated = side_table(
        hashed.groupBy("_hash").count().filter(F.col("count") > k).drop("count")
    )
    if repeated.isEmpty():
        return donors
    flagged = lookup_join(
        hashed, repeated.withColumn("_many", F.lit(1)), ["_hash"], "key", "left"
    )
    first_k = first_per_key(
        flagged.filter("_many = 1"), ["_hash", "group", "point"], ["key"], k
    )
    return flagged.filter(F.isnull("_many")).union(first_k).select(donors.columns)


def request_digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of ``columns`` that identifies distinct requests."""
    halves = (
        F.lpad(F.hex(random_bits(0, half, *columns)), 16, "0")
        for half in ("high", "low")
    )
    return F.unhex(F.concat(*halves))


def _with_slots(requests: DataFrame) -> DataFrame:
    has_slots = "slots" in requests.columns
    return requests if has_slots else requests.withColumn("slots", F.array("slot"))


@dataclass(frozen=True)
class _SearchTask:
    """Executor-side routing and search for probes, the requests sent to one tree or cell."""

    k: int
    width: int
    reach: float

    def to_home(self, tree: BoxTree, probes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Route each probe to one nearby leaf."""
        points = to_matrix(probes["point"], self.width)
        slots = pc.list_element(probes["slots"], 0)
        return np.arange(len(probes)), tree.promising_leaf(
            points, slots.to_numpy(), self.k
        )

    def within_radius(
        self, tree: BoxTree, probes: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each probe to every leaf that may contain a donor within its current radius."""
        requests = self._requests(probes)
        rows = [np.empty(0, int)]
        leaves = [np.empty(0, int)]
        row_indices = _slot_row_indices(probes)
        for leaf, hits in tree.within(
            requests.points, requests.needs, requests.radii, self.reach
        ):
            rows.append(np.unique(row_indices[hits]))
            leaves.append(np.full(len(rows[-1]), leaf))
        return np.concatenate(rows), np.concatenate(leaves)

    def at_home(self, probes: pa.Table, donors: pa.Table) -> pa.Table:
        """Search the home cell, then update each probe's radii and reset its block to the root."""
        search = self._search(probes, donors)
        routing_state = {
            "slots": probes["slots"],
            "point": probes["point"],
            "radii": to_lists(search.radii, _count_slots(probes)),
            "block": probes["root"],
            "home": probes["block"],
        }
        return pa.table(_build_result_columns(probes, donors, search) | routing_state)

    def answer_all(self, probes: pa.Table, donors: pa.Table) -> pa.Table:
        """Search a cell that holds all donors of its group."""
        return pa.table(
            _build_result_columns(probes, donors, self._search(probes, donors))
        )

    def elsewhere(self, probes: pa.Table, donors: pa.Table) -> pa.Table:
        """Search a non-home cell, returning only the probes that matched at least one donor."""
        search = self._search(probes, donors)
        matched_rows = np.unique(_slot_row_indices(probes)[search.is_found[:, 0]])
        return pa.table(_build_result_columns(probes, donors, search)).take(
            matched_rows
        )

    def _requests(self, probes: pa.Table) -> Requests:
        """Explode the probes into one request per slot."""
        return Requests(
            points=to_matrix(probes["point"], self.width)[_slot_row_indices(probes)],
            needs=pc.list_flatten(probes["slots"]).to_numpy(),
            radii=pc.list_flatten(probes["radii"]).to_numpy(),
        )

    def _search(self, probes: pa.Table, donors: pa.Table) -> BlockSearch:
        keys = donors["key"].to_numpy()
        points = to_matrix(donors["point"], self.width)
        return BlockSearch(self._requests(probes), keys, points, self.k).run(self.reach)


def _count_slots(probes: pa.Table) -> np.ndarray:
    return pc.list_value_length(probes["slots"]).to_numpy()


def _slot_row_indices(probes: pa.Table) -> np.ndarray:
    """Return the row index in ``probes`` of each flattened slot."""
    return np.repeat(np.arange(len(probes)), _count_slots(probes))


def _build_result_columns(
    probes: pa.Table, donors: pa.Table, search: BlockSearch
) -> dict[str, pa.Array]:
    fields = [search.requests.needs, build_neighbour_lists(search, donors)]
    results = pa.StructArray.from_arrays(fields, ["slot", "neighbours"])
    return {"key": probes["key"], "answers": to_lists(results, _count_slots(probes))}
