"""Partition donors into cells of bounded size using successive levels of k-d trees.

Each oversized cell gets its own tree, which a task builds from a bounded sample of that cell. The
trees are stored as table rows, so a level can have any number of them, and levels are added as the
data requires. Cell boundaries depend only on the donors, never on the cluster configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_matrix
from riskframe.functions.draws import random_fraction
from riskframe.neighbours.box_tree import BoxTree
from riskframe.operators.joins import lookup_join, visit_blocks
from riskframe.session import input_bytes
from riskframe.workspace import get_broadcast_threshold, materialize

# Approximate maximum number of leaves per tree.
FAN_OUT = 2_048
SAMPLE_PER_CELL = 48
ROUTED_PER_TASK = 262_144

# A cell is split again when it exceeds this multiple of the target cell size.
_SLACK = 4

# Maps a tree and the rows in its cell to the row indices to route and the target leaf of each.
Step = Callable[[BoxTree, pa.Table], tuple[np.ndarray, np.ndarray]]


def root_cell() -> Column:
    """Return the root ``block`` ID, shared by all donors with the same ``group`` and ``layout``."""
    return F.shiftrightunsigned(
        F.xxhash64("group", F.col("layout").cast("int")), 2
    ).alias("block")


@dataclass(frozen=True)
class PartitionLevel:
    """The materialized ``trees`` of the cells split at one depth, as ``block`` and ``tree``."""

    trees: DataFrame

    @cached_property
    def _in_memory(self) -> dict[int, bytes] | None:
        trees = self.trees.select("block", "tree")
        is_small = input_bytes(trees) <= get_broadcast_threshold(trees.sparkSession)
        return dict(trees.collect()) if is_small else None

    @property
    def is_in_memory(self) -> bool:
        """Whether the trees are small enough to send to every task, so routing needs no shuffle."""
        return self._in_memory is not None

    def route(self, rows: DataFrame, step: Step) -> DataFrame:
        """Route ``rows`` from their ``block`` to child blocks, leaving unsplit cells unchanged."""
        columns = rows.columns
        local_trees = self._in_memory

        def route_block(table: pa.Table, tree_row: pa.Table) -> pa.Table:
            return _route_to_leaves(
                table.select(columns),
                tree_row["tree"][0].as_py() if tree_row else None,
                step,
            )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.table, batches):
                for block in pc.unique(batch["block"]):
                    table = batch.filter(pc.equal(batch["block"], block))
                    yield from _route_to_leaves(
                        table, local_trees.get(block.as_py()), step
                    ).to_batches()

        if local_trees is not None:
            return rows.mapInArrow(route_batches, rows.schema)
        trees = self.trees.select("block", "tree")
        return visit_blocks(
            rows, trees, route_block, rows.schema, trees.count(), ROUTED_PER_TASK
        )


def split_cells(
    donors: DataFrame,
    n_donors: int,
    cell_size: int,
    width: int,
    layouts: Sequence[Sequence[int]],
) -> tuple[DataFrame, list[PartitionLevel]]:
    """Return the materialized donors in their final cells and the levels below ``root_cell``.

    Layout ``n`` splits on the coordinates in ``layouts[n]`` only when no other coordinate varies.
    """
    levels = []
    to_split = donors.withColumn("size", F.lit(n_donors).cast("bigint"))
    while True:
        rate = SAMPLE_PER_CELL / F.greatest(F.lit(cell_size), F.col("size") / FAN_OUT)
        sample = to_split.filter(
            random_fraction(len(levels), "cell borders", "key") < rate
        )
        unfitted = sample.groupBy("block").applyInArrow(
            lambda cell: _build_tree(cell, width, layouts), "block bigint, tree binary"
        )
        unfitted = PartitionLevel(materialize(unfitted, "cell-borders"))
        routed = unfitted.route(
            donors.withColumn("parent", F.col("block")), _locate_leaves
        )
        routed = materialize(routed.sortWithinPartitions("block"), "donors")
        donors = routed.drop("parent")

        fitted = _measure(
            unfitted.trees, routed.filter("block != parent"), _SLACK * cell_size
        )
        levels.append(PartitionLevel(fitted.drop("oversized")))
        oversized = fitted.select(F.inline("oversized"))
        if oversized.isEmpty():
            return donors, levels
        to_split = lookup_join(donors, oversized, ["block"], "key")


def _leaf_block_ids(block: int, tree: BoxTree) -> np.ndarray:
    """Return consecutive block IDs for a cell's leaves, from a random offset below 2 ** 62."""
    return np.random.default_rng(block).integers(1 << 62) + np.arange(len(tree.leaves))


def _route_to_leaves(rows: pa.Table, packed: bytes | None, step: Step) -> pa.Table:
    if packed is None:
        return rows
    tree = BoxTree.from_bytes(packed)
    row_indices, leaves = step(tree, rows)
    blocks = _leaf_block_ids(rows["block"][0].as_py(), tree)[
        np.searchsorted(tree.leaves, leaves)
    ]
    field_index = rows.schema.get_field_index("block")
    return rows.take(row_indices).set_column(
        field_index, rows.field(field_index), pa.array(blocks)
    )


def _locate_leaves(tree: BoxTree, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), tree.locate(to_matrix(rows["point"], tree.width))


def _build_tree(
    sample: pa.Table, width: int, layouts: Sequence[Sequence[int]]
) -> pa.Table:
    points = to_matrix(sample.sort_by("key")["point"], width)
    tree, _ = BoxTree.grow(
        points, SAMPLE_PER_CELL, avoid=layouts[sample["layout"][0].as_py()]
    )
    return pa.table({"block": sample["block"][:1], "tree": [tree.to_bytes()]})


def _measure(trees: DataFrame, donors: DataFrame, max_size: int) -> DataFrame:
    """Fit bounding boxes to all donors, list cells over ``max_size`` and materialize the trees."""
    coordinates = donors.select(
        "parent", "block", F.posexplode("point").alias("slot", "value")
    )
    # Spark sorts NaN last, so a missing value makes the maximum NaN, marking that axis unbounded.
    boxes = coordinates.groupBy("parent", "block", "slot").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if(~F.isnan("value")).alias("present"),
        F.count("*").alias("size"),
    )
    cogrouped = (
        trees.toDF("parent", "tree").groupBy("parent").cogroup(boxes.groupBy("parent"))
    )
    schema = "block bigint, tree binary, oversized array<struct<block: bigint, size: bigint>>"
    fitted = cogrouped.applyInArrow(
        lambda tree, stats: _fit_bounding_boxes(tree, stats, max_size), schema
    )
    return materialize(fitted, "cell-trees")


def _fit_bounding_boxes(tree_row: pa.Table, boxes: pa.Table, max_size: int) -> pa.Table:
    tree = BoxTree.from_bytes(tree_row["tree"][0].as_py())
    parent = tree_row["parent"][0].as_py()
    blocks, stats = _leaf_block_ids(parent, tree), {}
    indices = boxes["block"].to_numpy() - blocks[0], boxes["slot"].to_numpy()
    for name, fill_value in {
        "low": np.inf,
        "high": -np.inf,
        "present": 0,
        "size": 0,
    }.items():
        stats[name] = np.full((len(blocks), tree.width), fill_value)
        stats[name][indices] = boxes[name]
    sizes = stats.pop("size")[:, 0]
    tree.measure(tree.leaves, **stats)

    # Donors that no split separated differ only in their missing-value patterns, which are few.
    is_oversized = (sizes > max_size) & (sizes < sizes.sum())
    oversized = pa.StructArray.from_arrays([blocks, sizes], ["block", "size"]).filter(
        is_oversized
    )
    oversized_list = pa.ListArray.from_arrays([0, len(oversized)], oversized)
    return pa.table(
        {"block": [parent], "tree": [tree.to_bytes()], "oversized": oversized_list}
    )
