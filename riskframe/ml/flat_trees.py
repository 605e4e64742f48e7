"""Array representation of fitted Spark ML trees for vectorized batch inference.

Spark scores each row against every tree, and a large forest does not fit in the CPU cache. Scoring
a batch one tree at a time keeps the working set in cache. Votes are summed in the same order as in
Spark, so the results are bitwise identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.arrays import to_lists, to_matrix
from riskframe.sources import files
from riskframe.workspace import scratch_scope

_VALUES_AT_ONCE = 1 << 22
_LEVELS_PER_STEP = 4


@dataclass(frozen=True)
class FlatTree:
    """A decision tree stored as flat arrays.

    The next node for a row is ``children[2 * node + (row[slot[node]] <= threshold[node])]``.
    Node 0 is the root, leaves point to themselves, and ``shares`` holds each node's class
    probabilities.
    """

    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, n_classes: int) -> FlatTree:
        counts = to_matrix(nodes["counts"], n_classes)
        totals = np.cumsum(counts, axis=1)[:, -1:]
        return cls(
            nodes["slot"].to_numpy().astype(np.intp),
            nodes["threshold"].to_numpy(),
            to_matrix(nodes["children"], 2).astype(np.intp).ravel(),
            counts / np.where(totals == 0, 1.0, totals),
        )

    def cut(self, max_depth: int) -> FlatTree:
        """Prune the tree to match what Spark would have trained with ``max_depth``.

        Like Spark, this merges sibling leaves that predict the same class, bottom-up.
        """
        children = self.children.reshape(-1, 2).copy()
        levels = [np.zeros(1, np.intp)]
        for _ in range(max_depth):
            levels[-1] = levels[-1][children[levels[-1], 0] != levels[-1]]
            levels.append(children[levels[-1]].ravel())
        deepest_nodes = levels.pop()
        predictions = self.shares.argmax(axis=1)
        children[deepest_nodes] = deepest_nodes[:, None]
        for nodes in reversed(levels):
            right, left = children[nodes].T
            are_leaves = (children[right, 0] == right) & (children[left, 0] == left)
            can_merge = are_leaves & (predictions[right] == predictions[left])
            children[nodes[can_merge]] = nodes[can_merge, None]
            predictions[nodes[can_merge]] = predictions[left[can_merge]]
        return replace(self, children=children.ravel())

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities. ``values`` has shape (features, rows)."""
        n_rows = values.shape[1]
        offsets = self.slot * n_rows
        active_rows = np.arange(n_rows)
        nodes, leaves = np.zeros((2, n_rows), np.intp)
        while len(active_rows):
            for _ in range(_LEVELS_PER_STEP):
                is_left = values.take(
                    offsets.take(nodes) + active_rows
                ) <= self.threshold.take(nodes)
                nodes = self.children.take(nodes + nodes + is_left)
            leaves[active_rows] = nodes
            non_leaf_indices = np.flatnonzero(
                self.children.take(nodes + nodes) != nodes
            )
            active_rows = active_rows.take(non_leaf_indices)
            nodes = nodes.take(non_leaf_indices)
        return self.shares.take(leaves, axis=0)


def flat_trees(
    spark: SparkSession, fit: RandomForestClassificationModel
) -> list[FlatTree]:
    """Extract a fitted forest's trees in order. Spark only exposes leaf data in a saved model."""
    with scratch_scope(spark, "trees") as temp_dir:
        fit.write().session(spark).save(files.join(temp_dir, "fit"))
        nodes_df = spark.read.parquet(files.join(temp_dir, "fit", "data")).select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID AS tree",
            "id",
            "impurityStats AS counts",
            "greatest(split.featureIndex, 0) AS slot",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, array(id, id), array(rightChild, leftChild)) AS children",
        ).toArrow()
    nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
    _, offsets, sizes = np.unique(
        nodes["tree"].to_numpy(), return_index=True, return_counts=True
    )
    n_classes = fit.numClasses
    return [
        FlatTree.from_nodes(tree, n_classes)
        for tree in map(nodes.slice, offsets, sizes)
    ]


def predict_votes_in_batches(
    forests: Sequence[Sequence[FlatTree]], features_col: str, width: int
) -> Column:
    """Sum the votes of every tree in ``forests`` for a vector column with ``width`` features."""
    batch_size = max(1, _VALUES_AT_ONCE // width)
    n_classes = forests[0][0].shares.shape[1]

    @F.arrow_udf("array<double>")
    def predict_votes(vectors: pa.Array) -> pa.Array:
        votes = np.zeros((len(vectors), n_classes))
        for start in range(0, len(vectors), batch_size):
            features = _to_feature_major_matrix(vectors.slice(start, batch_size), width)
            for trees in forests:
                votes[start : start + batch_size] += sum(
                    tree.votes(features) for tree in trees
                )
        return to_lists(votes.ravel(), np.full(len(vectors), n_classes))

    return predict_votes(F.unwrap_udt(features_col))


def _to_feature_major_matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    """Convert sparse and dense vectors to a dense matrix with one column per vector."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(values).to_numpy()
    )
    is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)[row_indices]
    feature_indices = np.empty(len(row_indices), np.intp)
    feature_indices[is_sparse] = pc.list_flatten(indices).to_numpy()
    feature_indices[~is_sparse] = np.tile(np.arange(width), indices.null_count)
    matrix = np.zeros((width, len(vectors)))
    matrix[feature_indices, row_indices] = pc.list_flatten(values).to_numpy()
    return matrix
