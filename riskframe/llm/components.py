"""Connected components of an edge list, with a bounded number of edges per task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.corpus import materialize

LINKS_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots. A root is the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``member``) to the smallest id in its component (``root``).

    ``edges`` is a materialized table with two id columns. Each iteration contracts blocks of edges
    into star graphs, then repoints every edge to its root's root (pointer jumping). Blocks are
    hash-partitioned by member rather than by root, so a giant component does not cause skew.
    """
    stars = edges.toDF("member", "root")
    partition_cols = ["member", "root"]
    while True:
        n_blocks = max(1, math.ceil(stars.count() / LINKS_PER_TASK))
        blocks = stars.withColumn(
            "block", F.pmod(F.xxhash64(*partition_cols), F.lit(n_blocks))
        )
        contracted_df = blocks.groupBy("block").applyInArrow(
            _contract_edges, "member bigint, root bigint"
        )
        stars = materialize(contracted_df, "stars")
        partition_cols = ["member"]
        if n_blocks == 1:
            return stars
        parents = stars.groupBy(F.col("member").alias("node")).agg(
            F.min("root").alias("parent"), F.count("*").alias("n_parents")
        )
        parents = materialize(parents, "parents")
        joined_df = stars.join(parents, F.col("root") == F.col("node"), "left")
        joined_df = materialize(joined_df.select("member", "root", "parent"), "lifted")
        if parents.filter("n_parents > 1").isEmpty() and joined_df.dropna().isEmpty():
            return stars
        stars = joined_df.select("member", F.coalesce("parent", "root").alias("root"))


def with_component_id(
    rows: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id`` from the ``connected_components`` output, defaulting to the row's id."""
    joined_df = rows.join(
        components.withColumnRenamed("member", id_column), id_column, "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("root", id_column)).drop(
        "root"
    )


def _contract_edges(block: pa.Table) -> pa.Table:
    members, roots = find_component_roots(
        block["member"].to_numpy(), block["root"].to_numpy()
    )
    return pa.table({"member": members, "root": roots})
