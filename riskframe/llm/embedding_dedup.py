"""Near-duplicate vector detection using cross-polytope LSH and exact cosine verification.

In each hash table, a vector is indexed in its home bucket (``is_host``) and queries that bucket and
the others it probes (``is_visitor``). Identical vectors are hashed once. Skewed buckets are split
into *tiles* of bounded size. Each tile emits neighbour counts and a spanning forest rather than
all pairs. A pair can collide in several tiles; each tile uses the two vectors' hashes to determine
whether it holds the first collision, so no edge is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.arrays import to_lists, to_matrix
from riskframe.llm.components import (
    connected_components,
    find_component_roots,
    with_component_id,
)
from riskframe.llm.corpus import deduplicate_by_id, materialize
from riskframe.llm.cross_polytope import CrossPolytope, normalise_vectors
from riskframe.operators.joins import lookup_join

HOSTS_PER_BUCKET = 128
TILE_SIDE = 1024

_TILE_KEY = ["dimension", "table_no", "bucket", "tile"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    n_probes: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Group rows whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of matching vectors), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether the row has that id). At any table size, a
    pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. Pairs below the threshold never match.

    Null vectors, zero vectors and vectors with a null or non-finite element match nothing, and
    vectors of different dimensions never match. Rows are deduplicated by ``vec_id``, keeping the
    greatest embedding, and rows with a null id are dropped. Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and n_probes > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, with at least one probe"
        )
    rows = deduplicate_by_id(
        vectors.select(F.col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = rows.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    distinct = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("n_copies")
    )
    distinct = materialize(distinct, "distinct-vectors")

    count, dimension = distinct.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    n_bits = max((count // HOSTS_PER_BUCKET).bit_length(), n_probes.bit_length() + 1)
    hasher = CrossPolytope(n_bits, n_probes, seed)
    probes = _generate_probes(
        distinct, hasher, hasher.tables_needed(dimension or 0, threshold, recall)
    )
    tiles = _assign_tiles(probes).groupBy(*_TILE_KEY)
    matches = tiles.applyInArrow(
        lambda tile: _verify_candidates(tile, hasher, threshold),
        "class_id bigint, n_near bigint, root bigint",
    )
    matches = materialize(matches, "vector-links")

    neighbour_counts = matches.groupBy("class_id").agg(F.sum("n_near").alias("n_near"))
    components = connected_components(matches.select("class_id", "root").dropna())
    classes = distinct.drop("embedding").join(neighbour_counts, "class_id", "left")
    classes = materialize(
        with_component_id(classes, "class_id", components), "vector-classes"
    )
    ids = rows.select("vec_id").join(_copies(valid_vectors, distinct), "vec_id", "left")
    ids = ids.withColumn("class_id", F.coalesce("class_id", "vec_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(ids, classes, ["class_id"], "vec_id", "left").select(
        "vec_id",
        (F.zeroifnull("n_near") + F.zeroifnull(F.col("n_copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _copies(valid_vectors: DataFrame, distinct: DataFrame) -> DataFrame:
    """Map ``vec_id`` to ``class_id`` for exact duplicates; every other row is its own class."""
    duplicated_vectors = materialize(distinct.filter("n_copies > 1"), "copied-vectors")
    duplicate_rows = lookup_join(
        valid_vectors, duplicated_vectors, ["embedding"], "vec_id"
    )
    return materialize(duplicate_rows.select("vec_id", "class_id"), "vector-copies")


def _generate_probes(
    distinct: DataFrame, hasher: CrossPolytope, n_tables: int
) -> DataFrame:
    """Return one row per vector, hash table and probed bucket."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for dimension in pc.unique(lengths).to_pylist():
                dimension_batch = batch.filter(pc.equal(lengths, dimension))
                for start in range(0, len(dimension_batch), TILE_SIDE):
                    chunk = dimension_batch.slice(start, TILE_SIDE)
                    normalised = normalise_vectors(
                        to_matrix(chunk["embedding"], dimension)
                    )
                    buckets = np.hstack(
                        [hasher.probes(normalised, table) for table in range(n_tables)]
                    )
                    bucket_lists = to_lists(
                        buckets.ravel(), np.full(len(chunk), buckets.shape[1])
                    )
                    yield chunk.append_column("buckets", bucket_lists)

    schema = f"{distinct.schema.toDDL()}, buckets array<bigint>"
    hashed = materialize(distinct.mapInArrow(hash_batches, schema), "hashed-vectors")
    return hashed.select(
        "*", F.posexplode("buckets").alias("probe_no", "bucket")
    ).select(
        *distinct.columns,
        F.size("embedding").alias("dimension"),
        F.floor(F.col("probe_no") / hasher.n_probes).alias("table_no"),
        "bucket",
        (F.col("probe_no") % hasher.n_probes == 0).alias("is_home"),
    )


def _assign_tiles(probes: DataFrame) -> DataFrame:
    """Tile skewed buckets, assigning each indexed vector a grid row and each query a column."""
    grids = probes.groupBy(*_TILE_KEY[:-1]).agg(
        F.ceil(F.count_if("is_home") / TILE_SIDE).alias("n_lines"),
        F.ceil(F.count("*") / TILE_SIDE).alias("n_columns"),
    )
    skewed_buckets = materialize(grids.filter("n_columns > 1"), "crowded-buckets")
    probes_with_grid = lookup_join(
        probes, skewed_buckets, _TILE_KEY[:-1], "class_id", "left"
    )

    n_rows = F.greatest("n_lines", F.lit(1))
    n_columns = F.greatest("n_columns", F.lit(1))
    row, column = (
        F.pmod(F.xxhash64("class_id"), count) for count in (n_rows, n_columns)
    )
    query_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    index_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("is_home"), F.array_union(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    return probes_with_grid.withColumn("tile", F.explode(tiles)).select(
        *_TILE_KEY,
        "class_id",
        "n_copies",
        "embedding",
        (F.col("tile") % n_columns == column).alias("is_visitor"),
        (F.col("is_home") & (F.floor(F.col("tile") / n_columns) == row)).alias(
            "is_host"
        ),
    )


def _verify_candidates(
    tile: pa.Table, hasher: CrossPolytope, threshold: float
) -> pa.Table:
    """Return neighbour counts and a spanning forest for the matches first found in this tile."""
    ids = tile["class_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    normalised = normalise_vectors(
        to_matrix(tile["embedding"], tile["dimension"][0].as_py())
    )
    queries, indexed = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_visitor", "is_host")
    )
    left, right = np.nonzero(normalised[queries] @ normalised[indexed].T >= threshold)
    pairs = np.array([queries[left], indexed[right]])
    left, right = _deduplicate_pairs(
        pairs[:, pairs[0] != pairs[1]],
        ids,
        normalised,
        hasher,
        tile["table_no"][0].as_py(),
    )

    n_neighbours = np.zeros(len(ids), np.int64)
    np.add.at(n_neighbours, left, n_copies[right])
    np.add.at(n_neighbours, right, n_copies[left])
    members, roots = find_component_roots(ids[left], ids[right])
    matched = pa.array(ids[n_neighbours > 0])
    root = pa.array(roots).take(pc.index_in(matched, pa.array(members)))
    return pa.table(
        {"class_id": matched, "n_near": n_neighbours[n_neighbours > 0], "root": root}
    )


def _deduplicate_pairs(
    pairs: np.ndarray,
    ids: np.ndarray,
    normalised: np.ndarray,
    hasher: CrossPolytope,
    table_no: int,
) -> np.ndarray:
    """Drop (query, indexed) pairs that collided in an earlier table, and symmetric duplicates."""
    for table in range(table_no + 1):
        active_indices = np.flatnonzero(np.bincount(pairs.ravel()))
        if not len(active_indices):
            break
        probes = np.zeros((hasher.n_probes, len(ids)), np.int64)
        probes[:, active_indices] = hasher.probes(normalised[active_indices], table).T
        query = probes[:, pairs[0]]
        indexed = probes[:, pairs[1]]
        forward_hit = (query == indexed[0]).any(axis=0)
        reverse_hit = (indexed == query[0]).any(axis=0)
        if table < table_no:
            pairs = pairs[:, ~(forward_hit | reverse_hit)]
        else:
            pairs = pairs[:, ~reverse_hit | (ids[pairs[0]] < ids[pairs[1]])]
    return pairs
