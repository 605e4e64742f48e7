"""Pearson and exact Spearman correlations for all column pairs, using pairwise-complete rows.

A value's rank depends on the paired column, whose missing values determine which rows are excluded,
so each row has one rank per ordered column pair. To avoid shuffling all these ranks row by row,
rows are partitioned into chunks and each column's range is split into segments. Each chunk sends
its distinct values and their counts to the matching segments and receives delta-encoded ranks,
which are small and compress well.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.arrays import to_matrix
from riskframe.functions.cleaning import finite
from riskframe.functions.draws import random_int, random_fraction
from riskframe.operators.joins import group_by_block
from riskframe.operators.running import preceding_sum
from riskframe.session import spread
from riskframe.workspace import create_local_dataframe, materialize

CHUNK_ROWS = 65_536
SEGMENT_VALUES = 262_144

# Columns with larger values are scaled down so that their sums of squares do not overflow.
_MAX_ABS_VALUE = 1e140
_MAX_SEGMENTS = 8_192
_SAMPLE_PER_SEGMENT = 16

_LEVELS_SCHEMA = (
    "chunk long, slot int, segment int, size int, packed binary, counts array<long>"
)
_RANKS_SCHEMA = "block long, slot int, segment int, size int, packed binary"
_STATS_TYPE = "struct<mean: double, squares: double, low: double, high: double>"
_MOMENTS_SCHEMA = f"a int, b int, is_rank boolean, n long, products double, x {_STATS_TYPE}, y {_STATS_TYPE}"


def compute_correlations(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return ``variable_a``, ``variable_b``, ``n_rows``, ``pearson`` and ``spearman`` per pair.

    Rows must be unique by ``key``. Non-finite values are treated as missing, and ties get their
    average rank. Both coefficients are null if either column is constant over the pair's rows.
    """
    names, width = sorted(columns), len(columns)
    n_rows, *max_abs_values = rows.agg(
        F.count("*"), *[F.max(F.abs(finite(n))) for n in names]
    ).first()
    scaled = [
        F.coalesce(
            finite(name) / max(1.0, (max_abs or 0.0) / _MAX_ABS_VALUE), F.lit(math.nan)
        )
        for name, max_abs in zip(names, max_abs_values, strict=True)
    ]
    points = rows.select(F.col(key).alias("key"), F.array(*scaled).alias("point"))
    points = materialize(spread(points), "points")
    boundaries = _borders(points, n_rows, width)
    n_chunks = max(1, math.ceil(n_rows / CHUNK_ROWS))

    chunk_id = random_int(n_chunks, 0, "chunks", "key").alias("block")
    count_groups, moment_groups = (
        group_by_block(points.select(chunk_id, "point"), n_chunks) for _ in range(2)
    )
    levels_schema, moments_schema = map(
        to_arrow_schema, map(StructType.fromDDL, (_LEVELS_SCHEMA, _MOMENTS_SCHEMA))
    )
    levels_df = count_groups.applyInArrow(
        lambda chunk: pa.Table.from_pylist(_levels(chunk, boundaries), levels_schema),
        _LEVELS_SCHEMA,
    )
    rank_groups = group_by_block(
        _compute_rank_deltas(materialize(levels_df, "levels"), width), n_chunks
    )
    moments_df = moment_groups.cogroup(rank_groups).applyInArrow(
        lambda chunk, rank_deltas: pa.Table.from_pylist(
            _compute_moments(chunk, rank_deltas, width), moments_schema
        ),
        _MOMENTS_SCHEMA,
    )
    pairs_df = create_local_dataframe(
        rows.sparkSession,
        [(a, b, names[a], names[b]) for a, b in combinations(range(width), 2)],
        "a int, b int, variable_a string, variable_b string",
    )
    return (
        pairs_df.join(_combine(moments_df), ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n_rows": 0})
    )


def _borders(points: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Estimate each column's segment boundaries from a bounded sample."""
    sample_size = _SAMPLE_PER_SEGMENT * min(
        _MAX_SEGMENTS, math.ceil(n_rows / SEGMENT_VALUES)
    )
    sample = points.where(
        random_fraction(0, "segments", "key") * n_rows < sample_size
    ).toArrow()
    sorted_sample = np.sort(to_matrix(sample["point"], width), axis=0)
    return sorted_sample[_SAMPLE_PER_SEGMENT::_SAMPLE_PER_SEGMENT].T


def _levels(chunk: pa.Table, boundaries: np.ndarray) -> list[dict]:
    """Return the chunk's distinct values by column and segment, with counts per paired column."""
    points = to_matrix(chunk["point"], len(boundaries))
    records = []
    is_present = ~np.isnan(points)
    chunk_id = chunk["block"][0].as_py()
    for col_idx, has_value in enumerate(is_present.T):
        values, _, counts = _count_distinct_values(
            points[has_value, col_idx], is_present[has_value]
        )
        segments, starts = np.unique(
            np.searchsorted(boundaries[col_idx], values), return_index=True
        )
        levels = np.split(np.column_stack([values.view(np.int64), counts]), starts)[1:]
        for segment, matrix in zip(segments, levels, strict=True):
            record_key = {"chunk": chunk_id, "slot": col_idx, "segment": segment}
            records.append(
                {
                    **record_key,
                    **_compress_matrix(matrix),
                    "counts": matrix[:, 1:].sum(axis=0),
                }
            )
    return records


def _compute_rank_deltas(levels_df: DataFrame, width: int) -> DataFrame:
    """Compute delta-encoded, doubled average ranks for the values in each row of ``levels_df``."""
    keys = ["slot", "segment"]
    count_cols = [f"count_{col_idx}" for col_idx in range(width)]
    sums = [
        F.sum(F.get("counts", col_idx)).alias(name)
        for col_idx, name in enumerate(count_cols)
    ]
    prefix_sums = F.array(
        *[preceding_sum(name, ["slot"], "segment") for name in count_cols]
    )
    offsets_df = (
        levels_df.groupBy(keys)
        .agg(*sums)
        .select(*keys, prefix_sums)
        .toDF(*keys, "before")
    )
    cogrouped = levels_df.drop("counts").groupBy(keys).cogroup(offsets_df.groupBy(keys))
    return cogrouped.applyInArrow(
        lambda records, offset: _compute_segment_ranks(records, offset), _RANKS_SCHEMA
    )


def _compute_segment_ranks(records: pa.Table, offset: pa.Table) -> pa.Table:
    prefix_sums = np.array(offset["before"][0].as_py())
    levels = np.concatenate(_decompress_matrices(records, 1 + len(prefix_sums)))
    _, inverse, counts = _count_distinct_values(levels[:, 0].view(float), levels[:, 1:])
    doubled_ranks = 2 * (prefix_sums + np.cumsum(counts, axis=0)) - counts + 1
    indices_by_chunk = np.split(inverse, np.cumsum(records["size"].to_numpy())[:-1])
    deltas = [
        _compress_matrix(np.diff(doubled_ranks[idx], axis=0, prepend=0))["packed"]
        for idx in indices_by_chunk
    ]
    passthrough = {name: records[name] for name in ("slot", "segment", "size")}
    return pa.table({"block": records["chunk"], **passthrough, "packed": deltas})


def _compute_moments(chunk: pa.Table, rank_deltas: pa.Table, width: int) -> list[dict]:
    """Compute the chunk's centred sums for each column pair, for both values and ranks."""
    values = np.ascontiguousarray(to_matrix(chunk["point"], width).T)
    rank_deltas = rank_deltas.sort_by("segment")
    segment_ranks = [[np.empty((0, width))] for _ in range(width)]
    for col_idx, deltas in zip(
        rank_deltas["slot"].to_pylist(),
        _decompress_matrices(rank_deltas, width),
        strict=True,
    ):
        segment_ranks[col_idx].append(np.cumsum(deltas, axis=0, out=deltas))
    ranks = [np.concatenate(segments) for segments in segment_ranks]
    inverse = [np.unique(column, return_inverse=True)[1] for column in values]

    is_present, moments = ~np.isnan(values), []
    for a, b in combinations(range(width), 2):
        if len(valid_idx := np.flatnonzero(is_present[a] & is_present[b])):
            pair = {"a": a, "b": b, "n": len(valid_idx)}
            rank_sums = _compute_centred_sums(
                ranks[a][inverse[a][valid_idx], b], ranks[b][inverse[b][valid_idx], a]
            )
            value_sums = _compute_centred_sums(
                values[a][valid_idx], values[b][valid_idx]
            )
            moments += [
                pair | rank_sums | {"is_rank": True},
                pair | value_sums | {"is_rank": False},
            ]
    return moments


def _compute_centred_sums(x: np.ndarray, y: np.ndarray) -> dict:
    stats, centred = {}, []
    for name, values in {"x": x, "y": y}.items():
        mean = values.mean()
        low = values.min()
        high = values.max()
        centred.append(values - mean)
        sum_squares = np.square(centred[-1]).sum()
        stats[name] = {"mean": mean, "squares": sum_squares, "low": low, "high": high}
    return {**stats, "products": np.multiply(*centred).sum()}


def _combine(moments_df: DataFrame) -> DataFrame:
    """Combine within-chunk and between-chunk sums into each pair's correlation coefficients."""
    keys, n = ["a", "b", "is_rank"], F.col("n")
    window = Window.partitionBy(keys)

    def mean_offset(variable: str) -> Column:
        mean = F.col(f"{variable}.mean")
        return mean - F.sum(n * mean).over(window) / F.sum(n).over(window)

    def centred_norm(variable: str) -> Column:
        sum_squares = F.sum(
            F.col(f"{variable}.squares") + n * F.col(f"d{variable}") ** 2
        )
        return F.when(
            F.min(f"{variable}.low") < F.max(f"{variable}.high"), F.sqrt(sum_squares)
        )

    sum_products = F.sum(F.col("products") + n * F.col("dx") * F.col("dy"))
    correlation = F.try_divide(sum_products, centred_norm("x") * centred_norm("y"))
    clipped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    offsets_df = moments_df.withColumns(
        {"dx": mean_offset("x"), "dy": mean_offset("y")}
    )
    correlations_df = offsets_df.groupBy(keys).agg(
        F.sum(n).alias("n"), clipped.alias("value")
    )
    return correlations_df.groupBy("a", "b").agg(
        F.max(n).alias("n_rows"),
        F.max(F.when(~F.col("is_rank"), F.col("value"))).alias("pearson"),
        F.max(F.when(F.col("is_rank"), F.col("value"))).alias("spearman"),
    )


def _count_distinct_values(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, the inverse indices and the summed counts per value."""
    distinct, inverse = np.unique(values, return_inverse=True)
    sums = [np.bincount(inverse, column, len(distinct)) for column in counts.T]
    return distinct, inverse, np.array(sums, np.int64).T


def _compress_matrix(numbers: np.ndarray) -> dict:
    """Compress an int64 matrix with zstd, grouping bytes by significance first (byte shuffle)."""
    byte_planes = np.ascontiguousarray(numbers).view(np.uint8).T.tobytes()
    return {
        "size": len(numbers),
        "packed": pa.compress(byte_planes, "zstd", asbytes=True),
    }


def _decompress_matrices(records: pa.Table, width: int) -> list[np.ndarray]:
    matrices = []
    for size, packed in zip(
        records["size"].to_pylist(), records["packed"].to_pylist(), strict=True
    ):
        byte_planes = np.frombuffer(
            pa.decompress(packed, 8 * width * size, "zstd"), np.uint8
        )
        matrices.append(byte_planes.reshape(-1, size).T.copy().view(np.int64))
    return matrices
