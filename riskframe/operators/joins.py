"""Skew-resistant joins that use salting to spread hot keys across tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import task_count, task_slots
from riskframe.workspace import (
    collect_if_small,
    fits_broadcast,
    materialize,
    side_table,
)

HOT_KEY_ROWS = 500_000

_MAX_WAVES = 4
_MAX_FILTER_BLOCKS = 512


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that tolerates skewed join keys in ``rows``.

    If either side is within the broadcast limit, the other is not shuffled. Otherwise the keys of
    ``rows`` are counted and each hot key is salted in proportion to its row count: its rows are
    distributed by a hash of ``spread_by``, and only the matching ``lookup_df`` rows are replicated.
    Large inputs get more partitions than the session's shuffle setting to keep task size bounded.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(key), how)
    if fits_broadcast(rows):
        return rows.join(lookup_df.join(rows, list(key), "left_semi"), list(key), how)
    salted_df, replicated_df = _salt_hot_keys(rows, lookup_df, key, spread_by, "_salt")
    if (n_tasks := task_count(rows, lookup_df)) > task_slots(rows.sparkSession):
        salted_df, replicated_df = (
            side.repartition(n_tasks, *key, "_salt")
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    hot_keys_df = materialize(
        _compute_salt_counts(rows, key, HOT_KEY_ROWS).where("_copies > 1"), "hot-keys"
    )
    # Null join keys never match, so they can be salted without replicating any lookup rows.
    n_salts = F.when(reduce(or_, map(F.isnull, key)), sys.maxsize).otherwise(
        F.col("_copies")
    )
    with_counts_df = rows.join(hot_keys_df, list(key), "left").withColumn(
        "_copies", n_salts
    )
    replicated_df = _replicate_per_salt(
        lookup_df.join(hot_keys_df, list(key), "left"), salt_col
    )
    return _assign_salt(with_counts_df, spread_by, salt_col), replicated_df


def _compute_salt_counts(
    rows: DataFrame, key: Sequence[str], rows_per_salt: int
) -> DataFrame:
    return rows.groupBy(*key).agg(F.ceil(F.count("*") / rows_per_salt).alias("_copies"))


def _copies() -> Column:
    return F.coalesce("_copies", F.lit(1))


def _assign_salt(rows: DataFrame, spread_by: str, salt_col: str) -> DataFrame:
    return rows.withColumn(salt_col, F.pmod(F.xxhash64(spread_by), _copies())).drop(
        "_copies"
    )


def _replicate_per_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), _copies() - 1))
    ).drop("_copies")


def group_by_block(
    rows: DataFrame, n_blocks: int, salt_col: str | None = None, min_partitions: int = 1
) -> GroupedData:
    """Group by ``block`` and an optional salt, placing consecutive groups in different partitions.

    Blocks are compute-heavy for their size, so they are spread evenly over a fixed number of
    partitions (at least ``min_partitions``) instead of being hash-partitioned and coalesced by
    adaptive query execution.
    """
    slots = task_slots(rows.sparkSession)
    n_partitions = max(min_partitions, min(max(n_blocks, slots), _MAX_WAVES * slots))
    keys = ["block", salt_col] if salt_col else ["block"]
    partition_id = F.pmod(sum(map(F.col, keys)), F.lit(n_partitions)).cast("int")
    return (
        rows.withColumn("_lane", partition_id)
        .repartitionById(n_partitions, "_lane")
        .groupBy("_lane", *keys)
    )


def visit_blocks(
    probe_df: DataFrame,
    build_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_blocks: int,
    probe_rows_per_task: int,
    min_replicas: int = 1,
) -> DataFrame:
    """Cogroup by ``block`` and call ``func(probe, build)`` for each block that has probe rows.

    The caller must bound the build rows per block. Probe rows are unbounded: a hot block is
    replicated, and each replica receives about ``probe_rows_per_task`` rows, distributed by a hash
    of their ``key``. Blocks with no probe rows are dropped before the shuffle, and if few blocks
    are probed, a pushdown filter lets the scan skip the rest. If both sides are within the
    broadcast limit, probe rows are not counted and every block gets ``min_replicas`` replicas.
    """
    sides = [probe_df, build_df]
    min_replicas_col = F.lit(min_replicas).cast("bigint")
    if all(map(fits_broadcast, sides)):
        probe, build = (side.withColumn("_copies", min_replicas_col) for side in sides)
    else:
        salt_counts_df = _compute_salt_counts(probe_df, ["block"], probe_rows_per_task)
        replica_counts_df = side_table(
            salt_counts_df.withColumn(
                "_copies", F.greatest("_copies", min_replicas_col)
            )
        )
        probe, build = (side.join(replica_counts_df, "block") for side in sides)
        if (
            probed_blocks := collect_if_small(replica_counts_df, _MAX_FILTER_BLOCKS)
        ) is not None:
            build = build.where(F.col("block").isin(probed_blocks["block"].to_pylist()))

    n_partitions = task_count(*sides)
    probe = group_by_block(
        _assign_salt(probe, "key", "_copy"), n_blocks, "_copy", n_partitions
    )
    build = group_by_block(
        _replicate_per_salt(build, "_copy"), n_blocks, "_copy", n_partitions
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty_table = to_arrow_schema(schema).empty_table()
    return probe.cogroup(build).applyInArrow(
        lambda left, right: func(left, right) if len(left) else empty_table, schema
    )
