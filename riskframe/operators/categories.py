"""Value counts and modes of string columns. Strings are compared exactly and nulls are ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.columns import fill_missing_column_stats, unpivot_columns
from riskframe.workspace import side_table

# Pre-merge partial sketches in this many groups, so no task merges one from every input partition.
_SKETCH_GROUPS = 64
_PREFIX_LENGTH = 64


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return (
        unpivot_columns(df, columns, keep)
        .withColumnRenamed("value", "category")
        .dropna()
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per ``column_name``, ``category`` and non-null ``by`` values."""
    unpivoted = _unpivot_categories(df, columns, by)
    return unpivoted.groupBy("column_name", "category", *by).agg(
        F.count("*").alias("n_rows")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with each category's ``share`` of its column's non-null values."""
    counts = category_counts(df, columns)
    # Safe to broadcast: one row per column, computed from the same shuffle as the counts.
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("_total"))
    joined = counts.join(F.broadcast(totals), "column_name")
    return joined.select(
        *counts.columns, (F.col("n_rows") / F.col("_total")).alias("share")
    )


def counts_by_label(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return ``category_counts`` by label, with each label's ``share`` of its category."""
    total = F.sum("n_rows").over(Window.partitionBy("column_name", "category"))
    return category_counts(df, columns, [label]).withColumn(
        "share", F.col("n_rows") / total
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_values`` and the mode, ``common_value``, of each column with non-null values.

    Ties are broken by the smallest value. Long strings are counted by prefix and SHA-256 digest, so
    shuffle size does not grow with string length. Only if a long string is the mode does a second
    scan count the full strings that share its prefix.
    """
    values = _unpivot_categories(df, columns)
    if dict(values.dtypes)["category"] != "string":
        return _aggregate_modes(values)

    prefix = F.substring("category", 1, _PREFIX_LENGTH)
    digest = F.when(F.col("category") != prefix, F.unhex(F.sha2("category", 256)))
    compact_key = F.struct(prefix.alias("opening"), digest.alias("digest"))
    modes = _aggregate_modes(values.withColumn("category", compact_key))
    modes = side_table(modes.select("column_name", "n_values", "common_value.*"))
    output_columns = ["column_name", "n_values", F.col("opening").alias("common_value")]
    short_modes = modes.filter(F.isnull("digest")).select(output_columns)
    long_modes = modes.filter(F.isnotnull("digest"))
    if not long_modes.take(1):
        return short_modes

    # Safe to broadcast: one small row per column.
    long_modes = F.broadcast(long_modes)
    matches = values.withColumn("opening", prefix).join(
        long_modes, ["column_name", "opening"], "left_semi"
    )
    resolved_modes = (
        _aggregate_modes(matches).drop("n_values").join(long_modes, "column_name")
    )
    return short_modes.union(resolved_modes.select(short_modes.columns))


def _aggregate_modes(values: DataFrame) -> DataFrame:
    mode = F.min(F.struct(-F.col("count"), "category"))["category"]
    counts = values.groupBy("column_name", "category").count()
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("n_values"), mode.alias("common_value")
    )


def estimate_modes(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Return each column's ``n_values``, approximate mode ``common_value`` and ``estimated_count``.

    The value's count is within ``relative_error`` times ``n_values`` of the true mode's count. One
    scan feeds value hashes into a fixed-size frequent-items sketch, and a second looks up and
    counts the value with the top hash. Memory use is independent of the number and length of the
    values, and only the selected value is shuffled.
    """
    hashed = _unpivot_categories(df, columns).withColumn(
        "_hash", F.xxhash64("category")
    )
    # Safe to broadcast: one row per column.
    mode_hashes = F.broadcast(_estimate_mode_hashes(hashed, relative_error))
    modes = (
        hashed.join(mode_hashes, ["column_name", "_hash"])
        .groupBy("column_name", "n_values")
        .agg(
            F.min("category").alias("common_value"),
            F.count("*").alias("estimated_count"),
        )
    )
    return fill_missing_column_stats(modes, columns, counts=["n_values"])


def _estimate_mode_hashes(hashed: DataFrame, relative_error: float) -> DataFrame:
    # The sketch's count error is at most 3.5 / capacity times the total number of values.
    capacity = F.lit(math.ceil(3.5 / relative_error))

    def build_sketch(step: str, column: str) -> Column:
        return F.call_function(f"approx_top_k_{step}", F.col(column), capacity).alias(
            "_sketch"
        )

    grouped = hashed.withColumn("_group", F.spark_partition_id() % _SKETCH_GROUPS)
    partial = grouped.groupBy("column_name", "_group").agg(
        F.count("*").alias("n_values"),
        F.min("_hash").alias("_any"),
        build_sketch("accumulate", "_hash"),
    )
    merged = partial.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.min("_any").alias("_any"),
        build_sketch("combine", "_sketch"),
    )
    top = F.get(F.call_function("approx_top_k_estimate", F.col("_sketch"), F.lit(1)), 0)
    # The sketch returns no item when all counts are within its error bound, so any value is valid.
    return merged.select(
        "column_name", "n_values", F.coalesce(top["item"], "_any").alias("_hash")
    )
