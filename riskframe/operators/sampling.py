"""Stratified samples, splits, folds and class weights, with exact counts per class.

Each class is ordered by a seeded hash of a unique ``key``, so sampling is independent of input
order and partitioning. No class is ever sorted in a single task: the leading hash bits split it
into evenly sized buckets, and a row's rank is its bucket's offset plus its rank within the bucket.
Splits and folds only need the rows at a few ranks, which serve as boundaries within each class.

Sizes, quotas, boundaries and weights are DataFrames joined to the input, so any number of classes
is supported. Rows with a null label are dropped.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import random_bits
from riskframe.operators.joins import lookup_join
from riskframe.operators.running import with_running_totals, preceding_sum
from riskframe.session import task_slots
from riskframe.workspace import side_table

TRAIN = "train"
TEST = "test"

_BUCKETS_PER_TASK = 4


def class_sizes(rows: DataFrame, label: str) -> DataFrame:
    """Count the rows in each class as ``class_size``."""
    return (
        rows.filter(F.isnotnull(label))
        .groupBy(label)
        .agg(F.count("*").alias("class_size"))
    )


def with_balanced_weights(rows: DataFrame, label: str, key: str) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight."""
    sizes = side_table(class_sizes(rows, label))
    n_classes, total = sizes.agg(F.count("*"), F.sum("class_size")).first()
    weights = sizes.select(
        label, (total / (n_classes * F.col("class_size"))).alias("weight")
    )
    return lookup_join(rows, weights, [label], key).select(*rows.columns, "weight")


def _total(sizes: DataFrame) -> int:
    return sizes.agg(F.sum("class_size")).first()[0] or 0


def _proportional_divmod(count: int, total: int) -> tuple[Column, Column]:
    """Compute ``divmod(count * class_size, total)``, using decimals to avoid 64-bit overflow."""
    product = F.col("class_size").cast("decimal(19)") * count
    divisor = F.lit(max(1, total))
    return F.call_function("div", product, divisor), product % divisor


class _RandomOrder:
    """A seeded random ordering of the rows within each class."""

    def __init__(self, rows: DataFrame, label: str, key: str, seed: int, purpose: str):
        self._columns = rows.columns
        self._label = label
        self._key = key
        row_hash = random_bits(seed, purpose, key)
        bucket_bits = (task_slots(rows.sparkSession) * _BUCKETS_PER_TASK).bit_length()
        self._rows = rows.filter(F.isnotnull(label)).withColumns(
            {
                "_place": F.struct(row_hash.alias("bits"), F.col(key).alias("key")),
                "_bucket": F.shiftright(row_hash, 64 - bucket_bits),
            }
        )
        counts = self._rows.groupBy(label, "_bucket").agg(F.count("*").alias("_size"))
        offsets = {
            "_before": preceding_sum("_size", [label], "_bucket"),
            "class_size": F.sum("_size").over(Window.partitionBy(label)),
        }
        self._buckets = side_table(counts.withColumns(offsets))

    def sizes(self) -> DataFrame:
        return self._buckets.filter(F.col("_before") == 0).select(
            self._label, "class_size"
        )

    def ranked(self, up_to: Column) -> DataFrame:
        """Return rows ranked at most ``up_to``, with their ``draw_no`` and ``class_size``."""
        ranked = self._ranked_in(self._buckets.filter(F.col("_before") < up_to))
        sampled = ranked.filter(F.col("draw_no") <= up_to)
        return sampled.select(*self._columns, "draw_no", "class_size")

    def cut(self, end_ranks: DataFrame, n_splits: int, output_col: str) -> DataFrame:
        """Assign each row a zero-based split index within its class.

        ``end_ranks`` has three columns: class, split index and the last rank in that split.
        """
        label, start_rank = self._label, F.col("_end") + 1
        buckets = self._buckets.join(end_ranks.toDF(label, "_part", "_end"), label)
        buckets = buckets.filter(
            (start_rank - F.col("_before")).between(1, F.col("_size"))
        )
        boundary_rows = self._ranked_in(buckets, "_part").filter(
            F.col("draw_no") == start_rank
        )
        boundaries = side_table(
            boundary_rows.groupBy(label).agg(F.collect_list("_place").alias("_borders"))
        )
        if n_splits == 2:
            # Avoid a lambda: it disables whole-stage codegen, and each later pass reruns the split.
            split_index = (F.get("_borders", 0) <= F.col("_place")).cast("int")
        else:
            split_index = F.array_size(
                F.filter("_borders", lambda boundary: boundary <= F.col("_place"))
            )
        joined = lookup_join(self._rows, boundaries, [label], self._key, "left")
        return joined.select(
            *self._columns, F.zeroifnull(split_index).alias(output_col)
        )

    def _ranked_in(self, buckets: DataFrame, *extra_keys: str) -> DataFrame:
        """Rank the rows in ``buckets``. ``extra_keys`` distinguish repeats of the same bucket."""
        bucket_keys = [self._label, "_bucket"]
        rank_in_bucket = F.row_number().over(
            Window.partitionBy(*bucket_keys, *extra_keys).orderBy("_place")
        )
        return self._rows.join(buckets, bucket_keys).withColumn(
            "draw_no", F.col("_before") + rank_in_bucket
        )


def stratified_sample(
    rows: DataFrame, label: str, key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each class without replacement, rounding counts half to even.

    Adds ``draw_no``, the 1-based random rank within the class, and ``class_size``. A fraction of 1
    gives a random permutation of the table.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie from 0 to 1, got {fraction}")
    quota = F.bround(F.col("class_size") * F.lit(Decimal(str(fraction))))
    return _RandomOrder(rows, label, key, seed, "sample").ranked(up_to=quota)


def stratified_sample_by_count(
    rows: DataFrame, label: str, key: str, count: int, seed: int
) -> DataFrame:
    """Sample each class's share of ``count`` rows, rounded up and capped at the class size."""
    if count < 1:
        raise ValueError(f"at least one row must be drawn, got {count}")
    order = _RandomOrder(rows, label, key, seed, "draw")
    quotient, remainder = _proportional_divmod(count, _total(order.sizes()))
    return order.ranked(up_to=quotient + (remainder > 0).cast("int")).select(
        rows.columns
    )


def with_holdout_quotas(
    sizes: DataFrame, label: str, test_fraction: float
) -> DataFrame:
    """Add each class's test ``quota`` by the largest remainder method, rounding the total up."""
    total = _total(sizes)
    n_test = math.ceil(total * Fraction(str(test_fraction)))
    quotient, remainder = _proportional_divmod(n_test, total)
    base_quotas = sizes.withColumns(
        {"_whole": quotient, "_claim": F.struct((-remainder).alias("rest"), label)}
    )
    ranked = with_running_totals(
        base_quotas, [], "_claim", {"_rank": F.lit(1), "_given": F.col("_whole")}
    )
    has_extra_row = F.col("_rank") <= n_test - F.col("_given_total")
    return ranked.select(
        *sizes.columns, (F.col("_whole") + has_extra_row.cast("int")).alias("quota")
    )


def stratified_split(
    rows: DataFrame, label: str, key: str, seed: int, test_fraction: float = 0.2
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test', preserving exact class proportions."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test fraction must lie between 0 and 1, got {test_fraction}"
        )
    order = _RandomOrder(rows, label, key, seed, "split")
    quotas = with_holdout_quotas(order.sizes(), label, test_fraction)
    splits = order.cut(quotas.select(label, F.lit(0), "quota"), 2, "split")
    return splits.withColumn(
        "split", F.when(F.col("split") == 0, TEST).otherwise(TRAIN)
    )


def compute_fold_sizes(sizes: DataFrame, label: str, n_folds: int) -> DataFrame:
    """Compute each class's ``fold_size`` per ``fold``, allocating round-robin in label order."""
    class_size = F.col("class_size")
    cumulative_sizes = with_running_totals(sizes, [], label, {"_dealt": class_size})
    folds = cumulative_sizes.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
    )
    base_size, remainder = _proportional_divmod(1, n_folds)
    has_extra_row = (
        F.pmod(F.col("fold") - (F.col("_dealt") - class_size), F.lit(n_folds))
        < remainder
    )
    return folds.select(
        label, "fold", (base_size + has_extra_row.cast("int")).alias("fold_size")
    )


def assign_stratified_folds(
    rows: DataFrame, label: str, key: str, seed: int, n_folds: int = 5
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, per class and overall."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, got {n_folds}")
    order = _RandomOrder(rows, label, key, seed, "folds")
    end_rank = F.sum("fold_size").over(Window.partitionBy(label).orderBy("fold"))
    end_ranks = compute_fold_sizes(order.sizes(), label, n_folds).select(
        label, "fold", end_rank
    )
    return order.cut(end_ranks, n_folds, "fold")
