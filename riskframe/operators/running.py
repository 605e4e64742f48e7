"""Running totals over ordered groups that are too large for one task.

A window over a whole group runs in a single task. To avoid this, rows are range-partitioned into
segments, the window runs within each segment, and only segment totals are accumulated across them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.workspace import fits_broadcast, materialize, side_table

SEGMENT = "_segment"


def with_segments(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, and add the partition ID as ``SEGMENT``.

    Segments are similar in size. Their boundaries are resampled on every evaluation, so use the
    result in one place only.
    """
    return df.repartitionByRange(*keys, order).withColumn(
        SEGMENT, F.spark_partition_id()
    )


def preceding_sum(
    amount: Column | str, partition_cols: Sequence[str], order: Column | str
) -> Column:
    """Sum ``amount`` over the preceding rows in the partition, returning 0 for the first row."""
    window = Window.partitionBy(*partition_cols).orderBy(order)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(window), F.lit(0))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running total, and its group total as ``<name>_total``.

    ``order`` must be unique within each group, and ``keys`` must not be null. Input that is small
    enough to broadcast is processed as a single segment.
    """
    if fits_broadcast(df):
        group_window = Window.partitionBy(*keys, SEGMENT)
        running_window = group_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (df.coalesce(1).withColumn(SEGMENT, F.spark_partition_id())).select(
            *df.columns,
            *[
                F.sum(amount).over(running_window).alias(name)
                for name, amount in amounts.items()
            ],
            *[
                F.sum(amount).over(group_window).alias(f"{name}_total")
                for name, amount in amounts.items()
            ],
        )

    segment_keys = [*keys, SEGMENT]
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    segmented = materialize(
        with_segments(df, keys, order).withColumns(running_sums), "segments"
    )

    segment_totals = segmented.groupBy(*segment_keys).agg(
        *[F.sum(a).alias(name) for name, a in amounts.items()]
    )
    offsets = segment_totals.select(
        *segment_keys,
        *[
            preceding_sum(name, keys, SEGMENT).alias(f"_{name}_before")
            for name in amounts
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"{name}_total")
            for name in amounts
        ],
    )
    return segmented.join(side_table(offsets), segment_keys).select(
        *df.columns,
        *[(F.col(name) + F.col(f"_{name}_before")).alias(name) for name in amounts],
        *[f"{name}_total" for name in amounts],
    )
