"""Grouped quantiles that scale to groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task.
``compute_exact_quantiles`` locates the target ranks by iterative histogram refinement instead. It
counts values in narrow ranges (bands), keeps the few bands that contain a target rank, and
subdivides them until each holds one distinct value. Every pass is a scan with map-side aggregation,
so only counts are shuffled. Two passes handle tens of millions of values per group, and each
additional pass handles thousands of times as many.

The quantile functions expect finite doubles in a ``value`` column, grouped by non-null ``keys``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.workspace import side_table

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

# Bands with at most this many values are grouped by distinct value.
FINAL_BAND_VALUES = 200_000

_BANDS_PER_DOUBLING = 128
_SUB_BANDS = 8192


def compute_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float | None = None,
) -> DataFrame:
    """Return ``n_values`` and one quantile column per entry in ``levels`` for each group.

    Quantiles are exact by default. If ``rank_error`` is set, they are approximated with a
    single-pass sketch and are off by at most ``rank_error * n_values`` ranks.
    """
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(f"quantile levels lie from 0 to 1, got {dict(levels)}")
    if rank_error is None:
        return compute_exact_quantiles(values, keys, levels)
    approx_aggs = approx_quantile_aggregates(levels, rank_error)
    return values.groupBy(*keys).agg(F.count("*").alias("n_values"), *approx_aggs)


def approx_quantile_aggregates(
    levels: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build aggregates that approximate the named quantiles of ``value`` from a shared sketch."""
    sketch = F.percentile_approx("value", list(levels.values()), int(2 / rank_error))
    return [F.get(sketch, index).alias(name) for index, name in enumerate(levels)]


def compute_exact_quantiles(
    values: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and each quantile q per group, interpolated at position q * (n - 1)."""
    bands = side_table(
        _filter_quantile_bands(_build_initial_bands(values, keys), levels)
    )
    while not bands.filter(
        _has_multiple_values() & (F.col("size") > FINAL_BAND_VALUES)
    ).isEmpty():
        bands = side_table(
            _filter_quantile_bands(_refine_bands(values, bands, keys), levels)
        )
    single_value_bands = _filter_quantile_bands(
        _refine_bands(values, bands, keys), levels
    )
    quantile_aggs = [_interpolate(level).alias(name) for name, level in levels.items()]
    return single_value_bands.groupBy(*keys, "n_values").agg(*quantile_aggs)


def _band_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _preceding_value_count(*partition_cols: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("low")
    ) - F.col("size")


def _has_multiple_values() -> Column:
    return F.col("low") < F.col("high")


def _build_initial_bands(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build log-scale bands, which need no known range and are bounded in number for doubles."""
    magnitude = F.floor(F.log2(F.abs("value")) * _BANDS_PER_DOUBLING)
    bands = values.groupBy(*keys, F.col("value") < 0, magnitude).agg(
        *_band_aggregates()
    )
    return bands.select(
        *keys,
        F.sum("size").over(Window.partitionBy(*keys)).alias("n_values"),
        _preceding_value_count(*keys).alias("before"),
        "size",
        "low",
        "high",
    )


def _refine_bands(
    values: DataFrame, bands: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split large bands into equal-width sub-bands and small bands into their distinct values."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    sub_band_key = F.when(F.col("size") <= FINAL_BAND_VALUES, value).otherwise(
        F.floor((value - low) / (high - low) * _SUB_BANDS)
    )
    band_values = values.join(bands.filter(_has_multiple_values()), list(keys)).filter(
        value.between(low, high)
    )
    sub_bands = band_values.groupBy(*keys, "n_values", "before", sub_band_key).agg(
        *_band_aggregates()
    )
    refined = (
        sub_bands.select(bands.columns)
        .unionByName(bands.filter(~_has_multiple_values()))
        .repartition(*keys)
    )
    return refined.withColumn(
        "before", F.col("before") + _preceding_value_count(*keys, "before")
    )


def _position(level: float) -> Column:
    return (F.col("n_values") - 1) * float(level)


def _contains_quantile_rank(level: float) -> Column:
    """Check whether the band contains either rank adjacent to the quantile's position."""
    position = _position(level)
    offset = F.col("before")
    return (position > offset - 1) & (position < offset + F.col("size"))


def _filter_quantile_bands(bands: DataFrame, levels: Mapping[str, float]) -> DataFrame:
    return bands.filter(reduce(or_, map(_contains_quantile_rank, levels.values())))


def _interpolate(level: float) -> Column:
    adjacent_values = F.when(_contains_quantile_rank(level), F.col("low"))
    lower = F.min(adjacent_values)
    upper = F.max(adjacent_values)
    return lower + (upper - lower) * (_position(level) % 1)
