"""Histograms and kernel density estimates for distribution charts.

Both expect finite doubles in a ``value`` column, grouped by non-null ``keys``. They scan the input
twice, first to find each group's range, and shuffle only a bounded number of aggregates per group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.workspace import side_table

BINS = 30
CURVE_POINTS = 200

# Taylor series terms in ``compute_density_curve``, for double precision or chart-level accuracy.
EXACT_TERMS = 12
CHART_TERMS = 5

_CELLS_PER_BANDWIDTH = 16
# Beyond this many bandwidths the normal density is below 1e-36 of its peak.
_KERNEL_CUTOFF = 13.0
_MIN_HEIGHT = 1e-9


def compute_histogram(
    df: DataFrame,
    keys: Sequence[str],
    bins: int = BINS,
    also_count: Mapping[str, Column] | None = None,
    ranges_from: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    Returns ``bin_no``, ``bin_low``, ``bin_high``, ``n_rows`` and one count for each condition in
    ``also_count``. The last bin includes the maximum; a constant group's range is padded by 0.5 on
    each side. If given, ``ranges_from`` is used to compute the ranges and should hold the same
    values in a form that is cheaper to scan, such as before a join.
    """
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = side_table(
        (df if ranges_from is None else ranges_from)
        .groupBy(*keys)
        .agg(
            (F.min("value") - margin).alias("_low"),
            (F.max("value") + margin).alias("_high"),
        )
    )
    low = F.col("_low")
    width = F.col("_high") - F.col("_low")
    bin_idx = F.floor(F.try_divide(bins * (F.col("value") - low), width))
    conditions = {"n_rows": F.lit(True), **(also_count or {})}
    counts_df = (
        df.join(ranges_df, list(keys))
        .groupBy(*keys, F.least(bin_idx, F.lit(bins - 1)).cast("int").alias("bin_no"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(counts_df, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        (low + F.col("bin_no") * width / bins).alias("bin_low"),
        (low + (F.col("bin_no") + 1) * width / bins).alias("bin_high"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in conditions],
    )


def compute_density_curve(
    df: DataFrame,
    keys: Sequence[str],
    n_terms: int = EXACT_TERMS,
    n_points: int = CURVE_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over each group's range.

    Returns ``point_no``, ``x``, ``bandwidth`` (Scott's rule) and ``height``, scaled to match a
    histogram with ``bins`` bins. Groups with fewer than two distinct values are omitted.

    To avoid cross joining values with grid points, values are aggregated into narrow cells, each
    storing the first ``n_terms`` coefficients of a Taylor series (the fast Gauss transform;
    Greengard and Strain, 1991). For a value ``d`` and a point ``a``, both in bandwidths from the
    cell's centre, the kernel is ``exp(-a**2 / 2) * exp(-d**2 / 2) * sum((a * d)**k / k!)``. Each
    grid point then needs only the nearby cells.
    """
    scott_bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    stats_df = df.groupBy(*keys).agg(
        F.min("value").alias("_low"),
        (F.max("value") - F.min("value")).alias("_width"),
        scott_bandwidth.alias("bandwidth"),
    )
    stats_df = side_table(
        stats_df.filter((F.col("_width") > 0) & (F.col("bandwidth") > 0))
    )
    cells_df = _compute_cell_coefficients(
        df.join(stats_df, list(keys)), keys, n_terms
    ).join(stats_df, list(keys))
    sums_df = _compute_kernel_sums(cells_df, keys, n_terms, n_points)

    scale = F.col("_width") / bins / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    height = F.col("_kernel_sum") * scale
    grid_df = stats_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    return grid_df.join(sums_df, [*keys, "point_no"], "left").select(
        *keys,
        "point_no",
        (F.col("_low") + F.col("point_no") * F.col("_width") / (n_points - 1)).alias(
            "x"
        ),
        "bandwidth",
        F.when(height >= _MIN_HEIGHT, height).otherwise(0.0).alias("height"),
    )


def _compute_cell_coefficients(
    df: DataFrame, keys: Sequence[str], n_terms: int
) -> DataFrame:
    """Compute each cell's Taylor coefficients and ``_centre`` (in bandwidths from the minimum)."""
    position = (F.col("value") - F.col("_low")) / F.col("bandwidth")
    centre = F.rint(position * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH
    offset = F.col("_offset")
    binned_df = df.select(
        *keys, centre.alias("_centre"), (position - centre).alias("_offset")
    )
    weighted_df = binned_df.withColumn("_weight", F.exp(-0.5 * offset * offset))
    term, coefficients = F.col("_weight"), []
    for power in range(n_terms):
        coefficients.append(
            (F.sum(term) / float(math.factorial(power))).alias(f"_term_{power}")
        )
        term = term * offset
    return weighted_df.groupBy(*keys, "_centre").agg(*coefficients)


def _compute_kernel_sums(
    cells_df: DataFrame, keys: Sequence[str], n_terms: int, n_points: int
) -> DataFrame:
    """Compute each grid point's ``_kernel_sum`` over the cells within the kernel cutoff."""
    step = F.col("_width") / (n_points - 1) / F.col("bandwidth")
    first = F.greatest(F.floor((F.col("_centre") - _KERNEL_CUTOFF) / step), F.lit(0))
    last = F.least(
        F.ceil((F.col("_centre") + _KERNEL_CUTOFF) / step), F.lit(n_points - 1)
    )
    cell_points_df = cells_df.withColumn(
        "point_no", F.explode(F.sequence(first.cast("int"), last.cast("int")))
    ).withColumn("_gap", F.col("point_no") * step - F.col("_centre"))

    offset, series = F.col("_gap"), F.lit(0.0)
    for power in reversed(range(n_terms)):
        series = series * offset + F.col(f"_term_{power}")
    kernel = F.exp(-0.5 * offset * offset) * series
    return cell_points_df.groupBy(*keys, "point_no").agg(
        F.sum(kernel).alias("_kernel_sum")
    )
