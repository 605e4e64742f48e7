"""Numeric summaries: moments, quantiles, box plot statistics and drift between two tables.

Null, NaN and infinite values are treated as missing throughout. Setting ``rank_error`` replaces
exact quantiles with a single-pass approximation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.cleaning import is_finite
from riskframe.operators.columns import (
    unpivot_finite,
    fill_missing_column_stats,
    unpivot_numeric,
)
from riskframe.operators.quantiles import (
    QUARTILES,
    compute_quantiles,
    approx_quantile_aggregates,
)
from riskframe.operators.rows import union_all
from riskframe.workspace import side_table

_WHISKER_IQR_MULTIPLIER = 1.5
_MISSING_BAND = -1


def describe(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
    rank_error: float | None = None,
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, quantiles at ``levels`` and max."""
    values = unpivot_finite(df, columns)
    grouped = values.groupBy("column_name")
    summary_aggs = [
        F.count("*").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    if rank_error is None:
        quantiles = compute_quantiles(values, ["column_name"], levels).drop("n_values")
        stats = grouped.agg(*summary_aggs).join(quantiles, "column_name")
    else:
        stats = grouped.agg(
            *summary_aggs, *approx_quantile_aggregates(levels, rank_error)
        )
    return fill_missing_column_stats(stats, columns, counts=["n_values"]).select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *levels,
        "max_value",
    )


def compute_summary_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, mean, exact median, min and max of a finite or null ``value`` per group."""
    medians = compute_quantiles(
        df.filter(F.isnotnull("value")), keys, {"median_value": 0.5}
    )
    stats = df.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.join(medians.drop("n_values"), list(keys), "left")


def compute_upper_quantile(
    df: DataFrame, columns: Sequence[str], level: float
) -> DataFrame:
    """Compute each column's ``n_values``, exact ``quantile`` and count above it (``n_above``)."""
    values = unpivot_finite(df, columns)
    thresholds = side_table(
        compute_quantiles(values, ["column_name"], {"quantile": level})
    )
    stats = (
        values.join(thresholds, "column_name")
        .groupBy(*thresholds.columns)
        .agg(F.count_if(F.col("value") > F.col("quantile")).alias("n_above"))
    )
    return fill_missing_column_stats(stats, columns, counts=["n_values", "n_above"])


def _with_fences(values: DataFrame, label: str, rank_error: float | None) -> DataFrame:
    keys = ["column_name", label]
    iqr_margin = _WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = {
        "low_fence": F.col("q1") - iqr_margin,
        "high_fence": F.col("q3") + iqr_margin,
    }
    box_stats = compute_quantiles(values, keys, QUARTILES, rank_error).withColumns(
        fences
    )
    return values.join(side_table(box_stats), keys)


def _is_outlier() -> Column:
    return ~F.col("value").between(F.col("low_fence"), F.col("high_fence"))


def compute_box_stats(
    df: DataFrame, columns: Sequence[str], label: str, rank_error: float | None = None
) -> DataFrame:
    """Compute the count, mean, quartiles, whiskers and outlier count per column and label.

    Whiskers extend to the furthest value within 1.5 * IQR of the box and never end inside it.
    """
    values = unpivot_finite(df.filter(F.isnotnull(label)), columns, keep=[label])
    value = F.col("value")
    min_inlier = F.min(F.when(value >= F.col("low_fence"), value))
    max_inlier = F.max(F.when(value <= F.col("high_fence"), value))
    stats = (
        _with_fences(values, label, rank_error)
        .groupBy("column_name", label, "n_values", *QUARTILES)
        .agg(
            F.avg(value).alias("mean_value"),
            F.least(min_inlier, "q1").alias("whisker_low"),
            F.greatest(max_inlier, "q3").alias("whisker_high"),
            F.count_if(_is_outlier()).alias("n_outliers"),
        )
    )
    box_cols = [*QUARTILES, "whisker_low", "whisker_high", "n_outliers"]
    return stats.select("column_name", label, "n_values", "mean_value", *box_cols)


def find_box_outliers(
    df: DataFrame, columns: Sequence[str], label: str, key: str
) -> DataFrame:
    """Return values outside their label's Tukey fences, with the ``side`` and ``fence`` crossed."""
    values = unpivot_finite(df.filter(F.isnotnull(label)), columns, keep=[key, label])
    outliers = _with_fences(values, label, rank_error=None).filter(_is_outlier())
    is_low = F.col("value") < F.col("low_fence")
    return outliers.select(
        key,
        "column_name",
        label,
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.col("value").alias("outlier_value"),
        F.when(is_low, F.col("low_fence"))
        .otherwise(F.col("high_fence"))
        .alias("fence"),
    )


def compute_quartile_drift(
    tables: Mapping[str, DataFrame], columns: Sequence[str], baseline: str
) -> DataFrame:
    """Compute each table's distribution over the quartile bands of the ``baseline`` table.

    A value's band is the number of quartiles below it, or -1 if it is missing. Returns one row per
    column and band, with ``n_<name>`` and ``share_<name>`` for every table.
    """
    baseline_values = unpivot_finite(tables[baseline], columns)
    quartiles = side_table(
        compute_quantiles(baseline_values, ["column_name"], QUARTILES)
    )
    unpivoted = union_all(
        unpivot_numeric(df, columns).withColumn("_table", F.lit(name))
        for name, df in tables.items()
    )
    value = F.col("value")
    n_quartiles_below = sum(
        (F.col(quartile) < value).cast("int") for quartile in QUARTILES
    )
    band = (
        F.when(is_finite(value), n_quartiles_below)
        .otherwise(_MISSING_BAND)
        .alias("band")
    )
    counts = (
        unpivoted.join(quartiles, "column_name")
        .groupBy("column_name", band)
        .agg(
            *[F.count_if(F.col("_table") == name).alias(f"n_{name}") for name in tables]
        )
    )
    band_ids = F.explode(F.sequence(F.lit(_MISSING_BAND), F.lit(len(QUARTILES))))
    bands = quartiles.select("column_name", band_ids.alias("band"))
    column_window = Window.partitionBy("column_name")
    shares = {
        f"share_{name}": F.try_divide(
            F.col(f"n_{name}"), F.sum(f"n_{name}").over(column_window)
        )
        for name in tables
    }
    return (
        bands.join(counts, ["column_name", "band"], "left")
        .fillna(0)
        .withColumns(shares)
    )
