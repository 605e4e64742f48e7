"""Report tables for an exploratory data analysis (EDA) dashboard of the processed table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.credit import ID, TARGET, DASHBOARD_EXCLUDED_COLUMNS
from riskframe.operators.categories import category_counts
from riskframe.operators.columns import unpivot_finite, numeric_columns, text_columns
from riskframe.operators.distributions import compute_density_curve, compute_histogram
from riskframe.operators.profile import (
    describe_column_types,
    missing_rates,
    table_shape,
)
from riskframe.operators.rows import get_top_rows, union_all
from riskframe.operators.summaries import describe
from riskframe.session import map_concurrently

HEAD_ROWS = 20


def _get_numeric_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=[ID])


def _get_categorical_columns(df: DataFrame, *extra_exclusions: str) -> list[str]:
    return text_columns(df, exclude=[*DASHBOARD_EXCLUDED_COLUMNS, *extra_exclusions])


SECTIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "describe": lambda df: describe(df, _get_numeric_columns(df)),
    "density": lambda df: compute_density_curve(
        unpivot_finite(df, _get_numeric_columns(df)), ["column_name"]
    ),
    "histogram": lambda df: compute_histogram(
        unpivot_finite(df, _get_numeric_columns(df)), ["column_name"]
    ),
    "counts": lambda df: category_counts(df, _get_categorical_columns(df)),
    "counts_by_target": lambda df: category_counts(
        df, _get_categorical_columns(df, TARGET), [TARGET]
    ),
    "non_null": missing_rates,
    "shape": table_shape,
    "head": lambda df: get_top_rows(df, [ID], HEAD_ROWS, "row_no"),
    "types": lambda df: describe_column_types(df, DASHBOARD_EXCLUDED_COLUMNS),
}

_SHAPE_ITEMS = {"n_rows": "rows", "n_columns": "columns"}
_DESCRIBE_ITEMS = {
    "mean_value": "mean",
    "std_value": "std",
    "min_value": "min",
    "q1": "q1",
    "median_value": "median",
    "q3": "q3",
    "max_value": "max",
}


def build_eda_report(
    df: DataFrame, sections: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Build the requested report ``SECTIONS`` (all by default), keyed by name."""
    section_names = list(SECTIONS if sections is None else sections)
    unknown = [name for name in section_names if name not in SECTIONS]
    if unknown:
        raise ValueError(f"unknown sections {unknown}; choose from {list(SECTIONS)}")
    section_dfs = map_concurrently(
        df.sparkSession, lambda name: SECTIONS[name](df), section_names
    )
    return dict(zip(section_names, section_dfs, strict=True))


def to_long_format(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the sections that contain statistics into one long-format DataFrame.

    The output columns are ``section``, ``column_name``, ``item``, ``target`` and ``figure``, with
    an empty string where a column does not apply.
    """
    section_names = [name for name in sections if name in _LONG_FORMAT_TRANSFORMS]
    return union_all(
        _labelled(name, _LONG_FORMAT_TRANSFORMS[name](sections[name]))
        for name in section_names
    )


def _with_statistic(
    df: DataFrame, statistic: Column, item_col: str | None = None
) -> DataFrame:
    return df.withColumns(
        {"figure": statistic, "item": F.col(item_col) if item_col else F.lit("")}
    )


def _unpivot_statistics(
    df: DataFrame, items: Mapping[str, str], id_cols: Sequence[str]
) -> DataFrame:
    stat_cols = [F.col(name).cast("double").alias(item) for name, item in items.items()]
    return df.unpivot(list(id_cols), stat_cols, "item", "figure")


_LONG_FORMAT_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "shape": lambda df: _unpivot_statistics(df, _SHAPE_ITEMS, []),
    "non_null": lambda df: _with_statistic(df, F.col("n_rows") - F.col("n_missing")),
    "describe": lambda df: _unpivot_statistics(df, _DESCRIBE_ITEMS, ["column_name"]),
    "histogram": lambda df: _with_statistic(df, F.col("n_rows"), "bin_no"),
    "counts": lambda df: _with_statistic(df, F.col("n_rows"), "category"),
    "counts_by_target": lambda df: _with_statistic(df, F.col("n_rows"), "category"),
}


def _labelled(section: str, stats: DataFrame) -> DataFrame:
    dimension_cols = [
        (F.col(name).cast("string") if name in stats.columns else F.lit("")).alias(name)
        for name in ("column_name", "item", TARGET)
    ]
    return stats.select(
        F.lit(section).alias("section"), *dimension_cols, F.col("figure").cast("double")
    )
