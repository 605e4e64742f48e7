"""Row-wise cleaning and feature derivation. Each operator is a single projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.cleaning import finite, replace_placeholder
from riskframe.functions.ratios import RATIOS
from riskframe.operators.columns import floating_columns


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in ``columns`` (all columns by default)."""
    selected = [
        name for name in floating_columns(df) if columns is None or name in columns
    ]
    return df.withColumns({name: finite(name) for name in selected})


def replace_placeholders(
    df: DataFrame,
    placeholders: Mapping[str, str],
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each column's placeholder with its entry in ``labels``, or null if it has none."""
    return df.withColumns(
        {
            name: replace_placeholder(
                F.col(name), placeholder, (labels or {}).get(name)
            )
            for name, placeholder in placeholders.items()
            if name in df.columns
        }
    )


def with_ratios(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named financial ratios, replacing non-finite results with null."""
    return nullify_non_finite(
        df.withColumns({name: RATIOS[name]() for name in names}), names
    )
