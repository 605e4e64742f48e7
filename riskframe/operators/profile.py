"""Table profiling: shape, column types, missing values and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.columns import column_kind, floating_columns, text_columns
from riskframe.operators.rows import get_top_rows
from riskframe.workspace import create_local_dataframe


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_columns")
    )


def missing_rates(
    rows: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` (null or NaN) and ``missing_rate`` per group and column.

    This is a single aggregation, so it also supports streaming input.
    """
    columns = list(columns or [name for name in rows.columns if name not in keys])
    float_cols = floating_columns(rows)
    present_counts = [
        F.count(F.nanvl(n, F.lit(None)) if n in float_cols else n) for n in columns
    ]
    counts_df = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.array(*present_counts).alias("_present")
    )
    per_column_df = counts_df.select(
        "*", F.posexplode("_present").alias("_position", "_n_present")
    )
    n_missing = F.col("n_rows") - F.col("_n_present")
    return per_column_df.select(
        *keys,
        F.get(F.lit(columns), F.col("_position")).alias("column_name"),
        "n_rows",
        n_missing.alias("n_missing"),
        F.try_divide(n_missing, F.col("n_rows")).alias("missing_rate"),
    )


def rank_columns_by_missing_count(rows: DataFrame) -> DataFrame:
    """Rank the columns that have missing values by descending missing count."""
    missing_df = missing_rates(rows).filter(F.col("n_missing") > 0)
    pct_missing = (100.0 * F.col("n_missing") / F.col("n_rows")).alias("pct_missing")
    stats_df = missing_df.select("column_name", "n_missing", pct_missing)
    order_by = [F.desc("n_missing"), "column_name"]
    ranked_df = get_top_rows(stats_df, order_by, len(rows.columns), "missing_rank")
    return ranked_df.select(*stats_df.columns, "missing_rank")


def describe_column_types(
    rows: DataFrame, exclude_from_charts: Sequence[str] = ()
) -> DataFrame:
    """Return each column's position, data type and kind, and whether it suits a bar chart."""
    chartable = text_columns(rows, exclude=exclude_from_charts)
    records = [
        (position, name, data_type, column_kind(rows, name), name in chartable)
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    schema = "column_no int, column_name string, data_type string, kind string, chartable boolean"
    return create_local_dataframe(rows.sparkSession, records, schema)


def profile_schema(
    rows: DataFrame, exclude_from_charts: Sequence[str] = ()
) -> DataFrame:
    """Extend ``describe_column_types`` with non-missing counts and the table's shape."""
    types_df = describe_column_types(rows, exclude_from_charts)
    return types_df.join(missing_rates(rows), "column_name").select(
        *types_df.columns,
        (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
        "n_rows",
        F.lit(len(rows.columns)).alias("n_columns"),
    )


class DataQualityCheck(NamedTuple):
    """A data quality issue in one column and the condition that matches the affected rows."""

    issue: str
    column_name: str
    condition: Column


def run_quality_checks(
    rows: DataFrame, checks: Sequence[DataQualityCheck], entity_col: str
) -> DataFrame:
    """Return each check's failing ``n_rows`` and ``n_entities`` (distinct ``entity_col``)."""
    failed_checks = F.array(
        *[F.when(check.condition, idx) for idx, check in enumerate(checks)]
    )
    violations_df = rows.select(
        entity_col, F.explode(failed_checks).alias("check_no")
    ).filter(F.isnotnull("check_no"))
    counts_df = violations_df.groupBy("check_no").agg(
        F.count("*").alias("n_rows"), F.count_distinct(entity_col).alias("n_entities")
    )
    checks_df = create_local_dataframe(
        rows.sparkSession,
        [(idx, check.issue, check.column_name) for idx, check in enumerate(checks)],
        "check_no int, issue string, column_name string",
    )
    return checks_df.join(counts_df, "check_no", "left").drop("check_no").fillna(0)
