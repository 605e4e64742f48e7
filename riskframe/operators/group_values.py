"""First or most frequent value of string columns per group, such as a customer's occupation.

Counting values and selecting one both use map-side partial aggregation, so they tolerate skewed
groups. The value counts can also be maintained by a streaming query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.columns import unpivot_columns


def count_group_values(
    df: DataFrame, group_key: str, columns: Sequence[str], order_by: Column
) -> DataFrame:
    """Return ``n_rows`` and the minimum ``order_by`` per non-null group, column and value.

    Null values are counted too, so each column's counts sum to the group size.
    """
    with_order_df = df.filter(F.isnotnull(group_key)).withColumn("_order", order_by)
    return (
        unpivot_columns(with_order_df, columns, keep=[group_key, "_order"])
        .groupBy(group_key, "column_name", "value")
        .agg(F.count("*").alias("n_rows"), F.min("_order").alias("first_seen"))
    )


def _top_ranked_value(column: str, rank: Column) -> Column:
    is_eligible = (F.col("column_name") == column) & F.col("value").isNotNull()
    return F.min(F.when(is_eligible, F.struct(rank.alias("rank"), "value")))["value"]


def first_value(column: str) -> Column:
    """Aggregate a group's value counts to the column's earliest non-null value."""
    return _top_ranked_value(column, F.col("first_seen"))


def most_frequent_value(column: str) -> Column:
    """Aggregate a group's value counts to the non-null mode, breaking ties by smallest value."""
    return _top_ranked_value(column, -F.col("n_rows"))


def group_size(column: str) -> Column:
    """Aggregate a group's value counts to its row count, using any one of the counted columns."""
    return F.sum(F.when(F.col("column_name") == column, F.col("n_rows")))
