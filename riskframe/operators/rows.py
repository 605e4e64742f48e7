"""Deduplication, top-N and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame,
    key: Sequence[str | Column],
    order: Sequence[str | Column],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows per key, ranked by ``order``.

    Spark also applies the limit within each task before the shuffle, limiting skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, treating null as the oldest."""
    return first_per_key(rows, key, [F.desc_nulls_last(name) for name in version])


def get_top_rows(
    rows: DataFrame, order: Sequence[str | Column], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows by ``order``, ranked from 1 in a leading ``rank_col``."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), *rows.columns
    )
