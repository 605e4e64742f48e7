"""Point-in-interval range join whose cost scales with the output size, even for skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.operators.running import with_running_totals
from riskframe.workspace import materialize, side_table

# A join key with more candidate range-point pairs than this is treated as a hot key.
MAX_TESTED_PAIRS = 1_000_000

# Tie-break order for equal values: range starts, then points, then range ends.
_OPENS, _POINT, _CLOSES = range(3)


def range_join(
    ranges: DataFrame, points: DataFrame, key: str, range_id: str, point_id: str
) -> DataFrame:
    """Join ranges to points on ``key`` where ``at`` is between ``low`` and ``high``, inclusive.

    Both ID columns must be unique and of the same type, and none of these columns may be null.
    Regular keys use an equi-join and a filter. For hot keys, points are numbered in sort order and
    each range joins only to the row numbers within its bounds, which avoids non-matching pairs.
    """
    tagged_keys = ranges.select(key, F.lit(True).alias("_is_range"))
    tagged_keys = tagged_keys.union(points.select(key, F.lit(False)))
    n_pairs = (F.count_if("_is_range") + 1.0) * (F.count_if(~F.col("_is_range")) + 1)
    hot_keys = tagged_keys.groupBy(key).agg(n_pairs.alias("_n_pairs"))
    hot_keys = side_table(hot_keys.filter(F.col("_n_pairs") > MAX_TESTED_PAIRS))
    is_in_range = F.col("at").between(F.col("low"), F.col("high"))
    if hot_keys.isEmpty():
        return ranges.join(points, key).filter(is_in_range)

    def split_by_skew(df: DataFrame, row_id: str) -> list[DataFrame]:
        flagged = lookup_join(df, hot_keys, [key], row_id, "left")
        is_regular = F.isnull("_n_pairs")
        return [
            flagged.filter(condition).drop("_n_pairs")
            for condition in (is_regular, ~is_regular)
        ]

    ranges, hot_ranges = split_by_skew(ranges, range_id)
    points, hot_points = split_by_skew(points, point_id)
    hot_matches = _join_by_row_number(hot_ranges, hot_points, key, range_id, point_id)
    return ranges.join(points, key).filter(is_in_range).unionByName(hot_matches)


def _join_by_row_number(
    ranges: DataFrame, points: DataFrame, key: str, range_id: str, point_id: str
) -> DataFrame:
    def to_events(df: DataFrame, value_col: str, kind: int, row_id: str) -> DataFrame:
        return df.select(key, value_col, F.lit(kind), row_id).toDF(
            "key", "value", "kind", "row_id"
        )

    events = (
        to_events(ranges, "low", _OPENS, range_id)
        .union(to_events(points, "at", _POINT, point_id))
        .union(to_events(ranges, "high", _CLOSES, range_id))
    )
    is_point = F.col("kind") == _POINT
    numbered = with_running_totals(
        events, [], F.struct(events.columns), {"_no": is_point.cast("int")}
    )
    numbered = materialize(numbered, "numbered-points")

    bounds = numbered.filter(~is_point).groupBy(F.col("row_id").alias(range_id))
    bounds = bounds.agg((F.min("_no") + 1).alias("_first"), F.max("_no").alias("_last"))
    exploded_ranges = ranges.join(bounds.filter("_first <= _last"), range_id).select(
        *ranges.columns, F.explode(F.sequence("_first", "_last")).alias("_no")
    )
    row_numbers = numbered.filter(is_point).select(
        F.col("row_id").alias(point_id), "_no"
    )
    numbered_points = points.drop(key).join(row_numbers, point_id)
    return lookup_join(exploded_ranges, numbered_points, ["_no"], range_id).drop("_no")
