"""Test that salted joins match plain joins and spread hot keys across partitions."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe import session
from riskframe.operators.joins import lookup_join, visit_blocks
from riskframe.operators.range_join import range_join
from riskframe.operators.running import with_running_totals
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed(spark):
    """Return 900 rows: a third with key 0, a third with null keys, and a third with unique keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(900).withColumn("key", key)


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_and_null_keys(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS name")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())
    assert largest_partition_fraction(joined_df) < 0.25


def test_range_join_spreads_hot_keys_on_either_side(spark, skewed):
    ranges_df = skewed.dropna().selectExpr(
        "*", "id % 50 AS low", "id % 50 + id % 7 AS high"
    )
    key_expr = "CASE WHEN id < 30 THEN 0 WHEN id < 300 THEN 1 ELSE id END AS key"
    points_df = spark.range(400).selectExpr("id AS other", key_expr, "id % 25 AS at")
    joined_df = range_join(ranges_df, points_df, "key", "id", "other")
    expected_df = ranges_df.join(points_df, "key").filter("at BETWEEN low AND high")
    assert_same_rows(joined_df.collect(), expected_df.collect())
    assert largest_partition_fraction(joined_df.filter("key = 0")) < 0.3


def test_skewed_block_replicates_all_reference_rows(spark):
    query_df = spark.range(600).selectExpr("id AS key", "if(id < 590, 0L, 1L) AS block")
    reference_df = spark.range(30).selectExpr("id", "id % 3 AS block")

    def count_rows(queries, references):
        return pa.table({"guests": [len(queries)], "hosts": [len(references)]})

    calls = visit_blocks(
        query_df, reference_df, count_rows, "guests long, hosts long", 3, 100
    ).collect()
    assert sum(call.guests for call in calls) == 600
    assert all(0 < call.guests < 150 and call.hosts == 10 for call in calls)


def test_running_totals_accumulate_across_segments(spark):
    df = spark.range(300).selectExpr("id", "id % 10 = 0 AS is_rare")
    totals_df = with_running_totals(df, ["is_rare"], F.desc("id"), {"sum": F.col("id")})
    groups = {
        rare: [n for n in range(300) if (n % 10 == 0) == rare] for rare in (True, False)
    }
    expected = [
        (n, rare, sum(m for m in ids if m >= n), sum(ids))
        for rare, ids in groups.items()
        for n in ids
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 1_600)

    def get_max_partition_sizes(n_rows):
        query_df = spark.range(n_rows).selectExpr("id AS key", "id DIV 10 AS block")
        joined_df = lookup_join(query_df, query_df.select("key"), ["key"], "key")
        reference_df = spark.range(n_rows).selectExpr("id DIV 10 AS block")
        cogrouped_df = visit_blocks(
            query_df,
            reference_df,
            lambda queries, _: queries.select(["key"]),
            "key long",
            n_rows // 10,
            100,
        )
        return [
            round(n_rows * largest_partition_fraction(df))
            for df in (joined_df, cogrouped_df)
        ]

    for small, large in zip(
        get_max_partition_sizes(1_000), get_max_partition_sizes(6_000), strict=True
    ):
        assert small < 150 and large < 150
