"""Tests for quantiles, box plots, histograms, density curves and their approximate variants."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe import credit
from riskframe.operators import quantiles
from riskframe.operators.categories import compute_modes, estimate_modes
from riskframe.operators.columns import FeatureCatalog, unpivot_finite
from riskframe.operators.distributions import compute_density_curve, compute_histogram
from riskframe.operators.summaries import (
    compute_box_stats,
    describe,
    compute_upper_quantile,
)
from riskframe.queries import distributions, imputation, profiles
from riskframe.workspace import create_local_dataframe
from tests.brute_force import numbers
from tests.comparison import assert_same_rows

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q95": 0.95,
    "highest": 1.0,
}
SMALL_SAMPLE_ROWS = [
    (1.0,),
    (2.0,),
    (3.0,),
    (10.0,),
    (None,),
    (float("nan"),),
    (float("inf"),),
]

any_double = st.one_of(
    st.floats(-1e300, 1e300),
    st.floats(1, 1 + 1e-12),
    st.sampled_from([0.0, -0.0, 5e-324, -5e-324, 7.0]),
)


def present(rows, column):
    values = numbers(rows, [column]).ravel()
    return values[~np.isnan(values)]


def assert_near_rank(estimate, values, level):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    groups=st.lists(
        st.lists(any_double, min_size=1, max_size=60), min_size=8, max_size=8
    )
)
@example(
    groups=[[1 + n * 2**-52 for n in range(50)] + [1.001], [4.0] * 30, [-1.0, 1.0]]
)
def test_exact_quantiles_match_linear_interpolation_of_sorted_values(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    values_df = create_local_dataframe(spark, rows, "number int, value double")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "FINAL_BAND_VALUES", 3)
        results = sorted(
            quantiles.compute_exact_quantiles(
                values_df, ["number"], QUANTILE_LEVELS
            ).collect()
        )
    for (_, count, *actual), group in zip(results, groups, strict=True):
        ordered = sorted(group)
        ranks = [level * (len(group) - 1) for level in QUANTILE_LEVELS.values()]
        bounds = [
            (ordered[int(rank)], ordered[-int(-rank // 1)], rank % 1) for rank in ranks
        ]
        assert count == len(group)
        assert actual == [
            low + (high - low) * fraction for low, high, fraction in bounds
        ]


def test_quantiles_of_a_million_values_with_a_heavy_hitter(spark):
    df = spark.range(1_000_000).selectExpr(
        "0 * id AS key", "if(id % 3 = 0, 5e5, id) AS value"
    )
    all_values = np.where(np.arange(1_000_000) % 3 == 0, 5e5, np.arange(1_000_000))
    exact = quantiles.compute_quantiles(df, ["key"], QUANTILE_LEVELS).first()
    assert list(exact[2:]) == pytest.approx(
        np.quantile(all_values, list(QUANTILE_LEVELS.values())), rel=1e-12
    )
    approximate = quantiles.compute_quantiles(
        df, ["key"], QUANTILE_LEVELS, rank_error=0.001
    ).first()
    for name, level in QUANTILE_LEVELS.items():
        assert_near_rank(approximate[name], all_values, level)


def test_rejects_quantile_levels_outside_zero_to_one(table):
    with pytest.raises(ValueError, match="from 0 to 1"):
        quantiles.compute_quantiles(
            table("key int, value double", []), ["key"], {"percent": 95}
        )


def test_summary_statistics_of_a_small_sample(table):
    df = table("x double", SMALL_SAMPLE_ROWS).withColumns(
        {"none": F.lit(None), "label": F.lit("a")}
    )
    assert_same_rows(
        describe(df, ["x", "none"]).collect(),
        [
            ("x", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
            ("none", 0, *[None] * 7),
        ],
    )
    assert_same_rows(
        compute_upper_quantile(df, ["x"], 0.95).collect(), [("x", 4, 8.95, 1)]
    )
    expected_box = ("x", "a", 4, 4.0, 1.75, 2.5, 4.75, 1.0, 4.75, 1)
    assert compute_box_stats(df, ["x", "none"], "label").collect() == [expected_box]


def test_last_bin_includes_the_maximum_and_constant_column_range_is_widened(spark):
    values_df = unpivot_finite(
        spark.range(31).withColumn("same", F.lit(4)), ["id", "same"]
    )
    bins = sorted(compute_histogram(values_df, ["column_name"]).collect())
    assert [row.n_rows for row in bins] == [1] * 29 + [2] + [0] * 15 + [31] + [0] * 14
    assert (bins[30].bin_low, bins[59].bin_high) == (3.5, 4.5)
    assert {
        row.column_name
        for row in compute_density_curve(values_df, ["column_name"]).collect()
    } == {"id"}


def test_approximate_density_error_is_within_one_percent_of_the_peak(spark, odd_dir):
    exact = sorted(distributions.density_curves(spark, odd_dir).collect())
    approximate = sorted(distributions.density_curves_approx(spark, odd_dir).collect())
    assert_same_rows([row[:4] for row in approximate], [row[:4] for row in exact])
    expected, actual = (
        np.reshape([row.height for row in rows], (-1, 200))
        for rows in (exact, approximate)
    )
    assert (actual >= 0).all() and (
        abs(actual - expected).max(axis=1) <= expected.max(axis=1) / 100
    ).all()


def test_approximate_summary_has_exact_moments(spark, small_dir, records):
    rows = records.collect()
    for summary in distributions.describe_numeric_approx(spark, small_dir).collect():
        values = present(rows, summary.column_name)
        moments = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (*summary[1:5], summary.max_value) == pytest.approx(moments)
        for name, level in {**quantiles.QUARTILES, "q95": 0.95}.items():
            assert_near_rank(summary[name], values, level)


def test_approximate_box_stats_are_exact_given_their_quartiles(
    spark, odd_dir, odd_tables
):
    for box in distributions.box_stats_approx(spark, odd_dir).collect():
        rows = [
            row for row in odd_tables["credit_records"] if row["target"] == box.target
        ]
        values = present(rows, box.column_name)
        fence_offset = 1.5 * (box.q3 - box.q1)
        for name, level in quantiles.QUARTILES.items():
            assert_near_rank(box[name], values, level)
        inliers = values[
            (values >= box.q1 - fence_offset) & (values <= box.q3 + fence_offset)
        ]
        assert (box.n_values, box.n_outliers) == (
            len(values),
            len(values) - len(inliers),
        )
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())


def test_approximate_median_imputes_every_missing_value(spark, odd_dir, odd_tables):
    rows = odd_tables["credit_records"]
    missing_indices = np.argwhere(np.isnan(numbers(rows, credit.NUMERIC_COLUMNS)))
    imputed_cells = imputation.median_impute_approx(spark, odd_dir).collect()
    expected = [
        (rows[row]["id"], credit.NUMERIC_COLUMNS[column])
        for row, column in missing_indices
    ]
    assert_same_rows([cell[:2] for cell in imputed_cells], expected)
    fill_values = {cell[1:] for cell in imputed_cells}
    assert len(fill_values) == len(credit.NUMERIC_COLUMNS)
    for column, fill_value in fill_values:
        assert_near_rank(fill_value, present(rows, column), 0.5)


def test_modes_distinguish_long_strings_with_a_common_prefix(table):
    prefix = "é" * 64
    a, b, c = (prefix + "x" * 5_000 + suffix for suffix in "abc")
    columns = {
        "long_wins": ([c, c, a, b, "z"], c),
        "long_ties": ([c, b, c, b, a], b),
        "all_differ": ([c, b, a, None, None], a),
        "opening_ties": ([a, prefix, a, prefix, None], prefix),
        "short_wins": ([a, b, c, "ü", "ü"], "ü"),
        "empty_wins": (["", "", a, None, None], ""),
        "no_values": ([None] * 5, None),
    }
    schema = ", ".join(f"{name} string" for name in columns)
    df = table(schema, zip(*(values for values, _ in columns.values()), strict=True))
    assert sorted(compute_modes(df, df.columns).collect()) == sorted(
        (name, 5 - values.count(None), mode)
        for name, (values, mode) in columns.items()
        if mode is not None
    )


def test_approximate_modes_are_exact_on_a_small_table(spark, odd_dir, odd_tables):
    modes = profiles.commonest_values_approx(spark, odd_dir).collect()
    assert sorted(row.column_name for row in modes) == sorted(credit.TEXT_COLUMNS)
    for column, n_values, value, count in modes:
        counts = Counter(row[column] for row in odd_tables["credit_records"])
        del counts[None], counts[credit.PLACEHOLDERS.get(column)]
        assert n_values == counts.total()
        assert count == counts[value] == max(counts.values())


def test_sketch_finds_a_low_frequency_mode_in_a_high_cardinality_column(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 500 = 0, 'favourite', string(id)) AS mixed",
        "string(id) AS unique",
        "string(NULL) AS empty",
    )
    empty, mixed, unique = sorted(estimate_modes(df, df.columns, 0.001).collect())
    assert empty == ("empty", 0, None, None)
    assert mixed == ("mixed", 300_000, "favourite", 600)
    assert (unique.n_values, unique.estimated_count) == (300_000, 1)


def test_catalog_preserves_tier_order_and_rejects_missing_columns_when_strict(table):
    df = table("b string, a smallint, c decimal(9, 2)", [])
    tiers = {"critical": ["c", "absent"], "important": ["b", "a"]}
    catalog = FeatureCatalog.resolve(df, tiers, strict=False)
    assert (catalog.names, catalog.numerical) == (["c", "b", "a"], ["c", "a"])
    with pytest.raises(ValueError, match="absent"):
        FeatureCatalog.resolve(df, tiers)
