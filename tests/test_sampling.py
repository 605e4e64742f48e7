"""Tests that stratified samples have exact sizes and do not depend on partitioning or row order."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.operators import sampling
from riskframe.workspace import create_local_dataframe

CLASS_SIZES_SCHEMA = "label string, class_size bigint"

any_class_sizes = st.dictionaries(
    st.text(max_size=2), st.integers(1, 10**13), min_size=1, max_size=6
)

SAMPLERS = {
    "sample": lambda df, key, seed: sampling.stratified_sample(
        df, "label", key, 0.3, seed
    ),
    "split": lambda df, key, seed: sampling.stratified_split(df, "label", key, seed),
    "folds": lambda df, key, seed: sampling.assign_stratified_folds(
        df, "label", key, seed
    ),
}


@pytest.fixture
def classes(table):
    """Return a factory for DataFrames with the given class sizes plus one null-label row."""
    return lambda **sizes: table(
        "id bigint, label string", enumerate([None, *Counter(sizes).elements()])
    )


def test_sample_sizes_round_half_to_even(classes):
    sample_df = sampling.stratified_sample(
        classes(a=5, b=15, c=25, d=26), "label", "id", 0.1, 42
    )
    expected = [("b", 1), ("b", 2), ("c", 1), ("c", 2), ("d", 1), ("d", 2), ("d", 3)]
    assert sorted(sample_df.select("label", "draw_no").collect()) == expected


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({"a": 50, "b": 30, "c": 21}, {"a": 11, "b": 6, "c": 4}),
        ({"a": 1, "B": 1, "c": 1}, {"B": 1}),
        ({"a": 15}, {"a": 3}),
        ({}, {}),
    ],
)
def test_split_allocates_test_rows_by_largest_remainder(classes, sizes, expected):
    split_rows = sampling.stratified_split(
        classes(**sizes), "label", "id", 42
    ).collect()
    assert Counter(row.label for row in split_rows) == sizes
    assert Counter(row.label for row in split_rows if row.split == "test") == expected


def test_folds_are_balanced_with_tiny_classes(classes):
    sizes = {"a": 7, "b": 8, "c": 1, "d": 2, "e": 2}
    assignments = sampling.assign_stratified_folds(
        classes(**sizes), "label", "id", 42
    ).collect()
    assert Counter(row.fold for row in assignments) == dict.fromkeys(range(5), 4)
    counts = Counter((row.label, row.fold) for row in assignments)
    assert all(
        abs(counts[name, fold] - sizes[name] / 5) < 1
        for name in sizes
        for fold in range(5)
    )


@settings(database=None, deadline=None, max_examples=30)
@given(sizes=any_class_sizes)
def test_quotas_are_proportional_at_any_size(spark, sizes):
    quotas_df = sampling.with_holdout_quotas(
        create_local_dataframe(spark, sizes.items(), CLASS_SIZES_SCHEMA), "label", 0.2
    )
    total = sum(sizes.values())
    quotas = dict(quotas_df.select("label", "quota").collect())
    n_test = sum(quotas.values())
    assert n_test == -(-total // 5)
    assert all(
        abs(quotas[name] * total - n_test * sizes[name]) < total for name in sizes
    )


@settings(database=None, deadline=None, max_examples=30)
@given(sizes=any_class_sizes, n_folds=st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one(spark, sizes, n_folds):
    class_sizes_df = create_local_dataframe(spark, sizes.items(), CLASS_SIZES_SCHEMA)
    fold_sizes = sampling.compute_fold_sizes(class_sizes_df, "label", n_folds).collect()
    per_class = {
        name: [row[2] for row in sorted(fold_sizes) if row.label == name]
        for name in sizes
    }
    assert {name: sum(folds) for name, folds in per_class.items()} == sizes
    totals = [sum(fold) for fold in zip(*per_class.values(), strict=True)]
    assert all(max(folds) - min(folds) <= 1 for folds in [totals, *per_class.values()])


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_depends_only_on_the_seed(classes, monkeypatch, name, key_type):
    df = classes(a=120, b=50).withColumn("id", F.col("id").cast(key_type))
    baseline = sorted(SAMPLERS[name](df, "id", 42).collect())
    monkeypatch.setattr(sampling, "_BUCKETS_PER_TASK", 50)
    reordered_df = df.repartition(3).sortWithinPartitions(F.desc("id"))
    assert sorted(SAMPLERS[name](reordered_df, "id", 42).collect()) == baseline
    assert sorted(SAMPLERS[name](df, "id", 43).collect()) != baseline


def test_split_is_uniform_across_the_id_range_and_avoids_a_shuffle(spark):
    df = spark.range(40_000).withColumn("label", F.lit(1))
    split_df = sampling.stratified_split(df, "label", "id", 42)
    decile_counts_df = (
        split_df.filter("split = 'test'").groupBy(F.floor(F.col("id") / 4000)).count()
    )
    assert all(700 < count < 900 for _, count in decile_counts_df.collect())
    plan = split_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_split_folds_and_weights_scale_to_1500_classes(classes, request, limits):
    if limits:
        request.getfixturevalue(limits)
    sizes = {f"class {n}": 5 * (1 + n % 3) for n in range(1500)}
    df = classes(**sizes)
    holdout_rows = (
        sampling.stratified_split(df, "label", "id", 42)
        .filter("split = 'test'")
        .collect()
    )
    assert Counter(row.label for row in holdout_rows) == {
        name: size // 5 for name, size in sizes.items()
    }
    fold_counts = Counter(
        row[1:]
        for row in sampling.assign_stratified_folds(df, "label", "id", 42).collect()
    )
    assert fold_counts == {
        (name, fold): size // 5 for name, size in sizes.items() for fold in range(5)
    }
    weighted = sampling.with_balanced_weights(df, "label", "id").collect()
    assert len(weighted) == 15_000 and all(
        row.weight == 10 / sizes[row.label] for row in weighted
    )


def test_sample_by_count_preserves_proportions_and_includes_every_class(classes):
    df = classes(a=600, b=399, c=1)
    for count, expected in [
        (100, Counter(a=60, b=40, c=1)),
        (5000, Counter(a=600, b=399, c=1)),
    ]:
        sampled_rows = sampling.stratified_sample_by_count(
            df, "label", "id", count, 42
        ).collect()
        assert Counter(row.label for row in sampled_rows) == expected


def test_balanced_weights_have_equal_totals_per_class(classes):
    weighted = sampling.with_balanced_weights(
        classes(a=6, b=2), "label", "id"
    ).collect()
    assert Counter((row.label, row.weight) for row in weighted) == {
        ("a", 2 / 3): 6,
        ("b", 2.0): 2,
    }
