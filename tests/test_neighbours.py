"""Tests that nearest-neighbour search matches a brute-force pairwise search."""

import math
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from riskframe.credit import NUMERIC_COLUMNS
from riskframe.ml.imputers import NeighbourImputer
from riskframe.ml.oversampling import Smote
from riskframe.neighbours import EXACT_REACH, NeighbourIndex, block_search, cells, index
from riskframe.neighbours.block_search import BlockSearch, Requests
from riskframe.queries import imputation
from riskframe.workspace import scratch_scope
from tests import brute_force

POINTS_SCHEMA = "key bigint, group int, point array<double>"

any_coordinate = st.one_of(
    st.sampled_from([math.nan, 0.0, 1.0, 2.0, 1e9, 1e9 + 1, 1e200]),
    st.floats(-1e6, 1e6).map(lambda x: round(x, 3)),
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    arrays(float, st.tuples(st.integers(1, 60), st.just(3)), elements=any_coordinate)
)
def test_single_block_search_matches_brute_force(points):
    keys = np.arange(len(points))[::-1]
    required_slots = np.arange(len(points)) % 3
    requests = Requests(points, required_slots, np.full(len(points), np.inf))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(block_search, "_LEAF_DONORS", 6)
        search = BlockSearch(requests, keys, points, k=3).run(EXACT_REACH)
    donors = dict(zip(keys, points.tolist(), strict=True))
    for row, point in enumerate(points.tolist()):
        found_mask = search.is_found[row]
        donor_keys = search.keys[search.donor[row, found_mask]]
        actual = zip(search.distance[row, found_mask], donor_keys, strict=True)
        assert list(actual) == brute_force.find_nearest_donors(
            point, donors, required_slots[row], 3
        )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("key_of", [int, str], ids=["number keys", "text keys"])
def test_multi_cell_search_matches_brute_force(table, monkeypatch, key_of):
    monkeypatch.setattr(index, "CELL_DONORS", 6)
    monkeypatch.setattr(cells, "SAMPLE_PER_CELL", 6)
    monkeypatch.setattr(cells, "FAN_OUT", 8)
    rng = np.random.default_rng(1)
    points = np.round(rng.lognormal(size=(400, 4)) * [1000, 10, 1, 1])
    points[rng.random(points.shape) < 0.2] = np.nan
    points[::3] = [500, np.nan, 1, 2]
    rows = [
        (key_of(n), n % 2 if n else 2, point) for n, point in enumerate(points.tolist())
    ]
    donors_df = table(
        POINTS_SCHEMA.replace("bigint", "bigint" if key_of is int else "string"), rows
    )

    knn_index = NeighbourIndex.build(donors_df, len(rows), width=4, k=5)
    block_sizes = [
        size for _, size in knn_index.donors.groupBy("block").count().collect()
    ]
    assert knn_index.n_levels > 1 and len(block_sizes) > 8 and max(block_sizes) <= 4 * 6
    assert [0] in knn_index.layouts
    assert (
        sum(block_sizes) < len(knn_index.layouts) * 300
    ), "copies beyond the first few need no place"

    expected = {
        key: brute_force.find_nearest_donors(
            point, {k: p for k, g, p in rows if g == group}, 1, 5
        )
        for key, group, point in rows
    }
    for search in (knn_index.search, knn_index.search_distinct):
        results = search(donors_df.selectExpr("*", "1 AS slot")).collect()
        assert len(results) == len(rows)
        assert {
            row.key: [neighbour[:2] for neighbour in row.neighbours] for row in results
        } == expected


def generate_points_with_missing_values(spark, count, n_partitions=4):
    """Generate points in the unit cube, with x missing in 25% of rows and y in another 25%."""
    x, y, z = (f"pmod(xxhash64(id, {n}), 1000000) / 1e6" for n in range(3))
    point = f"array(if(id % 4 = 0, double('nan'), {x}), if(id % 4 = 1, double('nan'), {y}), {z})"
    df = spark.range(0, count, 1, n_partitions)
    return df.selectExpr(
        "id AS key", "0 AS group", f"{point} AS point", "int(id % 2) AS slot"
    )


def test_visits_per_request_stay_bounded_as_incomplete_data_grows(spark, monkeypatch):
    monkeypatch.setattr(index, "UNDIVIDED_DONORS", 0)
    monkeypatch.setattr(index, "CELL_DONORS", 100)
    visits, original_visit = [], NeighbourIndex._visit
    monkeypatch.setattr(
        NeighbourIndex,
        "_visit",
        lambda *args: visits.append(args[1].count()) or original_visit(*args),
    )

    def measure_visits_per_request(count):
        df = generate_points_with_missing_values(spark, count)
        knn_index = NeighbourIndex.build(df, count, width=3, k=5)
        visits.clear()
        knn_index.search(df.filter("key < 1000"))
        return sum(visits) / 1000, knn_index.donors.select("block").distinct().count()

    (small_visits, small_cells), (large_visits, large_cells) = map(
        measure_visits_per_request, (10_000, 160_000)
    )
    assert (
        large_cells > 10 * small_cells
        and large_visits < 1.5 * small_visits
        and large_visits < large_cells / 100
    )


def test_approximate_results_are_independent_of_parallelism(spark, monkeypatch):
    def search(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = generate_points_with_missing_values(spark, 20_000, n_cores)
        knn_index = NeighbourIndex.build(df, 20_000, width=3, k=5)
        return sorted(knn_index.search(df.filter("key % 7 = 0"), reach=0.3).collect())

    assert search(2) == search(24)


@pytest.mark.usefixtures("as_if_huge")
def test_approximate_knn_imputation_has_high_recall(spark, small_dir, records):
    rows = records.collect()
    matrix = brute_force.numbers(rows, NUMERIC_COLUMNS)
    points = dict(zip((row.id for row in rows), matrix.tolist(), strict=True))
    imputed_cells = imputation.knn_impute_approx(spark, small_dir).collect()
    is_in_top_k = []
    assert len(imputed_cells) == np.isnan(matrix).sum()
    for key, column, *donors, imputed_value in imputed_cells:
        slot, donors = NUMERIC_COLUMNS.index(column), [
            d for d in donors if d is not None
        ]
        exact_donors = brute_force.find_nearest_donors(points[key], points, slot, 5)
        distances = [
            brute_force.distance(points[key], points[donor]) for donor in donors
        ]
        assert len(set(donors)) == len(exact_donors) and distances == sorted(distances)
        values = [points[donor][slot] for donor in donors] or matrix[:, slot]
        assert imputed_value == pytest.approx(np.nanmean(values))
        is_in_top_k += [distance <= exact_donors[-1][0] for distance in distances]
    assert np.mean(is_in_top_k) >= 0.9


def test_oversampling_is_uniform_deterministic_and_reports_small_classes(table):
    labels = Counter(large=3006, small=6, tiny=5).elements()
    df = table(
        "id bigint, label string, features array<double>",
        [(n, label, [float(n), n % 4.0]) for n, label in enumerate(labels)],
    )
    first, second = (
        Smote("label", "id", 42).oversample(input_df, 2)
        for input_df in (df, df.repartition(3))
    )
    balanced = first.balanced.collect()
    assert first.too_small.collect() == [("tiny", 5)]
    assert Counter(row.label for row in balanced) == {
        "large": 3006,
        "small": 3006,
        "tiny": 5,
    }
    pair_counts = Counter(
        (row.base_id, row.neighbour_id) for row in balanced if row.is_synthetic
    )
    assert len(pair_counts) == 30 and all(
        60 < count < 140 for count in pair_counts.values()
    )
    assert sorted(map(repr, second.balanced.collect())) == sorted(map(repr, balanced))


def test_balanced_classes_get_no_synthetic_rows(table):
    df = table(
        "id int, label int, features array<double>",
        [(n, n % 2, [n]) for n in range(20)],
    )
    assert Smote("label", "id", 42).oversample(df, 1).balanced.count() == 20


def test_oversampling_interpolates_within_each_of_1500_classes(spark):
    df = spark.range(1500 * 6 + 2).selectExpr(
        "id", "least(id div 6, 1499) AS label", "array(double(id)) AS features"
    )
    balanced = Smote("label", "id", 42).oversample(df, 1).balanced.collect()
    assert Counter(row.label for row in balanced) == dict.fromkeys(range(1500), 8)
    assert all(
        row.features[0] // 6 == row.label for row in balanced if row.is_synthetic
    )


def count_scratch_tables(scratch_dir):
    """Count the scratch tables in a directory, grouped by purpose."""
    names = (path.name for path in Path(urlparse(scratch_dir).path).iterdir())
    return Counter(name.removeprefix("riskframe-").rpartition("-")[0] for name in names)


@pytest.mark.usefixtures("as_if_huge")
def test_imputer_searches_once_per_incomplete_row_and_drops_intermediates(
    spark, table, monkeypatch
):
    rng = np.random.default_rng(2)
    matrix = rng.random((150, 4))
    matrix[:, 1:][rng.random((150, 3)) < 0.4] = np.nan
    points = dict(enumerate(matrix.tolist()))
    schema = "id long, a double, b double, c double, d double"
    df = table(schema, [(key, *point) for key, point in points.items()])
    model = NeighbourImputer(list("abcd"), "id").fit(df)
    visits, original_visit = [], NeighbourIndex._visit
    monkeypatch.setattr(
        NeighbourIndex,
        "_visit",
        lambda *args: visits.append(args[1].count()) or original_visit(*args),
    )
    with scratch_scope(spark, "test") as scratch_dir:
        imputed_rows = sorted(model.transform(df).collect())
        assert count_scratch_tables(scratch_dir) == {"neighbour-filled": 1}
    assert visits[0] == np.isnan(matrix).any(axis=1).sum()

    for key, slot in zip(*np.nonzero(np.isnan(matrix)), strict=True):
        donors = brute_force.find_nearest_donors(points[key], points, slot, 5)
        matrix[key, slot] = np.mean([points[donor][slot] for _, donor in donors])
    assert np.array(imputed_rows)[:, 1:] == pytest.approx(matrix)


@pytest.mark.parametrize("gap_share", [0, 0.3])
def test_radius_excess_prunes_exactly_the_donors_outside_the_radius(gap_share):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(80, 5)) * [100, 10, 1, 1, 1]
    points[:, 1:][rng.random((80, 4)) < gap_share] = np.nan
    distances = block_search.compute_distances(points[:, None], points)
    radii = np.sort(distances, axis=1)[:, 5]
    is_pruned = block_search._compute_radius_excess(points, points, radii) > 0
    assert (is_pruned == (distances > radii[:, None])).all()


def test_donors_are_materialised_once_and_only_duplicates_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(index, "UNDIVIDED_DONORS", 0)
    monkeypatch.setattr(index, "CELL_DONORS", 100)
    shuffled_counts = []
    deduplicate = index.first_per_key
    monkeypatch.setattr(
        index,
        "first_per_key",
        lambda *args: shuffled_counts.append(args[0].count()) or deduplicate(*args),
    )
    point_with_duplicates = F.expr("if(key < 30, array(2, 2, 2), point)")
    df = generate_points_with_missing_values(spark, 1000).withColumn(
        "point", point_with_duplicates
    )
    with scratch_scope(spark, "test") as scratch_dir:
        knn_index = NeighbourIndex.build(df, 1000, width=3, k=5)
        assert count_scratch_tables(scratch_dir)["donors"] == knn_index.n_levels == 1
        assert {row.key for row in knn_index.donors.collect()} == {
            *range(5),
            *range(30, 1000),
        }
    assert shuffled_counts == [30]


def test_additional_cell_visits_are_not_materialised_and_share_replicas(
    spark, monkeypatch
):
    monkeypatch.setattr(index, "UNDIVIDED_DONORS", 0)
    monkeypatch.setattr(index, "CELL_DONORS", 20)
    monkeypatch.setattr(index, "REQUESTS_PER_TASK", 10)
    requests_per_replica = []
    original_visit = index.visit_blocks
    monkeypatch.setattr(
        index,
        "visit_blocks",
        lambda *args: requests_per_replica.append(args[5]) or original_visit(*args),
    )
    df = generate_points_with_missing_values(spark, 400)
    knn_index = NeighbourIndex.build(df, 400, width=3, k=5)
    with scratch_scope(spark, "test") as scratch_dir:
        results = knn_index.search(df).collect()
        assert count_scratch_tables(scratch_dir)["visits"] == knn_index.n_levels
    assert min(requests_per_replica) > index.CELL_DONORS and len(results) == 400
    points = dict(df.select("key", "point").collect())
    for key, slot, neighbours in results:
        assert [
            neighbour[:2] for neighbour in neighbours
        ] == brute_force.find_nearest_donors(points[key], points, slot, 5)


def test_complete_rows_of_a_large_table_bypass_the_join(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id", "int(id) AS a", "if(id % 30 = 9, NULL, id * 2) AS b"
    )
    model = NeighbourImputer(["a", "b"], "id", k=2).fit(df)
    joined_counts, original_join = [], type(df).join

    def spy_on_join(left_df, *args):
        if "b" in left_df.columns:
            joined_counts.append(left_df.count())
        return original_join(left_df, *args)

    monkeypatch.setattr(type(df), "join", spy_on_join)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        imputed_rows = sorted(model.transform(df).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert imputed_rows == [(n, n, 2 * n) for n in range(300)] and set(
        joined_counts
    ) == {10}
