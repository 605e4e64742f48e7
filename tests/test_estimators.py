"""Test imputers and encoders against hand-computed results and as saved pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskframe.credit import NUMERIC_COLUMNS
from riskframe.ml.encoders import DesignMatrix, OrdinalEncoder, Standardiser
from riskframe.ml.imputers import GroupImputer, NeighbourImputer, TableImputer
from riskframe.ml.logistic import fit_logistic_regression
from riskframe.ml.stages import fit_and_transform
from riskframe.queries.models import logistic_baseline
from tests import brute_force
from tests.comparison import assert_same_rows

XY_SCHEMA = "id bigint, x double, y double"
DONORS = [(n, x, 10 * (n + 1)) for n, x in enumerate([0, 1, 3, 6, 10, 20])]


def column(df, name):
    return [row[name] for row in sorted(df.collect())]


def test_table_imputer_uses_interpolated_median_and_smallest_tied_mode(table):
    pairs = [(1, "b"), (2, "a"), (3, "c"), (10, None), (None, None)]
    df = table(
        "id int, number bigint, text string, blank string, void double",
        [(n, *pair, None, None) for n, pair in enumerate(pairs)],
    )
    imputer = TableImputer.by_type(df, df.columns[1:], fallback_text="Unknown")
    assert max(imputer.fit(df).transform(df).collect()) == (
        4,
        2.5,
        "a",
        "Unknown",
        None,
    )
    with pytest.raises(ValueError, match="strategy"):
        TableImputer({"number": "guess"}).fit(df)
    with pytest.raises(ValueError, match="absent"):
        TableImputer.by_type(df, ["absent"])


def test_group_imputer_backfills_and_skips_null_group_keys(table):
    groups = {"a": [None, "B", None, "A"], "b": [None], None: ["C", None]}
    pairs = [(key, value) for key in groups for value in groups[key]]
    df = table(
        "id int, who string, job string, mix string",
        [(n, key, value, value) for n, (key, value) in enumerate(pairs)][::-1],
    )
    imputed_df = (
        GroupImputer("who", "id", first=["job"], commonest=["mix"])
        .fit(df)
        .transform(df)
    )
    assert column(imputed_df, "job") == ["B", "B", "B", "A", None, "C", None]
    assert column(imputed_df, "mix") == ["A", "B", "A", "A", None, "C", None]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"k": 5}, [30, 30, 35]),
        ({"k": 3, "by_distance": True}, [22, 30, 35]),
        ({"k": 9}, [35] * 3),
    ],
    ids=["uniform", "by distance", "fewer donors than wanted"],
)
def test_neighbour_imputer(table, settings, expected):
    model = NeighbourImputer(["x", "y"], "id", **settings).fit(table(XY_SCHEMA, DONORS))
    imputed_df = model.transform(
        table(XY_SCHEMA, [(0, 2, None), (1, 3, float("inf")), (2, None, None)])
    )
    assert column(imputed_df, "y") == pytest.approx(expected)


def test_neighbour_imputer_falls_back_to_mean_or_null_when_distance_is_undefined(table):
    df = table(XY_SCHEMA, [(0, None, 1), (1, None, 5), (2, None, None)])
    imputed_df = NeighbourImputer(["x", "y"], "id").fit(df).transform(df)
    assert sorted(imputed_df.collect()) == [(0, None, 1), (1, None, 5), (2, None, 3)]


def test_standardiser_uses_population_stddev(table):
    model = Standardiser(["x", "y"]).fit(
        table(XY_SCHEMA, [(0, x, 0.1) for x in (1, 2, 3, 10)])
    )
    scaled_df = model.transform(table(XY_SCHEMA, [(0, 10, 0.1), (1, None, 2.1)]))
    assert_same_rows(scaled_df.collect(), [(0, 6 / 12.5**0.5, 0.0), (1, None, 2.0)])


def test_unseen_categories_encode_as_zeros_or_minus_one(table):
    train_df = table("id int, text string", [(0, "b"), (1, "a"), (2, None)])
    df = table("id int, text string", enumerate(["a", "b", "z", None]))
    one_hot = DesignMatrix(["id"], ["text"]).fit(train_df)
    assert one_hot.slot_names == [
        "numerical__id",
        "categorical__text_a",
        "categorical__text_b",
    ]
    features = [
        list(vector.toArray()) for vector in column(one_hot.transform(df), "features")
    ]
    assert features == [[0, 1, 0], [1, 0, 1], [2, 0, 0], [3, 0, 0]]
    encoded_df = OrdinalEncoder(["text"], "id").fit(train_df).transform(df)
    assert column(encoded_df, "text") == [0, 1, -1, None]


@pytest.mark.parametrize("limits", [None, "as_if_huge"])
def test_high_cardinality_column_produces_sparse_vectors(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    df = spark.range(12_000).selectExpr("id", "1.5d AS x", "lpad(id, 5, '0') AS kind")
    model = DesignMatrix(["x"], ["kind"]).fit(df)
    sample_df = df.filter("id % 1000 = 999")
    for row in model.transform(sample_df).collect():
        assert row.features.size == 12_001 and row.features.indices.tolist() == [
            0,
            row.id + 1,
        ]
    last_entry = max(model.entries(sample_df, "id").collect())
    assert last_entry == (11_999, 12_000, "categorical__kind_11999", 1)


def test_holdout_rows_do_not_leak_into_fitted_stages(table):
    df = table(XY_SCHEMA, [*DONORS, (100, 2, 1e9), (101, 2, None)])
    stages = [NeighbourImputer(["x", "y"], "id"), Standardiser(["x"])]
    model, transformed_df = fit_and_transform(stages, df, F.col("id") < 100)
    assert model.stages[1].means == {"x": pytest.approx(40 / 6)}
    assert column(transformed_df, "y")[-1] == 30


def test_stages_round_trip_through_saved_pipeline_model(table, tmp_path):
    incomplete_rows = [(8, 2, None, "a", None), (9, None, 7, "b", None)]
    df = table(
        f"{XY_SCHEMA}, who string, kind string",
        [(*donor, "a", "k") for donor in DONORS] + incomplete_rows,
    )
    stages = [
        GroupImputer("who", "id", first=["kind"]),
        TableImputer.by_type(df, ["kind"]),
        NeighbourImputer(["x", "y"], "id"),
        Standardiser(["x", "y"]),
        OrdinalEncoder(["who"], "id"),
        DesignMatrix(["x", "y", "who"], ["kind"]),
    ]
    model = Pipeline(stages=stages).fit(df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert sorted(loaded_model.transform(df).collect()) == sorted(
        model.transform(df).collect()
    )


def test_logistic_coefficients_match_newtons_method(spark, odd_dir, odd_tables):
    rows = [row for row in odd_tables["credit_records"] if row["target"] is not None]
    design = np.column_stack(
        [np.ones(len(rows)), brute_force.standardise(rows, NUMERIC_COLUMNS)]
    )
    labels = np.array([row["target"] == "Poor" for row in rows])
    penalty = np.diag([0] + [1] * 9)
    coefs = np.zeros(10)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        coefs -= np.linalg.solve(hessian, design.T @ (probs - labels) + penalty @ coefs)
    expected = dict(zip(["intercept", *NUMERIC_COLUMNS], coefs, strict=True))
    assert dict(logistic_baseline(spark, odd_dir).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_logistic_fit_returns_empty_result_for_single_class(table):
    assert fit_logistic_regression(
        table(XY_SCHEMA, DONORS), ["x"], F.col("y") > 0
    ).isEmpty()
