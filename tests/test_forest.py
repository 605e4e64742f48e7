"""Test that the random forest is accurate, deterministic and capped only by max_training_rows."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskframe.ml import flat_trees, forest
from riskframe.ml.forest import ForestSettings, RandomForest, RandomForestModel

TRAINING_SCHEMA = "id bigint, label int, features array<double>"
SMALL_FOREST = RandomForest("label", "id", 42, ForestSettings(n_trees=24))


def examples(n_rows, seed):
    """Generate 3-class data with 5% label noise: 2 informative features, 1 noise, 1 constant."""
    rng = np.random.default_rng(seed)
    features = np.column_stack([rng.random((n_rows, 3)), np.ones(n_rows)])
    labels = (features[:, 0] > 0.4).astype(int) + (features[:, 1] > 0.6)
    return features, np.where(
        rng.random(n_rows) < 0.05, rng.integers(3, size=n_rows), labels
    )


@pytest.fixture
def vectors(table):
    return lambda rows: table(TRAINING_SCHEMA, rows).withColumn(
        "features", array_to_vector("features")
    )


@pytest.fixture
def frame(vectors):
    def build_df(n_rows, seed):
        features, labels = examples(n_rows, seed)
        return vectors(
            zip(range(n_rows), labels.tolist(), features.tolist(), strict=True)
        )

    return build_df


def accuracy(predictions):
    return predictions.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("int"))
    ).first()[0]


def test_forest_from_multiple_fits_is_as_accurate_as_single_fit(frame, monkeypatch):
    monkeypatch.setattr(forest, "TREE_ROWS_PER_FIT", 7_500)
    train_df, test_df = frame(1500, 1), frame(1000, 2)
    model = SMALL_FOREST.fit(train_df)
    members = model.members.stages
    trees = [
        tree.toDebugString.partition("\n")[2]
        for member in members
        for tree in member.trees
    ]
    assert len(model.members.stages) == 5 and len(set(trees)) == len(trees) == 24
    baseline = RandomForestClassifier(numTrees=24, maxDepth=30, seed=42).fit(train_df)
    assert (
        accuracy(model.transform(test_df))
        > accuracy(baseline.transform(test_df)) - 0.01
    )

    first, second, noise, constant = model.importances()
    assert first + second + noise == pytest.approx(1)
    assert min(first, second) > 3 * noise > constant == 0


@pytest.mark.usefixtures("as_if_huge")
def test_row_capped_forest_predicts_every_row_and_matches_after_reload(frame, tmp_path):
    train_df, test_df = frame(3000, 1), frame(500, 2)
    capped_forest = replace(SMALL_FOREST, max_training_rows=600)
    counts = Counter(examples(3000, 1)[1].tolist())
    assert capped_forest.examples(train_df).class_sizes == [
        -(-counts[n] // 5) for n in range(3)
    ]

    predictions = capped_forest.fit(train_df).transform(test_df)
    assert accuracy(predictions) > 0.9
    rows = sorted(predictions.collect())
    assert [sum(row.votes) for row in rows] == pytest.approx([24] * 500)

    capped_forest.fit(train_df.repartition(5)).save(str(tmp_path / "forest"))
    loaded_model = RandomForestModel.load(str(tmp_path / "forest"))
    assert sorted(loaded_model.transform(test_df.repartition(3)).collect()) == rows


def test_prediction_plan_has_no_shuffle_or_python_udf(spark, frame):
    features = array_to_vector(F.array_repeat(F.col("id") / 9, 4))
    df = spark.range(9).withColumn("features", features)
    predictions = SMALL_FOREST.fit(frame(50, 1)).transform(df)
    plan = predictions._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Exchange", "Join", "Python", "Arrow")
    )


def test_settings_propagate_to_spark_classifier(frame):
    settings = ForestSettings(n_trees=3, min_split=5, min_leaf=2)
    (member,) = (
        replace(SMALL_FOREST, settings=settings).fit(frame(50, 1)).members.stages
    )
    assert (
        member.getNumTrees,
        member.getMaxDepth(),
        member.getMinInstancesPerNode(),
    ) == (3, 30, 3)
    assert (member.getImpurity(), member.getFeatureSubsetStrategy()) == ("gini", "sqrt")


def test_balanced_class_weights_equalise_probabilities_for_identical_features(vectors):
    df = vectors([(n, int(n < 40), [1.0]) for n in range(400)])
    models = [
        replace(SMALL_FOREST, settings=ForestSettings(balanced=balanced)).fit(df)
        for balanced in (False, True)
    ]
    probs = [
        model.transform(df).select(model.probability_of(1)).first()[0]
        for model in models
    ]
    assert probs == pytest.approx([0.1, 0.5], abs=0.02)


def test_fit_requires_at_least_one_labelled_row(vectors):
    df = vectors([(0, 7, [1.0]), (1, None, [2.0])])
    model = SMALL_FOREST.fit(df)
    predictions = model.transform(df).select("prediction", model.probability_of(7))
    assert predictions.collect() == [(7, 1.0)] * 2
    with pytest.raises(ValueError, match="no training row has the class 8"):
        model.probability_of(8)
    with pytest.raises(ValueError, match="no row has a label"):
        SMALL_FOREST.fit(df.filter("id = 1"))


@pytest.mark.parametrize("balanced", [False, True])
def test_batched_votes_exactly_match_native_spark(
    frame, monkeypatch, tmp_path, balanced
):
    monkeypatch.setattr(forest, "TREE_ROWS_PER_FIT", 3_000)
    monkeypatch.setattr(forest, "SMALLEST_BATCHED_BYTES", 0)
    monkeypatch.setattr(flat_trees, "_VALUES_AT_ONCE", 100)
    settings = ForestSettings(n_trees=24, min_leaf=3, balanced=balanced)
    fitted_model = replace(SMALL_FOREST, settings=settings, in_batches=True).fit(
        frame(300, 1)
    )
    fitted_model.save(str(tmp_path / "forest"))

    # A third of the vectors are sparse (some all zeros), and a few contain NaN.
    exprs = [
        f"if(id % 3 = 0 AND id % 5 != {n}, 0, point[{n}]) AS x{n}" for n in range(4)
    ]
    df = (
        frame(500, 2)
        .withColumn("point", vector_to_array("features"))
        .selectExpr("id", *exprs)
    )
    df = df.withColumn("x1", F.expr("if(id % 7 = 0, double('nan'), x1)"))
    assembler = VectorAssembler(inputCols=df.columns[1:], outputCol="features")
    df = assembler.setHandleInvalid("keep").transform(df)
    batched_df, native_df = (
        model.transform(df).select("id", "votes", "prediction")
        for model in (
            RandomForestModel.load(str(tmp_path / "forest")),
            replace(fitted_model, in_batches=False),
        )
    )
    plan = batched_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert sorted(batched_df.collect()) == sorted(native_df.collect())
