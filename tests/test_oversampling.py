"""Tests that oversampling broadcasts only small tables and scales with the rows requested."""

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskframe.ml import oversampling
from riskframe.ml.classifier import ForestClassifier
from riskframe.ml.encoders import DesignMatrix
from riskframe.ml.forest import RandomForest
from riskframe.ml.oversampling import Smote
from riskframe.neighbours import NeighbourIndex, scan
from riskframe.workspace import fits_broadcast


def generate_imbalanced_classes(spark, count):
    """Generate three classes (70%, 20% and 10% of rows) on a grid with many tied distances."""
    point = ", ".join(f"double(pmod(xxhash64(id, {n}), 9))" for n in range(3))
    label = (
        "CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' ELSE 'c' END AS label"
    )
    return spark.range(0, count, 1, 4).selectExpr(
        "id", label, f"array({point}) AS features"
    )


def test_large_samples_from_few_classes_are_not_broadcast(spark, monkeypatch):
    broadcast_row_counts = []
    original_join = oversampling.lookup_join

    def spy_on_join(*args):
        broadcast_row_counts.extend(df.count() for df in args[:2] if fits_broadcast(df))
        return original_join(*args)

    monkeypatch.setattr(oversampling, "lookup_join", spy_on_join)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        oversampled = Smote("label", "id", 42).oversample(
            generate_imbalanced_classes(spark, 10_000), 3
        )
        assert oversampled.balanced.count() == 21_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(broadcast_row_counts) <= 3


@pytest.mark.parametrize("is_few", [True, False], ids=["by a scan", "by an index"])
def test_forest_training_sample_matches_sampling_after_full_oversampling(
    spark, monkeypatch, is_few
):
    feature_exprs = [f"features[{n}] AS x{n}" for n in range(3)]
    df = generate_imbalanced_classes(spark, 2_000).selectExpr(
        "id", "label", *feature_exprs
    )
    forest = RandomForest("label", "id", 42, max_training_rows=200)
    smote = Smote("label", "id", 42)
    classifier = ForestClassifier([DesignMatrix(df.columns[2:])], forest, smote)
    design = classifier.design(df)
    oversampled = smote.oversample(
        design.rows.withColumn("features", vector_to_array("features")), 3
    )
    keyed_df = oversampled.balanced.withColumns(
        {
            "id": F.xxhash64("is_synthetic", "id", "label", "synthetic_no"),
            "features": array_to_vector("features"),
        }
    )
    expected = forest.examples(keyed_df).rows.collect()

    if is_few:
        monkeypatch.setattr(NeighbourIndex, "build", None)
    else:
        monkeypatch.setattr(scan, "MAX_SCAN_REQUESTS", 0)
    assert (
        classifier.examples(design).rows.collect() == expected and len(expected) == 201
    )
