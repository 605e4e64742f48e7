"""Test classification metrics on hand-computed examples and heavily skewed input."""

import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.queries import evaluation
from tests.comparison import assert_same_rows

PREDICTIONS_SCHEMA = "model string, target int, prediction int, probability double"


def test_metrics_match_hand_computed_values(table):
    rows = [("m", 0, 0, 0.1), ("m", 0, 0, 0.4), ("m", 1, 0, 0.4), ("m", 1, 1, 0.8)]
    metrics_df = metrics.compute_all_metrics(
        table(PREDICTIONS_SCHEMA, [*rows, ("calm", 0, 0, 0.2)]), ["model"], positive=1
    )
    expected = {"m": (0.75, 1.0, 0.5, 2 / 3, 0.875), "calm": (1.0, 0.0, 0.0, 0.0, None)}
    assert_same_rows(
        metrics_df.collect(),
        [
            (m, *pair)
            for m in expected
            for pair in zip(metrics.METRICS, expected[m], strict=True)
        ],
    )


def test_fold_summary_uses_population_stddev(table):
    rows = [(0, "f1", value) for value in (0.6, 0.8, None)]
    folds_df = table("model int, metric string, metric_value double", rows)
    assert_same_rows(
        metrics.summarise_folds(folds_df, ["model"]).collect(), [(0, "f1", 2, 0.7, 0.1)]
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("width", [1.0, 1e-9], ids=["spread out", "within one bin"])
def test_binned_auc_is_within_tolerance(spark, width):
    predictions = spark.range(30_000).select(
        (F.col("id") % 2).alias("model"),
        (F.col("id") * 7919 % 30_000 < F.col("id")).alias("target"),
        (F.col("id") / 30_000 * width).alias("probability"),
    )
    exact = sorted(metrics.roc_auc(predictions, ["model"], True).collect())
    binned = sorted(
        metrics.compute_binned_roc_auc(predictions, ["model"], True, 0.002).collect()
    )
    assert all(row.auc > 0.8 for row in exact)
    assert binned == [pytest.approx(tuple(row), abs=0.002) for row in exact]


def test_approximate_auc_is_within_tolerance_on_edge_cases(spark, odd_dir):
    exact = sorted(evaluation.roc_auc(spark, odd_dir).collect())
    approximate = sorted(evaluation.roc_auc_approx(spark, odd_dir).collect())
    assert approximate == [pytest.approx(tuple(row), abs=0.002) for row in exact]
