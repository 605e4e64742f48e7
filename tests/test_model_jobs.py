"""Test the model jobs with their full settings, evaluating on held-out rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.credit import CORE_FEATURES
from riskframe.ml.classifier import get_stage
from riskframe.ml.forest import ForestSettings, RandomForestModel
from riskframe.operators.sampling import assign_stratified_folds
from riskframe.plans import scorecard
from riskframe.queries import models
from riskframe.sources import files
from riskframe.sources.stored import VersionedTable
from riskframe.sources.tables import read_deliveries
from tests.brute_force import auc
from tests.comparison import connect


@pytest.fixture(scope="module")
def grades(records):
    """Map each labelled record's ID to its grade."""
    return dict(records.select("id", "target").dropna().collect())


@pytest.fixture
def outputs(spark, tmp_path, monkeypatch):
    """Return a function that loads the model and reports saved by a query."""
    monkeypatch.setattr(models, "scratch_folder", lambda *_: str(tmp_path))

    def load_outputs():
        names = set(files.list_names(spark, str(tmp_path))) - {"model"}
        reports = {
            name: VersionedTable(spark, str(tmp_path / name)).read().collect()
            for name in names
        }
        return PipelineModel.load(str(tmp_path / "model")), reports

    return load_outputs


def assert_refitted_with_best_params(model, trials):
    trials = sorted(trials)
    assert len(trials) == 100 and len({row[2:7] for row in trials}) == 20
    means = np.reshape([row.fold_auc for row in trials], (20, 5)).mean(axis=1)
    assert [row.mean_auc for row in trials[::5]] == pytest.approx(
        means
    ) and means.max() > 0.7
    best_trials = [row for row in trials if row.is_best]
    assert [row.candidate_no for row in best_trials] == [means.argmax() + 1] * 5
    forest = get_stage(model, RandomForestModel)
    assert forest.settings == ForestSettings(*best_trials[0][2:7])
    assert (
        sum(member.getNumTrees for member in forest.members.stages)
        == best_trials[0].n_trees
    )


def majority_class_fraction(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def assert_valid_scores(rows):
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(row.score == 300 + (1 - row.probability) * 550 for row in rows)


def test_holdout_forest_beats_majority_class_baseline(spark, small_dir, grades):
    rows = models.holdout_evaluation(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(grades.items())
    assert all((row.predicted is None) == (row.split == "train") for row in rows)
    is_correct = [row.predicted == row.target for row in rows if row.split == "test"]
    assert len(is_correct) == math.ceil(len(grades) / 5)
    assert {row.accuracy for row in rows} == {sum(is_correct) / len(is_correct)}
    assert rows[0].accuracy > majority_class_fraction(grades.values())


def test_randomized_search_saves_refitted_model(spark, small_dir, records, outputs):
    trials = models.randomized_search(spark, small_dir).collect()
    model, _ = outputs()
    assert_refitted_with_best_params(model, trials)
    predictions = model.transform(scorecard.split_scorecard_table(records)).collect()
    assert_valid_scores(predictions)
    train_auc, test_auc = (
        auc(
            (row.target == "Poor", row.probability)
            for row in predictions
            if row.split == split
        )
        for split in ("train", "test")
    )
    assert train_auc > test_auc > 0.7


def test_own_label_scores_held_out_and_unlabelled_records(
    spark, small_dir, records, outputs
):
    rows = models.own_label_scorecard(spark, small_dir).collect()
    raw_labels = records.select("id", "payment_of_min_amount").collect()
    labels = {
        key: label if label in ("No", "Yes") else None for key, label in raw_labels
    }
    assert len(rows) == len(labels) and {row.id: row.label for row in rows} == labels
    assert {row.risky_class for row in rows} == {"Yes"}
    assert all((row.label is None) == (row.split == "unlabelled") for row in rows)
    assert {row[4:] for row in rows if row.split == "train"} == {(None, None)}
    assert_valid_scores([row for row in rows if row.split != "train"])
    assert (
        auc(
            (row.label == "Yes", row.probability) for row in rows if row.split == "test"
        )
        > 0.7
    )
    model, reports = outputs()
    assert_refitted_with_best_params(model, reports["search"])


def test_scorecard_supports_custom_grades_and_rejects_invalid_labels(
    spark, small_dir, records
):
    graded_df = records.withColumn(
        "grade", F.when(F.col("target") == "Poor", "bad").otherwise("good")
    )
    estimator = scorecard.Scorecard(
        "grade", "bad", oversample=False, max_training_rows=200
    )
    scores_df = scorecard.score_deliveries(
        estimator.train(graded_df), read_deliveries(spark, small_dir)
    )
    assert scores_df.select("score").distinct().count() > 20
    with pytest.raises(ValueError, match="no training row has 'Poor'"):
        scorecard.Scorecard("grade", "Poor").train(graded_df)
    with pytest.raises(ValueError, match="a second class"):
        scorecard.Scorecard("grade").tune(graded_df.filter("grade = 'bad'"))
    with pytest.raises(ValueError, match="cannot be its label"):
        scorecard.Scorecard("credit_mix").train(records)


def test_rebalancing_methods_are_evaluated_on_same_test_set(spark, small_dir, grades):
    rows = sorted(models.rebalancing_comparison(spark, small_dir).collect())
    assert [row.method for row in rows] == ["class_weights", "none", "smote"]
    assert (
        len({row.tp + row.fn for row in rows}) == 1
        and len({row.roc_auc for row in rows}) == 3
    )
    for row in rows:
        assert (
            row.n_test
            == row.tp + row.fp + row.fn + row.tn
            == math.ceil(len(grades) / 5)
        )
        assert row.roc_auc > 0.7


def test_importances_rank_informative_feature_first(spark, odd_dir):
    top_features = sorted(models.top_importances(spark, odd_dir).collect())
    assert [row.importance_rank for row in top_features] == list(range(1, 21))
    assert top_features == sorted(top_features, key=lambda row: -row.importance)
    assert top_features[0].slot_name == "numerical__delay_from_due_date"
    assert 0.9 < sum(row.importance for row in top_features) < 1

    study_rows = (
        models.importance_study(spark, odd_dir).orderBy("importance_rank").collect()
    )
    assert sorted(row.feature for row in study_rows) == sorted(CORE_FEATURES)
    assert study_rows[0].feature == "delay_from_due_date"
    assert sum(row.importance for row in study_rows) == pytest.approx(1)
