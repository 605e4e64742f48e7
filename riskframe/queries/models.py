"""Queries for model training, tuning, explanation and inference."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import ID, NUMERIC_COLUMNS, RISKY_GRADE, TARGET
from riskframe.functions.scoring import score_from_risk
from riskframe.ml import tuning
from riskframe.ml.classifier import rank_feature_importances
from riskframe.ml.encoders import Standardiser
from riskframe.ml.logistic import fit_logistic_regression
from riskframe.plans import holdout, scorecard
from riskframe.plans.explanation import explain_deliveries, typical_values
from riskframe.plans.preparation import processed_table
from riskframe.plans.retraining import retrain
from riskframe.plans.stages import CreditStore
from riskframe.plans.study import run_study
from riskframe.queries.ingestion import merge_feeds_into_records
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.stored import write_reports
from riskframe.sources.tables import RECORDS, read_deliveries
from riskframe.workspace import scratch_folder

_N_TOP_FEATURES = 20
_LATEST_MONTH = "2026-03"
_SCORECARD = scorecard.Scorecard(risky_class=RISKY_GRADE)


def _materialize_processed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    processed = CreditStore(spark, scratch_folder(spark, "store")).processed
    processed.overwrite(processed_table(RECORDS.read_as_stored(spark, sf_dir)))
    return processed.read()


def _save_model_and_reports(
    spark: SparkSession, model: PipelineModel, **reports: DataFrame
) -> str:
    """Save a model and its reports to the same folder and return the model path."""
    output_dir = scratch_folder(spark, "model")
    model_path = files.join(output_dir, "model")
    run_concurrently(
        spark,
        lambda: model.save(model_path),
        lambda: write_reports(reports, output_dir),
    )
    return model_path


def holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 500-tree forest's predictions and accuracy on a 20% holdout of processed records."""
    result = holdout.evaluate_holdout(_materialize_processed_table(spark, sf_dir))
    return result.outcomes.withColumn("accuracy", F.lit(result.accuracy))


def classifier_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare holdout predictions and accuracy of a forest, boosted trees and two linear models."""
    return holdout.compare_classifiers(
        _materialize_processed_table(spark, sf_dir)
    ).outcomes


def forest_predict_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the holdout model on all records and predict grade probabilities for new deliveries."""
    model = holdout.train_grader(RECORDS.read(spark, sf_dir))
    return holdout.grade_deliveries(model, read_deliveries(spark, sf_dir))


def tuned_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full scorecard job and return each labelled record's split, with holdout scores."""
    result = _SCORECARD.build(RECORDS.read_as_stored(spark, sf_dir))
    _save_model_and_reports(spark, result.model, **result.reports)
    return result.scores


def own_label_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score holdout and unlabelled records on the risk of paying only the minimum amount."""
    pays_minimum = F.col("payment_of_min_amount")
    raw_df = RECORDS.read(spark, sf_dir).withColumn(
        "label", F.when(pays_minimum.isin("No", "Yes"), pays_minimum)
    )
    result = scorecard.Scorecard(label="label", oversample=False).score_unseen(raw_df)
    _save_model_and_reports(spark, result.model, **result.reports)
    risky_class = F.lit(result.model.stages[-1].risky_class).alias("risky_class")
    label = F.col(TARGET).alias("label")
    return result.scores.select(ID, label, "split", risky_class, "probability", "score")


def randomized_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5-fold ROC AUC of 20 random forest hyperparameter sets, flagging the best."""
    model, trials_df = _SCORECARD.tune(RECORDS.read(spark, sf_dir))
    _save_model_and_reports(spark, model)
    return trials_df


def cross_validate_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five scorecard metrics on the training and validation sets of five folds."""
    training_df = scorecard.build_training_table(RECORDS.read(spark, sf_dir))
    return tuning.cross_validate(
        _SCORECARD.classifier(training_df), training_df, RISKY_GRADE
    )


def out_of_fold_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the out-of-fold credit score for each labelled record."""
    training_df = scorecard.build_training_table(RECORDS.read(spark, sf_dir))
    predictions_df = tuning.cross_predict(
        _SCORECARD.classifier(training_df), training_df, RISKY_GRADE
    )
    score = score_from_risk(F.col("probability")).alias("score")
    return predictions_df.select(ID, TARGET, "fold", "probability", score)


def rebalancing_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare scorecard test metrics with no rebalancing, class weighting and oversampling."""
    metrics_df = _SCORECARD.compare_rebalancing(RECORDS.read(spark, sf_dir))
    n_test = F.col("n_rows").alias("n_test")
    return metrics_df.select(
        "method", n_test, "tp", "fp", "fn", "tn", "accuracy", "roc_auc"
    )


def top_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most important feature vector slots of the scorecard's random forest."""
    model = _SCORECARD.train(RECORDS.read(spark, sf_dir))
    return rank_feature_importances(model).filter(
        F.col("importance_rank") <= _N_TOP_FEATURES
    )


def saved_scorecard(spark: SparkSession, sf_dir: str) -> str:
    """Train the scorecard on the labelled records, save it and return the model path."""
    return _save_model_and_reports(spark, _SCORECARD.train(RECORDS.read(spark, sf_dir)))


def score_feed_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score new deliveries with a saved and reloaded scorecard, then write and return the scores."""
    model = PipelineModel.load(saved_scorecard(spark, sf_dir))
    scores_df = scorecard.score_deliveries(model, read_deliveries(spark, sf_dir))
    return write_reports({"scores": scores_df}, scratch_folder(spark, "scores"))[
        "scores"
    ]


def explain_feed_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feature's score contribution per new delivery, relative to its typical value."""
    records_df = RECORDS.read(spark, sf_dir)
    model, baseline_values = run_concurrently(
        spark, lambda: _SCORECARD.train(records_df), lambda: typical_values(records_df)
    )
    return explain_deliveries(model, read_deliveries(spark, sf_dir), baseline_values)


def importance_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the ten core features by importance and save the ranking with raw table profiles."""
    reports = run_study(RECORDS.read(spark, sf_dir))
    ranking_df = write_reports(reports, scratch_folder(spark, "study"))["importances"]
    return ranking_df.select(
        F.col("slot_name").alias("feature"), "importance", "importance_rank"
    )


def retrain_with_new_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save forests before and after the feed merge, and predict latest-month risks."""
    merged_df = merge_feeds_into_records(spark, sf_dir)
    result = retrain(RECORDS.read(spark, sf_dir), merged_df, _LATEST_MONTH, RISKY_GRADE)
    result.save(scratch_folder(spark, "retraining"))
    return result.probabilities


def logistic_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logistic regression coefficients for the risky grade on standardised raw numerics."""
    labelled_df = RECORDS.read(spark, sf_dir).filter(F.isnotnull(TARGET))
    scaled_df = (
        Standardiser(NUMERIC_COLUMNS, missing=0.0)
        .fit(labelled_df)
        .transform(labelled_df)
    )
    return fit_logistic_regression(
        scaled_df, NUMERIC_COLUMNS, F.col(TARGET) == RISKY_GRADE
    )
