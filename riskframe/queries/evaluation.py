"""Queries that evaluate external models' predictions and convert them to credit scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import ID, RISKY_GRADE, TARGET
from riskframe.functions.scoring import is_probability, score_from_risk
from riskframe.operators import metrics
from riskframe.operators.distributions import compute_density_curve, compute_histogram
from riskframe.operators.joins import lookup_join
from riskframe.operators.summaries import compute_summary_stats
from riskframe.queries import sql_parts as sql
from riskframe.sources.stored import write_reports
from riskframe.sources.tables import PREDICTIONS, RECORDS
from riskframe.workspace import scratch_folder

_MODEL_KEYS = ["model_name"]
_AUC_TOLERANCE = 0.002

LABELLED_PREDICTIONS_SQL = f"""
    SELECT p.*, target FROM outside_predictions p JOIN {sql.LABELLED} USING (id)"""
_CLASS_PREDICTIONS_SQL = f"({LABELLED_PREDICTIONS_SQL} WHERE prediction IS NOT NULL)"
_PROBABILITY_PREDICTIONS_SQL = (
    f"({LABELLED_PREDICTIONS_SQL} WHERE probability BETWEEN 0 AND 1)"
)
_SCORES_SQL = """(
    SELECT *, if(probability BETWEEN 0 AND 1, 300 + (1 - probability) * 550, NULL) AS value
    FROM outside_predictions)"""


def _join_labels(
    predictions_df: DataFrame, sf_dir: str, how: str = "inner"
) -> DataFrame:
    labels_df = RECORDS.read(predictions_df.sparkSession, sf_dir).select(ID, TARGET)
    return lookup_join(
        predictions_df,
        labels_df.filter(F.isnotnull(TARGET)),
        [ID],
        "prediction_id",
        how,
    )


def _read_class_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read non-null class predictions joined to their ground-truth labels."""
    return _join_labels(
        PREDICTIONS.read(spark, sf_dir).filter(F.isnotnull("prediction")), sf_dir
    )


def _read_probability_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read predictions with a valid probability, joined to their ground-truth labels."""
    valid_df = PREDICTIONS.read(spark, sf_dir).filter(
        is_probability(F.col("probability"))
    )
    return _join_labels(valid_df, sf_dir)


def _read_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    score = score_from_risk(F.col("probability"))
    return PREDICTIONS.read(spark, sf_dir).withColumn("value", score)


def _binary_metrics_sql(predictions_sql: str, keys: str) -> str:
    return f"""
        SELECT {keys}, count(*) AS n_rows, avg((prediction = target)::INTEGER) AS accuracy,
               count(*) FILTER (target = 'Poor' AND prediction = 'Poor') AS tp,
               count(*) FILTER (target <> 'Poor' AND prediction = 'Poor') AS fp,
               count(*) FILTER (target = 'Poor' AND prediction <> 'Poor') AS fn,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision_value,
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall_value,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_value
        FROM {predictions_sql} GROUP BY {keys}"""


def _rank_sum_auc_sql(predictions_sql: str, keys: str) -> str:
    return f"""
        SELECT {keys}, count(*) FILTER (target = 'Poor') AS n_positive,
               count(*) FILTER (target <> 'Poor') AS n_negative,
               (sum(mid_rank) FILTER (target = 'Poor') - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
                      + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mid_rank
            FROM {predictions_sql})
        GROUP BY {keys}"""


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy, and its precision, recall and F1 for the risky grade."""
    return metrics.compute_binary_metrics(
        _read_class_predictions(spark, sf_dir), _MODEL_KEYS, RISKY_GRADE
    ).drop("tn")


CLASSIFICATION_METRICS_SQL = _binary_metrics_sql(_CLASS_PREDICTIONS_SQL, "model_name")


def per_class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 per model and class."""
    return metrics.compute_one_vs_rest_metrics(
        _read_class_predictions(spark, sf_dir), _MODEL_KEYS
    )


PER_CLASS_METRICS_SQL = f"""
    SELECT model_name, class_label, count(*) FILTER (target = class_label) AS n_actual,
           count(*) FILTER (prediction = class_label) AS n_predicted,
           count(*) FILTER (target = prediction) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_value,
           coalesce(n_correct / nullif(n_actual, 0), 0) AS recall_value,
           2 * n_correct / (n_actual + n_predicted) AS f1_value
    FROM (SELECT *, unnest(list_distinct([target, prediction])) AS class_label FROM {_CLASS_PREDICTIONS_SQL})
    GROUP BY model_name, class_label"""


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.roc_auc(
        _read_probability_predictions(spark, sf_dir), _MODEL_KEYS, RISKY_GRADE
    )


ROC_AUC_SQL = _rank_sum_auc_sql(_PROBABILITY_PREDICTIONS_SQL, "model_name")


def roc_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.002, without sorting the predictions."""
    return metrics.compute_binned_roc_auc(
        _read_probability_predictions(spark, sf_dir),
        _MODEL_KEYS,
        RISKY_GRADE,
        _AUC_TOLERANCE,
    )


def roc_curve_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's full ROC curve with precision, for threshold selection."""
    return metrics.compute_roc_curve(
        _read_probability_predictions(spark, sf_dir), _MODEL_KEYS, RISKY_GRADE
    )


ROC_CURVE_SQL = f"""
    WITH points AS (
        SELECT DISTINCT model_name, dense_rank() OVER falling AS threshold_no,
               probability AS threshold,
               count(*) FILTER (target = 'Poor') OVER falling AS tp,
               count(*) FILTER (target <> 'Poor') OVER falling AS fp
        FROM {_PROBABILITY_PREDICTIONS_SQL} WINDOW falling AS (PARTITION BY model_name ORDER BY probability DESC))
    SELECT *, tp / nullif(max(tp) OVER whole, 0) AS true_positive_rate,
           fp / nullif(max(fp) OVER whole, 0) AS false_positive_rate,
           tp / (tp + fp) AS precision_value
    FROM points WINDOW whole AS (PARTITION BY model_name)"""


def model_evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's average precision, Kolmogorov-Smirnov statistic and Brier score.

    The metrics are written along with confusion matrices, class reports and precision-recall curves.
    """
    class_predictions_df = _read_class_predictions(spark, sf_dir)
    threshold_counts_df = metrics.compute_threshold_counts(
        _read_probability_predictions(spark, sf_dir), _MODEL_KEYS, RISKY_GRADE
    )
    curve_df = metrics.compute_curve_points(threshold_counts_df, _MODEL_KEYS)
    curve_df = curve_df.withColumnRenamed("true_positive_rate", "recall_value")
    reports = {
        "figures": metrics.compute_ranking_metrics(threshold_counts_df, _MODEL_KEYS),
        "confusion_matrix": metrics.compute_confusion_counts(
            class_predictions_df, _MODEL_KEYS
        ),
        "class_report": metrics.compute_one_vs_rest_metrics(
            class_predictions_df, _MODEL_KEYS
        ),
        "precision_recall": curve_df.select(
            *_MODEL_KEYS, "threshold", "precision_value", "recall_value"
        ),
    }
    return write_reports(reports, scratch_folder(spark, "evaluation"))["figures"]


RANKING_QUALITY_SQL = f"""
    WITH points AS (
        SELECT *, true_positive_rate - lag(true_positive_rate, 1, 0) OVER falling AS rise,
               tp * max(fp) OVER whole - fp * max(tp) OVER whole AS separation
        FROM ({ROC_CURVE_SQL})
        WINDOW whole AS (PARTITION BY model_name),
               falling AS (PARTITION BY model_name ORDER BY threshold DESC)),
    curves AS (
        SELECT model_name, sum(precision_value * rise) AS average_precision,
               max(true_positive_rate - false_positive_rate) AS ks,
               if(ks IS NULL, NULL, first(threshold ORDER BY separation DESC, threshold DESC))
                   AS ks_cutoff
        FROM points GROUP BY model_name)
    SELECT model_name, count(*) AS n_rows, count(*) FILTER (target = 'Poor') AS n_positive,
           average_precision, ks, ks_cutoff,
           avg((probability - (target = 'Poor')::INTEGER) ** 2) AS brier
    FROM {_PROBABILITY_PREDICTIONS_SQL} JOIN curves USING (model_name) GROUP BY ALL"""


def fold_metric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of five metrics over each model's validation folds."""
    predictions_df = _read_probability_predictions(spark, sf_dir).filter(
        F.isnotnull("fold") & F.isnotnull("prediction")
    )
    fold_metrics_df = metrics.compute_all_metrics(
        predictions_df, [*_MODEL_KEYS, "fold"], RISKY_GRADE
    )
    return metrics.summarise_folds(fold_metrics_df, _MODEL_KEYS)


FOLD_METRIC_SUMMARY_SQL = f"""
    WITH judged AS (SELECT * FROM {_PROBABILITY_PREDICTIONS_SQL} WHERE fold IS NOT NULL AND prediction IS NOT NULL),
    per_fold AS (
        SELECT model_name, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
               unnest([accuracy, precision_value, recall_value, f1_value, auc]) AS value
        FROM ({_binary_metrics_sql("judged", "model_name, fold")})
        JOIN ({_rank_sum_auc_sql("judged", "model_name, fold")}) USING (model_name, fold))
    SELECT model_name, metric, count(value) AS n_folds, avg(value) AS mean_value,
           stddev_pop(value) AS std_value
    FROM per_fold GROUP BY ALL"""


def probability_to_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each predicted risk probability to a credit score from 300 to 850."""
    scores_df = _read_scores(spark, sf_dir)
    return scores_df.select(
        "prediction_id", ID, "model_name", F.col("value").alias("score")
    )


RISK_SCORES_SQL = (
    f"SELECT prediction_id, id, model_name, value AS score FROM {_SCORES_SQL}"
)


def score_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, exact median, min and max of each model's credit scores."""
    stat_names = ("mean", "median", "min", "max")
    return compute_summary_stats(_read_scores(spark, sf_dir), _MODEL_KEYS).select(
        "model_name",
        F.col("n_values").alias("n_scored"),
        F.col("n_missing").alias("n_invalid"),
        *[F.col(f"{stat}_value").alias(f"{stat}_score") for stat in stat_names],
    )


SCORE_SUMMARY_SQL = f"""
    SELECT model_name, count(value) AS n_scored, count(*) - count(value) AS n_invalid,
           avg(value) AS mean_score, median(value) AS median_score,
           min(value) AS min_score, max(value) AS max_score
    FROM {_SCORES_SQL} GROUP BY model_name"""


def score_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 30-bin score histogram per model, with the observed risky-grade rate per bin."""
    scores_df = _read_scores(spark, sf_dir).filter(F.isnotnull("value"))
    outcome_conditions = {
        "n_labelled": F.isnotnull(TARGET),
        "n_poor": F.col(TARGET) == RISKY_GRADE,
    }
    joined_df = _join_labels(scores_df, sf_dir, "left")
    bins_df = compute_histogram(
        joined_df, _MODEL_KEYS, also_count=outcome_conditions, ranges_from=scores_df
    ).drop("bin_high")
    return bins_df.withColumn("poor_rate", F.try_divide("n_poor", "n_labelled"))


_OUTCOME_COUNTS_SQL = (
    "count(target) AS n_labelled, count(*) FILTER (target = 'Poor') AS n_poor"
)

SCORE_HISTOGRAM_SQL = f"""
    WITH judged AS (SELECT s.*, target FROM {_SCORES_SQL} s LEFT JOIN credit_records USING (id))
    SELECT * EXCLUDE (bin_high), n_poor / nullif(n_labelled, 0) AS poor_rate
    FROM {sql.histogram("judged", "model_name", _OUTCOME_COUNTS_SQL)}"""


def score_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each model's scores."""
    return compute_density_curve(
        _read_scores(spark, sf_dir).filter(F.isnotnull("value")), _MODEL_KEYS
    )


SCORE_DENSITY_SQL = sql.density(_SCORES_SQL, "model_name")
