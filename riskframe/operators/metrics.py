"""Classification metrics grouped by non-null ``keys``, such as model or fold.

The input has one row per prediction, with the true ``target`` and, depending on the metric, a
``prediction`` or the ``probability`` of the positive class. Rows are pre-aggregated before the
shuffle, and no group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.running import (
    SEGMENT,
    with_running_totals,
    preceding_sum,
    with_segments,
)
from riskframe.workspace import side_table

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

_PROBABILITY_BINS = 4096


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _precision_recall_f1(
    n_correct: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        "precision_value": _ratio_or_zero(n_correct, n_predicted),
        "recall_value": _ratio_or_zero(n_correct, n_actual),
        "f1_value": _ratio_or_zero(2 * n_correct, n_actual + n_predicted),
    }


def compute_confusion_counts(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` for each observed (target, prediction) pair. Supports streaming input."""
    return predictions_df.groupBy(*keys, "target", "prediction").agg(
        F.count("*").alias("n_rows")
    )


def compute_binary_metrics(
    predictions_df: DataFrame, keys: Sequence[str], positive: Any
) -> DataFrame:
    """Compute overall accuracy, plus confusion counts, precision, recall and F1 for ``positive``.

    A metric with a zero denominator is reported as 0.
    """
    actual = F.col("target") == positive
    predicted = F.col("prediction") == positive
    counts_df = predictions_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        (F.count_if(F.col("target") == F.col("prediction")) / F.count("*")).alias(
            "accuracy"
        ),
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )
    tp = F.col("tp")
    return counts_df.withColumns(
        _precision_recall_f1(tp, tp + F.col("fp"), tp + F.col("fn"))
    )


def compute_one_vs_rest_metrics(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class in the targets or predictions."""
    unpivoted_df = (
        compute_confusion_counts(predictions_df, keys)
        .withColumn("_hit", F.col("target") == F.col("prediction"))
        .unpivot(
            [*keys, "n_rows", "_hit"], ["target", "prediction"], "_role", "class_label"
        )
    )
    is_target = F.col("_role") == "target"
    conditions = {
        "n_actual": is_target,
        "n_predicted": ~is_target,
        "n_correct": is_target & F.col("_hit"),
    }
    counts_df = unpivoted_df.groupBy(*keys, "class_label").agg(
        *[
            F.sum(F.when(condition, F.col("n_rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
    return counts_df.withColumns(
        _precision_recall_f1(
            F.col("n_correct"), F.col("n_predicted"), F.col("n_actual")
        )
    )


def _conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _outcome_conditions(positive: Any) -> dict[str, Column]:
    is_positive = F.col("target") == positive
    return {"n_positive": is_positive, "n_negative": ~is_positive}


def _pair_count(negatives: Column | None = None) -> Column:
    """Return ``n_positive`` times ``negatives``, which defaults to the row's ``n_negative``.

    The result is a double because the pair count overflows 64 bits long before the row count does.
    """
    negatives = F.col("n_negative") if negatives is None else negatives
    return F.col("n_positive").cast("double") * negatives


def _merge_ranges(
    ranges_df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    sum_cols: Iterable[str],
) -> DataFrame:
    """Merge disjoint probability ranges, accumulating the concordant pair count in ``_won``."""
    cross_range_pairs = _pair_count(preceding_sum("n_negative", partition_by, order_by))
    counts_df = ranges_df.withColumn("_won", F.col("_won") + cross_range_pairs)
    return counts_df.groupBy(*partition_by).agg(
        *[F.sum(name).alias(name) for name in ("_won", *sum_cols)]
    )


def _auc() -> Column:
    return F.try_divide(F.col("_won"), _pair_count()).alias("auc")


def _count_concordant_pairs(
    predictions_df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count concordant pairs (``_won``) and the rows matching each condition, per group.

    ``conditions`` must include ``n_positive`` and ``n_negative``.
    """
    counts_df = predictions_df.groupBy(*keys, "probability").agg(
        *_conditional_counts(conditions)
    )
    counts_df = with_segments(counts_df, keys, "probability").withColumn(
        "_won", _pair_count() / 2
    )
    segments_df = _merge_ranges(counts_df, [*keys, SEGMENT], "probability", conditions)
    return _merge_ranges(segments_df, keys, SEGMENT, conditions)


def roc_auc(predictions_df: DataFrame, keys: Sequence[str], positive: Any) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ``auc`` (null if either class is absent).

    AUC is the fraction of positive-negative pairs that are concordant, with ties counting as half.
    """
    outcomes = _outcome_conditions(positive)
    return _count_concordant_pairs(predictions_df, keys, outcomes).select(
        *keys, *outcomes, _auc()
    )


def compute_binned_roc_auc(
    predictions_df: DataFrame, keys: Sequence[str], positive: Any, tolerance: float
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance`` in one pass, using fixed probability bins.

    Pairs within a bin count as ties, which bounds the error. If a group's probabilities fall into
    so few bins that the error bound exceeds the tolerance, it falls back to the exact computation.
    """
    outcomes = _outcome_conditions(positive)
    is_mixed = (
        (F.min("probability") < F.max("probability")).cast("int").alias("_is_mixed")
    )
    bins_df = (
        predictions_df.groupBy(
            *keys, F.floor(F.col("probability") * _PROBABILITY_BINS).alias("_bin")
        )
        .agg(*_conditional_counts(outcomes), is_mixed)
        .withColumns(
            {
                "_won": _pair_count() / 2,
                "_doubt": F.col("_is_mixed") * _pair_count() / 2,
            }
        )
    )
    merged_df = side_table(_merge_ranges(bins_df, keys, "_bin", [*outcomes, "_doubt"]))

    within_tolerance = F.col("_doubt") <= tolerance * _pair_count()
    estimates_df = merged_df.filter(within_tolerance).select(*keys, *outcomes, _auc())
    fallback_df = merged_df.filter(~within_tolerance)
    if fallback_df.isEmpty():
        return estimates_df
    exact_df = roc_auc(
        predictions_df.join(fallback_df, list(keys), "left_semi"), keys, positive
    )
    return estimates_df.unionByName(exact_df)


def compute_threshold_counts(
    predictions_df: DataFrame, keys: Sequence[str], positive: Any
) -> DataFrame:
    """Return class counts and cumulative ``tp`` and ``fp`` per distinct probability threshold."""
    grouped = predictions_df.groupBy(*keys, F.col("probability").alias("threshold"))
    increments = {
        "threshold_no": F.lit(1),
        "tp": F.col("n_positive"),
        "fp": F.col("n_negative"),
    }
    return with_running_totals(
        grouped.agg(*_conditional_counts(_outcome_conditions(positive))),
        keys,
        F.desc("threshold"),
        increments,
    )


def compute_roc_curve(
    predictions_df: DataFrame, keys: Sequence[str], positive: Any
) -> DataFrame:
    """Return one ROC point per distinct probability, numbered by descending ``threshold``."""
    return compute_curve_points(
        compute_threshold_counts(predictions_df, keys, positive), keys
    )


def compute_ranking_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute average precision, the Kolmogorov-Smirnov (KS) statistic and the Brier score.

    Expects the output of ``compute_threshold_counts``. ``ks`` is the maximum of true positive rate
    minus false positive rate, compared as exact fractions, and ``ks_cutoff`` is the highest
    threshold that reaches it. A metric is null if a class it requires is absent.
    """
    positives, negatives, threshold = map(
        F.col, ("n_positive", "n_negative", "threshold")
    )
    tp, fp = (F.col(name).cast("decimal(18)") for name in ("tp", "fp"))
    separation = tp * F.col("fp_total") - fp * F.col("tp_total")
    ks_point = F.max(F.struct(separation.alias("separation"), threshold))
    n_rows = F.sum(positives + negatives)
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    weighted_precision_sum = F.sum(
        positives * (F.col("tp") / (F.col("tp") + F.col("fp")))
    )
    squared_error_sum = F.sum(
        positives * (1 - threshold) ** 2 + negatives * threshold**2
    )
    return counts_df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.sum(positives).alias("n_positive"),
        F.try_divide(weighted_precision_sum, F.sum(positives)).alias(
            "average_precision"
        ),
        F.try_divide(ks_point["separation"], n_pairs).alias("ks"),
        F.when(n_pairs > 0, ks_point["threshold"]).alias("ks_cutoff"),
        (squared_error_sum / n_rows).alias("brier"),
    )


def compute_curve_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute TPR, FPR and precision per threshold from ``compute_threshold_counts`` output."""
    return counts_df.select(
        *keys,
        "threshold_no",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("true_positive_rate"),
        F.try_divide("fp", "fp_total").alias("false_positive_rate"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision_value"),
    )


def compute_all_metrics(
    predictions_df: DataFrame, keys: Sequence[str], positive: Any
) -> DataFrame:
    """Return one row of ``metric`` and ``metric_value`` per group for each of ``METRICS``."""
    is_correct = F.col("target") == F.col("prediction")
    predicted_positive = F.col("prediction") == positive
    conditions = {
        "n_correct": is_correct,
        "n_flagged": predicted_positive,
        "tp": is_correct & predicted_positive,
    }
    counts_df = _count_concordant_pairs(
        predictions_df, keys, {**_outcome_conditions(positive), **conditions}
    )
    metric_exprs = (
        F.col("n_correct") / (F.col("n_positive") + F.col("n_negative")),
        *_precision_recall_f1(
            F.col("tp"), F.col("n_flagged"), F.col("n_positive")
        ).values(),
        _auc(),
    )
    metrics_df = counts_df.withColumns(dict(zip(METRICS, metric_exprs, strict=True)))
    return metrics_df.unpivot(list(keys), list(METRICS), "metric", "metric_value")


def summarise_folds(fold_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each metric's non-null fold count, mean and population standard deviation by group."""
    return fold_metrics_df.groupBy(*keys, "metric").agg(
        F.count("metric_value").alias("n_folds"),
        F.avg("metric_value").alias("mean_value"),
        F.stddev_pop("metric_value").alias("std_value"),
    )
