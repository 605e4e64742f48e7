"""Compare imputation methods by their error on masked observed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.cleaning import is_finite
from riskframe.ml.imputers import MEDIAN, NeighbourImputer, TableImputer
from riskframe.session import run_concurrently


def compare_imputers(
    train_df: DataFrame,
    train_key: str,
    test_df: DataFrame,
    test_key: str,
    target_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Mask the observed values of ``target_col`` in ``test_df`` and impute them from ``train_df``.

    Returns ``n_rows``, ``mean_abs_error`` and ``root_mean_sq_error`` for each ``method``: median,
    mean, and k-nearest neighbours (k=5) on the remaining ``feature_cols``.
    """
    median_model, knn_model = run_concurrently(
        train_df.sparkSession,
        lambda: TableImputer({target_col: MEDIAN}).fit(train_df),
        lambda: NeighbourImputer(feature_cols, train_key).fit(train_df),
    )
    observed = test_df.filter(is_finite(F.col(target_col)))
    masked = observed.withColumn(target_col, F.lit(None).cast("double"))
    imputed = knn_model.fill_cells(masked, test_key, only=[target_col])
    estimates = {
        "median": F.lit(median_model.fills[target_col]),
        "mean": F.lit(knn_model.means[knn_model.columns.index(target_col)]),
        "knn": F.col("filled_value"),
    }
    errors = {
        method: estimate - F.col(target_col) for method, estimate in estimates.items()
    }
    method_metrics = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_rows"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("root_mean_sq_error"),
        )
        for method, error in errors.items()
    ]
    evaluation_df = observed.select(test_key, target_col).join(imputed, test_key)
    return evaluation_df.agg(F.array(*method_metrics).alias("methods")).select(
        F.inline("methods")
    )
