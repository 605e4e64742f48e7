"""L2-regularized logistic regression with interpretable coefficients, using Spark ML's solver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

from riskframe.operators.sampling import class_sizes
from riskframe.workspace import create_local_dataframe

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float = 1.0
) -> DataFrame:
    """Fit a logistic regression and return its intercept and coefficients.

    The objective is the summed log-loss plus ``penalty / 2 * ||coefficients||^2``. The result is
    empty unless ``label`` has both true and false values.
    """
    train_df = df.select(*feature_cols, label.cast("double").alias("label"))
    sizes = dict(class_sizes(train_df, "label").collect())
    if len(sizes) < 2:
        return create_local_dataframe(df.sparkSession, [], _COEFFICIENTS_SCHEMA)
    # Spark averages the loss over the rows, so divide the penalty by the row count to match.
    estimator = LogisticRegression(
        regParam=penalty / sum(sizes.values()),
        standardization=False,
        tol=1e-13,
        maxIter=500,
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    coefficients = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return create_local_dataframe(
        df.sparkSession,
        [("intercept", model.intercept), *coefficients],
        _COEFFICIENTS_SCHEMA,
    )
