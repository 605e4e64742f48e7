"""Three preprocessing pipelines that turn raw statements into model features.

They apply their steps in different orders, which affects the results. The processed table imputes
missing values first and derives ratios from the imputed values. The scorecard table derives ratios
from raw values and leaves missing values to the model. The study table imputes only four columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import credit
from riskframe.credit import CUSTOMER, ID, TARGET
from riskframe.functions.cleaning import duration_months
from riskframe.ml.imputers import (
    MEAN,
    MEDIAN,
    GroupImputer,
    GroupImputerModel,
    TableImputer,
    TableImputerModel,
)
from riskframe.ml.stages import FittedStage, Stage
from riskframe.operators.cleaning import (
    nullify_non_finite,
    replace_placeholders,
    with_ratios,
)
from riskframe.operators.columns import FeatureCatalog, require_columns
from riskframe.session import run_concurrently, spread
from riskframe.workspace import materialize

PROCESSED_RATIOS = tuple(
    name for name in credit.STRICT_TIERS["engineered"] if name != "delayed_payment_freq"
)
STUDY_RATIOS = (
    "debt_to_income_ratio",
    "emi_to_income_ratio",
    "loan_to_income_ratio",
    "delayed_payment_frequency",
)
STUDY_IMPUTATION_STRATEGIES = {
    "total_month": MEDIAN,
    "num_of_delayed_payment": MEDIAN,
    "monthly_inhand_salary": MEAN,
}

MODEL_INPUTS = (
    *credit.NUMERIC_COLUMNS,
    "credit_history_age",
    "credit_mix",
    "payment_behaviour",
)


def with_history_months(raw_df: DataFrame) -> DataFrame:
    """Add ``total_month``, the length of the credit history in months."""
    months = duration_months(F.col("credit_history_age"))
    return nullify_non_finite(raw_df.withColumn("total_month", months), ["total_month"])


def nullify_placeholders(raw_df: DataFrame) -> DataFrame:
    """Replace all placeholder values with null."""
    return replace_placeholders(raw_df, credit.PLACEHOLDERS)


def with_unknown_behaviour(raw_df: DataFrame) -> DataFrame:
    """Keep unknown payment behaviour as a category and replace other placeholders with null."""
    replacements = {"payment_behaviour": credit.UNKNOWN_BEHAVIOUR}
    return replace_placeholders(raw_df, credit.PLACEHOLDERS, replacements)


def _clean_records(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, credit.STATEMENT_COLUMNS, "the raw table")
    return nullify_placeholders(with_history_months(raw_df))


@dataclass(eq=False)
class CreditPreparation(Stage):
    """Fits the imputers for the processed table: per customer first, then table-wide.

    Per-customer imputation uses the first non-null occupation and, if ``behaviour_by_customer`` is
    set, the most frequent payment behaviour. Keys, the label and unknown columns are never imputed.
    """

    behaviour_by_customer: bool = True

    def _fit(self, dataset: DataFrame) -> CreditPreparationModel:
        cleaned = _clean_records(dataset)
        mode_cols = ["payment_behaviour"] if self.behaviour_by_customer else []
        customer_cols = ["occupation", *mode_cols]
        imputable_cols = [*credit.NUMERIC_COLUMNS, "total_month", *credit.TEXT_COLUMNS]

        def fit_customer_imputers() -> tuple[GroupImputerModel, TableImputerModel]:
            customer_model = GroupImputer(CUSTOMER, ID, ["occupation"], mode_cols).fit(
                cleaned
            )
            return customer_model, TableImputer.by_type(cleaned, customer_cols).fit(
                customer_model.transform(cleaned)
            )

        # The other columns are not imputed per customer, so fitting their imputer needs no join.
        other_imputer = TableImputer.by_type(
            cleaned, [name for name in imputable_cols if name not in customer_cols]
        )
        (customer_model, fallback_model), other_model = run_concurrently(
            dataset.sparkSession,
            fit_customer_imputers,
            lambda: other_imputer.fit(cleaned),
        )
        return CreditPreparationModel(customer_model, fallback_model, other_model)


@dataclass(eq=False)
class CreditPreparationModel(FittedStage):
    """Cleans statements, applies the fitted imputers and adds six ratio features."""

    customer_fills: GroupImputerModel
    lent_column_fills: TableImputerModel
    other_column_fills: TableImputerModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = _clean_records(dataset)
        for imputer in (
            self.customer_fills,
            self.lent_column_fills,
            self.other_column_fills,
        ):
            df = imputer.transform(df)
        return with_ratios(df, PROCESSED_RATIOS)


def processed_table(
    raw_df: DataFrame, preparation: CreditPreparation | None = None
) -> DataFrame:
    """Clean ``raw_df``, impute it from its own values and add six ratio features."""
    return (preparation or CreditPreparation()).fit(raw_df).transform(spread(raw_df))


def build_processed_feature_catalog(processed_df: DataFrame) -> FeatureCatalog:
    """Build a catalog of the configured features in the processed table, including the label."""
    return FeatureCatalog.resolve(processed_df, credit.LENIENT_TIERS, strict=False)


def derive_scorecard_features(raw_df: DataFrame) -> DataFrame:
    """Return ``raw_df`` with the 17 scorecard features, without imputing missing values."""
    require_columns(raw_df, MODEL_INPUTS, "the raw table")
    df = with_unknown_behaviour(with_history_months(raw_df))
    df = with_ratios(df, credit.STRICT_TIERS["engineered"])
    return nullify_non_finite(df, credit.NUMERIC_COLUMNS)


def scorecard_table(raw_df: DataFrame) -> DataFrame:
    """Return the ID, the 17 scorecard features and the label for each record."""
    require_columns(raw_df, [ID, TARGET], "the raw table")
    df = derive_scorecard_features(raw_df)
    return df.select(ID, *FeatureCatalog.resolve(df, credit.STRICT_TIERS).names, TARGET)


def clean_study_inputs(raw_df: DataFrame) -> DataFrame:
    """Clean ``raw_df`` for the feature importance study, without imputing missing values."""
    require_columns(raw_df, [ID, CUSTOMER, *MODEL_INPUTS, TARGET], "the raw table")
    return with_unknown_behaviour(
        with_history_months(nullify_non_finite(raw_df, credit.NUMERIC_COLUMNS))
    )


def impute_study_numerics(raw_df: DataFrame) -> DataFrame:
    """Apply ``clean_study_inputs`` and impute the columns in ``STUDY_IMPUTATION_STRATEGIES``."""
    df = clean_study_inputs(raw_df)
    return TableImputer(STUDY_IMPUTATION_STRATEGIES).fit(df).transform(df)


def materialize_study_numerics(raw_df: DataFrame) -> DataFrame:
    """Return the core numeric features and label, as produced by ``impute_study_numerics``.

    The cleaned input is materialized so that multi-pass jobs parse it only once.
    """
    df = materialize(
        spread(clean_study_inputs(raw_df)).select(
            *credit.CORE_NUMERIC_FEATURES, TARGET
        ),
        "numbers",
    )
    return TableImputer(STUDY_IMPUTATION_STRATEGIES).fit(df).transform(df)


def study_table(raw_df: DataFrame) -> DataFrame:
    """Return the ID, the study's ten features and four ratios, and the label for each record."""
    df, credit_mix_model = run_concurrently(
        raw_df.sparkSession,
        lambda: impute_study_numerics(raw_df),
        lambda: GroupImputer(CUSTOMER, ID, commonest=["credit_mix"]).fit(
            clean_study_inputs(raw_df)
        ),
    )
    imputed = with_ratios(credit_mix_model.transform(df), STUDY_RATIOS)
    features = FeatureCatalog.resolve(imputed, credit.STUDY_TIERS)
    return imputed.select(ID, *features.names, *STUDY_RATIOS, TARGET)
