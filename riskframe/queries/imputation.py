"""Missing-value imputation queries: per-customer, table-wide and k-nearest-neighbour (KNN)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import credit
from riskframe.credit import CUSTOMER, DELIVERY, ID, NUMERIC_COLUMNS
from riskframe.functions.cleaning import finite
from riskframe.ml.imputers import (
    GroupImputer,
    NeighbourImputer,
    NeighbourImputerModel,
    TableImputer,
)
from riskframe.neighbours import APPROXIMATE_REACH
from riskframe.operators.columns import unpivot_numeric
from riskframe.plans.imputer_trial import compare_imputers
from riskframe.plans.preparation import nullify_placeholders
from riskframe.queries import sql_parts as sql
from riskframe.queries.distributions import RANK_ERROR
from riskframe.sources import files
from riskframe.sources.tables import RECORDS, read_deliveries
from riskframe.workspace import scratch_folder

_CLEANED_CTE = f"WITH records AS {sql.cleaned('credit_records')}, feed AS {sql.cleaned(sql.DELIVERIES)}"


def customer_first_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's occupation, imputing nulls with the customer's first non-null value."""
    records_df = nullify_placeholders(
        RECORDS.read(spark, sf_dir).select(ID, CUSTOMER, "occupation")
    )
    model = GroupImputer(CUSTOMER, ID, first=["occupation"]).fit(records_df)
    imputed_df = model.transform(
        records_df.withColumn("was_missing", F.isnull("occupation"))
    )
    was_filled = F.col("was_missing") & F.isnotnull("occupation")
    return imputed_df.select(*records_df.columns, was_filled.alias("was_filled"))


CUSTOMER_FIRST_FILL_SQL = f"""{_CLEANED_CTE}
    SELECT id, customer_id, coalesce(records.occupation, first_occupation) AS occupation,
           records.occupation IS NULL AND first_occupation IS NOT NULL AS was_filled
    FROM records LEFT JOIN {sql.customer_imputation_values("records")} USING (customer_id)"""


def customer_mode_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing credit mix and payment behaviour values with the customer's mode."""
    columns = ["credit_mix", "payment_behaviour"]
    records_df = nullify_placeholders(
        RECORDS.read(spark, sf_dir).select(ID, CUSTOMER, *columns)
    )
    return (
        GroupImputer(CUSTOMER, ID, commonest=columns)
        .fit(records_df)
        .transform(records_df)
    )


CUSTOMER_MODE_FILL_SQL = f"""{_CLEANED_CTE}
    SELECT id, customer_id, coalesce(credit_mix, common_credit_mix) AS credit_mix,
           coalesce(payment_behaviour, common_payment_behaviour) AS payment_behaviour
    FROM records LEFT JOIN {sql.customer_imputation_values("records")} USING (customer_id)"""


def imputation_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save an imputer for new rows, and return each column's exact median or mode."""
    records_df = nullify_placeholders(RECORDS.read(spark, sf_dir))
    model = TableImputer.by_type(
        records_df, [*NUMERIC_COLUMNS, *credit.TEXT_COLUMNS]
    ).fit(records_df)
    model.save(files.join(scratch_folder(spark, "imputer"), "model"))
    return model.summary(records_df)


_MEDIAN_FIT_SQL = """
    SELECT '{c}' AS column_name, 'median' AS strategy, count(*) - count({c}) AS n_missing,
           median({c}) AS fill_number, NULL::VARCHAR AS fill_text FROM records"""
_MODE_FIT_SQL = f"""
    SELECT '{{c}}', 'most_frequent', count(*) - count({{c}}), NULL, {sql.commonest("records")}
    FROM records"""

IMPUTATION_VALUES_SQL = f"""{_CLEANED_CTE}
    {sql.render_per_column(_MEDIAN_FIT_SQL, NUMERIC_COLUMNS, " UNION ALL ")}
    UNION ALL {sql.render_per_column(_MODE_FIT_SQL, credit.TEXT_COLUMNS, " UNION ALL ")}"""


def impute_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values in new deliveries with medians and modes fitted on the records."""
    columns = [*NUMERIC_COLUMNS, *credit.CATEGORY_COLUMNS]
    records_df = nullify_placeholders(RECORDS.read(spark, sf_dir))
    deliveries_df = nullify_placeholders(
        read_deliveries(spark, sf_dir).select(DELIVERY, *columns)
    )
    return (
        TableImputer.by_type(records_df, columns)
        .fit(records_df)
        .transform(deliveries_df)
    )


_MODE_IMPUTE_SQL = f"coalesce({{c}}, {sql.commonest('records')}) AS {{c}}"

IMPUTED_FEED_SQL = f"""{_CLEANED_CTE}
    SELECT delivery_id,
        {sql.render_per_column("coalesce({c}, (SELECT median({c}) FROM records)) AS {c}", NUMERIC_COLUMNS)},
        {sql.render_per_column(_MODE_IMPUTE_SQL, credit.CATEGORY_COLUMNS)}
    FROM feed"""


def median_impute_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per missing numeric value, imputed with its column's approximate median."""
    records_df = RECORDS.read(spark, sf_dir)
    model = TableImputer.by_type(
        records_df, NUMERIC_COLUMNS, rank_error=RANK_ERROR
    ).fit(records_df)
    missing_df = unpivot_numeric(records_df, NUMERIC_COLUMNS, keep=[ID]).filter(
        finite("value").isNull()
    )
    medians = F.lit(list(model.fills.values())).cast("array<double>")
    median = F.map_from_arrays(F.lit(list(model.fills)), medians)[F.col("column_name")]
    return missing_df.select(ID, "column_name", median.alias("filled_value"))


def _impute_missing_cells(
    spark: SparkSession, sf_dir: str, imputer: NeighbourImputer
) -> DataFrame:
    records_df = RECORDS.read(spark, sf_dir)
    return imputer.fit(records_df).fill_cells(records_df, ID)


def knn_impute_uniform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing numeric value with the mean of the five nearest neighbours that have it."""
    return _impute_missing_cells(
        spark, sf_dir, NeighbourImputer(NUMERIC_COLUMNS, ID)
    ).drop("donors")


UNIFORM_NEIGHBOUR_FILLS_SQL = f"""{_CLEANED_CTE}
    SELECT * FROM {sql.knn_imputed_values("records", "id", "records")}"""


def knn_impute_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each missing numeric value using KNN (k=3) with inverse-distance weighting."""
    imputer = NeighbourImputer(NUMERIC_COLUMNS, ID, k=3, by_distance=True)
    return _impute_missing_cells(spark, sf_dir, imputer).drop("donors")


_WEIGHTED_MEAN_SQL = "coalesce(avg(value) FILTER (distance = 0), sum(value / distance) / sum(1 / distance))"

WEIGHTED_NEIGHBOUR_FILLS_SQL = f"""{_CLEANED_CTE}
    SELECT * FROM {sql.knn_imputed_values("records", "id", "records", k=3, average=_WEIGHTED_MEAN_SQL)}"""


def knn_impute_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five donors and their mean for each missing numeric value, using approximate KNN."""
    imputer = NeighbourImputer(NUMERIC_COLUMNS, ID, reach=APPROXIMATE_REACH)
    donor_columns = [
        F.get("donors", i).alias(f"donor_{i + 1}") for i in range(imputer.k)
    ]
    return _impute_missing_cells(spark, sf_dir, imputer).select(
        ID, "column_name", *donor_columns, "filled_value"
    )


def knn_impute_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing numeric values in new deliveries with a saved and reloaded KNN imputer."""
    model_path = files.join(scratch_folder(spark, "imputer"), "model")
    NeighbourImputer(NUMERIC_COLUMNS, ID).fit(RECORDS.read(spark, sf_dir)).save(
        model_path
    )
    imputed_df = NeighbourImputerModel.load(model_path).fill_cells(
        read_deliveries(spark, sf_dir), DELIVERY
    )
    return imputed_df.drop("donors")


FEED_NEIGHBOUR_FILLS_SQL = f"""{_CLEANED_CTE}
    SELECT * FROM {sql.knn_imputed_values("feed", "delivery_id", "records")}"""


def salary_imputer_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the error of median, mean and KNN imputation on deliveries with a known salary."""
    records_df = RECORDS.read(spark, sf_dir)
    deliveries_df = read_deliveries(spark, sf_dir)
    salary_column = "monthly_inhand_salary"
    return compare_imputers(
        records_df, ID, deliveries_df, DELIVERY, salary_column, NUMERIC_COLUMNS
    )


SALARY_IMPUTER_ERRORS_SQL = f"""{_CLEANED_CTE},
    hidden AS (
        SELECT * REPLACE (NULL::DOUBLE AS monthly_inhand_salary),
               feed.monthly_inhand_salary AS truth
        FROM feed WHERE feed.monthly_inhand_salary IS NOT NULL),
    errors AS (
        SELECT unnest(['median', 'mean', 'knn']) AS method,
               unnest([(SELECT median(monthly_inhand_salary) FROM records),
                       (SELECT avg(monthly_inhand_salary) FROM records),
                       filled_value]) - truth AS miss
        FROM hidden JOIN {sql.knn_imputed_values("hidden", "delivery_id", "records")}
        USING (delivery_id)
        WHERE column_name = 'monthly_inhand_salary')
    SELECT method, (SELECT count(*) FROM hidden) AS n_rows, avg(abs(miss)) AS mean_abs_error,
           sqrt(avg(miss * miss)) AS root_mean_sq_error
    FROM (SELECT unnest(['median', 'mean', 'knn']) AS method) LEFT JOIN errors USING (method)
    GROUP BY method"""
