"""Raw table profiling (schema, missing values, data quality, categories) and the EDA report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import credit
from riskframe.credit import CATEGORY_COLUMNS, TARGET
from riskframe.functions.cleaning import is_duration, is_finite
from riskframe.ml.imputers import MOST_FREQUENT, TableImputer
from riskframe.operators import categories, profile
from riskframe.operators.columns import floating_columns
from riskframe.operators.profile import DataQualityCheck
from riskframe.operators.rows import get_top_rows
from riskframe.plans import exploration
from riskframe.plans.preparation import (
    PROCESSED_RATIOS,
    processed_table,
    nullify_placeholders,
)
from riskframe.plans.stages import CreditStore
from riskframe.plans.study import feature_gaps
from riskframe.queries import sql_parts as sql
from riskframe.queries.preparation import PROCESSED_TABLE_SQL
from riskframe.sources.stored import write_reports
from riskframe.sources.tables import RECORDS
from riskframe.workspace import scratch_folder

_COUNT_ERROR = 0.001

_COLUMN_STATS_SQL = sql.render_per_column(
    f"""SELECT list_position({credit.RECORD_SCHEMA.names}, '{{c}}') AS column_no,
               '{{c}}' AS column_name,
               replace(lower(typeof(min({{c}}))), 'varchar', 'string') AS data_type,
               count({{c}}) FILTER (
                   typeof({{c}}) <> 'DOUBLE' OR NOT isnan(try_cast({{c}} AS DOUBLE)))
                   AS n_present,
               count(*) AS n_rows
        FROM credit_records""",
    credit.RECORD_SCHEMA.names,
    " UNION ALL ",
)


def schema_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw table's shape and each column's type, role and non-missing count."""
    return profile.profile_schema(
        RECORDS.read_as_stored(spark, sf_dir), credit.DASHBOARD_EXCLUDED_COLUMNS
    )


SCHEMA_PROFILE_SQL = f"""
    SELECT column_no, column_name, data_type,
           if(data_type = 'string', 'categorical', 'numerical') AS kind,
           data_type = 'string' AND column_name NOT IN {credit.DASHBOARD_EXCLUDED_COLUMNS} AS chartable,
           n_present, n_rows, (count(*) OVER ())::INTEGER AS n_columns
    FROM ({_COLUMN_STATS_SQL})"""


def missing_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the columns that contain null or NaN values by missing count."""
    return profile.rank_columns_by_missing_count(RECORDS.read(spark, sf_dir))


MISSING_RANKING_SQL = f"""
    SELECT column_name, n_rows - n_present AS n_missing, 100 * n_missing / n_rows AS pct_missing,
           (row_number() OVER (ORDER BY n_present, column_name))::INTEGER AS missing_rank
    FROM ({_COLUMN_STATS_SQL}) WHERE n_present < n_rows"""


def feature_missing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing rate of each of the ten core features after cleaning."""
    return feature_gaps(RECORDS.read(spark, sf_dir))


FEATURE_MISSING_RATES_SQL = f"""
    WITH observed AS (
        SELECT * REPLACE (habit AS payment_behaviour)
        FROM {sql.cleaned("(SELECT *, payment_behaviour AS habit FROM credit_records)")}),
    counted AS (
        SELECT count(*) AS n_rows, count(COLUMNS({list(credit.CORE_FEATURES)})) FROM observed)
    SELECT name AS column_name, n_rows, n_rows - value AS n_missing,
           n_missing / nullif(n_rows, 0) AS missing_rate
    FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (n_rows)))"""


def dirty_value_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records and customers affected by each data quality issue before cleaning."""
    records_df = RECORDS.read(spark, sf_dir)
    checks = [
        *(
            DataQualityCheck("placeholder", c, F.col(c) == token)
            for c, token in credit.PLACEHOLDERS.items()
        ),
        DataQualityCheck(
            "unreadable",
            "credit_history_age",
            ~is_duration(F.col("credit_history_age")),
        ),
        *(
            DataQualityCheck("non_finite", c, ~is_finite(F.col(c)))
            for c in floating_columns(records_df)
        ),
        *(
            DataQualityCheck("zero_divisor", c, F.col(c) == value)
            for c, value in credit.ZERO_DIVISORS.items()
        ),
    ]
    counts_df = profile.run_quality_checks(records_df, checks, credit.CUSTOMER)
    return counts_df.withColumnRenamed("n_entities", "n_customers")


_QUALITY_CHECKS = [
    *(
        ("placeholder", c, f"{c} = '{token}'")
        for c, token in credit.PLACEHOLDERS.items()
    ),
    (
        "unreadable",
        "credit_history_age",
        f"NOT regexp_matches({{c}}, {sql.DURATION_PATTERN})",
    ),
    *(
        ("non_finite", field.name, "NOT isfinite({c})")
        for field in credit.RECORD_SCHEMA
        if field.dataType.simpleString() == "double"
    ),
    *(
        ("zero_divisor", c, f"{c} = {value}")
        for c, value in credit.ZERO_DIVISORS.items()
    ),
]

DIRTY_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{issue}' AS issue, '{column}' AS column_name, count(*) AS n_rows,
               count(DISTINCT customer_id) AS n_customers
        FROM credit_records WHERE {sql.render_per_column(condition, [column])}"""
    for issue, column, condition in _QUALITY_CHECKS
)


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 records ordered by id."""
    return get_top_rows(
        RECORDS.read(spark, sf_dir), [credit.ID], exploration.HEAD_ROWS, "row_no"
    )


HEAD_ROWS_SQL = """
    SELECT (row_number() OVER (ORDER BY id))::INTEGER AS row_no, *
    FROM credit_records ORDER BY id LIMIT 20"""


def category_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw value counts for the label and each categorical column."""
    return categories.value_counts(
        RECORDS.read(spark, sf_dir), [TARGET, *CATEGORY_COLUMNS]
    )


CATEGORY_VALUE_COUNTS_SQL = f"""
    SELECT column_name, category, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM {sql.unpivot_text("credit_records", [TARGET, *CATEGORY_COLUMNS])}
    WHERE category IS NOT NULL GROUP BY column_name, category"""


def counts_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate each raw categorical column against the label."""
    return categories.counts_by_label(
        RECORDS.read(spark, sf_dir), CATEGORY_COLUMNS, TARGET
    )


COUNTS_BY_TARGET_SQL = f"""
    SELECT column_name, category, target, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name, category) AS share
    FROM {sql.unpivot_text(sql.LABELLED, CATEGORY_COLUMNS, "target")}
    WHERE category IS NOT NULL GROUP BY column_name, category, target"""


def credit_mix_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records by credit mix and label, imputing unknown credit mix with the mode."""
    records_df = nullify_placeholders(
        RECORDS.read(spark, sf_dir).select("credit_mix", TARGET)
    )
    imputed_df = (
        TableImputer({"credit_mix": MOST_FREQUENT})
        .fit(records_df)
        .transform(records_df)
    )
    return (
        imputed_df.dropna()
        .groupBy("credit_mix", TARGET)
        .agg(F.count("*").alias("n_rows"))
    )


CREDIT_MIX_BY_TARGET_SQL = f"""
    WITH observed AS (SELECT nullif(credit_mix, '_') AS mix, target FROM credit_records),
    filled AS (
        SELECT coalesce(mix, {sql.commonest("observed", "mix")}) AS credit_mix, target
        FROM observed)
    SELECT credit_mix, target, count(*) AS n_rows FROM filled
    WHERE credit_mix IS NOT NULL AND target IS NOT NULL GROUP BY ALL"""


def commonest_values_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the mode of each string column without shuffling the values."""
    records_df = nullify_placeholders(RECORDS.read(spark, sf_dir))
    return categories.estimate_modes(records_df, credit.TEXT_COLUMNS, _COUNT_ERROR)


def eda_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each EDA dashboard section as a table and return the statistics in long format."""
    processed = CreditStore(spark, scratch_folder(spark, "store")).processed
    processed.overwrite(processed_table(RECORDS.read(spark, sf_dir)))
    sections = exploration.build_eda_report(processed.read())
    return exploration.to_long_format(
        write_reports(sections, scratch_folder(spark, "exploration"))
    )


_PROCESSED_NUMERIC_COLUMNS = [*credit.NUMERIC_COLUMNS, "total_month", *PROCESSED_RATIOS]

EDA_REPORT_SQL = f"""
    WITH prepared AS ({PROCESSED_TABLE_SQL}),
    numbers AS {sql.unpivot_numeric_padded("prepared", _PROCESSED_NUMERIC_COLUMNS)},
    texts AS {sql.unpivot_text("prepared", [*CATEGORY_COLUMNS, TARGET], "target")},
    present AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM prepared) ON COLUMNS(*))
    SELECT 'shape' AS section, '' AS column_name, 'rows' AS item, '' AS target,
           count(*)::DOUBLE AS figure FROM prepared
    UNION ALL SELECT 'shape', '', 'columns', '', count(*) FROM present
    UNION ALL SELECT 'non_null', name, '', '', value FROM present
    UNION ALL SELECT 'describe', column_name,
        unnest(['mean', 'std', 'min', 'q1', 'median', 'q3', 'max']), '',
        unnest([avg(value), stddev_samp(value), min(value), quantile_cont(value, 0.25),
                median(value), quantile_cont(value, 0.75), max(value)])
        FROM numbers GROUP BY column_name
    UNION ALL SELECT 'histogram', column_name, bin_no::VARCHAR, '', n_rows
        FROM {sql.histogram("numbers", "column_name")}
    UNION ALL SELECT 'counts', column_name, category, '', count(*)
        FROM texts WHERE category IS NOT NULL GROUP BY column_name, category
    UNION ALL SELECT 'counts_by_target', column_name, category, target, count(*)
        FROM texts WHERE category IS NOT NULL AND target IS NOT NULL AND column_name <> 'target'
        GROUP BY column_name, category, target"""
