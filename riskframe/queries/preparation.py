"""Queries for the prepared tables, the pipeline stages that write them, and their feature lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe import credit
from riskframe.operators.columns import FeatureCatalog
from riskframe.operators.profile import missing_rates
from riskframe.operators.rows import union_all
from riskframe.plans import stages
from riskframe.plans.collection import merge_feeds
from riskframe.plans.preparation import (
    CreditPreparation,
    build_processed_feature_catalog,
    processed_table,
    scorecard_table,
    study_table,
)
from riskframe.queries import sql_parts as sql
from riskframe.queries.ingestion import COLLECTED_RECORDS_SQL, MERGED_RECORDS_SQL
from riskframe.session import run_concurrently
from riskframe.sources.tables import FEED, LABELS, RECORDS
from riskframe.workspace import create_local_dataframe, scratch_folder


def _create_store(spark: SparkSession, compress: bool = False) -> stages.CreditStore:
    return stages.CreditStore(spark, scratch_folder(spark, "store"), compress)


def prepare_credit_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and impute the records, add six ratios, and write them with a CSV copy and manifest."""
    store = _create_store(spark)
    stages.write_processed(
        store, processed_table(RECORDS.read_as_stored(spark, sf_dir))
    )
    return store.processed.read()


PROCESSED_TABLE_SQL = (
    f"SELECT * FROM {sql.processed('credit_records', 'credit_records')}"
)


def prepare_with_table_wide_behaviour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the processed table, imputing unknown payment behaviour with the global mode."""
    preparation = CreditPreparation(behaviour_by_customer=False)
    return processed_table(RECORDS.read_as_stored(spark, sf_dir), preparation)


TABLE_WIDE_BEHAVIOUR_SQL = f"""
    SELECT * FROM {sql.processed("credit_records", "credit_records", lent_behaviour="NULL")}"""


def collect_then_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the processed table after stopping, resuming and rerunning the two-stage job."""
    store = _create_store(spark)
    stages.run_stages(store, sf_dir, stop_after=stages.COLLECTION)
    stages.run_stages(store, sf_dir)
    stages.run_stages(store, sf_dir)
    return store.processed.read()


PROCESSED_COLLECTION_SQL = f"""
    WITH collected AS ({COLLECTED_RECORDS_SQL})
    SELECT * FROM {sql.processed("collected", "collected")}"""


def refresh_prepared_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the processed table, then refresh it after merging the feeds into the raw table."""
    store = _create_store(spark, compress=True)
    store.raw.overwrite(RECORDS.read(spark, sf_dir))
    stages.run_processing(store)
    merge_feeds(store.raw, FEED.read(spark, sf_dir), LABELS.read(spark, sf_dir))
    stages.run_processing(store)
    return store.processed.read()


REFRESHED_TABLE_SQL = f"""
    WITH merged AS ({MERGED_RECORDS_SQL}) SELECT * FROM {sql.processed("merged", "merged")}"""


def prepare_scorecard_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the 17 scorecard features for each record, leaving missing values to the model."""
    return scorecard_table(RECORDS.read_as_stored(spark, sf_dir))


def _finite_columns_sql(*columns: str) -> str:
    return sql.render_per_column(sql.finite_or_null("{c}") + " AS {c}", columns)


SCORECARD_TABLE_SQL = f"""
    SELECT id, {sql.TOTAL_MONTH} AS total_month,
           {_finite_columns_sql("outstanding_debt", "num_of_delayed_payment")},
           if(payment_behaviour = '!@9#%8', 'unknown', payment_behaviour) AS payment_behaviour,
           {_finite_columns_sql("credit_utilization_ratio", "annual_income", "total_emi_per_month")},
           {_finite_columns_sql("monthly_inhand_salary")}, delay_from_due_date,
           nullif(credit_mix, '_') AS credit_mix, {sql.ratios(sql.RATIO_FORMULAS)}, target
    FROM credit_records"""


def prepare_study_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the importance study's ten features and four ratios, with study-specific imputation."""
    return study_table(RECORDS.read(spark, sf_dir))


STUDY_TABLE_SQL = f"""
    WITH observed AS {sql.cleaned("(SELECT *, payment_behaviour AS habit FROM credit_records)")},
    filled AS (
        SELECT observed.* REPLACE (
            coalesce(total_month, median(total_month) OVER ()) AS total_month,
            coalesce(num_of_delayed_payment, median(num_of_delayed_payment) OVER ())
                AS num_of_delayed_payment,
            coalesce(monthly_inhand_salary, avg(monthly_inhand_salary) OVER ())
                AS monthly_inhand_salary,
            if(habit = '!@9#%8', 'unknown', habit) AS payment_behaviour,
            coalesce(credit_mix, common_credit_mix) AS credit_mix)
        FROM observed LEFT JOIN {sql.customer_imputation_values("observed")} USING (customer_id))
    SELECT id, total_month, outstanding_debt, num_of_delayed_payment, payment_behaviour,
           credit_utilization_ratio, annual_income, total_emi_per_month, monthly_inhand_salary,
           delay_from_due_date::BIGINT AS delay_from_due_date, credit_mix,
           {sql.finite_or_null(sql.RATIO_FORMULAS["debt_to_income"])} AS debt_to_income_ratio,
           {sql.ratios(["emi_to_income_ratio", "loan_to_income_ratio"])},
           {sql.finite_or_null(sql.RATIO_FORMULAS["delayed_payment_freq"])} AS delayed_payment_frequency,
           target
    FROM filled"""


def feature_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the three feature lists against their tables and count missing values per feature."""
    raw_df = RECORDS.read_as_stored(spark, sf_dir)
    scorecard_df = scorecard_table(raw_df)
    study_df, processed_df = run_concurrently(
        spark, lambda: study_table(raw_df), lambda: processed_table(raw_df)
    )
    lenient_catalog = build_processed_feature_catalog(processed_df)
    _create_store(spark).manifest.overwrite(lenient_catalog.names)
    return union_all(
        [
            _with_missing_counts(
                "study", FeatureCatalog.resolve(study_df, credit.STUDY_TIERS), study_df
            ),
            _with_missing_counts(
                "strict",
                FeatureCatalog.resolve(scorecard_df, credit.STRICT_TIERS),
                scorecard_df,
            ),
            _with_missing_counts("lenient", lenient_catalog, processed_df),
        ]
    )


def _with_missing_counts(
    list_name: str, catalog: FeatureCatalog, df: DataFrame
) -> DataFrame:
    features_df = create_local_dataframe(
        df.sparkSession,
        [
            (list_name, i, f.name, f.tier, f.kind)
            for i, f in enumerate(catalog.features, start=1)
        ],
        "list_name string, feature_no int, feature string, tier string, kind string",
    )
    missing_counts_df = missing_rates(df, catalog.names).withColumnRenamed(
        "column_name", "feature"
    )
    return features_df.join(missing_counts_df, "feature").select(
        *features_df.columns, "n_missing"
    )


def _feature_list_sql(
    list_name: str, tiers: dict[str, tuple[str, ...]], table_sql: str
) -> str:
    features = [(name, tier) for tier, names in tiers.items() for name in names]
    return f"""(
        WITH prepared AS ({table_sql}),
        gaps AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM prepared) ON COLUMNS(*)
                 INTO NAME feature VALUE n_missing),
        types AS (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM prepared) ON COLUMNS(*)
                  INTO NAME feature VALUE data_type)
        SELECT '{list_name}' AS list_name,
               (row_number() OVER (ORDER BY place))::INTEGER AS feature_no, feature, tier,
               if(data_type = 'VARCHAR', 'categorical', 'numerical') AS kind, n_missing
        FROM (VALUES {", ".join(str((i, *entry)) for i, entry in enumerate(features))})
            AS listed(place, feature, tier)
        JOIN gaps USING (feature) JOIN types USING (feature))"""


FEATURE_CATALOG_SQL = " UNION ALL ".join(
    [
        _feature_list_sql("study", credit.STUDY_TIERS, STUDY_TABLE_SQL),
        _feature_list_sql("strict", credit.STRICT_TIERS, SCORECARD_TABLE_SQL),
        _feature_list_sql("lenient", credit.LENIENT_TIERS, PROCESSED_TABLE_SQL),
    ]
)
