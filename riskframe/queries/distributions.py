"""Numeric distribution queries: summary statistics, box plots, histograms, densities and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import (
    CORE_NUMERIC_FEATURES,
    ID,
    NUMERIC_COLUMNS,
    RISKY_GRADE,
    STRICT_TIERS,
    TARGET,
)
from riskframe.operators import summaries
from riskframe.operators.columns import unpivot_finite, unpivot_numeric
from riskframe.operators.correlations import compute_correlations
from riskframe.operators.distributions import (
    CHART_TERMS,
    compute_density_curve,
    compute_histogram,
)
from riskframe.operators.quantiles import QUARTILES
from riskframe.plans.preparation import scorecard_table, materialize_study_numerics
from riskframe.plans.study import CHART_LIMIT_LEVEL
from riskframe.queries import sql_parts as sql
from riskframe.queries.preparation import SCORECARD_TABLE_SQL, STUDY_TABLE_SQL
from riskframe.sources.tables import RECORDS, read_deliveries

RANK_ERROR = 0.001

_NUMERIC_VALUES_SQL = sql.unpivot_numeric_padded("credit_records")


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return summaries.describe(RECORDS.read(spark, sf_dir), NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = f"""
    SELECT column_name, count(value) AS n_values, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {_NUMERIC_VALUES_SQL} GROUP BY column_name"""


def describe_numeric_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the numeric summary in a single pass, with a quantile rank error of at most 0.1%."""
    quantile_levels = {**QUARTILES, "q95": CHART_LIMIT_LEVEL}
    return summaries.describe(
        RECORDS.read(spark, sf_dir), NUMERIC_COLUMNS, quantile_levels, RANK_ERROR
    )


def upper_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each numeric column's exact 0.95 quantile (a chart limit) and count values above it."""
    records_df = RECORDS.read(spark, sf_dir)
    quantiles_df = summaries.compute_upper_quantile(
        records_df, NUMERIC_COLUMNS, CHART_LIMIT_LEVEL
    )
    return quantiles_df.withColumnRenamed("quantile", "q95")


UPPER_QUANTILES_SQL = f"""
    WITH sorted AS (
        SELECT column_name, list(value ORDER BY value) AS ordered, count(value) AS n_values,
               0.95::DOUBLE * (n_values - 1) AS place
        FROM {_NUMERIC_VALUES_SQL} GROUP BY column_name),
    limits AS (
        SELECT column_name, n_values, ordered[floor(place)::BIGINT + 1] AS below,
               below + (ordered[ceil(place)::BIGINT + 1] - below) * (place % 1) AS q95
        FROM sorted)
    SELECT column_name, n_values, q95, count(*) FILTER (value > q95) AS n_above
    FROM {_NUMERIC_VALUES_SQL} JOIN limits USING (column_name) GROUP BY ALL"""


def _with_fences_sql(values_sql: str) -> str:
    return f"""(
        SELECT *, quantile_cont(value, 0.25) OVER box AS q1,
               quantile_cont(value, 0.75) OVER box AS q3,
               q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM {values_sql} WHERE value IS NOT NULL AND target IS NOT NULL
        WINDOW box AS (PARTITION BY column_name, target))"""


def box_stats_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box-plot statistics per label for the importance study's eight numeric features."""
    numeric_df = materialize_study_numerics(RECORDS.read(spark, sf_dir))
    return summaries.compute_box_stats(numeric_df, CORE_NUMERIC_FEATURES, TARGET)


BOX_STATS_SQL = f"""
    WITH study AS ({STUDY_TABLE_SQL})
    SELECT column_name, target, count(*) AS n_values, avg(value) AS mean_value, q1,
           median(value) AS median_value, q3,
           least(q1, min(value) FILTER (value >= low_fence)) AS whisker_low,
           greatest(q3, max(value) FILTER (value <= high_fence)) AS whisker_high,
           count(*) FILTER (value < low_fence OR value > high_fence) AS n_outliers
    FROM {_with_fences_sql(sql.number_cells("study", CORE_NUMERIC_FEATURES, "target"))}
    GROUP BY column_name, target, q1, q3"""


def box_stats_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box-plot statistics per label for raw numeric columns using approximate quartiles."""
    return summaries.compute_box_stats(
        RECORDS.read(spark, sf_dir), NUMERIC_COLUMNS, TARGET, RANK_ERROR
    )


def box_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw values outside their label's 1.5 * IQR fences."""
    return summaries.find_box_outliers(
        RECORDS.read(spark, sf_dir), NUMERIC_COLUMNS, TARGET, ID
    )


BOX_OUTLIERS_SQL = f"""
    SELECT id, column_name, target, if(value < low_fence, 'low', 'high') AS side,
           value AS outlier_value, if(value < low_fence, low_fence, high_fence) AS fence
    FROM {_with_fences_sql(sql.number_cells("credit_records", keep="id, target"))}
    WHERE value < low_fence OR value > high_fence"""


def _read_numeric_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unpivot_finite(RECORDS.read(spark, sf_dir), NUMERIC_COLUMNS)


def numeric_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each numeric column."""
    return compute_histogram(_read_numeric_values(spark, sf_dir), ["column_name"])


NUMERIC_HISTOGRAMS_SQL = (
    f"SELECT * FROM {sql.histogram(_NUMERIC_VALUES_SQL, 'column_name')}"
)


def density_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each numeric column, to double precision."""
    return compute_density_curve(_read_numeric_values(spark, sf_dir), ["column_name"])


DENSITY_CURVES_SQL = sql.density(_NUMERIC_VALUES_SQL, "column_name")


def density_curves_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the density curves with fewer series terms: cheaper, and sufficient for charts."""
    return compute_density_curve(
        _read_numeric_values(spark, sf_dir), ["column_name"], CHART_TERMS
    )


def ratio_profile_by_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, median and missing count of each engineered ratio per label."""
    labelled_df = scorecard_table(RECORDS.read(spark, sf_dir)).filter(
        F.isnotnull(TARGET)
    )
    unpivoted_df = unpivot_numeric(
        labelled_df, STRICT_TIERS["engineered"], keep=[TARGET]
    )
    stats_df = summaries.compute_summary_stats(unpivoted_df, ["column_name", TARGET])
    return stats_df.withColumnRenamed("column_name", "ratio").drop(
        "min_value", "max_value"
    )


RATIO_PROFILE_SQL = f"""
    WITH scorecard AS ({SCORECARD_TABLE_SQL} WHERE target IS NOT NULL)
    SELECT column_name AS ratio, target, count(value) AS n_values,
           count(*) - count(value) AS n_missing, avg(value) AS mean_value,
           median(value) AS median_value
    FROM {sql.number_cells("scorecard", list(sql.RATIO_FORMULAS), "target")} GROUP BY ALL"""


def feed_shift_by_quartile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift by comparing records and new deliveries across the records' quartile bins."""
    tables = {
        "records": RECORDS.read(spark, sf_dir),
        "feed": read_deliveries(spark, sf_dir),
    }
    return summaries.compute_quartile_drift(tables, NUMERIC_COLUMNS, baseline="records")


QUARTILE_SHIFT_SQL = f"""
    WITH cuts AS (
        SELECT column_name, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
        FROM {_NUMERIC_VALUES_SQL} WHERE value IS NOT NULL GROUP BY column_name),
    banded AS (
        SELECT column_name, is_new, coalesce(
            (q[1] < value)::INTEGER + (q[2] < value)::INTEGER + (q[3] < value)::INTEGER, -1) AS band
        FROM cuts JOIN (
            {sql.number_cells("credit_records", keep="false AS is_new")}
            UNION ALL {sql.number_cells(sql.DELIVERIES, keep="true AS is_new")})
        USING (column_name)),
    counted AS (
        SELECT column_name, band, count(*) FILTER (NOT is_new) AS n_records,
               count(*) FILTER (is_new) AS n_feed
        FROM (SELECT column_name, unnest([-1, 0, 1, 2, 3]) AS band FROM cuts)
        LEFT JOIN banded USING (column_name, band) GROUP BY ALL)
    SELECT *, n_records / sum(n_records) OVER whole AS share_records,
           n_feed / nullif(sum(n_feed) OVER whole, 0) AS share_feed
    FROM counted WINDOW whole AS (PARTITION BY column_name)"""


_CORRELATION_COLUMNS = [*CORE_NUMERIC_FEATURES, *STRICT_TIERS["engineered"], "is_poor"]


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among numeric features and the risky-grade flag."""
    labelled_df = scorecard_table(RECORDS.read(spark, sf_dir)).filter(
        F.isnotnull(TARGET)
    )
    is_poor = (F.col(TARGET) == RISKY_GRADE).cast("int")
    return compute_correlations(
        labelled_df.withColumn("is_poor", is_poor), _CORRELATION_COLUMNS, ID
    )


_MEAN_RANK_SQL = """rank() OVER (PARTITION BY variable_a, variable_b ORDER BY {c})
    + (count(*) OVER (PARTITION BY variable_a, variable_b, {c}) - 1) / 2 AS {c}_rank"""

FEATURE_CORRELATIONS_SQL = f"""
    WITH labelled AS (
        SELECT *, (target = 'Poor')::INTEGER AS is_poor
        FROM ({SCORECARD_TABLE_SQL}) WHERE target IS NOT NULL),
    cells AS (FROM {sql.number_cells("labelled", _CORRELATION_COLUMNS, "id")} WHERE value IS NOT NULL),
    pairs AS (
        SELECT a.column_name AS variable_a, b.column_name AS variable_b, a.value AS x, b.value AS y
        FROM cells a JOIN cells b ON a.id = b.id AND a.column_name < b.column_name),
    measured AS (
        SELECT variable_a, variable_b, count(*) AS n, min(x) < max(x) AND min(y) < max(y) AS varies,
               corr(x, y) AS linear, corr(x_rank, y_rank) AS by_rank
        FROM (SELECT *, {sql.render_per_column(_MEAN_RANK_SQL, ["x", "y"])} FROM pairs) GROUP BY ALL),
    names AS (SELECT unnest({_CORRELATION_COLUMNS}) AS name)
    SELECT a.name AS variable_a, b.name AS variable_b, coalesce(n, 0) AS n_rows,
           if(varies, linear, NULL) AS pearson, if(varies, by_rank, NULL) AS spearman
    FROM names a JOIN names b ON a.name < b.name
    LEFT JOIN measured ON a.name = measured.variable_a AND b.name = measured.variable_b"""
