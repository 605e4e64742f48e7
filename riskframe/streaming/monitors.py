"""Streaming monitors for fill values, missing rates, summary statistics and confusion counts.

All use partial aggregation before the shuffle, so a hot customer, day or model does not cause
skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.credit import CORE_FEATURES, CUSTOMER, DELIVERY, ID, TARGET
from riskframe.functions.cleaning import finite
from riskframe.operators.cleaning import nullify_non_finite
from riskframe.operators.columns import fill_missing_column_stats, unpivot_numeric
from riskframe.operators.group_values import (
    most_frequent_value,
    first_value,
    group_size,
    count_group_values,
)
from riskframe.operators.joins import lookup_join
from riskframe.operators.metrics import compute_confusion_counts
from riskframe.operators.profile import missing_rates
from riskframe.plans.preparation import nullify_placeholders
from riskframe.sources.stored import VersionedTable
from riskframe.sources.tables import deduplicate_deliveries
from riskframe.streaming.job import StreamJob, build_aggregation_job, get_job_table
from riskframe.workspace import materialize, scratch_folder

# The raw source columns of the core features.
MONITORED_COLUMNS = [
    name.replace("total_month", "credit_history_age") for name in CORE_FEATURES
]


def track_customer_fill_values(feed_df: DataFrame, folder: str) -> StreamJob:
    """Track each customer's first occupation and most frequent credit mix and payment behaviour.

    The stream maintains value counts per customer. Each batch upserts the updated counts and
    recomputes only the affected rows of ``customers``, which has one row per customer.
    """
    columns = ["occupation", "credit_mix", "payment_behaviour"]
    deliveries_df = deduplicate_deliveries(
        feed_df.select(DELIVERY, ID, CUSTOMER, *columns)
    )
    sort_key = F.struct(ID, DELIVERY)
    counts_df = count_group_values(
        nullify_placeholders(deliveries_df), CUSTOMER, columns, sort_key
    )
    counts_table, customers_table = (
        get_job_table(feed_df, folder, name) for name in ("tallies", "customers")
    )

    def recompute_fill_values(updates_df: DataFrame) -> DataFrame:
        return (
            counts_table.read()
            .join(updates_df, CUSTOMER, "left_semi")
            .groupBy(CUSTOMER)
            .agg(
                group_size("occupation").alias("n_deliveries"),
                first_value("occupation").alias("first_occupation"),
                most_frequent_value("credit_mix").alias("common_credit_mix"),
                most_frequent_value("payment_behaviour").alias(
                    "common_payment_behaviour"
                ),
            )
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert_batch(
            batch_id, lambda: updates_df, [CUSTOMER, "column_name", "value"]
        )
        customers_table.upsert_batch(
            batch_id, lambda: recompute_fill_values(updates_df), [CUSTOMER]
        )

    return StreamJob(counts_df, folder, write_batch, customers_table.read, "update")


def track_daily_missing_rates(
    feed_df: DataFrame, columns: Sequence[str], folder: str
) -> StreamJob:
    """Track each column's missing rate per reporting day. Late rows update their original day.

    Infinities and placeholders count as missing, as they do for the models.
    """
    dated_df = feed_df.select(
        DELIVERY, F.to_date("reported_at").alias("report_day"), *columns
    )
    deliveries_df = deduplicate_deliveries(dated_df.filter(F.isnotnull("report_day")))
    cleaned_df = nullify_placeholders(nullify_non_finite(deliveries_df))
    rates_df = missing_rates(cleaned_df, columns, keys=["report_day"])
    return build_aggregation_job(
        rates_df, folder, "missing_rates", ["report_day", "column_name"]
    )


def track_scaler_statistics(
    feed_df: DataFrame, columns: Sequence[str], folder: str
) -> StreamJob:
    """Track the count, mean, population stddev, min and max of each column's finite values."""
    deliveries_df = deduplicate_deliveries(feed_df.select(DELIVERY, *columns))
    unpivoted_df = unpivot_numeric(deliveries_df, columns).withColumn(
        "value", finite("value")
    )
    stats_df = unpivoted_df.groupBy("column_name").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    job = build_aggregation_job(stats_df, folder, "statistics", ["column_name"])
    return replace(
        job,
        result=lambda: fill_missing_column_stats(job.result(), columns, ["n_values"]),
    )


def track_confusion_counts(
    predictions_df: DataFrame, records_df: DataFrame, folder: str
) -> StreamJob:
    """Track each model's confusion matrix of predicted vs. actual grade in ``confusion_counts``.

    Labels are bucketed by ID once per job start, and each batch looks up only the IDs it contains.
    """
    key = ["model_name", TARGET, "prediction"]
    labels_table = VersionedTable(
        records_df.sparkSession, scratch_folder(records_df.sparkSession, "grades")
    )
    counts_table = get_job_table(predictions_df, folder, "confusion_counts")

    def compute_running_totals(batch_df: DataFrame) -> DataFrame:
        if labels_table.current() is None:
            labels_table.overwrite(records_df.select(ID, TARGET).dropna(), bucket_by=ID)
        labels_df = materialize(labels_table.look_up(batch_df), "truth")
        counts_df = compute_confusion_counts(
            lookup_join(batch_df, labels_df, [ID], "prediction_id"), ["model_name"]
        )
        if counts_table.current() is None:
            return counts_df
        return (
            counts_df.unionByName(counts_table.read())
            .groupBy(key)
            .agg(F.sum("n_rows").alias("n_rows"))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.upsert_batch(
            batch_id, lambda: compute_running_totals(batch_df), key
        )

    valid_df = predictions_df.select(
        "prediction_id", ID, "model_name", "prediction"
    ).dropna()
    return StreamJob(valid_df, folder, write_batch, counts_table.read)
