"""Streaming ingestion of raw CSV lines, restated records and delivery labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.credit import (
    CUSTOMER,
    DELIVERY,
    ID,
    RECORD_SCHEMA,
    STATEMENT_COLUMNS,
    TARGET,
)
from riskframe.operators.range_join import range_join
from riskframe.operators.rows import union_all
from riskframe.plans.collection import DELIVERY_ORDER, latest_deliveries
from riskframe.session import map_concurrently
from riskframe.sources import csv_lines
from riskframe.sources.tables import deduplicate_deliveries
from riskframe.streaming.job import StreamJob, get_job_table

LABEL_WINDOW = timedelta(days=30)


def ingest_csv_lines(lines_df: DataFrame, folder: str) -> StreamJob:
    """Route incoming lines to the ``records``, ``quarantine`` and ``skipped`` tables.

    The job's result holds the line count per source file for each of the three tables.
    """
    sinks = {
        "n_accepted": (
            get_job_table(lines_df, folder, "records"),
            lambda batch_df: csv_lines.get_accepted_rows(
                batch_df, keep=["line_id", "file_name"]
            ),
        ),
        "n_rejected": (
            get_job_table(lines_df, folder, "quarantine"),
            csv_lines.rejected_lines,
        ),
        "n_skipped": (
            get_job_table(lines_df, folder, "skipped"),
            csv_lines.skipped_lines,
        ),
    }

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        def append_to_sink(metric: str) -> None:
            table, select_rows = sinks[metric]
            table.append_batch(batch_id, lambda: select_rows(validated_df))

        map_concurrently(validated_df.sparkSession, append_to_sink, sinks)

    def count_lines() -> DataFrame:
        stored_df = union_all(
            table.read().select("file_name", F.lit(metric).alias("_count"))
            for metric, (table, _) in sinks.items()
        )
        return stored_df.groupBy("file_name").agg(
            *[F.count_if(F.col("_count") == metric).alias(metric) for metric in sinks]
        )

    return StreamJob(
        csv_lines.validate_lines(lines_df, RECORD_SCHEMA, ID),
        folder,
        write_batch,
        count_lines,
    )


def upsert_records(feed_df: DataFrame, records_df: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest version of each statement into a table seeded from ``records_df``.

    Each row tracks its source delivery, so stale or duplicate deliveries are ignored. Existing
    grades are preserved. The table is bucketed by ID, so lookups shuffle only the batch, never
    the table.
    """
    table = get_job_table(feed_df, folder, "records")
    if table.current() is None:
        null_columns = {
            name: F.lit(None).cast(feed_df.schema[name].dataType)
            for name in DELIVERY_ORDER
        }
        table.overwrite(records_df.withColumns(null_columns), bucket_by=ID)

    def get_upserts(batch_df: DataFrame) -> DataFrame:
        preserved_columns = [
            name for name in records_df.columns if name not in STATEMENT_COLUMNS
        ]
        version = F.struct(*DELIVERY_ORDER)
        latest_df = latest_deliveries(batch_df)
        stored_df = table.look_up(batch_df).select(
            ID, *preserved_columns, version.alias("_stored")
        )
        joined_df = latest_df.join(stored_df, ID, "left")
        upserts_df = joined_df.filter(
            F.col("_stored").isNull() | (version > F.col("_stored"))
        )
        return upserts_df.select(*records_df.columns, *DELIVERY_ORDER)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch_id, lambda: get_upserts(batch_df), [ID])

    return StreamJob(
        feed_df,
        folder,
        write_batch,
        lambda: table.read().select(*records_df.columns, DELIVERY),
    )


def attach_labels(
    feed_df: DataFrame,
    labels_df: DataFrame,
    folder: str,
    window: timedelta = LABEL_WINDOW,
) -> StreamJob:
    """Join each delivery to the labels assigned within ``window`` after it; append to ``examples``.

    Either side can arrive arbitrarily late, so a stream-stream join would keep unbounded state for
    both feeds, with all rows of a hot key in one partition. Instead, events are stored in a table
    sorted by time bucket. Each batch is joined only with its own and adjacent buckets, and Parquet
    statistics let the scan skip the rest. A late row adds only the buckets around it to the scan.
    """
    deliveries_df = deduplicate_deliveries(
        feed_df.select(DELIVERY, ID, CUSTOMER, "reported_at")
    )
    valid_labels_df = labels_df.filter(F.isnotnull("credit_grade")).dropDuplicates(
        ["label_id"]
    )
    events_df = (
        deliveries_df.withColumnRenamed("reported_at", "time")
        .unionByName(
            valid_labels_df.withColumnRenamed("labeled_at", "time"),
            allowMissingColumns=True,
        )
        .filter(F.isnotnull("time"))
        .withColumn("period", _time_bucket(F.col("time"), window))
    )
    history_table, examples_table = (
        get_job_table(feed_df, folder, name) for name in ("messages", "examples")
    )

    def build_new_examples(batch_df: DataFrame) -> DataFrame:
        if history_table.current() is None:
            return _join_deliveries_to_labels(batch_df, batch_df, window)
        batch_periods = batch_df.select("period").distinct().collect()
        scan_periods = {
            period + offset for (period,) in batch_periods for offset in (-1, 0, 1)
        }
        history_df = history_table.read().filter(F.col("period").isin(scan_periods))
        new_delivery_matches_df = _join_deliveries_to_labels(
            batch_df, batch_df.unionByName(history_df), window
        )
        return new_delivery_matches_df.unionByName(
            _join_deliveries_to_labels(history_df, batch_df, window)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the examples first, so a replayed batch never finds its own events in the history.
        examples_table.append_batch(batch_id, lambda: build_new_examples(batch_df))
        history_table.append_batch(
            batch_id, lambda: batch_df.sortWithinPartitions("period")
        )

    return StreamJob(events_df, folder, write_batch, examples_table.read)


def _time_bucket(event_time: Column, window: timedelta) -> Column:
    """Return the time bucket index. Buckets span whole days and are longer than ``window``."""
    return F.floor(F.unix_date(F.to_date(event_time)) / (window.days + 1))


def _join_deliveries_to_labels(
    delivery_source_df: DataFrame, label_source_df: DataFrame, window: timedelta
) -> DataFrame:
    event_time = F.col("time")
    deliveries_df = delivery_source_df.filter(F.isnotnull(DELIVERY)).select(
        DELIVERY,
        ID,
        CUSTOMER,
        event_time.alias("low"),
        (event_time + window).alias("high"),
    )
    labels_df = label_source_df.filter(F.isnotnull("label_id")).select(
        "label_id", ID, F.col("credit_grade").alias(TARGET), event_time.alias("at")
    )
    joined_df = range_join(deliveries_df, labels_df, ID, DELIVERY, "label_id")
    return joined_df.select(DELIVERY, "label_id", ID, CUSTOMER, TARGET)
