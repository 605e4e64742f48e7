"""Tests that streaming matches batch output regardless of batch boundaries, order or crashes."""

import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskframe.credit import NUMERIC_COLUMNS
from riskframe.plans.scorecard import Scorecard, score_deliveries
from riskframe.sources import stored
from riskframe.sources.tables import (
    CSV_LINES,
    FEED,
    LABELS,
    PREDICTIONS,
    RECORDS,
    read_deliveries,
)
from riskframe.streaming import ingest
from riskframe.streaming.job import IdempotentBatchTable
from tests.made_up import write_rows


@pytest.fixture
def run_roughly(spark, tmp_path, odd_tables, monkeypatch):
    """Return a runner that feeds a job shuffled rows in three parts, restarting it for each.

    The second run crashes right after its first write, before Spark commits the micro-batch.
    """
    data_dir = str(tmp_path / "data")
    job_dir = str(tmp_path / "job")
    original_append = IdempotentBatchTable.append

    def append_and_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("lost the cluster")

    def run(make_job, *sources):
        def start_job():
            return make_job(
                *(s.stream(spark, data_dir) for s in sources), job_dir
            ).run_available()

        for part in range(3):
            for source in sources:
                rows = odd_tables[source.name]
                shuffled = random.Random(0).sample(rows, len(rows))
                write_rows(
                    Path(source.path(data_dir), f"{part}.parquet"),
                    source,
                    shuffled[part::3],
                )
            if part == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(IdempotentBatchTable, "append", append_and_crash)
                    start_job()
            else:
                result = start_job()
        return result

    return run


@pytest.fixture
def odd_records(spark, odd_dir):
    return RECORDS.read(spark, odd_dir)


def test_label_join_is_fast_for_a_hot_key_with_out_of_window_labels(spark, tmp_path):
    def write_source(source, *columns):
        df = (
            spark.range(40_002)
            .selectExpr("id AS n", "7L AS id")
            .selectExpr("id", *columns)
        )
        df.write.parquet(source.path(str(tmp_path)))

    # Delivery 0 matches labels at exactly 0 and 720 hours. All other pairs fall outside the window.
    start = "timestamp_ntz '2026-01-01 00:00:00'"
    second = "INTERVAL 1 SECOND"
    end = f"{start} + INTERVAL 720 HOURS"
    reported_at = f"if(n = 0, {start}, {end} + (50000 + n) * {second}) AS reported_at"
    write_source(FEED, "n AS delivery_id", reported_at)
    labeled_at = f"if(n = 0, {start}, {end} + (n - 1) * {second}) AS labeled_at"
    write_source(LABELS, "n AS label_id", "'Good' AS credit_grade", labeled_at)

    started_at = time.monotonic()
    streams = (source.stream(spark, str(tmp_path)) for source in (FEED, LABELS))
    pairs = (
        ingest.attach_labels(*streams, str(tmp_path / "job")).run_available().collect()
    )
    assert sorted(row[:2] for row in pairs) == [(0, 0), (0, 1)]
    assert time.monotonic() - started_at < 40


def test_batches_are_compacted_and_lookups_do_not_shuffle_the_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 5)
    monkeypatch.setattr(stored, "MAX_FILTER_KEYS", 5)
    log, records = (
        IdempotentBatchTable(spark, str(tmp_path / name)) for name in ("log", "records")
    )
    records.overwrite(
        spark.range(100_000).selectExpr("id", "-1 AS batch"), bucket_by="id"
    )
    for batch_id in range(50):
        batch_df = spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        log.append_batch(batch_id, lambda df=batch_df: df)
        records.upsert_batch(batch_id, lambda df=batch_df: df, ["id"])
        assert all(len(table.require().folders) <= 6 for table in (log, records))
    assert log.read().distinct().count() == log.read().count() == 100
    assert records.require().base == 1

    matched_df = records.look_up(spark.range(52).hint("shuffle_hash"))
    assert sorted(matched_df.collect()) == [
        *((n, n) for n in range(50)),
        (50, 49),
        (51, -1),
    ]
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert all(
        "Bucketed: true" in line
        for line in plan.splitlines()
        if "spark_catalog" in line
    )
    assert "Bucketed: true" in plan
    assert sorted(records.look_up(spark.range(50, 52)).collect()) == [
        (50, 49),
        (51, -1),
    ]
