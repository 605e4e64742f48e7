"""Tests for predicate pushdown, column pruning, job counts on wide tables, and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from riskframe.ml.imputers import NeighbourImputer
from riskframe.operators.metrics import compute_roc_curve
from riskframe.operators.sampling import assign_stratified_folds
from riskframe.operators.summaries import describe
from riskframe.queries import evaluation


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    evaluation.classification_metrics(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:bigint,target:string>" in plan
    assert "IsNotNull(target)" in plan and "IsNotNull(prediction)" in plan


def test_job_count_does_not_grow_with_column_count(spark):
    sc = spark.sparkContext

    def count_jobs(n_columns):
        df = spark.range(2000).selectExpr(
            *[f"id + {n} AS x{n}" for n in range(n_columns)]
        )
        sc.setJobGroup(f"width {n_columns}", "summary")
        describe(df, df.columns).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"width {n_columns}"))

    # Adaptive query execution may add or skip a broadcast, depending on which stage finishes first.
    assert count_jobs(40) == pytest.approx(count_jobs(2), abs=3)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job",
    [
        lambda df: assign_stratified_folds(df, "target", "id", 42),
        lambda df: compute_roc_curve(df, ["model"], positive=1),
        lambda df: NeighbourImputer(["probability", "gappy"], "id")
        .fit(df)
        .transform(df),
    ],
    ids=["folds", "roc curve", "neighbour fills"],
)
def test_results_are_unchanged_when_tasks_fail_mid_scan_and_retry(spark, job):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost the executor")
            yield batch.slice(10)

    df = spark.range(0, 120, 1, 2).withColumns(
        {
            "model": F.col("id") % 2,
            "target": F.col("id") % 3,
            "probability": F.col("id") * 37 % 64 / 64,
            "gappy": F.when(F.col("id") % 5 > 0, F.col("id")),
        }
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert sorted(job(flaky_df).collect()) == sorted(job(df).collect())
