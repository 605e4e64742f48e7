"""Tests for intermediate result storage and broadcast behavior."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskframe import workspace
from riskframe.session import run_concurrently, spread


def is_broadcast(spark, side_df):
    plan = (
        spark.range(10**9)
        .join(side_df, "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    return "BroadcastHashJoin" in plan


def test_materialize_writes_to_shared_folder(spark):
    shared_path = urlparse(workspace.get_shared_folder(spark)).path
    df = workspace.materialize(spark.range(10), "test")
    assert df.count() == 10
    assert all(urlparse(file).path.startswith(shared_path) for file in df.inputFiles())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    def create_scratch_folder():
        return Path(urlparse(workspace.scratch_folder(spark, "test")).path)

    unscoped_folder = create_scratch_folder()
    with workspace.scratch_scope(spark, "test"):
        scoped_folders = run_concurrently(
            spark, create_scratch_folder, create_scratch_folder
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


@pytest.mark.parametrize("size", [10, 3_000_000])
def test_side_table_is_broadcast_only_within_threshold(spark, size):
    side_df = workspace.side_table(spark.range(size).selectExpr("xxhash64(id) AS id"))
    assert side_df.count() == size and is_broadcast(spark, side_df) == (size == 10)


@pytest.mark.usefixtures("as_if_huge")
def test_side_table_is_not_broadcast_when_broadcast_is_disabled(spark):
    assert not is_broadcast(spark, workspace.side_table(spark.range(3)))


def test_side_table_materializes_aggregate_of_large_input_without_trying_collect(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "collect_if_small", None)
    assert workspace.side_table(spark.range(10**7).groupBy().count()).collect() == [
        (10**7,)
    ]


def test_spread_repartitions_only_medium_sized_inputs(spark):
    small_df, medium_df, large_df = (
        spark.range(0, size, 1, 1) for size in (10, 10**6, 10**12)
    )
    assert spread(small_df) is small_df and spread(large_df) is large_df
    assert spread(medium_df).rdd.getNumPartitions() > 1
