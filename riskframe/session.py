"""Spark session setup, partition sizing and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Model fitting runs more distinct query plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each expression's Python call site makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting this much on-disk data takes tens of megabytes of memory per task.
BYTES_PER_TASK = 16 << 20

_MAX_CONCURRENT_JOBS = 6
_MIN_PARTITION_BYTES = 256 << 10
_SMALL_INPUT_BYTES_PER_CORE = 16 << 20


def build_session(
    app_name: str = "riskframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config, overridden by ``settings``.

    The library works in any session; master, memory and shuffle partitions come from the cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the partition count needed to saturate the cluster in a CPU-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count(*dfs: DataFrame) -> int:
    """Return one task per ``BYTES_PER_TASK`` of input files, with a minimum of ``task_slots``."""
    total_bytes = sum(_file_bytes(df) for df in dfs)
    return max(task_slots(dfs[0].sparkSession), total_bytes // BYTES_PER_TASK)


def _file_bytes(rows: DataFrame) -> int:
    """Return ``input_bytes``, excluding sources whose size is unknown to Spark."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in _source_sizes(rows) if size < default_size)


def _source_sizes(rows: DataFrame) -> list[int]:
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size in bytes of all sources in the query plan of ``rows``."""
    return sum(_source_sizes(rows))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input with fewer file splits than cores, before expensive per-row work.

    Large inputs already have enough splits and are not shuffled.
    """
    size_bytes = input_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _MIN_PARTITION_BYTES)
    is_small = size_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
    return (
        rows.repartition(n_partitions)
        if is_small and len(rows.inputFiles()) < n_partitions
        else rows
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent ``steps`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
