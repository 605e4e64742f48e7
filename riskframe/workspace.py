"""Materialization of intermediate results so they survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. They are held in
memory and broadcast only after a size check confirms they are small.
"""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import input_bytes
from riskframe.sources import files

SMALL_TABLE_ROWS = 100_000
SMALL_INPUT_BYTES = 32 << 20

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` or application ends."""
    return _create_temp_folder(spark, prefix).path


@contextmanager
def scratch_scope(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a scratch folder. On exit, delete it and all scratch folders created in the block."""
    with closing(_create_temp_folder(spark, prefix)) as folder:
        token = _scratch_scope.set(folder.path)
        try:
            yield folder.path
        finally:
            _scratch_scope.reset(token)


def release_shuffles(spark: SparkSession) -> None:
    """Force garbage collection, since Spark only cleans up unused shuffle files after a GC."""
    gc.collect()
    spark._jvm.System.gc()


def _create_temp_folder(spark: SparkSession, prefix: str) -> files.TemporaryFolder:
    parent = _scratch_scope.get() or get_shared_folder(spark)
    return files.TemporaryFolder(spark, parent, f"riskframe-{prefix}")


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, to avoid recomputation and truncate lineage."""
    return materialize_at(
        rows, files.join(scratch_folder(rows.sparkSession, prefix), "rows")
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = files.join(scratch_folder(spark, prefix), "rows")
    with scratch_scope(spark, f"{prefix}-steps"):
        return materialize_at(build_df(), path)


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` at ``path``, which must not exist yet."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write a new Parquet folder. Binary values can be large, so they get smaller row groups."""
    writer = rows.write
    if any(data_type == "binary" for _, data_type in rows.dtypes):
        writer = writer.option("parquet.block.size", 16 << 20)
        writer = writer.option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)


def collect_if_small(rows: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return ``None`` if it exceeds ``max_rows``."""
    row_limit = SMALL_TABLE_ROWS if max_rows is None else max_rows
    head = rows.limit(row_limit + 1).toArrow()
    return head if head.num_rows <= row_limit else None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative means disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def side_table(rows: DataFrame) -> DataFrame:
    """Compute per-group aggregates once before a join, so Spark has accurate size statistics.

    A small result from a small input is held in memory; anything else is written to Parquet. The
    session's broadcast threshold decides whether it is then broadcast.
    """
    arrow_table = (
        collect_if_small(rows) if input_bytes(rows) <= SMALL_INPUT_BYTES else None
    )
    if arrow_table is None:
        return materialize(rows, "side-table")
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark reads it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
