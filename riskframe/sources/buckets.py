"""Parquet folders bucketed and sorted by a join key to avoid shuffles in joins."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.session import input_bytes, task_slots
from riskframe.sources import files

BYTES_PER_BUCKET = 256 << 20

_BUCKET_COUNT_FILE = "_n_buckets"


def write_bucketed(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` to a new folder at ``path``, with one sorted file per bucket."""
    spark = df.sparkSession
    buckets_by_size = (
        math.ceil(input_bytes(df) / BYTES_PER_BUCKET) if df.inputFiles() else 0
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(max_buckets, max(task_slots(spark), buckets_by_size))
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    files.write_bytes(
        spark, files.join(path, _BUCKET_COUNT_FILE), str(n_buckets).encode()
    )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> DataFrame:
    """Read a Parquet folder, restoring its bucketing metadata if ``write_bucketed`` wrote it."""
    count_file = files.join(path, _BUCKET_COUNT_FILE)
    if not files.exists(spark, count_file):
        return spark.read.schema(schema).parquet(path)
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
            f"INTO {int(files.read_bytes(spark, count_file))} BUCKETS LOCATION {{location}}",
            location=files.qualify_path(spark, path),
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    table_name = f"riskframe_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
