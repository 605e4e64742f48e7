"""Streaming job runner with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.sources import files
from riskframe.sources.stored import VersionedTable
from riskframe.workspace import scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class IdempotentBatchTable(VersionedTable):
    """A versioned table that records the last committed batch ID and ignores replayed batches.

    ``build_df`` is called lazily, so a replay also skips the computation.
    """

    def has_batch(self, batch_id: int) -> bool:
        version = self.current()
        return version is not None and version.notes.get("batch_id", -1) >= batch_id

    def append_batch(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        if not self.has_batch(batch_id):
            self.append(build_df(), batch_id=batch_id)

    def upsert_batch(
        self, batch_id: int, build_df: Callable[[], DataFrame], key: Sequence[str]
    ) -> None:
        if not self.has_batch(batch_id):
            self.upsert(build_df(), key, batch_id=batch_id)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer and a reader for the current ``result``.

    All progress is stored in ``folder``. A job recreated with the same folder resumes from there.
    """

    stream: DataFrame
    folder: str
    write_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        writer = writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        )
        with _use_rocksdb_state_store(self.stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run_available(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch must be fully consumed for the state store to commit, even if its output was
        # written before a restart. Reading it back in the job's session instead of the streaming
        # session provides size statistics and enables adaptive query execution.
        spark = self.stream.sparkSession
        with scratch_scope(spark, "batch") as folder:
            path = files.join(folder, "rows")
            batch_df.write.parquet(path)
            self.write_batch(spark.read.schema(batch_df.schema).parquet(path), batch_id)


def get_job_table(stream_df: DataFrame, folder: str, name: str) -> IdempotentBatchTable:
    """Return the table ``name`` inside a job's folder."""
    return IdempotentBatchTable(stream_df.sparkSession, files.join(folder, name))


def build_append_job(
    stream_df: DataFrame,
    folder: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that appends ``transform(batch_df)`` to the table ``name``."""
    table = get_job_table(stream_df, folder, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(batch_id, lambda: transform(batch_df))

    return StreamJob(stream_df, folder, write_batch, table.read)


def build_aggregation_job(
    aggregated_df: DataFrame, folder: str, name: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregation's updated rows into the table ``name``."""
    table = get_job_table(aggregated_df, folder, name)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch_id, lambda: updates_df, key)

    return StreamJob(aggregated_df, folder, write_batch, table.read, "update")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is set."""
    is_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if is_unset:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
