"""Corpus input tables, row keys and materialization of intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskframe.session import input_bytes, spread, task_slots
from riskframe.sources import files
from riskframe.sources.tables import InputTable
from riskframe.workspace import scratch_folder

ROW_KEY = ["row_id", "row_mark"]

_MIN_FILE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _define_input_table(name: str, **columns: DataType) -> InputTable:
    return InputTable(
        name, StructType([StructField(*column) for column in columns.items()])
    )


_LONG = LongType()
_INT = IntegerType()
_STRING = StringType()
DOCUMENTS = _define_input_table(
    "documents", doc_id=_LONG, text=_STRING, lang=_STRING, source=_STRING, n_chars=_LONG
)
LABELS = _define_input_table("labels", doc_id=_LONG, quality=_INT, toxic=_INT)
EMBEDDINGS = _define_input_table(
    "embeddings", vec_id=_LONG, embedding=ArrayType(FloatType()), label=_INT
)
PAGES = _define_input_table("pages", page_id=_LONG, url=_STRING, html=_STRING)
CONVERSATIONS = _define_input_table(
    "conversations", conv_id=_LONG, turn=_LONG, role=_STRING, text=_STRING
)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Apply ``text_or_empty`` and substitute the replacement character for invalid UTF-8 bytes."""
    return F.make_valid_utf8(text_or_empty(column))


def has_unique_ids(df: DataFrame, id_column: str = "doc_id") -> bool:
    """Return whether all ids are unique and non-null. Scans only the id column."""
    id_counts = df.groupBy(F.col(id_column).alias("id")).count()
    return id_counts.filter((F.col("count") > 1) | F.isnull("id")).count() == 0


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Keep the row with the maximum ``order_column`` value per id, dropping rows with a null id."""
    if has_unique_ids(df, id_column):
        return df
    struct_df = df.filter(F.isnotnull(id_column)).select(F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[order_column], F.xxhash64(F.to_json("row")))
    deduplicated_df = struct_df.groupBy(F.col("row")[id_column].alias("id")).agg(
        F.max_by("row", sort_key).alias("row")
    )
    return deduplicated_df.select("row.*")


def select_keyed_texts(docs: DataFrame, text: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``ROW_KEY`` that identifies each distinct (id, text) pair.

    ``row_mark`` is a row hash if any id is null or duplicated. Otherwise it is a constant, which
    adds no shuffle overhead.
    """
    row_mark = (
        F.lit(0) if has_unique_ids(docs) else F.xxhash64(text, F.isnull("doc_id"))
    )
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("row_id"),
        row_mark.cast("bigint").alias("row_mark"),
        text.alias("text"),
    )
    # A retried task must see its rows in the same order, which a shuffle does not guarantee.
    repartitioned_df = spread(keyed_df)
    return (
        keyed_df
        if repartitioned_df is keyed_df
        else repartitioned_df.sortWithinPartitions(ROW_KEY)
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss."""
    return materialize_at(df, files.join(scratch_folder(df.sparkSession, name), "rows"))


def materialize_at(df: DataFrame, path: str, keep_order: bool = False) -> DataFrame:
    """Write ``df`` to the new directory ``path``, clean up its shuffle files, and read it back.

    A session configured for much more data would write hundreds of small files. In that case, the
    computed result is repartitioned to one file per core, unless ``keep_order`` is set.
    """
    spark = df.sparkSession
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    max_files = max(4 * n_cores, input_bytes(df) // _MIN_FILE_BYTES)
    if task_slots(spark) > max_files and not keep_order:
        df = df.repartition(n_cores)
    with _enable_shuffle_cleanup(spark):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
