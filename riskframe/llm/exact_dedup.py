"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Texts are compared byte for byte after removing spaces and U+0009 to U+000D. A *directory* maps the
leading bits of a text's hash key to a *bucket*. A bucket over capacity is split, and the directory
doubles if the bucket's local depth equals the global depth. Each bucket is a key range processed by
one task, which resolves hash collisions by chaining and comparing bytes. A bucket that splitting
cannot shrink, because one text dominates it, gets *overflow pages* with one task each; only one
copy of a text per page is then compared across pages.

All row-level processing uses built-in Spark functions. The driver sees only counts per directory
slot.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.corpus import materialize, materialize_at, text_or_empty
from riskframe.session import spread, task_slots
from riskframe.sources import files
from riskframe.workspace import scratch_folder

KEY_BITS = 62
MAX_DEPTH = 22
MAX_BUCKET_ROWS = 100_000

# Extra directory depth allowed, in bits, beyond what uniformly filled buckets would need.
_SPARE_DEPTH = 3
_CHAIN_KEY = ["page", "key", "chain_no"]


class Bucket(NamedTuple):
    """The keys whose first ``depth`` bits are ``prefix``, stored in ``n_pages`` pages."""

    prefix: int
    depth: int
    n_pages: int


_ROOT_BUCKETS = (Bucket(0, 0, 1),)


@dataclass(frozen=True)
class Directory:
    """Buckets covering the entire key space, in key order."""

    buckets: list[Bucket]

    @classmethod
    def grow(
        cls,
        rows_per_prefix: Mapping[int, int],
        max_depth: int,
        capacity: int,
        start: Sequence[Bucket] = _ROOT_BUCKETS,
    ) -> Directory:
        """Split the ``start`` buckets until each fits ``capacity`` or reaches ``max_depth``.

        ``rows_per_prefix`` counts rows by the first ``max_depth`` bits of their key.
        """
        row_offsets = [
            0,
            *accumulate(rows_per_prefix.get(n, 0) for n in range(1 << max_depth)),
        ]

        def make_bucket(prefix: int, depth: int) -> Bucket:
            shift = max_depth - depth
            n_rows = row_offsets[(prefix + 1) << shift] - row_offsets[prefix << shift]
            return Bucket(prefix, depth, max(1, math.ceil(n_rows / capacity)))

        def split_if_needed(bucket: Bucket) -> list[Bucket]:
            if bucket.n_pages == 1 or bucket.depth == max_depth:
                return [bucket]
            return [
                make_bucket(2 * bucket.prefix + bit, bucket.depth + 1) for bit in (0, 1)
            ]

        buckets = [make_bucket(bucket.prefix, bucket.depth) for bucket in start]
        for _ in range(max_depth):
            buckets = [child for parent in buckets for child in split_if_needed(parent)]
        return cls(buckets)

    @property
    def depth(self) -> int:
        return max(bucket.depth for bucket in self.buckets)

    @property
    def n_pages(self) -> int:
        return sum(bucket.n_pages for bucket in self.buckets)

    def look_up(self, key: Column, bucket_values: Sequence[int]) -> Column:
        """Return the ``bucket_values`` entry for the key's bucket, using its directory slot."""
        depth = self.depth
        slots = [
            i for i, b in enumerate(self.buckets) for _ in range(1 << (depth - b.depth))
        ]
        values_json = json.dumps([bucket_values[bucket_no] for bucket_no in slots])
        slot = F.shiftright(key, KEY_BITS - depth).cast("int")
        return F.get(F.from_json(F.lit(values_json), "array<int>"), slot)

    def pages_of(self, key: Column) -> tuple[Column, Column]:
        """Return the first page and the page count of the key's bucket."""
        counts = [bucket.n_pages for bucket in self.buckets]
        return self.look_up(key, [0, *accumulate(counts)]), self.look_up(key, counts)


@dataclass(frozen=True)
class TextIndex:
    """A hash index consisting of a ``directory`` and persisted ``entries``, one per input row.

    Null text is treated as empty, and texts are compared without truncation. Every row gets its own
    entry, including duplicates and rows with a null id. Empty input produces an empty index.
    """

    directory: Directory
    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> TextIndex:
        """Index ``docs`` in a new shared ``folder``, which defaults to a scratch folder."""
        rows = _with_hash_key(docs)
        directory = _fit_directory(rows, docs.count(), _ROOT_BUCKETS)
        return cls._store(directory, _build_hash_chains(rows, directory), folder)

    def extend(self, docs: DataFrame, folder: str | None = None) -> TextIndex:
        """Write a copy of this index with ``docs`` appended to a new ``folder``.

        The original texts are not needed. Only buckets that gain rows or split are rebuilt; the rest
        are copied without a shuffle. This index is not modified, so a failed job loses no data.
        """
        new_rows = _with_hash_key(docs)
        old_directory = self.directory
        key = F.col("key")
        new_keys = materialize(new_rows.select(key), "new-keys")
        all_keys = self.entries.select(key).union(new_keys)
        directory = _fit_directory(all_keys, all_keys.count(), old_directory.buckets)

        bucket_no = old_directory.look_up(key, range(len(old_directory.buckets)))
        modified = {
            old_directory.buckets[i]
            for (i,) in new_keys.select(bucket_no).distinct().collect()
        }
        unchanged = set(directory.buckets) - modified
        is_unchanged = (
            old_directory.look_up(
                key, [int(b in unchanged) for b in old_directory.buckets]
            )
            == 1
        )

        page = (
            F.col("page") - old_directory.pages_of(key)[0] + directory.pages_of(key)[0]
        )
        page_updates = {"page": page, "best": F.col("best").withField("page", page)}
        copied = self.entries.filter(is_unchanged).withColumns(page_updates)
        head_bytes = F.max("bytes").over(Window.partitionBy(_CHAIN_KEY))
        to_rebuild = self.entries.filter(~is_unchanged).withColumn("bytes", head_bytes)
        rebuilt = _build_hash_chains(
            new_rows.union(to_rebuild.select(new_rows.columns)), directory
        )
        return self._store(directory, rebuilt.unionByName(copied), folder)

    @classmethod
    def _store(
        cls, directory: Directory, entries: DataFrame, folder: str | None
    ) -> TextIndex:
        spark = entries.sparkSession
        folder = folder or scratch_folder(spark, "text-index")
        entries = materialize_at(entries, files.join(folder, "entries"))
        manifest = json.dumps(directory.buckets).encode()
        files.write_bytes(spark, files.join(folder, "directory.json"), manifest)
        return cls(directory, entries)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TextIndex:
        """Load an existing index. The directory is written last, so a partial index won't load."""
        manifest = json.loads(
            files.read_bytes(spark, files.join(folder, "directory.json"))
        )
        directory = Directory([Bucket(*bucket) for bucket in manifest])
        return cls(directory, spark.read.parquet(files.join(folder, "entries")))

    def duplicates(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

        Exactly one row is kept per duplicate group: the one with the most code points before
        normalisation. Ties are broken by smallest id, with nulls last.
        """
        text_window = Window.partitionBy("key", "bytes")
        heads = self.entries.filter("has_overflow AND is_head").select(
            *_CHAIN_KEY,
            F.sum("n_copies").over(text_window).alias("n_copies"),
            F.min("best").over(text_window).alias("best"),
        )
        entries = self.entries.drop("bytes")
        overflow_entries = entries.filter("has_overflow").drop("n_copies", "best")
        merged = overflow_entries.join(materialize(heads, "overflow-heads"), _CHAIN_KEY)
        return merged.unionByName(entries.filter("NOT has_overflow")).select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            F.col("n_copies").alias("group_size"),
            (F.col("is_head") & (F.col("best.page") == F.col("page"))).alias("kept"),
            "text_sha256",
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of ``docs`` whose text is already indexed, compared by bytes."""
        indexed = self.entries.filter("is_head")
        return (
            _with_hash_key(docs)
            .join(indexed, ["key", "bytes"], "left_semi")
            .select("doc_id")
        )


def _with_hash_key(docs: DataFrame) -> DataFrame:
    rows = spread(docs.select("doc_id", text_or_empty().alias("text"))).select(
        "doc_id",
        F.length("text").alias("n_code_points"),
        F.regexp_replace("text", r"[\x20\x09-\x0D]", "").cast("binary").alias("bytes"),
    )
    return rows.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("bytes"), 64 - KEY_BITS)
    )


def _fit_directory(rows: DataFrame, n_rows: int, start: Sequence[Bucket]) -> Directory:
    capacity = min(MAX_BUCKET_ROWS, 1 + 2 * n_rows // task_slots(rows.sparkSession))
    max_depth = min(
        MAX_DEPTH, KEY_BITS, (n_rows // capacity).bit_length() + _SPARE_DEPTH
    )
    max_depth = max(max_depth, *(bucket.depth for bucket in start))
    counts = rows.groupBy(F.shiftright("key", KEY_BITS - max_depth)).count()
    return Directory.grow(dict(counts.collect()), max_depth, capacity, start)


def _build_hash_chains(rows: DataFrame, directory: Directory) -> DataFrame:
    """Repartition by page and group identical texts; only each group's head keeps the bytes."""
    first_page, n_pages = directory.pages_of(F.col("key"))
    page = (first_page + F.pmod(F.xxhash64("doc_id"), n_pages)).cast("int")
    paged = rows.withColumns({"page": page, "has_overflow": n_pages > 1})
    partitioned = paged.repartitionById(directory.n_pages, "page").withColumn(
        "preference",
        F.struct(
            (-F.col("n_code_points")).alias("shortness"),
            F.isnull("doc_id").alias("is_nameless"),
            "doc_id",
            "page",
        ),
    )
    chain_window = Window.partitionBy("page", "key").orderBy("bytes")
    rank_window = Window.partitionBy("page", "key", "bytes").orderBy("preference")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {
            "is_head": F.row_number().over(rank_window) == 1,
            "n_copies": F.count("*").over(group_window),
            "best": F.first("preference").over(group_window),
        }
    )
    return ranked.select(
        "page",
        "key",
        F.dense_rank().over(chain_window).alias("chain_no"),
        "doc_id",
        "n_code_points",
        "has_overflow",
        "is_head",
        "n_copies",
        "best",
        F.sha2("bytes", 256).alias("text_sha256"),
        F.when(F.col("is_head"), F.col("bytes")).alias("bytes"),
    )
