"""Word shingles of a corpus, globally ordered by ascending document frequency.

Shingles that occur in exactly the same documents are adjacent in this order and form a *run*. A run
is stored once per document, weighted by its length, so a duplicated page takes only a few rows
regardless of length. Shingles unique to one document cannot overlap and only count toward its size.

A shingle is identified by a 64-bit hash and a run by the sum of its documents' hashes. For sets of
a million shingles, a collision makes the overlap off by one in about one in twenty million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import random_fraction
from riskframe.llm.batches import (
    rebatch_by_size,
    get_bytes_and_offsets,
    to_binary_array,
    map_text_batches,
    find_run_starts,
    splitmix64,
    split_words,
)
from riskframe.llm.corpus import materialize

# Target input text size per shard. Each shingle's document frequency is computed in one shard.
TEXT_BYTES_PER_SHARD = 12 << 20
MIN_SHARDS = 256
# Shingles above this document frequency are hot keys: spread across all shards and not counted.
HOT_HOLDERS = 200_000
MAX_HOT_SHINGLES = 1 << 22

_HOT_SAMPLE_HITS = 16
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and row indices of each text's distinct shingles, in row order.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words forms one shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab = words.distinct.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    sequence = np.append(word_hashes[words.codes], np.zeros(width, np.uint64))

    n_words = np.bincount(words.rows, minlength=len(texts))
    total = len(words.rows)
    n_remaining = np.cumsum(n_words)[words.rows] - np.arange(total)
    hashes = np.zeros(total, np.uint64)
    for i in range(width):
        hashes = hashes * _WORD_HASH_MULTIPLIER + sequence[i : i + total] * (
            n_remaining > i
        )
    is_start = (n_remaining >= width) | (n_remaining == n_words[words.rows])
    hashes = splitmix64(hashes[is_start])
    rows = words.rows[is_start]

    dedup_keys = hashes + rows.astype(np.uint64) * _WORD_HASH_MULTIPLIER
    order = np.argsort(dedup_keys)
    unique_indices = np.sort(order[find_run_starts(dedup_keys[order])])
    return hashes[unique_indices].view(np.int64), rows[unique_indices]


def shingle_runs(texts: DataFrame, width: int) -> DataFrame:
    """Materialize the shingle runs of ``texts``. Requires unique ``doc_id`` and non-null ``text``.

    ``frequency`` and ``run`` form the global sort key. ``weight`` counts the run's shingles,
    ``rest`` the document's shingles from this run onward, and ``size`` all its shingles.
    ``commonness`` is their mean log frequency. Every document also has one row with frequency 0.
    """
    n_docs, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = max(MIN_SHARDS, math.ceil((n_bytes or 0) / TEXT_BYTES_PER_SHARD))
    hot_keys = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, width, n_docs)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            hashes, rows = build_shingle_sets(batch["text"], width)
            ids = batch["doc_id"].to_numpy()
            doc_shards = splitmix64(ids).view(np.int64) % n_shards
            shards = np.where(
                _isin_sorted(hashes, hot_keys.value),
                doc_shards[rows],
                hashes % n_shards,
            )
            yield _pack_by_shard(shards, hashes, ids[rows], holds_sizes=False)
            yield _pack_by_shard(
                doc_shards, np.bincount(rows, minlength=len(ids)), ids, holds_sizes=True
            )

    packed = map_text_batches(
        texts,
        partition_shingles,
        "shard bigint, holds_sizes boolean, values binary, ids binary",
    )
    partial_runs = packed.groupBy("shard").applyInArrow(
        lambda shard: _aggregate_shard_runs(shard, hot_keys.value, n_docs),
        "doc_id bigint, frequency bigint, run bigint, weight bigint",
    )
    runs = partial_runs.groupBy("doc_id", "frequency", "run").agg(
        F.sum("weight").alias("weight")
    )

    desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("run")
    )
    doc_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.last("weight").over(doc_window)
    log_frequency_sum = F.sum(F.col("weight") * F.log("frequency")).over(doc_window)
    stat_columns = {
        "rest": F.sum("weight").over(desc_window),
        "size": size,
        "commonness": F.try_divide(log_frequency_sum, size),
    }
    return materialize(runs.withColumns(stat_columns), "shingle-runs")


def _find_hot_shingles(texts: DataFrame, width: int, n_docs: int) -> np.ndarray:
    """Return sorted hot shingle hashes from a sample. They affect load balancing, not results."""
    if n_docs <= HOT_HOLDERS:
        return np.empty(0, np.int64)

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {"shingle": build_shingle_sets(batch["text"], width)[0]}
            )

    min_count = min(_HOT_SAMPLE_HITS, HOT_HOLDERS)
    sample = texts.filter(
        random_fraction(0, "hot-shingles", "doc_id") < min_count / HOT_HOLDERS
    )
    counts = (
        map_text_batches(sample, hash_shingles, "shingle bigint")
        .groupBy("shingle")
        .count()
    )
    frequent = materialize(counts.filter(F.col("count") >= min_count), "hot-shingles")
    while frequent.count() > MAX_HOT_SHINGLES:
        min_count *= 2
        frequent = frequent.filter(F.col("count") >= min_count)
    return np.sort(frequent.select("shingle").toArrow()["shingle"].to_numpy())


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _pack_by_shard(
    shards: np.ndarray, values: np.ndarray, ids: np.ndarray, holds_sizes: bool
) -> pa.RecordBatch:
    """Pack values and ids into one row per shard to avoid shuffling a row per value."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shards[order])
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "shard": shards[order[starts]],
            "holds_sizes": np.full(len(starts), holds_sizes),
            "values": to_binary_array(values[order], offsets),
            "ids": to_binary_array(ids[order], offsets),
        }
    )


def _unpack(packed: pa.Table) -> list[np.ndarray]:
    return [
        get_bytes_and_offsets(packed[name])[0].view(np.int64)
        for name in ("values", "ids")
    ]


def _aggregate_shard_runs(
    shard: pa.Table, hot_keys: np.ndarray, n_docs: int
) -> pa.Table:
    hashes, ids = _unpack(shard.filter(pc.invert(shard["holds_sizes"])))
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    starts = find_run_starts(hashes)
    doc_counts = np.diff(starts, append=len(hashes))

    # Each hot shingle forms its own run and sorts last in the global order.
    is_hot = _isin_sorted(hashes[starts], hot_keys)
    run = np.where(
        is_hot, hashes[starts], np.add.reduceat(splitmix64(ids), starts).view(np.int64)
    )
    frequency = np.where(is_hot, n_docs, doc_counts)
    is_shared = frequency > 1
    postings = pa.table(
        {
            "doc_id": ids[np.repeat(is_shared, doc_counts)],
            "frequency": np.repeat(frequency[is_shared], doc_counts[is_shared]),
            "run": np.repeat(run[is_shared], doc_counts[is_shared]),
        }
    )
    keys = postings.column_names
    runs = postings.group_by(keys, use_threads=False).aggregate([([], "count_all")])

    sizes, size_doc_ids = _unpack(shard.filter(shard["holds_sizes"]))
    zeros = np.zeros_like(sizes)
    size_rows = pa.table([size_doc_ids, zeros, zeros, sizes], [*keys, "weight"])
    return pa.concat_tables([runs.rename_columns({"count_all": "weight"}), size_rows])
