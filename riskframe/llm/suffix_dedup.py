"""Exact substring deduplication using a distributed suffix sort, following Lee et al. (2022).

Sampled splitters range-partition all suffixes into buckets by anchor prefix (see ``suffix_order``).
Each bucket is sorted with multikey quicksort, which makes duplicates adjacent. A splitter may fall
inside a group of equal suffixes, which spreads a passage shared by most documents across tasks,
so the first and last suffixes of each bucket are also compared across buckets.

All matches are exact byte comparisons. Sampling only affects how evenly the buckets are sized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import random_int, random_fraction
from riskframe.llm.batches import (
    rebatch_by_size,
    get_bytes_and_offsets,
    concat_ranges,
    map_text_batches,
    find_run_starts,
    splitmix64,
)
from riskframe.llm.corpus import ROW_KEY, select_keyed_texts, materialize, text_or_empty
from riskframe.llm.multikey_sort import multikey_ranks, sliding_byte_view
from riskframe.llm.suffix_order import SuffixOrder
from riskframe.operators.rows import union_all
from riskframe.session import task_slots

SUFFIXES_PER_BUCKET = 750_000
# Caps the sample and broadcast size. Beyond it, each range is hash-partitioned by anchor prefix.
MAX_SPLITTERS = 1 << 16

_SAMPLES_PER_SPLITTER = 24
_SEGMENTS_SCHEMA = (
    "bucket bigint, row_id bigint, row_mark bigint, start bigint, n_suffixes bigint, "
    "anchor bigint, bytes binary"
)
_PART_DTYPE = [
    (name, np.int64) for name in ("range", "start", "n_suffixes", "anchor", "row")
]
_SPANS_SCHEMA = (
    "row_id bigint, row_mark bigint, start bigint, stop bigint, border binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, n_passes: int = 3
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Returns
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte offsets, the ``kept`` bytes, and
    their decoded ``text``, with a replacement character wherever a removal split a character.

    Null text is treated as empty, and long text is never truncated. Every row is a separate
    document, even with a null id, so duplicate rows match each other. Empty input gives empty
    output. Buckets are sorted in ``n_passes`` passes: more passes mean more scans of the input but
    lower peak shuffle storage.
    """
    order = SuffixOrder(min_bytes)
    texts = select_keyed_texts(docs, text_or_empty().cast("binary"))
    long_texts = texts.drop("doc_id").filter(F.length("text") >= min_bytes)
    partitioner = _SuffixPartitioner.from_sample(long_texts, order, n_passes)

    def run_sort_pass(pass_id: int) -> DataFrame:
        segments = map_text_batches(
            long_texts, partial(partitioner.deal, pass_id), _SEGMENTS_SCHEMA
        )
        pass_spans = segments.groupBy("bucket").applyInArrow(
            lambda bucket: _sort_bucket(bucket, order), _SPANS_SCHEMA
        )
        return materialize(pass_spans, "repeats")

    candidates = union_all([run_sort_pass(pass_id) for pass_id in range(n_passes)])
    n_occurrences = F.count("*").over(Window.partitionBy("border"))
    boundary_spans = candidates.filter(F.isnotnull("border")).withColumn(
        "n_alike", n_occurrences
    )
    cross_bucket = boundary_spans.filter("n_alike > 1").drop("n_alike")
    spans = _merge_spans(
        candidates.filter(F.isnull("border")).union(cross_bucket).drop("border")
    )

    removed = F.coalesce("removed", F.array())
    deduplicated = texts.join(spans, ROW_KEY, "left").select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        removed.alias("removed"),
        _remove_spans(F.col("text"), removed).alias("kept"),
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Range-partitions suffixes, then splits each range into ``n_lanes`` buckets by prefix hash."""

    order: SuffixOrder
    splitters: Broadcast
    n_lanes: int
    n_passes: int

    @classmethod
    def from_sample(
        cls, texts: DataFrame, order: SuffixOrder, n_passes: int
    ) -> _SuffixPartitioner:
        spark = texts.sparkSession
        n_suffixes = F.length("text") - order.window + 1
        total_suffixes = texts.agg(F.sum(n_suffixes)).first()[0] or 1
        n_buckets = max(
            task_slots(spark), math.ceil(total_suffixes / SUFFIXES_PER_BUCKET)
        )
        n_ranges = min(n_buckets, MAX_SPLITTERS)

        sample_rate = min(1.0, n_ranges * _SAMPLES_PER_SPLITTER / total_suffixes)
        n_draws = F.floor(
            n_suffixes * sample_rate + random_fraction(0, "suffix-count", *ROW_KEY)
        )
        draws = texts.filter(n_draws > 0).withColumn(
            "no", F.explode(F.sequence(F.lit(1), n_draws))
        )
        start = random_int(n_suffixes, 0, "suffix-start", *ROW_KEY, "no").cast("int")
        sample = draws.select(
            F.substring("text", start + 1, order.window).alias("suffix")
        )
        sample = sample.limit(2 * n_ranges * _SAMPLES_PER_SPLITTER).toArrow()["suffix"]

        data, offsets = get_bytes_and_offsets(sample)
        _, starts, _, anchors = order.segments(data, offsets)
        raw = data.tobytes()
        tiebreakers = (value.tobytes() for value in splitmix64(starts))
        keys = sorted(
            map(partial(order.key, raw), starts.tolist(), anchors.tolist(), tiebreakers)
        )
        step = max(1, len(keys) // n_ranges)
        splitters = spark.sparkContext.broadcast(keys[step::step])
        return cls(order, splitters, math.ceil(n_buckets / n_ranges), n_passes)

    def deal(
        self, pass_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Assign one pass's segments to buckets. Known duplicate runs have null ``bytes``.

        Identical segments within a batch are duplicates, so only one needs sorting. Their runs
        go to arbitrary buckets, which prevents skew from duplicated or periodic text.
        """
        prefix_dtype = f"S{self.order.lead}"
        splitter_prefixes = np.array(self.splitters.value, prefix_dtype)
        for batch in rebatch_by_size(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            rows, starts, counts, anchors = self.order.segments(data, offsets)
            prefixes = sliding_byte_view(data, prefix_dtype)[anchors]
            raw = data.tobytes()
            ranges = np.searchsorted(splitter_prefixes, prefixes)
            needs_split = ranges != np.searchsorted(
                splitter_prefixes, prefixes, "right"
            )
            parts = np.rec.fromarrays(
                [ranges, starts, counts, anchors, rows], _PART_DTYPE
            )
            may_be_in_pass = needs_split | (ranges % self.n_passes == pass_id)
            parts = parts[may_be_in_pass]
            needs_split = needs_split[may_be_in_pass]

            first_indices, is_duplicate = _copies(self._content(raw, parts))
            tiebreakers = splitmix64(
                splitmix64(batch["row_id"].to_numpy()) + offsets[:-1].astype(np.uint64)
            )
            duplicates = _merge_adjacent_parts(
                parts[is_duplicate & (parts.range % self.n_passes == pass_id)]
            )
            salted_buckets = tiebreakers[duplicates.row].view(np.int64) % (
                (len(splitter_prefixes) + 1) * self.n_lanes
            )
            yield _build_segment_batch(
                batch,
                offsets,
                duplicates,
                salted_buckets,
                pa.nulls(len(duplicates), pa.binary()),
            )

            to_sort = self._cut(
                raw, parts[first_indices], needs_split[first_indices], tiebreakers
            )
            to_sort = to_sort[to_sort.range % self.n_passes == pass_id]
            prefix_tails = sliding_byte_view(data, "<u8")[
                to_sort.anchor + self.order.lead - 8
            ]
            buckets = (
                to_sort.range * self.n_lanes
                + splitmix64(prefix_tails).view(np.int64) % self.n_lanes
            )
            yield _build_segment_batch(
                batch, offsets, to_sort, buckets, self._content(raw, to_sort)
            )

    def _content(self, raw: bytes, parts: np.recarray) -> pa.Array:
        stops = parts.start + parts.n_suffixes + self.order.window - 1
        spans = zip(parts.start.tolist(), stops.tolist(), strict=True)
        return pa.array([raw[start:stop] for start, stop in spans], pa.binary())

    def _cut(
        self,
        raw: bytes,
        parts: np.recarray,
        needs_split: np.ndarray,
        tiebreakers: np.ndarray,
    ) -> np.recarray:
        """Return ``parts``, splitting by range any that share an anchor prefix with a splitter."""
        splitters = self.splitters.value
        splits = [
            (*split, anchor, row)
            for _, start, count, anchor, row in parts[needs_split].tolist()
            for split in self.order.cut(
                raw,
                range(start, start + count),
                anchor,
                tiebreakers[row].tobytes(),
                splitters,
            )
        ]
        return np.concatenate(
            [parts[~needs_split], np.array(splits, _PART_DTYPE)]
        ).view(np.recarray)


def _copies(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value and a mask of all duplicated values."""
    _, first_indices, inverse, counts = np.unique_all(
        content.dictionary_encode().indices.to_numpy()
    )
    return first_indices, counts[inverse] > 1


def _merge_adjacent_parts(parts: np.recarray) -> np.recarray:
    """Merge contiguous parts. Parts from different texts are never contiguous."""
    run_starts = find_run_starts(
        parts.start + parts.n_suffixes - np.cumsum(parts.n_suffixes)
    )
    merged = parts[run_starts]
    merged.n_suffixes = np.add.reduceat(parts.n_suffixes, run_starts)
    return merged


def _build_segment_batch(
    texts: pa.RecordBatch,
    offsets: np.ndarray,
    parts: np.recarray,
    buckets: np.ndarray,
    content: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets,
            **{name: texts[name].take(parts.row) for name in ROW_KEY},
            "start": parts.start - offsets[parts.row],
            "n_suffixes": parts.n_suffixes,
            "anchor": parts.anchor - parts.start,
            "bytes": content,
        }
    )


def _sort_bucket(bucket: pa.Table, order: SuffixOrder) -> pa.Table:
    """Return a bucket's duplicate spans, plus its first and last suffixes as ``border`` rows."""
    segments = bucket.filter(pc.is_valid(bucket["bytes"]))
    first_indices, is_duplicate = _copies(segments["bytes"].combine_chunks())
    map_side_duplicates = bucket.filter(pc.is_null(bucket["bytes"]))
    duplicates = pa.concat_tables([map_side_duplicates, segments.filter(is_duplicate)])
    spans = [_build_spans(duplicates, 0, duplicates["n_suffixes"].to_numpy(), order)]
    if not len(segments):
        return spans[0]

    segments = segments.take(first_indices)
    data, offsets = get_bytes_and_offsets(segments["bytes"])
    anchors = segments["anchor"].to_numpy()
    counts = segments["n_suffixes"].to_numpy()
    prefix_ranks = multikey_ranks(data, offsets[:-1] + anchors, order.lead)

    # A segment with a unique anchor prefix is already sorted and has no duplicate suffixes.
    is_tied = np.bincount(prefix_ranks)[prefix_ranks] > 1
    to_sort = np.flatnonzero(
        is_tied | (prefix_ranks == 0) | (prefix_ranks == prefix_ranks.max())
    )
    segment_ids = np.repeat(to_sort, counts[to_sort])
    positions = concat_ranges(counts[to_sort])
    dense_ranks = np.repeat(
        np.unique_inverse(prefix_ranks[to_sort])[1], counts[to_sort]
    )
    initial_ranks = (dense_ranks + 1) * order.n_places - (
        anchors[segment_ids] - positions
    )
    starts = offsets[segment_ids] + positions
    ranks = multikey_ranks(data, starts, order.window, initial_ranks)

    duplicate_indices = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    runs = find_run_starts(
        starts[duplicate_indices] - np.arange(len(duplicate_indices))
    )
    run_starts = duplicate_indices[runs]
    lengths = np.diff(runs, append=len(duplicate_indices))
    spans.append(
        _build_spans(
            segments.take(segment_ids[run_starts]),
            positions[run_starts],
            lengths,
            order,
        )
    )

    bounds = np.unique([ranks.argmin(), ranks.argmax()])
    windows = [data[start : start + order.window].tobytes() for start in starts[bounds]]
    spans.append(
        _build_spans(
            segments.take(segment_ids[bounds]), positions[bounds], 1, order, windows
        )
    )
    return pa.concat_tables(spans)


def _build_spans(
    segments: pa.Table,
    offset: np.ndarray | int,
    n_suffixes: np.ndarray | int,
    order: SuffixOrder,
    boundaries: list[bytes] | None = None,
) -> pa.Table:
    """Return the span covered by ``n_suffixes`` windows of each segment, starting at ``offset``."""
    start = segments["start"].to_numpy() + offset
    border = (
        pa.array(boundaries, pa.binary())
        if boundaries
        else pa.nulls(len(start), pa.binary())
    )
    columns = {
        "start": start,
        "stop": start + n_suffixes + order.window - 1,
        "border": border,
    }
    return pa.table({**{name: segments[name] for name in ROW_KEY}, **columns})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans into a sorted ``removed`` array."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", (F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)))
    )
    numbered = flagged.withColumn("run_no", F.count_if("opens").over(window))
    runs = numbered.groupBy(*ROW_KEY, "run_no").agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "run"
        )
    )
    return runs.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("run")).alias("removed")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.length(content))
    slices = F.zip_with(
        starts, stops, lambda a, b: F.substr(content, a + 1, b - a).cast("string")
    )
    return F.array_join(slices, "").cast("binary")
