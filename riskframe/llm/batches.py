"""Arrow and numpy helpers for executor-side text processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

# Added to each row's size so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 32
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, setting a small session-wide batch size if none is set.

    By default Spark sends 10,000 documents per batch, and both the JVM and the Python worker hold
    several copies of each batch off-heap.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "1m")
    return df.mapInArrow(func, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``max_bytes`` in ``column``, exceeding it by at most one value."""
    for _, slices in groupby(
        _iter_numbered_slices(batches, column, max_bytes), itemgetter(0)
    ):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])
    # The Python worker is reused across tasks and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()


def _iter_numbered_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    total_bytes = 0
    for batch in filter(len, batches):
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        end_offsets = total_bytes + np.cumsum(row_sizes, dtype=np.int64)
        batch_ids = end_offsets // max_bytes
        total_bytes = end_offsets[-1]
        for start, stop in pairwise([*find_run_starts(batch_ids), len(batch)]):
            yield batch_ids[start], batch.slice(start, stop - start)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens in text order: indices into ``distinct`` and source row indices."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return Tokens(words.dictionary, codes[is_word], row_indices[is_word])


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their offsets, ending with the total length."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive ``boundaries``."""
    offsets = (np.asarray(boundaries) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a bijective hash of 64-bit integers."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
