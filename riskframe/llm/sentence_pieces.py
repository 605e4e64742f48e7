"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A *chunk* is a run of whitespace markers plus the word that follows it. If no piece has a marker
after another character, no piece spans two chunks, so a text's token ids are the concatenation of
its chunks' token ids. Each distinct chunk is therefore tokenized once, and its token ids are joined
back by position. The join is split by frequency to avoid skew: a bounded table of the most common
chunks (the hot keys) is broadcast, and only occurrences of rare chunks are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskframe.arrays import to_lists
from riskframe.llm.batches import (
    SLICE_BYTES,
    Tokens,
    rebatch_by_size,
    get_bytes_and_offsets,
    to_binary_array,
    map_text_batches,
)
from riskframe.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    materialize,
    materialize_at,
    to_valid_utf8,
)
from riskframe.sources import files
from riskframe.workspace import scratch_folder, scratch_scope

DEFAULT_MODEL = "piece_bpe_32k.model"
MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Together these limit the size of the broadcast table.
MAX_COMMON_CHUNKS = 1 << 20
MAX_COMMON_BYTES = 48

# Appending this protobuf field to a serialized model disables its normaliser: no character
# map, no dummy prefix and no removal of extra whitespace.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PieceTokenizer:
    """Distributed tokenizer that matches the sentencepiece library, without BOS or EOS tokens."""

    model: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceTokenizer:
        """Load a model file, by default from ``$TOKENIZER_DIR``. Only the driver needs the file."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if MARKER not in pieces or any(
            MARKER in piece.lstrip(MARKER) for piece in pieces
        ):
            raise ValueError(f"the pieces of {path} can cross whitespace")
        return cls(model)

    def encode(
        self, docs: DataFrame, with_decoded: bool = False, scatter: bool = False
    ) -> DataFrame:
        """Return each row's ``doc_id``, token ``ids`` and, optionally, the ``decoded`` text.

        Null or empty text produces no tokens, and long text is never truncated. Duplicate rows
        and rows with a null id each produce their own output row. Empty input gives empty output.
        The join leaves rows sorted by id, duplicates adjacent, unless ``scatter`` rebalances them.
        """
        spark = docs.sparkSession
        texts = select_keyed_texts(docs, to_valid_utf8())
        scratch_dir = scratch_folder(spark, "rare-chunks")
        with scratch_scope(spark, "chunks"):
            chunks_df = self.chunk_table(texts)
            is_common = _build_common_chunk_filter(chunks_df)
            common_chunks = (
                chunks_df.filter(is_common).select("chunk", "ids", "n_uses").toArrow()
            )
            common_chunks = common_chunks.sort_by(
                [("n_uses", "descending")]
            ).drop_columns("n_uses")
            common_chunks = spark.sparkContext.broadcast(common_chunks.combine_chunks())
            rare_df = map_text_batches(
                texts,
                partial(_find_rare_occurrences, self.model, common_chunks),
                "row_id bigint, row_mark bigint, position bigint, chunk string",
            )
            rare_df = rare_df.join(chunks_df.filter(~is_common), "chunk").select(
                *ROW_KEY, "position", "ids"
            )
            rare_df = materialize_at(rare_df, files.join(scratch_dir, "uses"))

        sorted_occurrences = F.sort_array(F.collect_set(F.struct("position", "ids")))
        rare_ids_by_row = rare_df.groupBy(*ROW_KEY).agg(
            sorted_occurrences["ids"].alias("rare")
        )
        chunk_ids_df = map_text_batches(
            texts,
            partial(_encode_chunk_ids, self.model, common_chunks),
            "doc_id bigint, row_id bigint, row_mark bigint, outline binary",
        )
        # A broadcast join would chain both Python steps in one task, with a worker for each.
        joined = chunk_ids_df.join(rare_ids_by_row.hint("merge"), ROW_KEY, "left")
        return map_text_batches(
            joined.hint("rebalance") if scatter else joined,
            partial(_fill, self.model, common_chunks, with_decoded),
            "doc_id bigint, ids array<int>"
            + (", decoded string" if with_decoded else ""),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``decoded`` text. Null ``ids`` or null elements produce no text."""
        ids = F.coalesce(
            F.array_compact(F.col("ids").cast("array<int>")), F.array()
        ).alias("ids")
        ids_df = encoded.select(F.col("doc_id").cast("bigint"), ids)
        return ids_df.mapInArrow(
            partial(_decode_rows, self.model), "doc_id bigint, decoded string"
        )

    def chunk_table(self, docs: DataFrame) -> DataFrame:
        """Materialize each distinct ``chunk`` with its count (``n_uses``) and packed ``ids``."""
        texts = docs.select(to_valid_utf8().alias("text"))
        counts = map_text_batches(
            texts, partial(_count_chunks, self.model), "chunk string, n_uses bigint"
        )
        chunks_df = (
            counts.groupBy("chunk")
            .agg(F.sum("n_uses").alias("n_uses"))
            .mapInArrow(
                partial(_segment, self.model), "chunk string, n_uses bigint, ids binary"
            )
        )
        return materialize(chunks_df, "chunk-table")


def _iter_chunked_batches(
    model: bytes, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in rebatch_by_size(batches):
        normalised = pa.array(
            processor.normalize(batch["text"].to_pylist()), pa.string()
        )
        yield batch, _split_chunks(normalised)


def _count_chunks(model: bytes, batches: Batches) -> Batches:
    for _, chunks in _iter_chunked_batches(model, batches):
        counts = np.bincount(chunks.codes, minlength=len(chunks.distinct))
        yield pa.record_batch({"chunk": chunks.distinct, "n_uses": counts})


def _segment(model: bytes, batches: Batches) -> Batches:
    processor = SentencePieceProcessor(model_proto=model + _IDENTITY_NORMALISER_SPEC)
    for batch in batches:
        ids = processor.encode(batch["chunk"].to_pylist(), num_threads=1)
        flat_ids = np.fromiter(chain.from_iterable(ids), _token_id_dtype(processor))
        yield batch.append_column(
            "ids", to_binary_array(flat_ids, np.cumsum([0, *map(len, ids)]))
        )


def _find_rare_occurrences(
    model: bytes, common_chunks: Broadcast, batches: Batches
) -> Batches:
    """Yield the row key, ``position`` and ``chunk`` for each occurrence of a rare chunk."""
    for batch, chunks in _iter_chunked_batches(model, batches):
        rare_indices = np.flatnonzero(
            _lookup_common_chunk_ids(chunks, common_chunks.value) == 0
        )
        rows = chunks.rows[rare_indices]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in ROW_KEY},
                "position": rare_indices - np.searchsorted(chunks.rows, rows),
                "chunk": chunks.distinct.take(chunks.codes[rare_indices]),
            }
        )


def _encode_chunk_ids(
    model: bytes, common_chunks: Broadcast, batches: Batches
) -> Batches:
    """Replace each text with its compressed chunk ids (``outline``) to reduce shuffle size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch, chunks in _iter_chunked_batches(model, batches):
        id_bytes = (
            _lookup_common_chunk_ids(chunks, common_chunks.value)
            .view(np.uint8)
            .reshape(-1, 4)
        )
        row_offsets = np.searchsorted(chunks.rows, np.arange(len(batch) + 1))
        packed = pa.array(
            [compress(id_bytes[a:b].T.tobytes()) for a, b in pairwise(row_offsets)]
        )
        yield batch.drop_columns("text").append_column("outline", packed)


def _fill(
    model: bytes, common_chunks: Broadcast, with_decoded: bool, batches: Batches
) -> Batches:
    """Expand chunk ids to token ids, replacing each 0 with the row's next ``rare`` entry."""
    processor = SentencePieceProcessor(model_proto=model)
    dtype = _token_id_dtype(processor)
    decompress = zstandard.ZstdDecompressor().decompress
    common_ids = common_chunks.value["ids"].combine_chunks().cast(pa.large_binary())
    for batch in rebatch_by_size(batches, "outline", SLICE_BYTES // 8):
        buffers = map(decompress, batch["outline"].to_pylist())
        id_bytes = [
            np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in buffers
        ]
        indices = np.hstack(id_bytes).T.copy().view(np.int32).ravel() - 1
        rare_ids = batch["rare"].flatten().cast(pa.large_binary())
        indices[indices < 0] = len(common_ids) + np.arange(len(rare_ids))

        data, offsets = get_bytes_and_offsets(
            pa.concat_arrays([common_ids, rare_ids]).take(indices)
        )
        row_offsets = offsets[
            np.cumsum([0, *(row_bytes.shape[1] for row_bytes in id_bytes)])
        ]
        ids = to_lists(
            data.view(dtype).astype(np.int32), np.diff(row_offsets) // dtype.itemsize
        )
        decoded = {"decoded": _decode(processor, ids)} if with_decoded else {}
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})


def _decode_rows(model: bytes, batches: Batches) -> Batches:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        yield batch.select(["doc_id"]).append_column(
            "decoded", _decode(processor, batch["ids"])
        )


def _token_id_dtype(processor: SentencePieceProcessor) -> np.dtype:
    return np.min_scalar_type(processor.vocab_size())


def _split_chunks(normalised: pa.Array) -> Tokens:
    data, offsets = get_bytes_and_offsets(normalised)
    first_byte, second_byte, third_byte = MARKER.encode()
    markers = np.flatnonzero(data == first_byte)
    markers = markers[
        (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, boundaries).dictionary_encode()
    rows = np.repeat(
        np.arange(len(normalised)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return Tokens(chunks.dictionary.cast(pa.string()), chunks.indices.to_numpy(), rows)


def _build_common_chunk_filter(chunks_df: DataFrame) -> Column:
    """Build a predicate selecting up to ``MAX_COMMON_CHUNKS`` of the most frequent short chunks."""
    is_eligible = (F.col("n_uses") > 1) & (F.octet_length("chunk") <= MAX_COMMON_BYTES)
    freq_bin = F.floor(8 * F.log2("n_uses"))
    remaining_capacity = MAX_COMMON_CHUNKS
    max_excluded_bin = 0
    for bin_id, n_chunks in sorted(
        chunks_df.filter(is_eligible).groupBy(freq_bin).count().collect()
    )[::-1]:
        remaining_capacity -= n_chunks
        if remaining_capacity < 0:
            max_excluded_bin = bin_id
            break
    return is_eligible & (freq_bin > max_excluded_bin)


def _lookup_common_chunk_ids(chunks: Tokens, common_chunks: pa.Table) -> np.ndarray:
    """Return each occurrence's 1-based index in ``common_chunks``, or 0 for a rare chunk."""
    # This argument order builds the hash table from the smaller side.
    indices = (
        pc.index_in(common_chunks["chunk"], chunks.distinct).fill_null(-1).to_numpy()
    )
    chunk_ids = np.zeros(len(chunks.distinct), np.int32)
    matched = np.flatnonzero(indices >= 0)
    chunk_ids[indices[matched]] = matched + 1
    return chunk_ids[chunks.codes]


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.values.to_numpy()
    spans = pairwise(ids.offsets.to_pylist())
    return pa.array(
        [processor.decode(flat_ids[a:b]) if b > a else "" for a, b in spans],
        pa.string(),
    )
