"""Minimizer-based suffix ordering, and grouping of suffixes into segments for the shuffle.

Only a suffix's first ``window`` bytes are compared. Its *anchor* is the position of the window's
minimizer (the 8-byte n-gram with the lowest hash), and its *anchor prefix* is the ``lead`` bytes
starting there. Suffixes sort by anchor prefix, then anchor offset, then window bytes. All three
depend only on the window, so equal windows are adjacent, as they are in lexicographic order.

Consecutive suffixes usually share an anchor, and therefore a bucket. They are shuffled as one
*segment* of text, which takes about three bytes per suffix instead of a full window.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskframe.llm.batches import find_run_starts
from riskframe.llm.multikey_sort import sliding_byte_view

_HASHED_BYTES = 8
_MAX_PREFIX_BYTES = 32
_SUFFIXES_PER_STEP = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SuffixOrder:
    """Orders suffixes by their first ``window`` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.window < _HASHED_BYTES:
            raise ValueError(f"repeats must be at least {_HASHED_BYTES} bytes long")

    @property
    def lead(self) -> int:
        return min(_MAX_PREFIX_BYTES, max(_HASHED_BYTES, self.window // 4))

    @property
    def n_places(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.window - self.lead + 1

    def segments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start, suffix count and anchor of each run of suffixes sharing an anchor.

        ``offsets`` delimit the texts in ``data``. Starts and anchors are byte offsets into
        ``data``. Suffixes shorter than the window are excluded.
        """
        run_starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.int64)]
        for base in range(0, len(data) - self.window + 1, _SUFFIXES_PER_STEP):
            block_anchors = self._anchors(
                data[base : base + _SUFFIXES_PER_STEP + self.window - 1]
            )
            starts = find_run_starts(block_anchors)
            run_starts.append(starts + base)
            anchors.append(block_anchors[starts] + base)
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)
        unique_indices = find_run_starts(anchors)
        run_starts = run_starts[unique_indices]
        anchors = anchors[unique_indices]

        short_suffix_starts = np.maximum(offsets[:-1], offsets[1:] - self.window + 1)
        boundaries = np.sort(np.concatenate([run_starts, offsets, short_suffix_starts]))
        boundaries = boundaries[find_run_starts(boundaries)]
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        has_full_window = boundaries[:-1] < short_suffix_starts[rows]
        starts = boundaries[:-1][has_full_window]
        segment_anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        return (
            rows[has_full_window],
            starts,
            np.diff(boundaries)[has_full_window],
            segment_anchors,
        )

    def key(self, data: bytes, start: int, anchor: int, tiebreaker: bytes) -> bytes:
        """Build a suffix's sort key. ``tiebreaker`` lets splitters fall between equal suffixes."""
        anchor_rank = (self.n_places - (anchor - start)).to_bytes(4)
        prefix = data[anchor : anchor + self.lead]
        window = data[start : start + self.window]
        return prefix + anchor_rank + window + tiebreaker

    def cut(
        self,
        data: bytes,
        suffixes: range,
        anchor: int,
        tiebreaker: bytes,
        splitters: Sequence[bytes],
    ) -> Iterator[tuple[int, int, int]]:
        """Split a segment at ``splitters``, yielding each part's bucket, start and suffix count."""

        def key(start: int) -> bytes:
            return self.key(data, start, anchor, tiebreaker)

        while suffixes:
            bucket = bisect_left(splitters, key(suffixes[0]))
            is_last = bucket == len(splitters)
            count = (
                len(suffixes)
                if is_last
                else bisect_right(suffixes, splitters[bucket], key=key)
            )
            yield bucket, suffixes[0], count
            suffixes = suffixes[count:]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Find each full window's anchor using a sliding minimum whose width doubles each step."""
        ngrams = sliding_byte_view(data, "<u8")[: len(data) - self.lead + 1]
        minimizers = (ngrams * np.uint64(0x9E3779B97F4A7C15)) & ~_LOW_32_BITS_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while width < self.n_places:
            step = min(width, self.n_places - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return (minimizers & _LOW_32_BITS_MASK).view(np.int64)
