"""Multikey quicksort (Bentley and Sedgewick, 1997) of substrings of one byte array."""

from __future__ import annotations

import numpy as np

# Number of bytes compared as a single digit.
DIGIT_BYTES = 32


def sliding_byte_view(data: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Return a view of ``data`` with one item of ``dtype`` starting at every byte offset."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=1)


def multikey_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    first_key: np.ndarray | None = None,
) -> np.ndarray:
    """Return the sort rank of the ``length``-byte substring at each offset in ``starts``.

    A rank is the number of substrings that sort earlier, so equal strings get equal ranks. The
    optional non-negative ``first_key`` is compared before the bytes.

    Each iteration splits every active partition three ways around a pivot's current digit, and only
    the equal part advances to the next digit. Partitions are identified by their starting rank, so
    all are split at once and no strings are moved.
    """
    count = len(starts)
    width = min(DIGIT_BYTES, length)
    digits = sliding_byte_view(data, f"S{width}")
    first_key = np.zeros(count, np.int64) if first_key is None else first_key
    sizes = np.bincount(first_key)
    ranks = (np.cumsum(sizes) - sizes)[first_key]

    # Active strings are kept in random order, and the last one in each partition is its pivot.
    active = np.random.default_rng(0).permutation(np.flatnonzero(sizes[first_key] > 1))
    depth = np.zeros(len(active), np.int32)
    pivots = np.empty(count, np.int32)
    while len(active):
        partition = ranks[active]
        digit = digits[starts[active] + np.minimum(depth, length - width)]
        pivots[partition] = np.arange(len(active))
        pivot = digit[pivots[partition]]
        is_less, is_equal = digit < pivot, digit == pivot
        n_less = np.bincount(partition[is_less], minlength=count)[partition]
        n_equal = np.bincount(partition[is_equal], minlength=count)[partition]
        partition += np.where(is_less, 0, n_less + np.where(is_equal, 0, n_equal))
        ranks[active] = partition
        depth[is_equal] += width
        is_active = (np.bincount(partition)[partition] > 1) & (depth < length)
        active = active[is_active]
        depth = depth[is_active]
    return ranks
