"""Brute-force reference implementations of the corpus operators: slow, but easy to verify."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    roots = {node_id: node_id for node_id in node_ids}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def word_shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def similar_pairs(shingle_sets, threshold_pct=80):
    """Return intersection and union sizes for overlapping pairs that meet the Jaccard threshold."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    sizes = {
        (a, b): (n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: (n, union)
        for pair, (n, union) in sizes.items()
        if 100 * n >= threshold_pct * union
    }


def remove_repeated_spans(texts, window):
    """Return the removed spans and remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        doc[i : i + window] for doc in contents for i in range(len(doc) - window + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if ngram_counts[content[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        runs = groupby(range(len(content)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(([(run[0], run[-1] + 1) for run in duplicate_runs], remaining))
    return results


def cosine_similar_pairs(vectors, threshold=0.95):
    """Return all pairs of row indices with cosine similarity of at least ``threshold``."""
    matrix = np.asarray(vectors, np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    return [tuple(pair) for pair in np.argwhere(np.triu(is_similar, 1)).tolist()]
