"""Test that LSH finds nearly all the pairs a brute-force search finds, with no false positives."""

import math
from collections import Counter

import numpy as np
import pytest

from riskframe.llm.cross_polytope import CrossPolytope, hadamard_transform
from riskframe.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm import brute_force

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, n_links int"


def generate_vectors_at_cosine(rng, vectors, cosine):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )


def search(table, vectors, **kwargs):
    vectors_df = table(
        VECTORS_SCHEMA,
        [(vec_id, vector, -1) for vec_id, vector in enumerate(vectors.tolist())],
    )
    return sorted(find_near_duplicate_vectors(vectors_df, **kwargs).collect())


@pytest.mark.usefixtures("any_scale")
def test_counts_each_edge_once_in_skewed_buckets(table):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(60, 24))
    cluster = base_vectors[0] + rng.normal(size=(150, 24)) * 0.2
    duplicates = [cluster[0]] * 100
    near_duplicates = generate_vectors_at_cosine(rng, base_vectors, 0.96)
    vectors = np.vstack(
        [cluster, base_vectors, duplicates, 3 * base_vectors, near_duplicates]
    )
    edges = brute_force.cosine_similar_pairs(vectors)
    roots = brute_force.components(range(len(vectors)), edges)
    degrees = Counter(vertex for edge in edges for vertex in edge)
    expected = [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert search(table, vectors, recall=1 - 1e-7) == expected


def test_high_recall_just_above_threshold_and_no_matches_just_below(table):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(3000, 64))
    above = generate_vectors_at_cosine(rng, base_vectors[:1500], 0.950001)
    below = generate_vectors_at_cosine(rng, base_vectors[1500:], 0.949999)
    degrees = np.array(
        [row.n_links for row in search(table, np.vstack([above, below, base_vectors]))]
    )
    assert 0.98 < degrees[:1500].mean() <= 1 and not degrees[1500:3000].any()


def test_invalid_vectors_have_no_matches(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    parallel_vectors = [[1e200, 2e200], [1e-200, 2e-200], [1.0, 2.0]]
    rows = [
        (n, vector, None)
        for n, vector in enumerate(
            [*parallel_vectors, [1.0, 2.0, 0.0], [5.0], *invalid_vectors]
        )
    ]
    actual_df = find_near_duplicate_vectors(
        table(VECTORS_SCHEMA, [*rows, rows[0], (None, [1.0, 2.0], None)])
    )
    expected = [
        (n, 2, 0, n == 0) if n < 3 else (n, 0, n, True) for n in range(len(rows))
    ]
    assert sorted(actual_df.collect()) == expected
    assert find_near_duplicate_vectors(table(VECTORS_SCHEMA, [])).isEmpty()


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) * math.sqrt(8) == pytest.approx(
        np.kron(h2, np.kron(h2, h2))
    )


def test_longer_keys_require_more_hash_tables():
    table_counts = [
        CrossPolytope(bits, 3, 0).tables_needed(64, 0.95, 0.995) for bits in (7, 14, 28)
    ]
    assert table_counts == sorted(set(table_counts)) and table_counts[-1] < 30
