"""Test that correlations are exact regardless of how rows and values are partitioned."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import correlations

NUMERIC_SCHEMA = "id long, a double, b double, c double, constant double, empty double"


def test_correlations_match_pandas_across_chunks_and_segments(table, monkeypatch):
    monkeypatch.setattr(correlations, "CHUNK_ROWS", 70)
    monkeypatch.setattr(correlations, "SEGMENT_VALUES", 50)
    rng = np.random.default_rng(1)
    a = rng.normal(size=400)
    ties = np.round(a + rng.normal(size=400))
    matrix = np.column_stack(
        [1e6 + a, ties, np.exp(-a), np.full(400, 0.1), np.full(400, np.nan)]
    )
    matrix[rng.random(matrix.shape) < 0.2] = np.nan
    df = table(
        NUMERIC_SCHEMA, [(n, *values) for n, values in enumerate(matrix.tolist())]
    )
    pandas_df = pd.DataFrame(matrix, columns=df.columns[1:])

    actual = correlations.compute_correlations(df, df.columns[1:], "id").collect()
    assert len(actual) == 10
    for x, y, n_rows, *coefficients in actual:
        complete_pairs = pandas_df[[x, y]].dropna()
        expected = [
            complete_pairs.corr(method).iloc[0, 1] for method in ("pearson", "spearman")
        ]
        assert n_rows == len(complete_pairs)
        assert coefficients == (
            pytest.approx(expected) if y in ("b", "c") else [None, None]
        )


def test_empty_input_returns_every_column_pair(table):
    actual = correlations.compute_correlations(
        table(NUMERIC_SCHEMA, []), ["a", "b"], "id"
    ).collect()
    assert actual == [("a", "b", 0, None, None)]
