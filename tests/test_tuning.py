"""Tests that cross-validation reuses work across folds without changing the results."""

from dataclasses import replace

import numpy as np
import pytest
from riskframe.ml import imputers
from riskframe.ml.imputers import NeighbourImputer
from riskframe.neighbours import index, scan
from riskframe.plans.scorecard import Scorecard
from riskframe.workspace import scratch_folder


@pytest.fixture
def gappy(table):
    """Return points on a coarse grid to force distance ties. Only fold 0 has values for ``c``."""
    rng = np.random.default_rng(4)
    points = rng.integers(9, size=(240, 3)).astype(float)
    points[rng.random(points.shape) < 0.25] = np.nan
    points[np.arange(240) % 30 > 0, 2] = np.nan
    rows = [(n, n % 2, n % 3, *point) for n, point in enumerate(points.tolist())]
    return table("id long, label int, fold int, a double, b double, c double", rows)


@pytest.mark.parametrize(
    "is_few", [True, False], ids=["rest by a scan", "rest by an index"]
)
def test_shared_search_imputation_matches_fitting_without_the_held_out_fold(
    gappy, monkeypatch, is_few
):
    monkeypatch.setattr(imputers, "SHORT_SHARE", 0.3)
    if is_few:
        monkeypatch.setattr(index, "UNDIVIDED_DONORS", 0)
        monkeypatch.setattr(index, "CELL_DONORS", 40)
    else:
        monkeypatch.setattr(scan, "MAX_SCAN_REQUESTS", 0)
    imputer = NeighbourImputer(["a", "b", "c"], "id", by_distance=is_few)
    fold_imputer = imputer.per_fold(gappy, "fold", 3)[0]
    train_df = gappy.filter("fold != 0")
    assert {row.is_short for row in fold_imputer.answers.collect()} == {True, False}
    actual, expected = (
        stage.fit(train_df).transform(gappy).collect()
        for stage in (fold_imputer, imputer)
    )
    assert sorted(actual) == sorted(expected)
