"""Models that are trained together: k-means for many starts, forests for many settings."""

import numpy as np
import pandas as pd
import pytest
from tessera.operators import forests


def _points(spark, X):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "id long, v array<double>")


def _settled(X, centres):
    """Plain k-means from given centres."""
    for _ in range(200):
        near = ((X[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([X[near == j].mean(axis=0) if (near == j).any() else c for j, c in enumerate(centres)])
        if np.allclose(new, centres, atol=0, rtol=0):
            break
        centres = new
    return ((X[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.fixture(scope="module")
def steps(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 8, (600, 2))
    rows = [(float(a), float(b), float(np.floor(a) + rng.normal(0, 0.1))) for a, b in x] + [(1.0, None, 1.0), (2.0, 2.0, None)]
    return spark.createDataFrame(rows, "a double, b double, y double").checkpoint()


def test_forests_grown_together_equal_those_grown_alone(steps):
    candidates = [forests.Candidate(40, 2, 20, 1.0), forests.Candidate(10, 5, 60, 1.0), forests.Candidate(33, 5, 20, 0.5)]
    together = forests.cross_validate(steps, ["a", "b"], "y", candidates, folds=3)
    assert together == pytest.approx([forests.cross_validate(steps, ["a", "b"], "y", [c], folds=3)[0] for c in candidates])
    # Two levels tell four steps apart, further levels all eight.
    assert together[2] < together[0] < 1 < np.var(range(8))


def test_forests_over_many_blocks(steps, monkeypatch):
    candidates = [forests.Candidate(40, 4, 20, 1.0)]
    whole = forests.cross_validate(steps, ["a", "b"], "y", candidates, folds=3)
    monkeypatch.setattr(forests, "BLOCK_ROWS", 50)
    assert forests.cross_validate(steps, ["a", "b"], "y", candidates, folds=3) == pytest.approx(whole, rel=0.2)


def test_best_split_equals_brute_force():
    rng = np.random.default_rng(8)
    bins, y = rng.integers(0, 6, (50, 3)), rng.normal(size=50)
    sums = np.array([[[((own := bins[:, f] == b).sum(), y[own].sum())] for b in range(6)] for f in range(3)], float).reshape(1, 3, 6, 2)
    found = forests._best_splits(sums, np.array([7]), 2).to_pylist()[0]
    error = {(f, c): sum(((side - side.mean()) ** 2).sum() for side in (y[bins[:, f] <= c], y[bins[:, f] > c])) for f in range(3) for c in range(5)}
    assert (found["node"], (found["feature"], found["cut"])) == (7, min(error, key=error.get))


def test_search_without_rows_has_no_errors(steps):
    assert forests.cross_validate(steps.limit(0), ["a"], "y", [forests.Candidate(5, 2, 20, 1.0)]) == [None]
