"""The median tree against a search of every split in plain Python."""

import random
import statistics

import pytest

from tessera.operators.median_tree import fit_median_tree


def _error(labels):
    middle = statistics.median(labels)
    return sum(abs(y - middle) for y in labels)


def _search(rows, features, depth, min_leaf, node=1):
    """Splits (node -> feature, value kept on the left) and medians, trying every value of every feature."""
    best = (_error([r[-1] for r in rows]) - 1e-6, None, None)
    if depth:
        for f in range(features):
            for value in sorted({r[f] for r in rows if r[f] is not None}):
                left = [r[-1] for r in rows if r[f] is not None and r[f] <= value]
                right = [r[-1] for r in rows if r[f] is None or r[f] > value]
                if min(len(left), len(right)) >= min_leaf and _error(left) + _error(right) < best[0] - 1e-9:
                    best = (_error(left) + _error(right), f, value)
    _, f, value = best
    if f is None:
        return {}, {node: statistics.median([r[-1] for r in rows])}
    splits, values = {node: (f, value)}, {}
    for child, part in ((2 * node, [r for r in rows if r[f] is not None and r[f] <= value]),
                        (2 * node + 1, [r for r in rows if r[f] is None or r[f] > value])):
        more, medians = _search(part, features, depth - 1, min_leaf, child)
        splits |= more
        values |= medians
    return splits, values


@pytest.mark.parametrize("ranges", [1, 5, 40])
def test_tree_equals_a_search_of_all_splits(spark, ranges):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        a, b = rng.choice([None, *range(8)]), float(rng.randrange(6))
        rows.append((a, b, (a or 9) * 10.0 + (b > 2) * 7 + rng.gauss(0, 4)))
    df = spark.createDataFrame([*rows, (1, 1.0, None), (2, 2.0, float("nan"))], "a int, b double, y double")
    tree = fit_median_tree(df, ["a", "b"], "y", 3, 10, bins=64, ranges=ranges)
    splits, values = _search(rows, 2, 3, 10)
    assert tree.splits == splits
    assert tree.values == pytest.approx(values)
    for row in tree.predict(df.where("a is null")).collect():
        assert row.prediction in tree.values.values()


def test_tree_without_a_useful_split(spark):
    df = spark.createDataFrame([(None, 1.0)] * 5 + [(1.0, 1.0)] * 5, "a double, y double")
    tree = fit_median_tree(df, ["a"], "y", 3, 1)
    assert tree.splits == {} and tree.values == {1: 1.0}
