"""Properties checked against brute force, exact recomputation or NumPy on
small tables built here (with odd rows: nulls, repeated points, poles)."""

import math
import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from tessera.operators import features as fe
from tessera.operators import profiling as pr
from tessera.operators import retrieval as rt
from tessera.operators import warehouse as wh
from tessera.operators.median_tree import fit_median_tree
from tessera.operators.relational import number_rows
from tessera.operators.spatial import _nearest, knn_join
from tessera.sources.publish import CountMismatch, publish_version, read_published
from tests.conftest import data_dir


def _hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(1.0, h))) * 3958.8


def test_knn_join_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = [(i, float(rng.uniform(28, 29)), float(rng.uniform(-82, -81))) for i in range(300)]
    pts += [(300 + i, float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(60)]
    pts += [(400, 89.99, 10.0), (401, 89.99, -170.0), (402, 0.0, 179.99), (403, 0.0, -179.99),
            (404, 28.5, -81.5), (405, 28.5, -81.5), (406, None, 3.0)]
    df = spark.createDataFrame(pts, "row_id long, latitude double, longitude double")
    got = {}
    for r in knn_join(df, df, k=10).collect():
        got.setdefault(r.row_id, []).append((r.rank, r.neighbour_id, r.distance_miles))
    valid = [p for p in pts if p[1] is not None]
    for q in valid:
        brute = sorted((_hav(q[1:], p[1:]), p[0]) for p in valid if p[0] != q[0])[:10]
        mine = sorted(got[q[0]])
        assert [m[1] for m in mine] == [b[1] for b in brute]
        assert [m[2] for m in mine] == pytest.approx([b[0] for b in brute], abs=1e-9)
    assert 406 not in got


def test_number_rows_gap_free_in_order(spark):
    rng = np.random.default_rng(1)
    keys = [(int(k), int(j)) for j, k in enumerate(rng.integers(0, 50, 2000))] + [(None, 5000)]
    df = spark.createDataFrame(keys, "k long, j long").repartition(5)
    out = number_rows(df, ["k", "j"], "n", buckets=6).collect()
    assert sorted(r.n for r in out) == list(range(1, len(keys) + 1))
    ordered = sorted(out, key=lambda r: r.n)
    assert [(r.k, r.j) for r in ordered] == sorted(keys, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))


def test_splits_have_exact_sizes(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("row_id"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    s = fe.split_train_test(df, "row_id", 0.2, 42)
    assert s.where("split = 'test'").count() == math.ceil(0.2 * 1003)
    again = fe.split_train_test(df.repartition(7), "row_id", 0.2, 42)
    assert sorted(tuple(r) for r in s.collect()) == sorted(tuple(r) for r in again.collect())
    strat = fe.split_stratified(df, "row_id", "y", 0.2, 42)
    counts = {r.y: r["count"] for r in strat.where("split = 'test'").groupBy("y").count().collect()}
    assert sum(counts.values()) == math.ceil(0.2 * 1003)
    assert counts == fe.stratified_sizes({0: 668, 1: 335}, 0.2)


def test_blocked_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(150, 8))
    X[10] = X[11]  # a repeated vector makes an exact tie
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "id long, v array<double>")
    got = rt.vector_top_k(df, df, 4, "id", "id", "v", "v", exclude_self=True, block_rows=40).collect()
    N = X / np.linalg.norm(X, axis=1, keepdims=True)
    S = N @ N.T
    mine = {}
    for r in got:
        mine.setdefault(r.qid, []).append((r.rank, r.cid))
    for i in range(len(X)):
        order = sorted((j for j in range(len(X)) if j != i), key=lambda j: (-round(S[i, j], 12), j))[:4]
        assert [c for _, c in sorted(mine[i])] == order


def test_median_tree_leaves_predict_medians(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 10, 600)
    y = (x > 6).astype(float) * (rng.uniform(size=600) > 0.2)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    t3 = fit_median_tree(df, ["x"], "y", 3, 18)
    t4 = fit_median_tree(df, ["x"], "y", 4, 18)
    scored = t3.predict(df).withColumn("leaf", t3.node_expression())
    for leaf, pred in {(r.leaf, r.prediction) for r in scored.select("leaf", "prediction").distinct().collect()}:
        vals = [r.y for r in scored.where(F.col("leaf") == leaf).select("y").collect()]
        assert pred == pytest.approx(float(np.median(vals)))
    err = {d: t.predict(df).agg(F.sum(F.abs(F.col("y") - F.col("prediction")))).first()[0] for d, t in ((3, t3), (4, t4))}
    assert err[4] <= err[3] + 1e-9


def test_upsert_is_order_and_batch_independent(spark):
    rental = spark.read.parquet(os.path.join(data_dir("odd"), "rental.parquet"))
    whole = wh.merge_latest(spark.createDataFrame([], rental.schema), rental, ["rental_id"], "last_update")
    a, b = rental.randomSplit([0.5, 0.5], seed=3)
    step = wh.merge_latest(spark.createDataFrame([], rental.schema), b, ["rental_id"], "last_update")
    step = wh.merge_latest(step, a, ["rental_id"], "last_update")
    again = wh.merge_latest(step, rental, ["rental_id"], "last_update")
    rows = lambda d: sorted(tuple(r) for r in d.collect())
    assert rows(whole) == rows(step) == rows(again)


def test_publish_keeps_previous_version_on_bad_count(spark):
    root = tempfile.mkdtemp(prefix="run-")
    publish_version(spark.range(3), root, "t")
    with pytest.raises(CountMismatch):
        publish_version(spark.range(5), root, "t", expected_rows=4)
    assert read_published(spark, root, "t").count() == 3


def test_chi_square_tail():
    assert pr.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert pr.chi2_sf(10.0, 5) == pytest.approx(0.07523524614651217, abs=1e-9)
    assert pr.chi2_sf(1.0, 30) == pytest.approx(1.0, abs=1e-9)


def test_density_matches_numpy(spark):
    x = np.array([1.0, 2.0, 2.5, 7.0, 9.0])
    df = spark.createDataFrame([(float(v),) for v in x] + [(None,)], "x double")
    got = pr.density_curve(df, "x", 20).orderBy("point").collect()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 20)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert [r.density for r in got] == pytest.approx(list(dens))


def test_neighbours_of_many_rows_at_one_spot(spark):
    rng = np.random.default_rng(5)
    pts = [(i, 40.0, -75.0) for i in range(3000)] + [(3000 + i, 40.0 + float(rng.uniform(0, 1e-4)), -75.0) for i in range(30)]
    df = spark.createDataFrame(pts, "row_id long, latitude double, longitude double")
    got = {}
    for r in knn_join(df, df, k=4, crowd=20).collect():
        got.setdefault(r.row_id, []).append((r.rank, r.neighbour_id))
    for q in (pts[0], pts[3], pts[2999], pts[3000], pts[3029]):
        near = sorted((_hav(q[1:], p[1:]), p[0]) for p in pts if p[0] != q[0])[:4]
        assert sorted(got[q[0]]) == [(i + 1, p) for i, (_, p) in enumerate(near)]
    assert len(got) == len(pts)


def test_far_candidates_are_dropped_before_rows_move(spark):
    cand = spark.range(0, 4000, 1, 4).selectExpr("double(id % 5) as _qlat", "0D as _qlon", "id as _pid", "double(id) as distance_miles")
    nearest = _nearest(cand, 3)
    plan = nearest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]  # below the exchange
    assert sorted(r._pid for r in nearest.collect()) == list(range(15))


def test_neighbours_count_only_when_enough_are_near(spark):
    points = spark.createDataFrame([(i, 40.0 + i * i * 0.02, -70.0) for i in range(12)], "row_id long, latitude double, longitude double")
    found = {(r.row_id, r["rank"]): r.neighbour_id for r in knn_join(points, points, k=3).collect()}
    place = lambda i: i * i
    for i in range(12):
        wanted = sorted((j for j in range(12) if j != i), key=lambda j: (abs(place(i) - place(j)), j))[:3]
        assert [abs(place(found[i, n]) - place(i)) for n in (1, 2, 3)] == [abs(place(j) - place(i)) for j in wanted]
