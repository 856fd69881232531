"""Rules that jobs without a fixed output must satisfy, checked on the
sf0.01 tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import listing, modelling, vectors
from tessera.sources.publish import read_published
from tests.conftest import data_dir

ROOT = None


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def _embeddings(spark, root):
    rows = spark.read.parquet(os.path.join(root, "embeddings.parquet")).orderBy("vec_id").collect()
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)


def test_tree_classifier_rules(spark, root):
    pred = modelling.tree_classifier(spark, root)
    rows = modelling._quality_split(spark, root)
    test = rows.where("split = 'test'")
    assert pred.count() == test.count() == pred.select("doc_id").distinct().count()
    majority = rows.where("split = 'train'").groupBy("quality").count().orderBy(F.desc("count")).first()["quality"]
    acc = pred.agg(F.avg((F.col("quality") == F.col("prediction")).cast("double"))).first()[0]
    base = test.agg(F.avg((F.col("quality") == majority).cast("double"))).first()[0]
    assert acc >= base
    rules = modelling.tree_rules(spark, root).collect()
    assert len(rules) <= 16 and all(r.rows >= 30 for r in rules)


def test_weighted_tree_has_no_more_false_positives(spark, root):
    fp = lambda df: df.where("quality = 0 AND prediction = 1").count()
    assert fp(modelling.weighted_tree_classifier(spark, root)) <= fp(modelling.tree_classifier(spark, root))


def test_tree_regressors_rules(spark, root):
    rows = {(r.model, r.split): r for r in modelling.tree_regressors(spark, root).collect()}
    assert len(rows) == 8
    for crit in ("squared", "absolute"):
        assert rows[(f"{crit}_depth4", "train")].r2 >= rows[(f"{crit}_depth3", "train")].r2 - 1e-12


def test_elbow_curve_rules(spark, root):
    rows = vectors.elbow_curve(spark, root).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 11)) and sum(r.knee for r in rows) == 1
    (x0, y0), (x1, y1) = (rows[0].k, rows[0].wcss), (rows[-1].k, rows[-1].wcss)
    dist = [abs((y1 - y0) * r.k - (x1 - x0) * r.wcss + x1 * y0 - y1 * x0) for r in rows]
    assert rows[int(np.argmax(dist))].knee


def test_principal_components_explain_the_leading_variance(spark, root):
    ids, X = _embeddings(spark, root)
    got = {r.vec_id: (r.pc1, r.pc2, r.pc3) for r in vectors.reduce_dimensions(spark, root).collect()}
    P = np.array([got[i] for i in ids])
    eig = np.sort(np.linalg.eigvalsh(np.cov(X.T)))[::-1][:3]
    assert P.var(axis=0, ddof=1) == pytest.approx(eig, rel=1e-6)


def test_similar_items_match_numpy(spark, root):
    ids, X = _embeddings(spark, root)
    Z = (X - X.mean(axis=0)) / np.where(X.std(axis=0) == 0, 1, X.std(axis=0))
    N = Z / np.linalg.norm(Z, axis=1, keepdims=True)
    S = N @ N.T
    got = {}
    for r in vectors.similar_items(spark, root).collect():
        got.setdefault(r.vec_id, []).append((r.rank, r.neighbour_id))
    for i in range(0, len(ids), 37):
        order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-S[i, j], ids[j]))[:5]
        assert [n for _, n in sorted(got[ids[i]])] == [ids[j] for j in order]


def test_silhouette_on_embeddings_matches_pairwise(spark, root):
    ids, X = _embeddings(spark, root)
    lab = {r.vec_id: r.label for r in spark.read.parquet(os.path.join(root, "embeddings.parquet")).collect()}
    y = np.array([lab[i] for i in ids])
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(X)):
        own = (y == y[i]) & (np.arange(len(X)) != i)
        a = D[i, own].mean()
        b = min(D[i, y == c].mean() for c in set(y) if c != y[i])
        s.append((b - a) / max(a, b))
    got = vectors.silhouette_score(spark, root).first()[0]
    assert got == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_listing_features_split_and_clean(spark, root):
    clean = listing.clean_listings(spark, root)
    assert clean.count() == clean.select("row_id").distinct().count()
    assert clean.where(F.col("unformattedPrice") <= 15000).count() == 0


def test_pruned_trees_are_chosen_on_selection_rows(spark, sf001):
    rows = modelling.alpha_pruned_tree(spark, sf001).orderBy("alpha").collect()
    assert [r.alpha for r in rows] == [0.0, 0.00206486, 1.0] and rows[0].leaves <= 16 and rows[-1].leaves == 1
    for less, more in zip(rows, rows[1:]):
        assert less.leaves >= more.leaves and less.fit_accuracy >= more.fit_accuracy
    best = max(rows, key=lambda r: (r.selection_accuracy, r.alpha))
    assert [r.alpha for r in rows if r.chosen] == [best.alpha]
    split = modelling._selection_split(spark, sf001)
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert sizes["selection"] == pytest.approx(0.25 * (sizes["fit"] + sizes["selection"]), abs=2)
    saved = read_published(spark, modelling.work_path(spark, sf001, "models"), "pruned_quality_tree")
    assert saved.where("feature is null").count() == best.leaves
    majority = split.where("split = 'fit'").groupBy("quality").count().orderBy("count").collect()[-1]
    assert rows[-1].fit_accuracy == pytest.approx(majority["count"] / sizes["fit"])
    sweep = modelling.pruning_sweep(spark, sf001).orderBy("alpha").collect()
    assert sweep[0].leaves > sweep[-1].leaves == 1 and sum(r.chosen for r in sweep) == 1
