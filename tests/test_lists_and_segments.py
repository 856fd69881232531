"""Pruned vector search, the index beside a collection, and segments of listings."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import features as fe
from tessera.operators import vector_lists as vl
from tessera.operators.retrieval import vector_top_k
from tessera.session import work_path
from tessera.sources.collections import read_collection
from tessera.sources.vector_index import append_indexed, search_collection


def _frame(spark, X, first=0):
    return spark.createDataFrame([(first + i, None if x is None else [float(v) for v in x]) for i, x in enumerate(X)], "chunk_id long, embedding array<double>")


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(12, 16))
    X = [c + rng.normal(0, 0.1, 16) for c in centres for _ in range(40)]
    # Repeated vectors, and rows without a direction.
    return X + [X[3]] * 30 + [None, np.zeros(16)]


def _hits(df):
    return sorted((r.qid, r["rank"], r.cid, round(r.similarity, 9)) for r in df.collect())


def test_similar_rows_equal_a_full_comparison_of_fewer_pairs(spark, clustered):
    df = _frame(spark, clustered)
    full = vector_top_k(df, df, 4, "chunk_id", "chunk_id", exclude_self=True)
    found, share = vl.similar_rows(df, "chunk_id", "embedding", 4, list_rows=40)
    exact = {(q, r): s for q, r, _, s in _hits(full)}
    assert {(q, r): s for q, r, _, s in _hits(found)} == pytest.approx(exact, abs=1e-8) and len(exact) == 4 * (len(clustered) - 2)
    assert share < 0.5
    assert vl.similar_rows(df.limit(0), "chunk_id", "embedding", 4)[0].isEmpty()


def test_long_lists_are_compared_in_blocks(spark, clustered):
    df = _frame(spark, clustered)
    vectors = vl.unit_vectors(df, "chunk_id", "embedding")
    listed = vl.deal_out(vectors, vl.fit_centres(vectors, 200)).checkpoint()
    lists = vl.known_lists(vl.fit_centres(vectors, 200), vl.summarise(listed))
    assert _hits(vl.search_lists(vectors, listed, lists, 3, block_rows=30)[0]) == _hits(vl.search_lists(vectors, listed, lists, 3)[0])


def test_vectors_move_once_for_all_lists_of_a_region(spark, clustered):
    vectors = vl.unit_vectors(_frame(spark, clustered), "chunk_id", "embedding").checkpoint()
    centres = vl.fit_centres(vectors, 40)
    lists = vl.known_lists(centres, vl.summarise(vl.deal_out(vectors, centres)))
    region = vl._regions(lists, 200)
    # Nothing is ruled out, so each query opens every list that holds rows.
    opened = vl._open(vectors.withColumn("bar", F.lit(-2.0)), lists, region, 0)
    assert opened.count() == vectors.count() * (region.max() + 1) and region.max() + 1 <= 3
    assert opened.select(F.explode("lists")).count() == vectors.count() * (lists.rows > 0).sum()


def test_index_survives_appends(spark, clustered):
    store = tempfile.mkdtemp(prefix="run-")
    rng = np.random.default_rng(1)
    more = [rng.normal(size=16) for _ in range(60)]
    append_indexed(_frame(spark, clustered), store, "main", list_rows=40)
    append_indexed(_frame(spark, more, 1000), store, "main")
    whole = read_collection(spark, store, "main")
    assert whole.count() == len(clustered) + len(more)
    queries = _frame(spark, clustered[::50] + more[:5]).withColumnRenamed("chunk_id", "query_id")
    found, share = search_collection(queries, store, "main", 5)
    full = _hits(vector_top_k(queries, whole, 5, "query_id", "chunk_id"))
    assert [(q, r, s) for q, r, _, s in _hits(found)] == [(q, r, pytest.approx(s, abs=1e-8)) for q, r, _, s in full] and share < 1
    with pytest.raises(FileNotFoundError):
        search_collection(queries, store, "other")


def test_stratified_split_with_unlabelled_rows(spark):
    rows = spark.range(100).select("id", F.when(F.col("id") < 50, 0).when(F.col("id") < 90, 1).alias("y"))
    split = fe.split_stratified(rows, "id", "y", 0.2)
    assert {(r.y, r["count"]) for r in split.where("split = 'test'").groupBy("y").count().collect()} == {(0, 10), (1, 8), (None, 2)}
    assert fe.stratified_sizes({0: 5, None: 5, 1: 5}, 0.25) == {None: 2, 0: 1, 1: 1}
