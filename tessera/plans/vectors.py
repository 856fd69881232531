"""Clustering and vector-search jobs over ``embeddings`` (vec_id, embedding,
label).

For search, embeddings 0..19 stand in for five questions with four query
variants each (question_id = vec_id div 4, variant_no = vec_id mod 4); the rest
form the corpus, chunk_id = vec_id.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as cl
from tessera.operators import models as md
from tessera.operators import retrieval as rt
from tessera.operators.vector_lists import similar_rows
from tessera.session import work_path
from tessera.sources.collections import append_to_collection, read_collection
from tessera.sources.publish import publish_version
from tessera.sources.tables import read_table

QUESTION_IDS = 20


def _emb(spark, root) -> DataFrame:
    return read_table(spark, root, "embeddings")


def _vectors(spark, root) -> DataFrame:
    """Embeddings that have a vector: rows without one cannot be clustered."""
    return _emb(spark, root).where(F.col("embedding").isNotNull())


def _centres(df: DataFrame, ids: list[int]) -> list[list[float]]:
    rows = {r["vec_id"]: r["embedding"] for r in df.where(F.col("vec_id").isin(ids)).select("vec_id", "embedding").collect()}
    return [list(map(float, rows[i])) for i in ids]


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Nearest of the centres vec_id 0..4 for each embedding, per metric."""
    df = _vectors(spark, root)
    centres = _centres(df, list(range(5)))
    parts = [cl.assign_clusters(df, "embedding", centres, m).select(
        F.lit(m).alias("metric"), "vec_id", F.col("cluster").cast("int"), "distance") for m in cl.METRICS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _other_metric(df: DataFrame, metric: str, k: int) -> DataFrame:
    df = df.where(F.col("embedding").isNotNull())
    points, _ = cl.kmeans_fixed(df, "embedding", _centres(df, list(range(k))), metric, rounds=3)
    return points


def kmeans_other_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Three rounds of Manhattan (k = 7) and chi-square (k = 5) k-means with
    mean centres from the first k points."""
    df = _emb(spark, root)
    man = _other_metric(df, "manhattan", 7).select(F.lit("manhattan").alias("metric"), "vec_id", "cluster")
    chi = _other_metric(df, "chisquare", 5).select(F.lit("chisquare").alias("metric"), "vec_id", "cluster")
    return man.unionByName(chi).withColumn("cluster", F.col("cluster").cast("int"))


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    points, _, _ = cl.fit_kmeans(_vectors(spark, root), "embedding", 7, n_init=10)
    return points.select("vec_id", F.col("cluster").cast("int"))


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    rows = cl.elbow(_vectors(spark, root), "embedding", 2, 10, n_init=10)
    return spark.createDataFrame(rows, "k int, wcss double, knee boolean")


def _manhattan_clusters(spark, root):
    return _other_metric(_emb(spark, root), "manhattan", 7)


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    pts = _manhattan_clusters(spark, root)
    total = pts.count()
    return (pts.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("share", F.col("rows") / F.lit(total)))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    return cl.cluster_profile(_manhattan_clusters(spark, root), "embedding", "cluster")


def cluster_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each embedding position in a 100-tree forest predicting
    the Manhattan cluster, descending."""
    pts = _manhattan_clusters(spark, root)
    feats = [f"f{i}" for i in range(64)]
    wide = pts.select(F.col("cluster").cast("double").alias("cluster"),
                      *[F.col("embedding")[i].cast("double").alias(f) for i, f in enumerate(feats)])
    model = md.fit_forest_classifier(wide, feats, "cluster", num_trees=100)
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(((f, float(v)) for f, v in zip(feats, imp)), key=lambda r: (-r[1], int(r[0][1:])))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    s = cl.silhouette(_vectors(spark, root), "embedding", "label")
    return spark.createDataFrame([(s,)], "silhouette double")


def reduce_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return cl.principal_components(_vectors(spark, root).select("vec_id", "embedding"), "embedding", 3)


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Five most cosine-similar other embeddings after standardizing each
    position.  Publishes the share of pairs that had to be compared."""
    std = cl.standardize_vectors(_vectors(spark, root), "embedding", "z").select("vec_id", "z").checkpoint()
    hits, share = similar_rows(std, "vec_id", "z", 5)
    publish_version(spark.createDataFrame([(std.count(), share)], "rows long, share_compared double"), work_path(spark, root, "vectors"), "similar_items_search")
    return hits.select(F.col("qid").alias("vec_id"), "rank", F.col("cid").alias("neighbour_id"), "similarity")


def _questions(df: DataFrame) -> DataFrame:
    return df.where(F.col("vec_id") < QUESTION_IDS)


def _corpus(df: DataFrame) -> DataFrame:
    return df.where(F.col("vec_id") >= QUESTION_IDS)


def _as_hits(h: DataFrame) -> DataFrame:
    return h.select((F.col("qid") / 4).cast("long").alias("question_id"), (F.col("qid") % 4).cast("int").alias("variant_no"),
                    "rank", F.col("cid").alias("chunk_id"), "similarity")


def _plain_hits(df: DataFrame, k: int = 5) -> DataFrame:
    return _as_hits(rt.vector_top_k(_questions(df), _corpus(df), k, "vec_id", "vec_id"))


def _filtered_hits(df: DataFrame, k: int = 5) -> DataFrame:
    corpus = _corpus(df).where((F.col("label") == 3) & (F.col("vec_id") <= 1000))
    return _as_hits(rt.vector_top_k(_questions(df), corpus, k, "vec_id", "vec_id"))


def _mmr_hits(df: DataFrame) -> DataFrame:
    cand = rt.vector_top_k(_questions(df), _corpus(df), 15, "vec_id", "vec_id")
    picked = rt.mmr_select(cand, _corpus(df), _questions(df), k=3, lam=0.5, corpus_id="vec_id")
    return picked.select((F.col("qid") / 4).cast("long").alias("question_id"), (F.col("qid") % 4).cast("int").alias("variant_no"),
                         F.col("cid").alias("chunk_id"), "pick_order", "rank")


def vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    return _plain_hits(_emb(spark, root))


def filtered_top_k(spark: SparkSession, root: str) -> DataFrame:
    return _filtered_hits(_emb(spark, root))


def mmr_top_k(spark: SparkSession, root: str) -> DataFrame:
    return _mmr_hits(_emb(spark, root))


def _fuse(h: DataFrame) -> DataFrame:
    return rt.fuse_ranks(h, "question_id", "chunk_id", "variant_no", "rank", 60).select(
        "question_id", "chunk_id", "score", "fused_rank")


def fuse_ranks(spark: SparkSession, root: str) -> DataFrame:
    return _fuse(_plain_hits(_emb(spark, root)))


def _fusion(df: DataFrame) -> DataFrame:
    plain = _fuse(_plain_hits(df)).withColumn("mode", F.lit("plain"))
    mmr = _fuse(_mmr_hits(df)).withColumn("mode", F.lit("mmr"))
    filt = _fuse(_filtered_hits(df)).withColumn("mode", F.lit("filtered"))
    return plain.unionByName(mmr).unionByName(filt).select("mode", "question_id", "chunk_id", "score", "fused_rank")


def fusion_search(spark: SparkSession, root: str) -> DataFrame:
    return _fusion(_emb(spark, root))


def fuse_collections(spark: SparkSession, root: str) -> DataFrame:
    """Fuse the plain and MMR retrievers' fused lists; keep the top six."""
    df = _emb(spark, root)
    plain = _fuse(_plain_hits(df)).select("question_id", "chunk_id", F.lit(0).alias("retriever"),
                                          F.col("fused_rank").alias("rank"))
    mmr = _fuse(_mmr_hits(df)).select("question_id", "chunk_id", F.lit(1).alias("retriever"),
                                      F.col("fused_rank").alias("rank"))
    return rt.fuse_ranks(plain.unionByName(mmr), "question_id", "chunk_id", "retriever", "rank", 60, limit=6).select(
        "question_id", "chunk_id", "score", "fused_rank")


def _graded(df: DataFrame) -> DataFrame:
    """Fused hits graded 'pass' when the chunk's label equals the label of the
    question's first variant."""
    fused = _fuse(_plain_hits(df))
    qlabel = df.where((F.col("vec_id") < QUESTION_IDS) & (F.col("vec_id") % 4 == 0)).select(
        (F.col("vec_id") / 4).cast("long").alias("question_id"), F.col("label").alias("_ql"))
    clabel = df.select(F.col("vec_id").alias("chunk_id"), F.col("label").alias("_cl"))
    return (fused.join(qlabel, "question_id", "left").join(clabel, "chunk_id", "left")
                 .withColumn("passed", F.coalesce(F.col("_ql") == F.col("_cl"), F.lit(False))))


def _verdicts(df: DataFrame, graded: DataFrame) -> DataFrame:
    questions = _questions(df).select((F.col("vec_id") / 4).cast("long").alias("question_id"))
    return rt.relevance_gate(graded, "question_id", "passed", questions)


def relevance_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each question found enough relevant chunks; questions without hits fail."""
    df = _emb(spark, root)
    return _verdicts(df, _graded(df)).select("question_id", "hits", "kept", "verdict")


def append_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Kept hits, then up to five external results (benchmark items) for
    questions that failed the gate."""
    df = _emb(spark, root)
    graded = _graded(df)
    verdicts = _verdicts(df, graded)
    kept = graded.where("passed")
    external = read_table(spark, root, "benchmark").select(
        (F.col("item_id") % 5).cast("long").alias("question_id"), "item_id")
    return rt.append_fallback(kept, verdicts, external, "question_id", "fused_rank", "chunk_id",
                              "item_id", "item_id", 5)


def write_collection(spark: SparkSession, root: str) -> DataFrame:
    """Append the embeddings as chunks to collection 'main' of the vector store
    and read back the collection by name: each run adds its rows to earlier ones."""
    store = work_path(spark, root, "vector_store")
    rows = _emb(spark, root).select(F.col("vec_id").alias("chunk_id"), "embedding", "label")
    append_to_collection(rows, store, "main")
    return read_collection(spark, store, "main").select("collection", "chunk_id", "embedding", "label")


# Reference SQL (DuckDB dialect).

_SIM_CTE = """
q AS (SELECT vec_id // 4 AS question_id, CAST(vec_id % 4 AS INTEGER) AS variant_no, embedding::DOUBLE[] AS e
      FROM embeddings WHERE vec_id < 20 AND embedding IS NOT NULL),
c AS (SELECT vec_id AS chunk_id, label, embedding::DOUBLE[] AS e FROM embeddings
      WHERE vec_id >= 20 AND embedding IS NOT NULL),
"""

VECTOR_TOP_K_SQL = "WITH " + _SIM_CTE + """
s AS (SELECT question_id, variant_no, chunk_id, list_cosine_similarity(q.e, c.e) AS similarity FROM q, c),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id, variant_no ORDER BY similarity DESC, chunk_id) AS rank FROM s)
SELECT question_id, variant_no, CAST(rank AS INTEGER) AS rank, chunk_id, similarity FROM r WHERE rank <= 5
"""

FILTERED_TOP_K_SQL = "WITH " + _SIM_CTE + """
s AS (SELECT question_id, variant_no, chunk_id, list_cosine_similarity(q.e, c.e) AS similarity
      FROM q, c WHERE c.label = 3 AND c.chunk_id <= 1000),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id, variant_no ORDER BY similarity DESC, chunk_id) AS rank FROM s)
SELECT question_id, variant_no, CAST(rank AS INTEGER) AS rank, chunk_id, similarity FROM r WHERE rank <= 5
"""

FUSE_RANKS_SQL = "WITH " + _SIM_CTE + """
s AS (SELECT question_id, variant_no, chunk_id, list_cosine_similarity(q.e, c.e) AS similarity FROM q, c),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id, variant_no ORDER BY similarity DESC, chunk_id) AS rank FROM s),
h AS (SELECT * FROM r WHERE rank <= 5),
f AS (SELECT question_id, chunk_id, round(sum(1.0 / (rank + 60)), 12) AS score,
             min(variant_no * 1000 + rank) AS first FROM h GROUP BY ALL)
SELECT question_id, chunk_id, score,
  CAST(row_number() OVER (PARTITION BY question_id ORDER BY score DESC, first, chunk_id) AS INTEGER) AS fused_rank
FROM f
"""

RELEVANCE_GATE_SQL = FUSE_RANKS_SQL.replace("""SELECT question_id, chunk_id, score,
  CAST(row_number()""", """, fr AS (SELECT question_id, chunk_id, score,
  CAST(row_number()""") + """)
SELECT qs.question_id, count(fr.chunk_id) AS hits,
  count(*) FILTER (WHERE coalesce(ql.label = cl.label, false)) AS kept,
  CASE WHEN count(*) FILTER (WHERE coalesce(ql.label = cl.label, false)) > count(fr.chunk_id) / 2
       THEN 'pass' ELSE 'fail' END AS verdict
FROM (SELECT DISTINCT vec_id // 4 AS question_id FROM embeddings WHERE vec_id < 20) qs
LEFT JOIN fr ON fr.question_id = qs.question_id
LEFT JOIN embeddings ql ON ql.vec_id = fr.question_id * 4
LEFT JOIN embeddings cl ON cl.vec_id = fr.chunk_id
GROUP BY qs.question_id
"""

ASSIGN_CLUSTERS_SQL = """
WITH cen AS (SELECT CAST(vec_id AS INTEGER) AS idx, embedding::DOUBLE[] AS c FROM embeddings WHERE vec_id < 5),
p AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings WHERE embedding IS NOT NULL),
d AS (
  SELECT 'euclidean' AS metric, vec_id, idx, sqrt(list_sum(list_transform(list_zip(e, c), lambda x: (x[1] - x[2]) ^ 2))) AS dist FROM p, cen
  UNION ALL
  SELECT 'manhattan', vec_id, idx, list_sum(list_transform(list_zip(e, c), lambda x: abs(x[1] - x[2]))) FROM p, cen
  UNION ALL
  SELECT 'chisquare', vec_id, idx, list_sum(list_transform(list_zip(e, c),
      lambda x: CASE WHEN abs(x[1]) + abs(x[2]) = 0 THEN 0.0 ELSE (x[1] - x[2]) ^ 2 / (abs(x[1]) + abs(x[2])) END)) FROM p, cen
)
SELECT metric, vec_id, CAST(first(idx ORDER BY dist, idx) AS INTEGER) AS cluster, min(dist) AS distance
FROM d GROUP BY metric, vec_id
"""
