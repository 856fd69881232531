"""Batch retrieval: exact vector top-k, maximal marginal relevance, rank
fusion, relevance gating and fallback results.

Vector search sends a small batch of queries to the corpus, which stays where it
is.  Larger tables of queries are cut into blocks, as is the corpus; each (query
block, corpus block) pair is one pandas group holding about ``block_rows`` rows of
each side.  Both ways return only the best k candidates per query and block, so
what is shuffled afterwards is never all pairs.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIT_SCHEMA = "qid long, cid long, similarity double"


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def vector_top_k(queries: DataFrame, corpus: DataFrame, k: int, query_id: str, corpus_id: str,
                 query_vec: str = "embedding", corpus_vec: str = "embedding",
                 exclude_self: bool = False, block_rows: int = 4096) -> DataFrame:
    """Exact k most cosine-similar corpus rows per query: ``qid, rank, cid,
    similarity``; ties by corpus id.  ``exclude_self`` drops cid == qid.  Up to
    ``block_rows`` queries are sent to the corpus without shuffling it."""
    # Rows without a vector have no similarity and take no part.
    queries = queries.where(F.col(query_vec).isNotNull())
    corpus = corpus.where(F.col(corpus_vec).isNotNull())
    q = queries.select(F.col(query_id).cast("long").alias("qid"), F.col(query_vec).alias("v"))
    c = corpus.select(F.col(corpus_id).cast("long").alias("cid"), F.col(corpus_vec).alias("v"))

    def block_top_k(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or cpdf.empty:
            return pd.DataFrame({"qid": [], "cid": [], "similarity": []})
        qm = np.vstack(qpdf["v"].to_numpy()).astype(np.float64)
        cm = np.vstack(cpdf["v"].to_numpy()).astype(np.float64)
        qn = np.linalg.norm(qm, axis=1)
        cn = np.linalg.norm(cm, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            sims = (qm @ cm.T) / np.outer(qn, cn)
        sims = np.where(np.isfinite(sims), sims, -np.inf)
        cids = cpdf["cid"].to_numpy()
        qids = qpdf["qid"].to_numpy()
        out_q, out_c, out_s = [], [], []
        for i in range(len(qids)):
            row = sims[i]
            keep = np.ones(len(cids), dtype=bool)
            if exclude_self:
                keep &= cids != qids[i]
            keep &= np.isfinite(row)
            idx = np.nonzero(keep)[0]
            order = idx[np.lexsort((cids[idx], -row[idx]))][:k]
            out_q.extend([qids[i]] * len(order))
            out_c.extend(cids[order])
            out_s.extend(row[order])
        return pd.DataFrame({"qid": np.array(out_q, dtype=np.int64), "cid": np.array(out_c, dtype=np.int64),
                             "similarity": np.array(out_s, dtype=np.float64)})

    nq = q.count()
    if nq <= block_rows:
        batch = q.toPandas()
        rows = max(1, block_rows * 1024 // max(nq, 1))

        def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for at in range(0, len(part), rows):
                    yield block_top_k(batch, part.iloc[at:at + rows])

        hits = c.mapInPandas(search, HIT_SCHEMA)
    else:
        bq, bc = _blocks(nq, block_rows), _blocks(c.count(), block_rows)
        q = (q.withColumn("qb", (F.abs(F.xxhash64("qid")) % bq).cast("int"))
             .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1)))))
        c = (c.withColumn("cb", (F.abs(F.xxhash64("cid")) % bc).cast("int"))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))))
        hits = q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(
            lambda a, b: block_top_k(a, b), HIT_SCHEMA)
    w = Window.partitionBy("qid").orderBy(F.desc("similarity"), "cid")
    return (hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("qid", F.col("rank").cast("int"), "cid", "similarity"))


def mmr_select(candidates: DataFrame, corpus: DataFrame, queries: DataFrame, k: int = 3,
               lam: float = 0.5, corpus_id: str = "cid", corpus_vec: str = "embedding",
               query_id: str = "qid", query_vec: str = "embedding") -> DataFrame:
    """Maximal marginal relevance (Carbonell and Goldstein 1998) over each
    query's candidates (``qid, cid, similarity``): take the most similar, then
    repeatedly the candidate maximising lam * sim(q, d) - (1 - lam) * max
    sim(d, picked); ties by higher similarity, then smaller id.  Each group is
    one query's bounded candidate pool.  Output ``qid, cid, pick_order, rank``
    where rank orders the picked by similarity."""
    cand = (candidates.join(corpus.select(F.col(corpus_id).cast("long").alias("cid"),
                                          F.col(corpus_vec).alias("cv")), "cid"))

    def pick(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["similarity", "cid"], ascending=[False, True]).reset_index(drop=True)
        vecs = np.vstack(pdf["cv"].to_numpy()).astype(np.float64)
        norms = np.linalg.norm(vecs, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            pair = (vecs @ vecs.T) / np.outer(norms, norms)
        sims = pdf["similarity"].to_numpy()
        cids = pdf["cid"].to_numpy()
        picked = [0] if len(pdf) else []
        while len(picked) < min(k, len(pdf)):
            best, best_key = None, None
            for j in range(len(pdf)):
                if j in picked:
                    continue
                score = lam * sims[j] - (1 - lam) * max(pair[j, p] for p in picked)
                key = (score, sims[j], -cids[j])
                if best_key is None or key > best_key:
                    best, best_key = j, key
            picked.append(best)
        by_sim = sorted(picked, key=lambda j: (-sims[j], cids[j]))
        return pd.DataFrame({"qid": np.full(len(picked), pdf["qid"].iloc[0], dtype=np.int64),
                             "cid": cids[picked].astype(np.int64),
                             "pick_order": np.arange(1, len(picked) + 1, dtype=np.int32),
                             "rank": np.array([by_sim.index(j) + 1 for j in picked], dtype=np.int32)})

    return cand.groupBy("qid").applyInPandas(pick, "qid long, cid long, pick_order int, rank int")


def fuse_ranks(hits: DataFrame, group: str, item: str, list_col: str, rank_col: str, k: int = 60,
               limit: int | None = None, places: int = 12) -> DataFrame:
    """Reciprocal rank fusion (Cormack et al. 2009): per (group, item) the sum
    of 1 / (rank + k) over the lists naming it, rounded to ``places``.  Items
    are ranked by score, ties by the earliest (list, rank) where they first
    appear; ``limit`` keeps the top fused ranks."""
    agg = hits.groupBy(group, item).agg(
        F.round(F.sum(1.0 / (F.col(rank_col) + F.lit(k))), places).alias("score"),
        F.min(F.struct(F.col(list_col), F.col(rank_col))).alias("_first"))
    w = Window.partitionBy(group).orderBy(F.desc("score"), F.col("_first"), F.col(item))
    out = agg.withColumn("fused_rank", F.row_number().over(w).cast("int")).drop("_first")
    return out.where(F.col("fused_rank") <= limit) if limit else out


def relevance_gate(hits: DataFrame, group: str, passed: str, questions: DataFrame | None = None) -> DataFrame:
    """Per group: hits, kept (graded pass) and verdict 'pass' when more than
    half are kept, 'fail' otherwise.  Groups of ``questions`` without any hit
    fail as well; without that table they are unknown and get no row."""
    agg = hits.groupBy(group).agg(F.count(F.lit(1)).alias("hits"),
                                  F.count_if(F.col(passed)).alias("kept"))
    if questions is not None:
        agg = questions.select(group).distinct().join(agg, group, "left").na.fill(0, ["hits", "kept"])
    return agg.withColumn("verdict", F.when(F.col("kept") > F.col("hits") / 2, "pass")
                          .otherwise("fail"))


def append_fallback(kept: DataFrame, verdicts: DataFrame, external: DataFrame, group: str,
                    kept_order: str, kept_ref: str, ext_order: str, ext_ref: str, max_external: int = 5) -> DataFrame:
    """Kept hits in order, then -- for failed groups only -- up to
    ``max_external`` supplied results, positions continuing."""
    k = kept.select(group, F.lit(0).alias("_part"), F.col(kept_order).cast("long").alias("_o"),
                    F.lit("corpus").alias("kind"), F.col(kept_ref).cast("long").alias("ref"))
    failed = verdicts.where(F.col("verdict") == "fail").select(group)
    ext_ranked = external.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(ext_order)))
    e = (ext_ranked.where(F.col("_r") <= max_external).join(failed, group, "left_semi")
         .select(group, F.lit(1).alias("_part"), F.col("_r").cast("long").alias("_o"),
                 F.lit("web").alias("kind"), F.col(ext_ref).cast("long").alias("ref")))
    both = k.unionByName(e)
    w = Window.partitionBy(group).orderBy("_part", "_o", "ref")
    return both.select(group, F.row_number().over(w).cast("int").alias("position"), "kind", "ref")
