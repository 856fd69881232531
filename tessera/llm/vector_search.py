"""Exact nearest neighbours by inner product, pruned with statistics of vector segments.

A vector is cut into segments.  The means and deviations of two vectors' segments
bound their inner product from above, and so their distance from below:
|q - x|^2 = |q|^2 + |x|^2 - 2 qx.  A coarse cut costs little and rules out some
candidates, a finer one more; only the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shipping import share_code

LEVELS = (4, 16)
BLOCKS_TOGETHER = 4


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that products bound inner products."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.concatenate([f(part, axis=1)[:, None] * part.shape[1] ** 0.5 for part in parts for f in (np.mean, np.std)], axis=1)


class _Best:
    """The best candidates of a block of queries over the blocks seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [segment_statistics(vectors, n) for n in LEVELS]
        self.lowest = np.full(len(ids), -np.inf)
        self.found = (np.zeros(0, np.int64),) * 3  # query's place, candidate, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        at, open_pairs = np.arange(len(ids)), np.ones((len(self.ids), len(ids)), bool)
        for n, own in zip(LEVELS, self.statistics):
            if np.isinf(self.lowest).any():
                break  # no bar yet for some query
            bound = own @ segment_statistics(vectors[at], n).T
            open_pairs = open_pairs & (bound + 1e-9 * np.abs(bound) + 1e-3 >= self.lowest[:, None])
            left = open_pairs.any(axis=0)
            at, open_pairs = at[left], open_pairs[:, left]
            if not len(at):
                return
        vectors, ids = vectors[at], ids[at]
        exact = np.abs(self.vectors).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2 ** 53
        scores = self.vectors @ vectors.T if exact else self.vectors.astype(np.int64) @ vectors.astype(np.int64).T
        open_pairs &= ids[None, :] != self.ids[:, None]
        floor = np.where(open_pairs, scores, -np.inf)
        if len(ids) > self.k:
            bar = np.partition(floor, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            open_pairs &= floor >= np.maximum(bar, self.lowest)[:, None]
        query, column = np.nonzero(open_pairs)
        query = np.append(self.found[0], query)
        candidate = np.append(self.found[1], ids[column])
        score = np.append(self.found[2], scores[open_pairs].astype(np.int64))
        order = np.lexsort((candidate, -score, query))
        query, candidate, score = query[order], candidate[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.found = query[best], candidate[best], score[best]
        last = rank == self.k - 1
        self.lowest[query[last]] = score[last]

    def rows(self) -> pa.RecordBatch:
        query, candidate, score = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(candidate), pa.array(score)],
                                          names=["query_id", "candidate_id", "score"])


def _search(k: int):
    def block(column: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        rows = column.values
        ids = rows.field("id").to_numpy(zero_copy_only=False)
        return ids, rows.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best = None, None
        for batch in batches:
            for name, queries, candidates in zip(batch.column("query_block").to_pylist(), batch.column("queries"), batch.column("candidates")):
                if name != current:
                    if best:
                        yield best.rows()
                    current, best = name, _Best(*block(queries), k)
                best.add(*block(candidates))
        if best:
            yield best.rows()
    return run


def _blocks(rows: DataFrame, name: str, count: int) -> DataFrame:
    return (rows.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(count)).alias(f"{name}_block"))
            .agg(F.collect_list(F.struct("id", "vector")).alias(name)))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector",
                       query_rows: int = 1024, candidate_rows: int = 4096) -> DataFrame:
    """The `k` candidates with the highest inner product for each query, exactly.

    Both tables hold a long id and an array of whole numbers.  Returns ``query_id``,
    ``rank`` (from 1), ``candidate_id`` and ``score``; ties go to the smaller id and a
    query's own id is no candidate.  Null vectors, empty ones and those with null
    elements take no part, and only vectors of equal length are compared.  Blocks of
    queries meet blocks of candidates, so memory is bounded at any size of the tables.
    """
    share_code(queries.sparkSession)
    sides = [rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
             .where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
             .withColumn("size", F.size("vector")) for rows in (queries, candidates)]
    query_blocks, candidate_blocks = (-(-rows.count() // size) or 1 for rows, size in zip(sides, (query_rows, candidate_rows)))
    # A few blocks of candidates at a time meet a block of queries, so the work spreads with both tables.
    parts = -(-candidate_blocks // BLOCKS_TOGETHER)
    asked = (_blocks(sides[0], "queries", query_blocks).withColumnRenamed("queries_block", "query_block")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))))
    offered = (_blocks(sides[1], "candidates", candidate_blocks).withColumn("part", F.col("candidates_block") % parts)
               .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))))
    found = (offered.join(asked, ["size", "query_block", "part"])
             .select(F.concat_ws("/", "size", "query_block", "part").alias("query_block"), "queries", "candidates")
             .mapInArrow(_search(k), "query_id long, candidate_id long, score long"))
    # Each part has sent k candidates a query at most.
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "candidate_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.candidate_id").alias("candidate_id"), (-F.col("hit.below")).alias("score"))
