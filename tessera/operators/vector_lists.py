"""Exact cosine search that leaves out what can't be among the nearest.

Vectors are dealt out to lists, each around a centre.  On the unit sphere angles obey the
triangle inequality: no vector of a list is closer to a query than the list's centre is, less the
angle from the centre to the list's farthest vector.  A query first searches the lists nearest to
it.  Its k-th best hit then rules out every list whose bound stays below, and only the others
are compared in a second round.  No list is skipped that could hold a hit, so results equal
those of a full comparison; how much is skipped depends on how clustered the vectors are.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.kmeans import fit_many, packed_points

# Comparisons run inside Python workers; ship this module by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIST_ROWS = 4096
MOST_LISTS = 1024
#: Rows of a block at most, and pairs whose similarity a task holds at a time.
MOST_ROWS = 1 << 16
CELLS = 1 << 20


@dataclass
class Lists:
    """For each list its centre (a unit vector), the greatest angle to one of its vectors, and its rows."""

    centres: np.ndarray
    reach: np.ndarray
    rows: np.ndarray


def unit_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``id`` and ``vector`` of length 1; rows without a direction (null, zero or not finite) take no part."""
    v = F.col(vec_col).cast("array<double>")
    length = F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    rows = df.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), length.alias("length"))
    return rows.where("length > 0 and length < double('inf')").select("id", F.transform("v", lambda x: x / F.col("length")).alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centres.T, -1, 1))


def fit_centres(vectors: DataFrame, list_rows: int = LIST_ROWS, seed: int = 42) -> np.ndarray:
    """Centres for lists of about `list_rows` unit vectors; beyond :data:`MOST_LISTS`, lists get longer."""
    count = vectors.count()
    wanted = min(MOST_LISTS, max(1, math.ceil(count / list_rows)))
    # Any centres give exact results, so a few passes will do.
    fits = fit_many(packed_points(vectors, "vector"), [(wanted, seed)], max_passes=5, drawn=2 * wanted) if count else []
    centres = fits[0].centres if fits else np.ones((1, 1))
    length = np.linalg.norm(centres, axis=1, keepdims=True)
    return np.where(length > 1e-12, centres / np.maximum(length, 1e-12), 1 / centres.shape[1] ** 0.5)


def deal_out(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``list``, the nearest centre's number, and the ``angle`` to that centre."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                angles = _angles(_matrix(batch.column("vector")), shared.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(angles.argmin(axis=1).astype(np.int32)), pa.array(angles.min(axis=1))],
                                                 names=["id", "vector", "list", "angle"])

    return vectors.mapInArrow(run, "id long, vector array<double>, list int, angle double")


def summarise(listed: DataFrame) -> DataFrame:
    """Reach and rows of each list; angles are rounded up, so bounds hold despite rounding."""
    return listed.groupBy("list").agg((F.max("angle") + 1e-7).alias("reach"), F.count("*").alias("rows"))


def known_lists(centres: np.ndarray, summary: DataFrame) -> Lists:
    """Lists with what is known of their vectors; `summary` may hold several rows a list."""
    lists = Lists(centres, np.zeros(len(centres)), np.zeros(len(centres), np.int64))
    for row in summary.groupBy("list").agg(F.max("reach").alias("reach"), F.sum("rows").alias("rows")).collect():
        lists.reach[row["list"]], lists.rows[row["list"]] = row["reach"], row["rows"]
    return lists


def _regions(lists: Lists, block_rows: int) -> np.ndarray:
    """The region of each list: consecutive lists that hold about `block_rows` rows together."""
    _, region = np.unique((np.cumsum(lists.rows) - lists.rows) // block_rows, return_inverse=True)
    return region.astype(np.int32)


def _open(queries: DataFrame, lists: Lists, region: np.ndarray, enough: int) -> DataFrame:
    """The ``lists`` that each query compares, with one row and one copy of its vector for each region:
    without ``bar`` the nearest lists that hold `enough` rows, otherwise all others that may hold something
    as similar as ``bar``."""
    shared = queries.sparkSession.sparkContext.broadcast((lists.centres, lists.reach, lists.rows, region))
    again = "bar" in queries.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, reach, held, region = shared.value
        for batch in batches:
            if not len(batch):
                continue
            angles = _angles(_matrix(batch.column("vector")), centres)
            order = np.argsort(np.where(held > 0, angles, np.inf), axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            chosen = np.zeros(angles.shape, bool)
            np.put_along_axis(chosen, order, before < enough, axis=1)
            if again:
                best = np.cos(np.maximum(angles - reach - 1e-7, 0))
                chosen = ~chosen & (best >= batch.column("bar").to_numpy()[:, None] - 1e-9)
            chosen &= held > 0
            for number in np.unique(region):
                members = np.flatnonzero(region == number).astype(np.int32)
                query = np.flatnonzero(chosen[:, members].any(axis=1))
                own = chosen[np.ix_(query, members)]
                ends = np.append(0, own.sum(axis=1).cumsum()).astype(np.int32)
                opened = pa.ListArray.from_arrays(pa.array(ends), pa.array(members[np.nonzero(own)[1]]))
                take = pa.array(query)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(take), batch.column("vector").take(take),
                                                  pa.array(np.full(len(query), number, np.int32)), opened], names=["id", "vector", "region", "lists"])

    return queries.mapInArrow(run, "id long, vector array<double>, region int, lists array<int>")


def _first(hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best `k` hits (query, row, similarity) of each query, ties to the smaller row."""
    query, row, similarity = (np.concatenate(column) for column in zip(*hits))
    order = np.lexsort((row, -similarity, query))
    ranked = query[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
    return query[order], row[order], similarity[order]


def _compare(opened: DataFrame, placed: DataFrame, k: int, exclude_self: bool, block_rows: int) -> DataFrame:
    """The best k of each block of a region for each query that opened lists there."""
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(rows):
            rows = rows.sort_by("list")
            vectors, others = _matrix(rows.column("vector")), rows.column("id").to_numpy()
            numbers, begins = np.unique(rows.column("list").to_numpy(), return_index=True)
            ends = np.append(begins[1:], len(rows))
            # Few queries at a time, so that memory depends on the longest list only.
            step = max(1, CELLS // int((ends - begins).max()))
            for at in range(0, len(queries), step):
                part = queries.slice(at, step)
                asking, own = _matrix(part.column("vector")), part.column("id").to_numpy()
                lists = part.column("lists").combine_chunks()
                asks, wanted = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
                hits = []
                for number, begin, end in zip(numbers, begins, ends):
                    query = asks[wanted == number]
                    if not len(query):
                        continue
                    similar = asking[query] @ vectors[begin:end].T
                    if exclude_self:
                        similar[own[query][:, None] == others[begin:end]] = -np.inf
                    bar = np.partition(similar, end - begin - k, axis=1)[:, [end - begin - k]] if end - begin > k else -np.inf
                    which, hit = np.nonzero((similar >= bar) & (similar > -np.inf))
                    hits.append(_first([(own[query[which]], others[begin + hit], similar[which, hit])], k))
                if hits:
                    out.append(_first(hits, k))
        return pa.table(dict(zip(("qid", "cid", "similarity"), map(np.concatenate, zip(*out)))))

    # Regions with a long list and regions that many queries open are cut into blocks; one row for each region is broadcast.
    blocks = [F.broadcast(rows.groupBy("region").agg(F.greatest(F.lit(1), F.round(F.count("*") / block_rows)).cast("int").alias(name)))
              for rows, name in ((opened, "query_blocks"), (placed, "row_blocks"))]
    sides = []
    for rows, own, other in ((opened, "query_block", "row_block"), (placed, "row_block", "query_block")):
        sized = rows.join(blocks[0], "region").join(blocks[1], "region")
        sides.append(sized.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                     .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                     .select(*rows.columns, "query_block", "row_block").groupBy("region", "query_block", "row_block"))
    return sides[0].cogroup(sides[1]).applyInArrow(best, "qid long, cid long, similarity double")


def search_lists(queries: DataFrame, listed: DataFrame, lists: Lists, k: int, exclude_self: bool = False,
                 block_rows: int | None = None) -> tuple[DataFrame, float]:
    """Exact `k` nearest rows of each query: ``qid, rank, cid, similarity``, ties to the smaller id.

    `queries` and `listed` hold unit vectors (:func:`unit_vectors`, :func:`deal_out`).  With
    `exclude_self`, rows with the query's id are no hits.  Also returns the share of all pairs that was
    compared.

    Vectors move once for each block of `block_rows` rows that they are compared with.  By default there
    are as many blocks as cores, so what moves grows with the rows, until blocks reach :data:`MOST_ROWS`.
    """
    spark, total = queries.sparkSession, int(lists.rows.sum())
    if block_rows is None:
        block_rows = min(MOST_ROWS, max(LIST_ROWS, math.ceil(total / spark.sparkContext.defaultParallelism)))
    region = _regions(lists, block_rows)
    places = spark.createDataFrame(list(enumerate(region.tolist())), "list int, region int")
    placed = listed.join(F.broadcast(places), "list").select("id", "vector", "list", "region")
    queries = queries.checkpoint()
    near = _open(queries, lists, region, k + exclude_self)
    first = _compare(near, placed, k, exclude_self, block_rows).checkpoint()
    # Fewer hits than k rule nothing out.
    bars = first.groupBy("qid").agg(F.sort_array(F.collect_list("similarity"), asc=False).alias("s")).select(
        F.col("qid").alias("id"), F.when(F.size("s") >= k, F.get("s", F.lit(k - 1))).otherwise(-2.0).alias("bar"))
    waiting = queries.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(-2.0))).checkpoint()
    # What is opened holds many copies of the vectors; finding it again costs less than keeping it.
    far = _open(waiting, lists, region, k + exclude_self)
    hits = first.unionByName(_compare(far, placed, k, exclude_self, block_rows))
    opened = near.select("lists").unionByName(far.select("lists")).select(F.explode("lists").alias("list")).groupBy("list").count().collect()
    pairs = queries.count() * total
    compared = sum(row["count"] * int(lists.rows[row["list"]]) for row in opened)
    rank = F.row_number().over(Window.partitionBy("qid").orderBy(F.desc("similarity"), "cid"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("qid", "rank", "cid", "similarity"), compared / pairs if pairs else 0.0


def similar_rows(df: DataFrame, id_col: str, vec_col: str, k: int, list_rows: int = LIST_ROWS) -> tuple[DataFrame, float]:
    """The `k` most similar other rows of each row, and the share of pairs that was compared."""
    vectors = unit_vectors(df, id_col, vec_col).checkpoint()
    centres = fit_centres(vectors, list_rows)
    listed = deal_out(vectors, centres).checkpoint()
    return search_lists(vectors, listed, known_lists(centres, summarise(listed)), k, exclude_self=True)
