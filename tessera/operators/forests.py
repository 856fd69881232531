"""Search for the settings of a random forest, with all forests grown together.

Settings say how many trees a forest has, how deep they are, how many rows a node needs to
be split, and what share of rows each tree draws.  Only the last one changes how a tree
grows.  All others say where it ends: a shallower tree is the top of a deeper one, and a
smaller forest is the first part of a larger one.  So for each share and fold, one forest is
grown as far as any candidate needs, and every candidate reads its own forest off it.

Rows are binned once, and equal rows become one with a count.  Every level of all trees then
takes one pass: tasks sum labels by node, feature and bin over their rows, and one row for each
open node comes back with its best split.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The passes run inside Python workers; ship this module by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1 << 14
CHUNK_TREES = 32


class Candidate(NamedTuple):
    """Settings of a forest; nodes of fewer than `min_split` drawn rows stay leaves."""

    trees: int
    depth: int
    min_split: int
    sample: float


class _Chunk(NamedTuple):
    """Trees that draw the same share of the same folds; ``first`` is the number of the first one, and of its root."""

    sample: float
    fold: int
    first: int
    root: int
    trees: int


class _Block(NamedTuple):
    """Binned rows (features in columns), with their labels, counts and folds."""

    bins: np.ndarray
    label: np.ndarray
    count: np.ndarray
    fold: np.ndarray

    def part(self, rows: np.ndarray) -> _Block:
        return _Block(*(x[rows] for x in self))

    def drawn(self, chunk: _Chunk, seed: int) -> np.ndarray:
        """How often each tree draws each row; a row that stands for several is drawn for each of them."""
        rng = np.random.default_rng([seed, int(chunk.sample * 1e6), chunk.fold, chunk.first, crc32(self.bins.tobytes()), crc32(self.label.tobytes())])
        return rng.poisson(chunk.sample * self.count, (chunk.trees, len(self.count)))


class _Nodes:
    """Nodes of all trees.  ``child`` is the left child's number (the right one follows), 0 for leaves."""

    def __init__(self, roots: int):
        self.child, self.feature, self.cut = (np.zeros(roots, t) for t in (np.int32, np.int16, np.int16))
        self.weight, self.value = np.zeros(roots), np.zeros(roots)
        self.tree = self.open = np.arange(roots)

    def split(self, found: pa.Table) -> None:
        """Take in the best splits of the open nodes; their children are open next."""
        node, feature, cut, weight, total, left, left_total = (c.to_numpy() for c in found.sort_by("node").columns)
        self.weight[node], self.value[node] = weight, total / np.maximum(weight, 1)
        cut_up = feature >= 0
        node, left, left_total = node[cut_up], left[cut_up], left_total[cut_up]
        right, right_total = weight[cut_up] - left, total[cut_up] - left_total
        self.child[node] = len(self.child) + 2 * np.arange(len(node))
        self.feature[node], self.cut[node] = feature[cut_up], cut[cut_up]
        self.open = len(self.child) + np.arange(2 * len(node))
        self.tree = np.append(self.tree, np.repeat(self.tree[node], 2))
        more = np.zeros(2 * len(node), np.int32)
        self.child, self.feature, self.cut = (np.append(x, more).astype(x.dtype) for x in (self.child, self.feature, self.cut))
        self.weight = np.append(self.weight, np.stack([left, right], axis=1))
        self.value = np.append(self.value, np.stack([left_total / left, right_total / right], axis=1) if len(node) else [])

    def step(self, node: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """One step down for each tree (row) and row of data (column); leaves stay."""
        child = self.child[node]
        right = bins[np.arange(len(bins)), self.feature[node]] > self.cut[node]
        return np.where(child > 0, child + right, node)


def _blocks(batches: Iterator[pa.RecordBatch], features: int) -> dict[int, list[_Block]]:
    """A task's blocks by the share of trees that it works on."""
    out: dict[int, list[_Block]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            table = np.frombuffer(row["data"]).reshape(features + 3, -1)
            out.setdefault(row["share"], []).append(_Block(table[3:].T.astype(np.uint8), table[0], table[1], table[2].astype(np.int64)))
    return out


def _best_splits(sums: np.ndarray, nodes: np.ndarray, min_split: int) -> pa.RecordBatch:
    """Best split of each node by squared error, from weights and labels summed by node, feature and bin."""
    left = sums.cumsum(axis=2)
    total = left[:, :1, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0]) - total[..., 1] ** 2 / total[..., 0]
    gain = np.where((left[..., 0] > 0) & (right[..., 0] > 0), gain, 0).reshape(len(nodes), -1)
    best = gain.argmax(axis=1)
    each = np.arange(len(nodes))
    weight, label = total[:, 0, 0].T
    good = (gain[each, best] > 1e-9 * np.maximum(np.abs(label), 1)) & (weight >= min_split)
    feature, cut = np.divmod(best, sums.shape[2])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, np.where(good, feature, -1), cut, weight, label, *left[each, feature, cut].T)],
                                      names=["node", "feature", "cut", "weight", "total", "left", "left_total"])


_SPLITS = "node long, feature long, cut long, weight double, total double, left double, left_total double"


def _grow(units: DataFrame, whole: bool, nodes: _Nodes, chunks: list[_Chunk], depth: int, features: int, bins: int, shares: int,
          min_split: int, seed: int) -> None:
    """Split all open nodes, at `depth`.  With `whole`, one task sees all rows for its trees."""
    rank = np.full(len(nodes.child), -1)
    rank[nodes.open] = np.arange(len(nodes.open))
    # Children follow the order of their parents, so those of a chunk's trees are neighbours.
    begins = np.searchsorted(nodes.tree[nodes.open], [c.root for c in chunks] + [chunks[-1].root + chunks[-1].trees])
    shared = units.sparkSession.sparkContext.broadcast((nodes, rank, begins))

    def best(sums: np.ndarray, number: int) -> pa.RecordBatch:
        nodes, _, begins = shared.value
        return _best_splits(sums.reshape(-1, features, bins, 2), nodes.open[begins[number]:begins[number + 1]], min_split)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, rank, begins = shared.value
        for share, blocks in _blocks(batches, features).items():
            for number in range(share, len(chunks), shares):
                chunk, size = chunks[number], (begins[number + 1] - begins[number]) * features * bins
                if not size:
                    continue
                sums = np.zeros((size, 2))
                for block in blocks:
                    own = block.part(block.fold != chunk.fold)
                    weight = own.drawn(chunk, seed)
                    at = np.repeat(np.arange(chunk.root, chunk.root + chunk.trees)[:, None], len(own.count), axis=1)
                    for _ in range(depth):
                        at = nodes.step(at, own.bins)
                    slot = rank[at]
                    trees, rows = np.nonzero((slot >= 0) & (weight > 0))
                    slot, weight = slot[trees, rows] - begins[number], weight[trees, rows]
                    for f in range(features):
                        key = (slot * features + f) * bins + own.bins[rows, f]
                        sums[:, 0] += np.bincount(key, weight, size)
                        sums[:, 1] += np.bincount(key, weight * own.label[rows], size)
                yield best(sums, number) if whole else pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sums.tobytes()])], names=["chunk", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(part) for part in parts.column("sums").to_pylist())
        return pa.Table.from_batches([best(sums, parts.column("chunk")[0].as_py())])

    found = (units.mapInArrow(run, _SPLITS) if whole else
             units.mapInArrow(run, "chunk long, sums binary").groupBy("chunk").applyInArrow(add, _SPLITS))
    nodes.split(found.toArrow())
    shared.destroy()


def _held_out_errors(units: DataFrame, nodes: _Nodes, chunks: list[_Chunk], candidates: Sequence[Candidate], features: int, shares: int) -> DataFrame:
    """Summed squared error and rows of each candidate over each fold that its trees haven't seen."""
    shared = units.sparkSession.sparkContext.broadcast(nodes)

    def predicted(chunk: _Chunk, candidate: Candidate, block: _Block) -> np.ndarray:
        """Sum of the predictions of those trees of a chunk that belong to a candidate."""
        nodes, trees = shared.value, min(chunk.trees, candidate.trees - chunk.first)
        at = np.repeat(np.arange(chunk.root, chunk.root + trees)[:, None], len(block.count), axis=1)
        for _ in range(candidate.depth):
            at = np.where(nodes.weight[at] >= candidate.min_split, nodes.step(at, block.bins), at)
        return nodes.value[at].sum(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, number in enumerate(batch.column("block").to_pylist()):
                (share, (block,)), = _blocks([batch.slice(at, 1)], features).items()
                sums = np.zeros((len(candidates), len(block.count)))
                for chunk in chunks[share::shares]:
                    rows = np.flatnonzero(block.fold == chunk.fold)
                    for c, candidate in enumerate(candidates):
                        if candidate.sample == chunk.sample and candidate.trees > chunk.first:
                            sums[c, rows] += predicted(chunk, candidate, block.part(rows))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sums.tobytes()]), pa.array([np.stack(block[1:]).tobytes()])],
                                                 names=["block", "sums", "rows"])

    def judge(parts: pa.Table) -> pa.Table:
        label, count, fold = np.frombuffer(parts.column("rows")[0].as_py()).reshape(3, -1)
        sums = sum(np.frombuffer(part) for part in parts.column("sums").to_pylist()).reshape(len(candidates), -1)
        errors = count * (sums / np.array([[c.trees] for c in candidates]) - label) ** 2
        folds = np.unique(fold)
        out = [(c, int(f), errors[c, fold == f].sum(), count[fold == f].sum()) for c in range(len(candidates)) for f in folds]
        return pa.table(dict(zip(("candidate", "fold", "error", "rows"), map(list, zip(*out)))))

    judged = units.mapInArrow(run, "block long, sums binary, rows binary").groupBy("block").applyInArrow(judge, "candidate long, fold long, error double, rows double")
    return judged.groupBy("candidate", "fold").agg(F.sum("error").alias("error"), F.sum("rows").alias("rows"))


def _binned(df: DataFrame, features: Sequence[str], label: str, folds: int, bins: int) -> DataFrame:
    """Binned rows, each with its fold and the number of rows that it stands for."""
    edges = df.approxQuantile(list(features), [i / bins for i in range(1, bins)], 0.001)

    def bin_of(name: str, own: list[float]) -> Column:
        # Null is below all edges.
        return F.size(F.filter(F.array(*map(F.lit, sorted(set(own)))).cast("array<double>"), lambda e: e < F.col(name))).cast("double")

    fold = F.pmod(F.xxhash64(*features, label), F.lit(folds)).cast("double")
    rows = df.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("y"), fold.alias("fold"),
                                                     *(bin_of(f, own).alias(f"b{i}") for i, (f, own) in enumerate(zip(features, edges))))
    return rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("n")).select("y", "n", "fold", *(f"b{i}" for i in range(len(features))))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array([np.stack([c.to_numpy() for c in part.columns]).tobytes()])], names=["data"])


def cross_validate(df: DataFrame, features: Sequence[str], label: str, candidates: Sequence[Candidate], folds: int = 5,
                   seed: int = 42, bins: int = 32) -> list[float | None]:
    """Mean over the folds of each candidate's squared error on rows that its forest hasn't seen.

    Labels that are null take no part; rows equal in all features and the label share a fold.
    Without rows in two folds at least, there is nothing to measure and errors are None.
    """
    blocks = _binned(df, features, label, folds, bins).mapInArrow(_pack, "data binary").withColumn("block", F.monotonically_increasing_id()).checkpoint()
    count, cores = blocks.count(), df.sparkSession.sparkContext.defaultParallelism
    # Few blocks leave cores idle, so their trees are shared out as well.
    shares = -(-2 * cores // count) if 0 < count < cores else 1
    units = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).repartition(max(1, min(count * shares, 4 * cores)), "block", "share").checkpoint()

    chunks, root, limits = [], 0, {}
    for sample in sorted({c.sample for c in candidates}):
        own = [c for c in candidates if c.sample == sample]
        limits[sample] = max(c.depth for c in own), min(c.min_split for c in own)
        for fold in range(folds):
            for first in range(0, max(c.trees for c in own), CHUNK_TREES):
                trees = min(CHUNK_TREES, max(c.trees for c in own) - first)
                chunks.append(_Chunk(sample, fold, first, root, trees))
                root += trees
    nodes = _Nodes(root)
    for depth in range(max(depth for depth, _ in limits.values())):
        if len(nodes.open):
            _grow(units, count == 1, nodes, chunks, depth, len(features), bins, shares, min(least for _, least in limits.values()), seed)
    errors: dict[int, list[float]] = {}
    for row in _held_out_errors(units, nodes, chunks, candidates, len(features), shares).collect():
        errors.setdefault(row.candidate, []).append(row.error / row.rows)
    return [sum(errors[c]) / len(errors[c]) if len(errors.get(c, ())) > 1 else None for c in range(len(candidates))]


def random_search(df: DataFrame, features: Sequence[str], label: str, n_iter: int = 30, folds: int = 5, seed: int = 42) -> DataFrame:
    """Random settings of a forest regressor, ranked by cross-validated squared error.

    Drawn from 50 to 499 trees, depths of 3 to 9, 20 to 60 rows for a split, and half, three
    quarters or all of the rows for each tree.
    """
    rng = random.Random(seed)
    candidates = [Candidate(rng.randint(50, 499), rng.randint(3, 9), rng.randint(20, 60), rng.choice([0.5, 0.75, 1.0])) for _ in range(n_iter)]
    errors = cross_validate(df, features, label, candidates, folds, seed)
    out = df.sparkSession.createDataFrame(
        [(i, *candidate, error) for i, (candidate, error) in enumerate(zip(candidates, errors))],
        "candidate int, num_trees int, max_depth int, min_split int, subsampling_rate double, cv_mse double")
    # One row per candidate: the ranking window sees n_iter rows.
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.asc_nulls_last("cv_mse"), "candidate")))
