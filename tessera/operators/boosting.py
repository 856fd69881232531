"""Gradient-boosted regression trees for tables of any number of rows.

Values are binned once, and rows are packed into blocks.  For each level of a tree, tasks sum
what is left to explain by node and bin over their blocks.  The driver picks the splits from
these sums, whose size depends on features and bins but not on rows.  Indicators of which a row
has at most one (as one-hot columns) are binned together, so many levels cost no more than one column.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The passes run inside Python workers; ship this module by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
BLOCK_ROWS = 1 << 14
#: Up to this many rows, one task grows all trees.
TASK_ROWS = 1 << 16
#: Trees after which the rows' residuals are written anew.
TREES_AT_ONCE = 8
_BLOCKS = "block long, bins binary, residual binary"


class Settings(NamedTuple):
    trees: int
    depth: int
    step: float
    sample: float
    min_instances: int
    seed: int


class Tree(NamedTuple):
    """A complete binary tree, level by level.  Nodes of column -1 send all rows to the left."""

    column: np.ndarray
    cut: np.ndarray
    value: np.ndarray


class _Block(NamedTuple):
    """Binned columns of some rows, the common column of all indicators last, and what is left to explain."""

    number: int
    bins: np.ndarray
    residual: np.ndarray


def _place(tree: Tree, bins: np.ndarray, depth: int, node: int = 0) -> np.ndarray:
    """Which of the nodes `depth` levels below a node each row reaches, counted from the left."""
    if depth == 0:
        return np.zeros(bins.shape[1], np.uint16)
    column, cut = int(tree.column[node]), int(tree.cut[node])
    left = _place(tree, bins, depth - 1, 2 * node + 1)
    if column < 0:
        return left
    goes = bins[column] == cut if column == len(bins) - 1 else bins[column] > cut
    right = _place(tree, bins, depth - 1, 2 * node + 2) | np.uint16(1 << depth - 1)
    # Picks by bits: several times as fast as np.where.
    return left ^ ((left ^ right) & -goes.astype(np.uint16))


def _explained(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    out = np.zeros(bins.shape[1])
    for tree in trees:
        out += tree.value[_place(tree, bins, len(tree.value).bit_length() - 1)]
    return out


def _sums(block: _Block, number: int, tree: Tree, depth: int, levels: int, settings: Settings) -> np.ndarray:
    """Rows and residuals of a block by column, node and bin; rows that the tree doesn't draw have a node of their own."""
    nodes = 1 << depth
    drawn = np.random.default_rng([settings.seed, number, block.number]).random(len(block.residual), np.float32) < settings.sample
    at = np.where(drawn, _place(tree, block.bins, depth), nodes).astype(np.intp)
    begins, out = {width: at * width for width in (BINS, levels)}, []
    for column, width in zip(block.bins, [BINS] * (len(block.bins) - 1) + [levels]):
        key = begins[width] + column
        out += [np.bincount(key, minlength=(nodes + 1) * width), np.bincount(key, block.residual, (nodes + 1) * width)]
    return np.concatenate(out)


def _split(tree: Tree, depth: int, sums: np.ndarray, levels: int, settings: Settings) -> bool:
    """Split the nodes of one level where that lowers the squared error; False if there are none."""
    nodes = 1 << depth
    cells, common = np.split(sums, [len(sums) - 2 * (nodes + 1) * levels])
    common = common.reshape(2, nodes + 1, levels)[:, :-1]
    total = common.sum(axis=2, keepdims=True)
    below = cells.reshape(-1, 2, nodes + 1, BINS)[:, :, :-1].cumsum(axis=3).transpose(1, 2, 0, 3).reshape(2, nodes, -1)
    left = np.concatenate([below, total - common[:, :, 1:]], axis=2)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = total[1] ** 2 / total[0]
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole
        least = max(settings.min_instances, 1)
        gain = np.where((left[0] >= least) & (right[0] >= least) & (gain > 1e-9 * whole), gain, 0)
    if depth == 0:
        tree.value[:] = total[1, 0, 0] / max(total[0, 0, 0], 1)
    best = gain.argmax(axis=1) if gain.shape[1] else np.zeros(nodes, int)
    span, found = len(tree.value) >> depth, False
    for node in range(nodes if gain.shape[1] else 0):
        at = best[node]
        if gain[node, at] > 0:
            found = True
            cut = divmod(at, BINS) if at < below.shape[2] else (below.shape[2] // BINS, at - below.shape[2] + 1)
            tree.column[nodes - 1 + node], tree.cut[nodes - 1 + node] = cut
            middle = node * span + span // 2
            tree.value[node * span:middle] = left[1, node, at] / left[0, node, at]
            tree.value[middle:(node + 1) * span] = right[1, node, at] / right[0, node, at]
    return found


def _boost(total: Callable[[int, Tree, int], np.ndarray], done: Callable[[Tree], None], levels: int, settings: Settings) -> list[Tree]:
    """Grow all trees from the sums that `total` takes over all rows; `done` hears of each finished tree."""
    trees = []
    for number in range(settings.trees):
        inner = (1 << settings.depth) - 1
        tree = Tree(np.full(inner, -1), np.zeros(inner, int), np.zeros(inner + 1))
        for depth in range(settings.depth):
            if not _split(tree, depth, total(number, tree, depth), levels, settings):
                break
        # The first tree counts in full.  Later ones follow the gradient of the squared error, twice the residual.
        tree.value[:] *= 2 * settings.step if number else 1
        trees.append(tree)
        done(tree)
    return trees


def _blocks(batches: Iterator[pa.RecordBatch], columns: int, kind: str) -> Iterator[_Block]:
    for batch in batches:
        for number, bins, residual in zip(*batch.columns):
            yield _Block(number.as_py(), np.frombuffer(bins.as_buffer(), kind).reshape(columns, -1), np.frombuffer(residual.as_buffer()))


def _boost_in_task(blocks: DataFrame, columns: int, kind: str, levels: int, settings: Settings) -> list[Tree]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(_blocks(batches, columns, kind))
        if not held:
            return
        # Small blocks of one task are joined, in the order of their numbers.
        held.sort(key=lambda b: b.number)
        block = _Block(0, np.concatenate([b.bins for b in held], axis=1), np.concatenate([b.residual for b in held]))

        def done(tree: Tree) -> None:
            block.residual[:] -= _explained([tree], block.bins)

        trees = _boost(lambda number, tree, depth: _sums(block, number, tree, depth, levels, settings), done, levels, settings)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(trees)))] + [pa.array([x.tolist() for x in part]) for part in zip(*trees)], names=["number", *Tree._fields])

    grown = blocks.coalesce(1).mapInArrow(run, "number long, column array<long>, cut array<long>, value array<double>").collect()
    return [Tree(*map(np.array, row[1:])) for row in sorted(grown)]


def _boost_in_passes(blocks: DataFrame, columns: int, kind: str, levels: int, settings: Settings) -> list[Tree]:
    pending: list[Tree] = []

    def total(number: int, tree: Tree, depth: int) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [0]
            for block in _blocks(batches, columns, kind):
                block = block._replace(residual=block.residual - _explained(pending, block.bins))
                sums[0] = sums[0] + _sums(block, number, tree, depth, levels, settings)
            if not np.isscalar(sums[0]):
                yield pa.RecordBatch.from_arrays([pa.array([sums[0].tobytes()])], names=["sums"])

        return sum(np.frombuffer(row.sums) for row in blocks.mapInArrow(run, "sums binary").collect())

    def done(tree: Tree) -> None:
        nonlocal blocks
        pending.append(tree)
        if len(pending) == TREES_AT_ONCE:
            def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for b in _blocks(batches, columns, kind):
                    yield _packed(b.number, b.bins, b.residual - _explained(pending, b.bins))

            blocks = blocks.mapInArrow(advance, _BLOCKS).checkpoint()
            pending.clear()

    return _boost(total, done, levels, settings)


def _packed(number: int, bins: np.ndarray, residual: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([bins.tobytes()], pa.binary()), pa.array([residual.tobytes()], pa.binary())],
                                      names=["block", "bins", "residual"])


# ----------------------------------------------------------------- binning --

def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`").cast("double")


def _inputs(numeric: Sequence[str], indicators: Sequence[str]) -> list[Column]:
    """Numeric columns, and the number of the indicator that is 1 (0 if there is none)."""
    which = F.coalesce(F.array_position(F.array(*map(_named, indicators)), F.lit(1.0)), F.lit(0)) if indicators else F.lit(0)
    return [*(F.coalesce(_named(c), F.lit(float("nan"))).alias(f"c{i}") for i, c in enumerate(numeric)), which.cast("double").alias("which")]


def _binned(values: Sequence[np.ndarray], edges: Sequence[Sequence[float]], kind: str) -> np.ndarray:
    """Each column's number of edges below the value; missing values are above all."""
    return np.stack([*(np.searchsorted(e, v) for e, v in zip(edges, values)), values[-1]]).astype(kind)


def _edges(rows: DataFrame, columns: Sequence[str]) -> list[list[float]]:
    """Where each column is cut: between all values if they are few, else at quantiles."""
    if not columns:
        return []
    known = [F.when(~F.isnan(c), F.col(c)) for c in columns]
    kinds = rows.agg(*(F.approx_count_distinct(c) for c in known)).first()
    few = [c for c, n in zip(columns, kinds) if n <= 2 * BINS]
    values = rows.agg(F.lit(0).alias("_"), *(F.array_sort(F.collect_set(F.when(~F.isnan(c), F.col(c)))).alias(c) for c in few)).first()
    few = {c: values[c] for c in few if len(values[c]) <= BINS}
    many = [c for c in columns if c not in few]
    quantiles = dict(zip(many, rows.approxQuantile(many, [i / BINS for i in range(1, BINS)], 0.001))) if many else {}
    return [[(a + b) / 2 for a, b in zip(few[c], few[c][1:])] if c in few else sorted(set(quantiles[c])) for c in columns]


# ------------------------------------------------------------------- model --

class BoostedTrees(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees, saved and loaded as any stage of a pipeline.  A row's prediction is the sum over all trees."""

    indicators = Param(Params._dummy(), "indicators", "0/1 columns of which a row has at most one")
    edges = Param(Params._dummy(), "edges", "where each input column is cut into bins")
    trees = Param(Params._dummy(), "trees", "columns, cuts and leaf values of each tree")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric, indicators, edges = self.getInputCols(), self.getOrDefault("indicators"), self.getOrDefault("edges")
        trees = [Tree(*map(np.array, tree)) for tree in self.getOrDefault("trees")]
        kind = _kind(len(indicators) + 1)

        @F.pandas_udf("double")
        def predict(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(_explained(trees, _binned(rows.to_numpy(np.float64).T, edges, kind)))

        return dataset.withColumn(self.getPredictionCol(), predict(F.struct(*_inputs(numeric, indicators))))


def _kind(levels: int) -> str:
    return np.min_scalar_type(max(levels, BINS)).name


def fit_boosted_trees(df: DataFrame, features: Sequence[str], label: str, settings: Settings, exclusive: Sequence[str] = ()) -> BoostedTrees:
    """Fit trees by squared error.  `exclusive` names the features that are 0/1 columns of which a row has at most one."""
    indicators = [f for f in features if f in set(exclusive)]
    numeric = [f for f in features if f not in set(exclusive)]
    rows = df.where(F.col(label).isNotNull()).select(*_inputs(numeric, indicators), F.col(label).cast("double").alias("label")).checkpoint()
    count, levels = rows.count(), len(indicators) + 1
    if not count:
        raise ValueError("no rows to fit trees on")
    edges, kind = _edges(rows, [f"c{i}" for i in range(len(numeric))]), _kind(levels)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                *values, own = (c.to_numpy(zero_copy_only=False) for c in batch.slice(at, BLOCK_ROWS).columns)
                yield _packed(0, _binned(values, edges, kind), own)

    blocks = rows.mapInArrow(pack, _BLOCKS).withColumn("block", F.monotonically_increasing_id())
    if count > TASK_ROWS:
        blocks = blocks.repartition(max(df.sparkSession.sparkContext.defaultParallelism, count >> 20))
    boost = _boost_in_task if count <= TASK_ROWS else _boost_in_passes
    trees = boost(blocks.checkpoint(), len(numeric) + 1, kind, levels, settings)
    model = BoostedTrees()
    return model._set(inputCols=numeric, indicators=indicators, edges=edges, trees=[[part.tolist() for part in tree] for tree in trees])
