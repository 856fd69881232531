"""Regression tree that minimises absolute errors: leaves predict medians.

MLlib's trees minimise squared errors.  Here the error of every candidate split is
computed on the executors, for any number of distinct labels, and the driver gets one
row per tree node.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.profiling import exact_quantiles
from tessera.session import ensure_checkpoint_dir, shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WANTED = ["_node", "_f", "_range", "split", "side", "n", "total", "n_before", "total_before"]
_WANTED_TYPE = "_node int, _f int, _range int, split int, side int, n long, total double, n_before long, total_before double"


@dataclass
class MedianTree:
    """A fitted tree; node k has the children 2k (value <= threshold) and 2k + 1 (others and nulls)."""
    features: list[str]
    splits: dict[int, tuple[int, float]] = field(default_factory=dict)  # node -> (feature index, threshold)
    values: dict[int, float] = field(default_factory=dict)              # leaf -> median

    def node_expression(self, node: int = 1) -> Column:
        if node not in self.splits:
            return F.lit(node)
        feature, threshold = self.splits[node]
        return F.when(F.col(self.features[feature]) <= F.lit(threshold), self.node_expression(2 * node)) \
                .otherwise(self.node_expression(2 * node + 1))

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        medians = F.create_map(*[F.lit(x) for pair in self.values.items() for x in pair])
        return df.withColumn(out, F.element_at(medians, self.node_expression()))


def _median_ranges(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
    """For each side of each split of one node by one feature, the label range that holds its median.

    Split -1 leaves the node whole.
    """
    ranges, row = np.unique(sums["_range"], return_inverse=True)
    counts = np.zeros((len(ranges), sums["_b"].max() + 1), np.int64)
    totals = np.zeros(counts.shape)
    counts[row, sums["_b"]], totals[row, sums["_b"]] = sums["n"], sums["total"]
    found = []
    for split in range(-1, counts.shape[1] - 1):
        for side, part in enumerate((slice(0, split + 1), slice(split + 1, None))):
            count, total = counts[:, part].sum(axis=1), totals[:, part].sum(axis=1)
            upto, n = count.cumsum(), int(count.sum())
            if n:
                at = int(np.searchsorted(upto, (n - 1) // 2, side="right"))
                found.append((*key, ranges[at], split, side, n, total.sum(), upto[at] - count[at], total[:at].sum()))
    return pd.DataFrame(found, columns=_WANTED)


def _absolute_errors(key: tuple, cells: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
    """Summed distances from the median, for the sides whose median lies in this label range."""
    cells = cells.sort_values("_y")
    label, bins, count = cells["_y"].to_numpy(), cells["_b"].to_numpy(), cells["c"].to_numpy()
    errors = []
    for side in wanted.itertuples():
        inside = count * ((bins > side.split) if side.side else (bins <= side.split))
        upto = side.n_before + inside.cumsum()
        at = int(np.searchsorted(upto, (side.n - 1) // 2, side="right"))
        below = side.total_before + (inside[:at + 1] * label[:at + 1]).sum()
        errors.append(side.total - 2 * below + label[at] * (2 * upto[at] - side.n))
    return pd.DataFrame({"_node": key[0], "_f": key[1], "split": wanted["split"], "n": wanted["n"], "error": errors})


def _best_splits(cells: DataFrame, min_leaf: int) -> DataFrame:
    """The split of each node with the least error: ``_node`` and ``best`` (error, feature, bin), null if none helps."""
    sums = cells.groupBy("_node", "_f", "_range", "_b").agg(F.sum("c").alias("n"), F.sum(F.col("c") * F.col("_y")).alias("total"))
    wanted = sums.groupBy("_node", "_f").applyInPandas(_median_ranges, _WANTED_TYPE).checkpoint()
    keys = ["_node", "_f", "_range"]
    errors = (cells.join(wanted.select(keys).distinct(), keys, "left_semi").groupBy(keys)
              .cogroup(wanted.groupBy(keys)).applyInPandas(_absolute_errors, "_node int, _f int, split int, n long, error double"))
    splits = errors.groupBy("_node", "_f", "split").agg(F.sum("error").alias("error"), F.min("n").alias("least"))
    whole = F.min(F.when(F.col("split") < 0, F.col("error")))
    best = F.min(F.when((F.col("split") >= 0) & (F.col("least") >= min_leaf), F.struct("error", "_f", "split")))
    return (splits.groupBy("_node").agg(whole.alias("whole"), best.alias("best"))
            # Sums of many labels differ in their last digits.
            .select("_node", F.when(F.col("best.error") < F.col("whole") - 1e-9 * F.greatest(F.lit(1.0), "whole"), F.col("best")).alias("best")))


def fit_median_tree(df: DataFrame, features: Sequence[str], label: str, max_depth: int,
                    min_leaf: int, bins: int = 32, ranges: int | None = None) -> MedianTree:
    """Fit a tree level by level; splits lie at quantiles of the features, at most ``bins`` - 1 each.

    Rows are counted by node, feature, bin and label.  The labels are cut into ``ranges``
    ranges, one per shuffle partition by default: totals of whole ranges tell which of them
    holds a side's median, and only that one is looked at closely.  Rows without a label are
    left out; of splits with equal errors the first feature's lowest is taken.
    """
    spark, features = df.sparkSession, list(features)
    ensure_checkpoint_dir(spark)
    rows = df.select(*features, F.col(label).cast("double").alias("_y")).where(F.col("_y").isNotNull() & ~F.isnan("_y"))
    edges = [sorted(set(found)) for found in rows.approxQuantile(features, [i / bins for i in range(1, bins)], 0.001)]
    ranges = ranges or shuffle_partitions(spark)
    cuts = rows.approxQuantile("_y", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    cuts = sorted({cut for cut in cuts if math.isfinite(cut)})

    def bin_of(name: str, at: list[float]) -> Column:
        above = F.size(F.filter(F.array(*[F.lit(edge) for edge in at]).cast("array<double>"), lambda edge: edge < F.col(name)))
        return F.when(F.col(name).isNull(), len(at)).otherwise(above)

    binned = rows.withColumn("_bins", F.array(*[bin_of(name, at) for name, at in zip(features, edges)]))
    if cuts:
        binned = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_y", outputCol="_range").transform(binned)
    else:
        binned = binned.withColumn("_range", F.lit(0))
    binned = binned.withColumn("_range", F.col("_range").cast("int")).checkpoint()

    tree, nodes = MedianTree(features), [1]
    for _ in range(max_depth):
        if not nodes:
            break
        cells = (binned.withColumn("_node", tree.node_expression()).where(F.col("_node").isin(nodes))
                 .select("_node", "_range", "_y", F.posexplode("_bins").alias("_f", "_b"))
                 .groupBy("_node", "_f", "_range", "_b", "_y").agg(F.count(F.lit(1)).alias("c")).checkpoint())
        found = {row["_node"]: row["best"] for row in _best_splits(cells, min_leaf).collect() if row["best"]}
        tree.splits |= {node: (best["_f"], edges[best["_f"]][best["split"]]) for node, best in found.items()}
        nodes = [child for node in sorted(found) for child in (2 * node, 2 * node + 1)]
    leaves = exact_quantiles(binned.withColumn("_leaf", tree.node_expression()), ["_leaf"], "_y", [0.5])
    tree.values = {row["_leaf"]: row["q0"] for row in leaves.collect()}
    return tree
