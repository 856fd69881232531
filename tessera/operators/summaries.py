"""Quantiles from stored summaries.

A summary (a KLL sketch) takes the place of a group's values: it is built in one pass, has a
size that hardly grows with the group, and merges with others.  Coarser groups are so rolled
up from finer ones without going back to the rows.  A quantile is a value of the group whose
rank is off by a quarter of a percent or so at the default size; exact quantiles are in
:mod:`tessera.operators.profiling`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 2000


def summarise_values(df: DataFrame, keys: Sequence[str], value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary per group: ``keys``, ``values`` (how many there are; null ones don't count) and ``sketch``."""
    known = df.where(F.col(value).isNotNull())
    return known.groupBy(*keys).agg(F.count("*").alias("values"), F.kll_sketch_agg_double(F.col(value).cast("double"), size).alias("sketch"))


def merge_summaries(summaries: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """Summaries of coarser groups, or with no keys that of everything."""
    merged = summaries.groupBy(*keys).agg(F.sum("values").alias("values"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    return merged.where(F.col("values") > 0)


def summary_quantiles(summaries: DataFrame, probs: Sequence[float]) -> DataFrame:
    """A row per summary and probability, with the ``quantile`` in place of the sketch."""
    each = F.posexplode(F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, probs))))
    rows = summaries.select(*(c for c in summaries.columns if c != "sketch"), each.alias("_at", "quantile"))
    return rows.withColumn("probability", F.element_at(F.array(*map(F.lit, probs)), F.col("_at") + 1)).drop("_at")
