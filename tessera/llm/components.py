"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _point_to_lowest(near: DataFrame) -> DataFrame:
    """(node, other, low): the smallest node that a node sees, itself included, beside each of its links."""
    low = near.groupBy("node").agg(F.min("other").alias("low")).checkpoint()
    return near.join(low, "node").withColumn("low", F.least("node", "low"))


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node, as its smallest node.

    `links` has the columns ``a`` and ``b`` of one orderable type; the result has
    ``node`` and ``component``.  In turns, all larger and all smaller neighbours of a
    node are linked to the smallest node it sees instead.  That keeps components and
    ends, after few rounds even for long chains, with a star around each smallest
    node.  Every round writes its links to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_point_to_lowest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct().checkpoint())
        seen = _point_to_lowest(larger)
        links = (seen.select("node", F.col("low").alias("other"))
                 .unionByName(seen.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other")))
                 .distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = now
