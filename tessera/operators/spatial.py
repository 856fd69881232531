"""Exact k-nearest-neighbour join on the sphere.

Rows at equal coordinates are one spot: a spot is searched once, and offers no more
than the lowest ids that any result could hold.  Spots become 3-D unit vectors and are
bucketed into cubes of side r (chord length), small enough at first that no cube is
crowded.  Each query looks only at the 27 cubes around its own, and is settled
once at least k candidates lie within chord distance r: the true k nearest are
then all among them, because chord and great-circle distance order points the
same way.  Unsettled queries retry with a larger r (fourfold by default), so
dense areas finish at a small radius (few candidates per query) while sparse
ones widen.  At r >= 2 the 27 cubes cover the whole sphere and every remaining
query is settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import EARTH_RADIUS_MILES, haversine

_OFFSETS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def _unit(df: DataFrame, lat: str, lon: str) -> DataFrame:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumns({"_x": F.cos(la) * F.cos(lo), "_y": F.cos(la) * F.sin(lo), "_z": F.sin(la)})


def _cells(r: float):
    return [F.floor(F.col(c) / F.lit(r)).cast("long") for c in ("_x", "_y", "_z")]


def _start_radius(points: DataFrame, miles: float, growth: float, crowd: int) -> float:
    """The radius, at most ``miles``, whose fullest cube holds up to ``crowd`` points."""
    r = miles / EARTH_RADIUS_MILES
    while r > 1e-9:
        cell = [F.floor(F.col(c) / F.lit(r)).alias(c) for c in ("_px", "_py", "_pz")]
        fullest = points.groupBy(*cell).count().agg(F.max("count")).first()[0] or 0
        if fullest <= crowd:
            break
        r /= growth
    return r


def _nearest(cand: DataFrame, near: int) -> DataFrame:
    """The `near` closest candidates of each spot.  Ranks come before any count of
    candidates, so Spark can drop the farther ones before it moves rows."""
    w = Window.partitionBy("_qlat", "_qlon").orderBy("distance_miles", "_pid")
    return cand.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= near)


def knn_join(queries: DataFrame, points: DataFrame, k: int = 10, query_id: str = "row_id",
             point_id: str = "row_id", lat: str = "latitude", lon: str = "longitude",
             exclude_self: bool = True, start_miles: float = 0.5, growth: float = 4.0, crowd: int = 1000) -> DataFrame:
    """For each query row, its k nearest points by great-circle distance.

    Output: query_id (as ``row_id``), rank 1..k, neighbour_id, distance_miles.
    Ties are broken by neighbour id.  With ``exclude_self`` a point never
    neighbours the query row with the same id (another row at the same spot
    may).  Rows with a null coordinate take no part."""
    near = k + 1 if exclude_self else k  # the row itself may be among them
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    rows = queries.where(located).select(F.col(query_id).alias("row_id"), F.col(lat).alias("_qlat"), F.col(lon).alias("_qlon"))
    spot = Window.partitionBy("_plat", "_plon").orderBy("_pid")
    p = (points.where(located).select(F.col(point_id).alias("_pid"), F.col(lat).alias("_plat"), F.col(lon).alias("_plon"))
         .withColumn("_nth", F.row_number().over(spot)).where(F.col("_nth") <= near))
    p = _unit(p, "_plat", "_plon").select("_pid", "_plat", "_plon", F.col("_x").alias("_px"), F.col("_y").alias("_py"),
                                          F.col("_z").alias("_pz")).checkpoint()
    pending = _unit(rows.select("_qlat", "_qlon").distinct(), "_qlat", "_qlon")
    r = _start_radius(p, start_miles, growth, max(crowd, near))
    settled = None
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
    while True:
        final = r >= 2.0
        qc = pending.select("*", F.explode(offsets).alias("_o"), *[c.alias(f"_c{i}") for i, c in enumerate(_cells(r))])
        qc = qc.select("_qlat", "_qlon", "_x", "_y", "_z", *[(F.col(f"_c{i}") + F.col("_o")[i]).alias(f"_c{i}") for i in range(3)])
        pc = p.select("*", *[F.floor(F.col(c) / F.lit(r)).cast("long").alias(f"_c{i}")
                             for i, c in enumerate(("_px", "_py", "_pz"))])
        cand = qc.join(pc, ["_c0", "_c1", "_c2"])
        chord = F.sqrt(F.pow(F.col("_x") - F.col("_px"), 2) + F.pow(F.col("_y") - F.col("_py"), 2)
                       + F.pow(F.col("_z") - F.col("_pz"), 2))
        if not final:
            cand = cand.where(chord <= F.lit(r))
        cand = cand.withColumn("distance_miles", haversine("_qlat", "_qlon", "_plat", "_plon"))
        ranked = _nearest(cand.select("_qlat", "_qlon", "_pid", "distance_miles"), near)
        if not final:
            ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_qlat", "_qlon"))).where(F.col("_n") >= near)
        done = ranked.select("_qlat", "_qlon", F.col("_pid").alias("neighbour_id"), "distance_miles").checkpoint()
        settled = done if settled is None else settled.unionByName(done)
        if final:
            break
        pending = pending.join(done.select("_qlat", "_qlon").distinct(), ["_qlat", "_qlon"], "left_anti").checkpoint()
        if pending.isEmpty():
            break
        r = min(r * growth, 2.0)
    found = rows.join(settled, ["_qlat", "_qlon"])
    if exclude_self:
        found = found.where(F.col("row_id") != F.col("neighbour_id"))
    rank = F.row_number().over(Window.partitionBy("row_id").orderBy("distance_miles", "neighbour_id"))
    return found.select("row_id", rank.alias("rank"), "neighbour_id", "distance_miles").where(F.col("rank") <= k)


def neighbour_summary(pairs: DataFrame, points: DataFrame, cols: list[str], point_id: str = "row_id") -> DataFrame:
    """Per query row: mean, interpolated median, population deviation, min and
    max of each column over its neighbours, plus mean and least distance.
    Each group holds at most k rows, so the median is taken in place."""
    vals = points.select(F.col(point_id).alias("neighbour_id"), *cols)
    j = pairs.join(vals, "neighbour_id")
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"nn_{c}_mean"), F.median(c).cast("double").alias(f"nn_{c}_median"),
                 F.stddev_pop(c).alias(f"nn_{c}_std"), F.min(c).cast("double").alias(f"nn_{c}_min"),
                 F.max(c).cast("double").alias(f"nn_{c}_max")]
    aggs += [F.avg("distance_miles").alias("nn_mean_dist"), F.min("distance_miles").alias("nn_min_dist")]
    return j.groupBy("row_id").agg(*aggs)
