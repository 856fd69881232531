"""General relational operators: gap-free numbering, latest version per key,
deduplication, counts and top-k.

None of these funnels all rows through one task.  Gap-free numbering in
particular avoids an unpartitioned window: rows are range-bucketed on the
leading sort key, each bucket is numbered by a partitioned window, and the
bucket offsets come from a table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, NumericType, TimestampNTZType,
                               TimestampType)

from tessera.session import shuffle_partitions


def _sortable_double(df: DataFrame, name: str) -> Column | None:
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        return F.col(name).cast("double")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("double")
    return None


def range_buckets(df: DataFrame, key: str, buckets: int | None = None,
                  rel_error: float = 0.001, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``: a range bucket of ``key`` such that the buckets are in
    key order and rows with equal keys share a bucket.  Boundaries are
    approximate quantiles (of ``bounds_from[key]`` when given, a cheaper table
    with a similar key distribution), so buckets are of similar size."""
    spark = df.sparkSession
    n = buckets or shuffle_partitions(spark)
    as_double = _sortable_double(df, key)
    if as_double is not None:
        source = bounds_from if bounds_from is not None else df
        probe = source.select(_sortable_double(source, key).alias("_k"))
        probs = [i / n for i in range(1, n)]
        bounds = sorted(set(probe.approxQuantile("_k", probs, rel_error))) if probs else []
        splits = [-float("inf"), *bounds, float("inf")]
        keyed = df.withColumn("_k", F.coalesce(as_double, F.lit(-float("inf"))))
        if len(splits) < 3:
            return keyed.withColumn("_bucket", F.lit(0)).drop("_k")
        out = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket",
                         handleInvalid="keep").transform(keyed)
        return out.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_k")
    # Non-numeric keys: boundaries from a bounded sample of distinct keys.
    sample = (df.select(key).where(F.col(key).isNotNull())
                .sample(fraction=min(1.0, 50.0 * n / max(df.count(), 1)), seed=17)
                .distinct().orderBy(key).collect())
    keys = [r[0] for r in sample]
    step = max(1, len(keys) // n)
    bounds = keys[step::step]
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    arr = F.array(*[F.lit(b) for b in bounds])
    bucket = F.when(F.col(key).isNull(), F.lit(0)).otherwise(
        F.size(F.filter(arr, lambda b: b <= F.col(key))))
    return df.withColumn("_bucket", bucket.cast("int"))


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str,
                start: int = 1, buckets: int | None = None,
                bounds_from: DataFrame | None = None) -> DataFrame:
    """Gap-free numbers ``start .. start+n-1`` in the given total order.

    The first ``order_by`` entry must be a column name; it drives the range
    buckets.  Cost: one pass for bucket boundaries, one aggregate of per-bucket
    counts (a table of ``buckets`` rows, broadcast back) and a window
    partitioned by bucket."""
    lead = order_by[0]
    if not isinstance(lead, str):
        raise TypeError("the leading sort key must be a column name")
    bucketed = range_buckets(df, lead, buckets, bounds_from=bounds_from)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the window below runs over at most `buckets` rows.
    offsets = counts.select(
        "_bucket",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    numbered = (bucketed.join(F.broadcast(offsets), "_bucket")
                .withColumn(name, (F.row_number().over(within) + F.col("_offset")
                                   + F.lit(start - 1)).cast("long")))
    return numbered.drop("_bucket", "_offset")


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.  Rows equal
    in key and version are taken to be copies.  Written as a struct max so the
    map side pre-aggregates before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c != version_col]
    latest = F.max(F.struct(F.col(version_col), *[F.col(c) for c in rest])).alias("_r")
    return (df.groupBy(*keys).agg(latest)
              .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [version_col, *rest]])
              .select(*df.columns))


def drop_duplicate_rows(df: DataFrame, id_col: str | None = None,
                        ignore: Sequence[str] = ()) -> DataFrame:
    """Whole-row deduplication.  With ``id_col`` rows are compared on every
    column except the id and ``ignore``; each group keeps its smallest id and
    reports ``copies``.  Null compares equal to null, as grouping does."""
    if id_col is None:
        return df.dropDuplicates()
    cols = [c for c in df.columns if c != id_col and c not in ignore]
    return df.groupBy(*cols).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def value_counts(df: DataFrame, col: str, places: int = 2) -> DataFrame:
    """Count per non-null value and its percent of all rows (nulls count in
    the denominator), most frequent first."""
    total = df.count()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return (counts.select(col, "count", F.bround(100.0 * F.col("count") / F.lit(max(total, 1)), places)
                          .alias("percent"))
            .orderBy(F.desc("count"), col))


def top_k(df: DataFrame, by: str | Column, key: str, k: int = 10, bottom: bool = False) -> DataFrame:
    """The k rows highest (or lowest) in ``by``, ties by ``key``, with rank."""
    measure = F.col(by) if isinstance(by, str) else by
    order = [measure.asc() if bottom else measure.desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_row(df: DataFrame, score: str, order_by: Sequence[str]) -> DataFrame:
    return df.orderBy(F.desc(score), *order_by).limit(1)


def union_all(*dfs: DataFrame, origin: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by column name; optionally tags rows with their input's name."""
    out = None
    for i, df in enumerate(dfs):
        if origin is not None:
            df = df.withColumn(origin, F.lit(names[i] if names else str(i)))
        out = df if out is None else out.unionByName(df)
    return out


def join_group_stat(df: DataFrame, keys: Sequence[str], agg: Column, name: str) -> DataFrame:
    """Attach a per-group aggregate to each row via an aggregate and join (one
    shuffle of the grouped side, partial aggregation before it)."""
    stats = df.groupBy(*keys).agg(agg.alias(name))
    return df.join(stats, list(keys), "left")


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], assignments: dict[str, str],
                pick: str) -> DataFrame:
    """UPDATE ... FROM: set target columns from a matching source row.  The
    source is first reduced to one row per key (the row with the smallest
    ``pick``), so the result keeps every target row exactly once; unmatched
    rows keep their values."""
    srcs = list(assignments.values())
    one = (source.groupBy(*on)
                 .agg(F.min(F.struct(F.col(pick).alias("_pick"),
                                     *[F.col(s).alias(f"_v{i}") for i, s in enumerate(srcs)])).alias("_u")))
    j = target.join(one, list(on), "left")
    out = j.withColumns({t: F.when(F.col("_u").isNotNull(), F.col(f"_u._v{i}")).otherwise(F.col(t)) if t in target.columns
                         else F.col(f"_u._v{i}") for i, t in enumerate(assignments)})
    return out.select(*target.columns, *[t for t in assignments if t not in target.columns])
