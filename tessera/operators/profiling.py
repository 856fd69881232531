"""Data-quality checks and column statistics.

Quantiles here are exact (linear interpolation between order statistics, as
pandas and DuckDB's quantile_cont compute them) without gathering any group's
values into one task: see :func:`exact_quantiles`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tessera.session import ensure_checkpoint_dir, shuffle_partitions

# Parts of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _null_safe_on(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column | None:
    if not keys:
        return None
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; ``right`` keeps only its
    non-key columns."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(r, cond, how).drop(*[f"_rk_{k}" for k in keys])


def exact_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                    ranges: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``col`` per group of ``keys``.

    Output: keys, ``n`` (non-null values) and one double column ``q{i}`` per
    probability; groups without values have no row.  Rows are first counted per
    distinct value, so repeated values collapse before the shuffle.  The counts
    are cut into ``ranges`` ranges of (keys, value), one per shuffle partition by
    default.  Running totals over whole ranges tell which of them hold a wanted
    rank, and only those are ranked.  A hot group is spread over many ranges."""
    keys, spark = list(keys), df.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (df.select(*keys, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
              .repartitionByRange(ranges or shuffle_partitions(spark), *keys, "_v")
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size")).select(
        *keys, "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), "_size",
        F.sum("_size").over(group).alias("n"))
    pos = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    totals = totals.withColumn("_ranks", F.array_distinct(F.array(*[r(x) for x in pos for r in (F.floor, F.ceil)])))
    holds = lambda first, size: F.exists("_ranks", lambda r: (r >= first) & (r < first + size))
    ranked = _join_keys(counts, totals.where(holds(F.col("_before"), F.col("_size"))), [*keys, "_range"]).withColumn(
        "_first", F.col("_before") - F.col("_c") + F.sum("_c").over(Window.partitionBy(*keys, "_range").orderBy("_v")))
    picked = (ranked.where(holds(F.col("_first"), F.col("_c"))).groupBy(*keys, "n")
              .agg(F.collect_list(F.struct("_first", "_c", "_v")).alias("_picked")))

    def value_at(rank: Column) -> Column:
        return F.filter("_picked", lambda x: (x["_first"] <= rank) & (rank < x["_first"] + x["_c"]))[0]["_v"]

    return picked.select(*keys, "n", *[
        (value_at(F.floor(x)) + (x - F.floor(x)) * (value_at(F.ceil(x)) - value_at(F.floor(x)))).alias(f"q{i}")
        for i, x in enumerate(pos)])


def _stacked(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per row and column: ``column_name`` and the ``value`` as a double."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row per column: ``column_name``, n and q0.. over the whole table, with
    n 0 and nulls for a column without values.  All columns share one scan."""
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    found = exact_quantiles(_stacked(df, cols), ["column_name"], "value", probs)
    return names.join(found, "column_name", "left").na.fill(0, ["n"])


def quantile_values(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact interpolated quantiles of a column as Python floats."""
    row = column_quantiles(df, [col], probs).first()
    return [row[f"q{i}"] for i in range(len(probs))]


def quantiles_long(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row per (column_name, probability)."""
    return column_quantiles(df, cols, probs).select("column_name", F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("probability"), F.col(f"q{i}").alias("value")) for i, p in enumerate(probs)])))


def box_stats_by(df: DataFrame, key: str, col: str, whis: float = 1.5) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers (extreme values inside the
    fences), outliers strictly outside them and the count of negatives."""
    keys = [key]
    q = exact_quantiles(df, keys, col, [0.25, 0.5, 0.75]).select(
        *keys, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    v = df.select(*keys, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    j = _join_keys(v, q, keys)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - whis * iqr, F.col("q3") + whis * iqr
    inside = (F.col("_v") >= lo) & (F.col("_v") <= hi)
    agg = j.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
        F.count_if(F.col("_v") < 0).alias("negative"))
    return agg


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies strictly more than k IQRs outside the quartiles;
    nulls never qualify.  The fences become literals, so the filter can reach
    the scan."""
    q1, q3 = quantile_values(df, col, [0.25, 0.75])
    if q1 is None:
        return df.limit(0)
    iqr = q3 - q1
    return df.where((F.col(col) < F.lit(q1 - k * iqr)) | (F.col(col) > F.lit(q3 + k * iqr)))


def zscore_outliers(df: DataFrame, col: str, z: float = 3.0) -> DataFrame:
    """Rows strictly more than z sample deviations from the mean, with their
    z-score; none when the deviation is 0 or undefined."""
    s = df.agg(F.avg(col).alias("mu"), F.stddev_samp(col).alias("sd")).first()
    if s["sd"] is None or not s["sd"] > 0:
        return df.limit(0).withColumn("z", F.lit(None).cast("double"))
    mu, sd = float(s["mu"]), float(s["sd"])
    return (df.where(F.abs(F.col(col) - F.lit(mu)) > F.lit(z * sd))
              .withColumn("z", (F.col(col) - F.lit(mu)) / F.lit(sd)))


def group_stats(df: DataFrame, key: str, col: str, places: int = 0) -> DataFrame:
    """Per group: mean, median, min, max, count and sample deviation of
    ``col``, rounded half-even; groups without values keep nulls."""
    basic = df.groupBy(key).agg(F.avg(col).alias("mean"), F.min(col).alias("min"),
                                F.max(col).alias("max"), F.count(col).alias("count"),
                                F.stddev_samp(col).alias("std"))
    med = exact_quantiles(df, [key], col, [0.5]).select(key, F.col("q0").alias("median"))
    j = _join_keys(basic, med, [key], "left")
    r = lambda c: F.bround(F.col(c), places).cast("double").alias(c)
    return j.select(key, r("mean"), r("median"), r("min"), r("max"), "count", r("std"))


def ranked_group_mean(df: DataFrame, key: str, col: str, name: str = "mean") -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(col).alias(name))
              .orderBy(F.desc_nulls_last(name), key))


def describe(df: DataFrame, cols: Sequence[str], percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, percentiles and max per column; one
    scan for the quantiles and one for the rest, however many columns there are."""
    basic = _stacked(df, cols).groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return column_quantiles(df, cols, percentiles).join(basic, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
        *[F.col(f"q{i}").alias(f"p{int(round(p * 100))}") for i, p in enumerate(percentiles)], "max")


def missing_rates(df: DataFrame, places: int = 2) -> DataFrame:
    """Null count and percent per column (one pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns]))
        .alias("r"))
    return stacked.select("r.column_name", "r.missing",
                          F.bround(100.0 * F.col("r.missing") / F.col("_rows"), places).alias("missing_percent"))


def null_pattern(cols: Sequence[str]) -> Column:
    return F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])


def missing_patterns(df: DataFrame) -> DataFrame:
    """Rows per pattern of nulls ('1' null, '0' present) across all columns."""
    total = df.count()
    pats = df.groupBy(null_pattern(df.columns).alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))
    return pats.select("pattern", "rows", (F.col("rows") / F.lit(max(total, 1))).alias("share"))


def correlation_pairs(df: DataFrame, cols: Sequence[str], name_a: str = "column_a",
                      name_b: str = "column_b") -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, in
    one aggregate pass; null with fewer than two rows or a constant side."""
    pairs = [(a, b) for a in cols for b in cols]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs.append(F.struct(F.lit(a).alias(name_a), F.lit(b).alias(name_b),
                             F.corr(x, y).alias("correlation")).alias(f"p{i}"))
    row = df.agg(*aggs)
    out = row.select(F.explode(F.array(*[F.col(f"p{i}") for i in range(len(pairs))])).alias("r")).select("r.*")
    return out.withColumn("correlation", F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")))


def partly_missing_columns(df: DataFrame) -> list[str]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
                 F.count(F.lit(1)).alias("_t")).first()
    return [c for i, c in enumerate(df.columns) if 0 < row[f"n{i}"] < row["_t"]]


def missing_together(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """How many rows lack both columns, for every pair of ``cols``.

    Each partition multiplies its matrix of null flags with itself, so a partition sends
    one number per pair, whatever patterns its rows have."""
    p = len(cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((p, p))
        for batch in batches:
            flags = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            both += flags.T @ flags
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(p * p)), pa.array(both.ravel().astype(np.int64))], names=["pair", "rows"])

    flags = df.select(*(F.col(c).isNull().alias(f"c{i}") for i, c in enumerate(cols)))
    sums = flags.mapInArrow(run, "pair long, rows long").groupBy("pair").agg(F.sum("rows").alias("rows")).collect()
    out = np.zeros(p * p)
    for r in sums:
        out[r.pair] = r.rows
    return out.reshape(p, p)


def missing_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of the null indicators of the partly missing columns.

    Indicators are 0 or 1, so it follows from how many rows lack both columns of a pair."""
    cols = partly_missing_columns(df)
    rows = []
    if cols:
        total, both = df.count(), missing_together(df, cols)
        ones = both.diagonal()
        spread = np.sqrt(ones * (total - ones))
        # Both sides are whole numbers, so equal columns correlate with exactly 1.
        corr = (total * both - np.outer(ones, ones)) / np.outer(spread, spread)
        rows = [(a, b, 1.0 if i == j else float(corr[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, correlation double")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, rows, nulls, distinct non-null values and,
    for numeric columns, min, max and mean.

    Distinct values are counted column by column: a task then groups the values of one
    column, not a wide row for each value of every column."""
    fields = df.schema.fields
    columns = [df.select(F.col(f"`{f.name}`").alias("v")).distinct().agg(F.lit(i).alias("i"), F.count("v").alias("n"))
               for i, f in enumerate(fields)]
    distinct = reduce(DataFrame.unionAll, columns).agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("_distinct"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
        aggs.append(F.count_if(c.isNull()).alias(f"m{i}"))
        if numeric:
            aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"),
                     F.avg(c).alias(f"mu{i}")]
        else:
            aggs += [F.lit(None).cast("double").alias(n) for n in (f"lo{i}", f"hi{i}", f"mu{i}")]
    row = df.agg(*aggs).crossJoin(distinct)
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("row_count"), F.col(f"m{i}").alias("missing"),
                        F.col("_distinct")[i].alias("distinct_values"), F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"), F.col(f"mu{i}").alias("mean_value"))
               for i, f in enumerate(fields)]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of each column as text, null included."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
        .alias("r")).select("r.*")
    return stacked.distinct()


def histogram(df: DataFrame, col: str, bins: int = 10, scale: str = "raw") -> DataFrame:
    """Equal-width counts over [min, max]; the maximum falls in the last bin and
    empty bins count 0.  ``scale='log'`` bins log1p of values above -1."""
    v = F.col(col).cast("double")
    if scale == "log":
        vals = df.where(v > -1).select(F.log1p(v).alias("_v"))
    else:
        vals = df.where(v.isNotNull()).select(v.alias("_v"))
    vals = vals.where(~F.isnan("_v"))
    rng = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if rng["lo"] is None:
        return grid.select(F.lit(scale).alias("scale"), "bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins
    bin_of = (F.lit(1) if hi == lo else
              F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)))
    counts = vals.select(bin_of.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, "bin", "left")
            .select(F.lit(scale).alias("scale"), "bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid of
    ``points``.  Every partition sums its own values' kernels at each grid point
    (Arrow batches, NumPy), so the data is never brought together: only
    ``points`` partial sums per partition are shuffled."""
    v = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    s = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"),
              F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, value double, density double"
    if not s["n"] or s["sd"] is None or s["sd"] == 0:
        return spark.createDataFrame([], schema)
    n, h = int(s["n"]), float(s["sd"]) * int(s["n"]) ** -0.2
    g0, g1 = float(s["lo"]) - 3 * h, float(s["hi"]) + 3 * h

    def partial_sums(batches):
        import numpy as np
        import pandas as pd
        grid = np.linspace(g0, g1, points)
        acc = np.zeros(points)
        for b in batches:
            x = b["x"].to_numpy()
            for start in range(0, len(x), 4096):
                chunk = x[start:start + 4096]
                acc += np.exp(-0.5 * ((grid[:, None] - chunk[None, :]) / h) ** 2).sum(axis=1)
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "s": acc})

    sums = v.mapInPandas(partial_sums, "point int, s double").groupBy("point").agg(F.sum("s").alias("s"))
    step = (g1 - g0) / (points - 1)
    return sums.select("point", (F.lit(g0) + F.col("point") * F.lit(step)).alias("value"),
                       (F.col("s") / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density")).orderBy("point")


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution: the regularized upper
    incomplete gamma Q(dof/2, x/2), by its series below a+1 and its continued
    fraction above."""
    if dof <= 0:
        return float("nan")
    a, z = dof / 2.0, x / 2.0
    if z <= 0:
        return 1.0
    log_pre = -z + a * math.log(z) - math.lgamma(a)
    if z < a + 1:
        term, total, n = 1.0 / a, 1.0 / a, a
        for _ in range(10000):
            n += 1
            term *= z / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_pre))
    tiny = 1e-300
    b = z + 1 - a
    c, d = 1 / tiny, 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(log_pre) * h


def little_mcar(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Little's test that values are missing completely at random.

    One pass gives the available-case means and the pairwise-complete sample
    covariances.  Another averages the rows of each null pattern, and executors turn
    the patterns into their terms of the statistic, so that only sums reach the driver."""
    p = len(cols)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}")
                   for i, j in pairs]).first()
    mu = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(p)], dtype=float)
    S = np.full((p, p), np.nan)
    for i, j in pairs:
        v = row[f"c{i}_{j}"]
        S[i, j] = S[j, i] = np.nan if v is None else v
    known_columns = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in cols])
    means = df.groupBy(known_columns.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c).cast("double") for c in cols]).alias("means")).where(F.col("pattern").contains("1"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d2, observed = [], []
            for r in batch.to_pylist():
                idx = [i for i, flag in enumerate(r["pattern"]) if flag == "1"]
                diff = np.array([r["means"][i] for i in idx]) - mu[idx]
                d2.append(r["n"] * float(diff @ np.linalg.pinv(S[np.ix_(idx, idx)]) @ diff))
                observed.append(len(idx))
            yield pa.RecordBatch.from_arrays([pa.array(d2, pa.float64()), pa.array(observed, pa.int64())], names=["d2", "observed"])

    d2, known = means.mapInArrow(terms, "d2 double, observed long").agg(F.sum("d2"), F.sum("observed")).first()
    d2, dof = d2 or 0.0, (known or 0) - p
    spark = df.sparkSession
    pval = chi2_sf(d2, dof) if dof > 0 else None
    return spark.createDataFrame([(float(d2), int(dof), pval)], "d2 double, dof int, p_value double")


def explore_column(df: DataFrame, col: str) -> DataFrame:
    """Category shares for text and boolean columns; count, mean, deviation,
    quartiles and extremes for numeric ones."""
    from tessera.operators.relational import value_counts
    dtype = df.schema[col].dataType
    if isinstance(dtype, NumericType) and not isinstance(dtype, BooleanType):
        return describe(df, [col])
    return value_counts(df, col)
