"""Cleaning, imputation, encoding, binning, scaling and seeded splits.

Learned state (medians, caps, levels, scaling constants) is small and is
fitted once, then applied as literals or through a join, so fitting on one
table and applying to another is always possible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.profiling import exact_quantiles, quantile_values
from tessera.operators.relational import number_rows


class MissingColumns(ValueError):
    """Required input columns are absent."""


def require_columns(df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Select the required columns, then the optional ones present, matching
    names without regard to case; raise naming any missing required column."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in by_lower]
    if missing:
        raise MissingColumns(f"missing required columns: {', '.join(missing)}")
    cols = [F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in required]
    cols += [F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in optional if c.lower() in by_lower]
    return df.select(*cols)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def group_medians(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Exact median of ``col`` per non-null key combination."""
    keyed = df.where(F.col(col).isNotNull())
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return exact_quantiles(keyed, keys, col, [0.5]).select(*keys, F.col("q0").alias("_fill"))


def impute_from(df: DataFrame, col: str, keys: Sequence[str], fills: DataFrame,
                flag: str | None = None) -> DataFrame:
    """Fill nulls of ``col`` from a per-group table ``keys + _fill``."""
    j = df.join(fills, list(keys), "left")
    if flag:
        j = j.withColumn(flag, F.col(col).isNull() & F.col("_fill").isNotNull())
    out = j.withColumn(col, F.coalesce(F.col(col), F.col("_fill")))
    return out.select(*df.columns, *([flag] if flag else []))


def impute_group_median(df: DataFrame, col: str, keys: Sequence[str], flag: str | None = None,
                        drop_unfilled: bool = True) -> DataFrame:
    out = impute_from(df, col, keys, group_medians(df, col, keys), flag)
    return out.where(F.col(col).isNotNull()) if drop_unfilled else out


def impute_group_mean(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Fill nulls of ``col`` with the mean of its group; null keys get no fill."""
    means = df.where(F.col(col).isNotNull())
    for k in keys:
        means = means.where(F.col(k).isNotNull())
    means = means.groupBy(*keys).agg(F.avg(col).alias("_fill"))
    return impute_from(df, col, keys, means)


def cap_value(df: DataFrame, col: str, q: float = 0.99) -> float | None:
    return quantile_values(df, col, [q])[0]


def apply_cap(df: DataFrame, col: str, cap: float | None, name: str | None = None) -> DataFrame:
    """Clip ``col`` above at ``cap``; nulls stay null."""
    c = F.col(col)
    capped = c if cap is None else F.when(c > F.lit(cap), F.lit(cap)).otherwise(c)
    return df.withColumn(name or col, capped)


def null_shares(df: DataFrame) -> DataFrame:
    row = df.agg(F.count(F.lit(1)).alias("_t"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                                                 for i, c in enumerate(df.columns)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(f"n{i}") / F.col("_t")).alias("null_share"))
        for i, c in enumerate(df.columns)])).alias("r")).select("r.*")


def drop_sparse_columns(df: DataFrame, max_missing: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """(report of null share and kept flag per column, table without the
    columns whose null share exceeds ``max_missing``)."""
    report = null_shares(df).withColumn("kept", F.col("null_share") <= max_missing)
    dropped = [r["column_name"] for r in report.where(~F.col("kept")).collect()]
    return report, df.drop(*dropped)


def collapse_rare(df: DataFrame, col: str, min_count: int = 10, other: str = "other",
                  name: str | None = None) -> DataFrame:
    """Values seen fewer than ``min_count`` times become ``other``; nulls stay."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    j = df.join(counts, col, "left")
    return j.withColumn(name or col, F.when(F.col("_cnt") < min_count, F.lit(other)).otherwise(F.col(col))).drop("_cnt")


def factorize_codes(df: DataFrame, col: str, order_by: str) -> DataFrame:
    """Codes 0, 1, 2... for values of ``col`` in order of first appearance
    (smallest ``order_by``).  Returns the mapping ``col, code``."""
    first = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order_by).alias("_first"))
    coded = number_rows(first, ["_first", col], "code", start=0)
    return coded.select(col, F.col("code").cast("int"))


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """Codes 0..m-1 for the distinct non-null values of ``col`` in sorted
    (code point) order.  Returns the mapping ``col, code``."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    return number_rows(values, [col], "code", start=0).select(col, F.col("code").cast("int"))


def one_hot(df: DataFrame, col: str, prefix: str | None = None, levels: Sequence[str] | None = None) -> DataFrame:
    """One 0/1 column per level, none dropped; unseen levels and nulls give all
    zeros.  Levels become columns, so they are collected (one per column)."""
    if levels is None:
        levels = [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]
    prefix = prefix if prefix is not None else f"{col}_"
    return df.withColumns({f"{prefix}{lv}": F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0))
                           for lv in levels})


def bin_edges(c: Column, edges: Sequence[float]) -> Column:
    """Right-closed bins (e0, e1] -> 0, (e1, e2] -> 1, ...; null outside."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > F.lit(edges[i])) & (c <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def quantile_bins(df: DataFrame, col: str, n: int = 3) -> tuple[list[float], Column]:
    """Equal-frequency ordinal bins: edges at the interpolated i/n quantiles;
    bin i for values up to edge i, the last bin above."""
    edges = quantile_values(df, col, [i / n for i in range(1, n)])
    c = F.col(col)
    expr = None
    for i, e in enumerate(edges):
        expr = F.when(c <= F.lit(e), F.lit(i)) if expr is None else expr.when(c <= F.lit(e), F.lit(i))
    expr = (expr.when(c.isNotNull(), F.lit(n - 1)) if expr is not None else F.when(c.isNotNull(), F.lit(0)))
    return edges, expr.cast("int")


def property_features(df: DataFrame) -> DataFrame:
    """Room and location features; area 0 counts as 1 in ratios, the location
    interactions use the raw area."""
    a = F.when(F.col("area") == 0, F.lit(1.0)).otherwise(F.col("area"))
    beds, baths = F.col("beds"), F.col("baths")
    return df.withColumns({
        "beds_per_area": beds / a,
        "baths_per_area": baths / a,
        "rooms": beds + baths,
        "rooms_per_area": (beds + baths) / a,
        "bed_bath_ratio": beds / (baths + 0.1),
        "area_per_bed": a / (beds + 1),
        "lat_area": F.col("latitude") * F.log1p(F.col("area")),
        "lon_area": F.col("longitude") * F.log1p(F.col("area")),
    })


PROPERTY_FEATURES = ["beds_per_area", "baths_per_area", "rooms", "rooms_per_area",
                     "bed_bath_ratio", "area_per_bed", "lat_area", "lon_area"]


@dataclass
class Scaling:
    centre: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)

    def apply(self, df: DataFrame, names: dict[str, str]) -> DataFrame:
        """(x - centre) / scale into ``names[x]``; a zero scale gives 0 and
        nulls stay null."""
        cols = {}
        for c, out in names.items():
            s = self.scale[c]
            value = F.lit(0.0) if not s else (F.col(c) - F.lit(self.centre[c])) / F.lit(s)
            cols[out] = F.when(F.col(c).isNull(), F.lit(None)).otherwise(value).cast("double")
        return df.withColumns(cols)


def fit_standardize(df: DataFrame, cols: Sequence[str]) -> Scaling:
    """Population mean and deviation per column (one pass)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return Scaling({c: row[f"m{i}"] for i, c in enumerate(cols)},
                   {c: row[f"s{i}"] or 0.0 for i, c in enumerate(cols)})


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> Scaling:
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return Scaling({c: row[f"lo{i}"] for i, c in enumerate(cols)},
                   {c: (row[f"hi{i}"] - row[f"lo{i}"]) if row[f"lo{i}"] is not None else 0.0
                    for i, c in enumerate(cols)})


def hash_order(id_col: str, seed: int) -> list[Column]:
    """Seeded pseudo-random order: lowercase hex md5 of 'seed:id', then id.
    The leading 60 bits as a number give range bucketing a numeric key with the
    same order as the text."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return [F.conv(F.substring(h, 1, 15), 16, 10).cast("long"), h, F.col(id_col)]


def split_train_test(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: the first ceil(test_size * n) rows in seeded hash order
    are 'test', the rest 'train'.  Independent of partitioning."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    lead, h, _ = hash_order(id_col, seed)
    keyed = df.withColumns({"_h1": lead, "_h": h})
    ranked = number_rows(keyed, ["_h1", "_h", id_col], "_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") <= n_test, "test").otherwise("train")).drop("_class", "_h1", "_h", "_pos")


def stratified_sizes(counts: dict, test_size: float) -> dict:
    """Share ceil(test_size * n) test rows among classes in proportion to their
    counts, by largest remainder (ties to the smaller class value; rows without
    a label are a class, the smallest)."""
    n = sum(counts.values())
    total = math.ceil(test_size * n)
    exact = {c: total * m / n for c, m in counts.items()}
    sizes = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(sizes.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - sizes[c]), c is not None, 0 if c is None else c))[:left]:
        sizes[c] += 1
    return sizes


def split_stratified(df: DataFrame, id_col: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split that keeps class shares.  Rank within a class comes from
    value ranges (:func:`rank_within`): classes are
    few, and a large class is still spread over many tasks.  Rows without a
    label are a class of their own."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    sizes = stratified_sizes(counts, test_size)
    lead, h, _ = hash_order(id_col, seed)
    keyed = df.withColumns({"_h1": lead, "_h": h, "_class": F.coalesce(F.concat(F.lit("="), F.col(label).cast("string")), F.lit(""))})
    ranked = rank_within(keyed, ["_class"], ["_h1", "_h", id_col], "_pos")
    limit = F.coalesce(*(F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(s)) for c, s in sizes.items()), F.lit(0))
    return ranked.withColumn("split", F.when(F.col("_pos") < limit, "test").otherwise("train")).drop("_class", "_h1", "_h", "_pos")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str,
                buckets: int = 32) -> DataFrame:
    """0-based rank of each row inside its group of ``keys`` in ``order`` (the
    first entry numeric).  Groups are split into value ranges by a bounded
    sketch so no group is ranked in a single task."""
    lead = order[0]
    inner = [i / buckets for i in range(1, buckets)]
    sketch = df.groupBy(*keys).agg(F.percentile_approx(F.col(lead).cast("double"), inner, 10000).alias("_bounds"))
    ranged = df.join(sketch, list(keys)).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(lead).cast("double")))).drop("_bounds")
    counts = ranged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_c")
    return (ranged.join(offsets, [*keys, "_bucket"])
            .withColumn(name, F.col("_off") + F.row_number().over(
                Window.partitionBy(*keys, "_bucket").orderBy(*order)) - 1)
            .drop("_bucket", "_off"))


# ------------------------------------------------------------- listings ----

LISTING_REQUIRED = ["row_id", "unformattedPrice", "beds", "baths", "area", "latitude", "longitude",
                    "addressZipcode"]
LISTING_OPTIONAL = ["has3DModel", "isFeaturedListing", "badgeInfo", "pgapt", "variableDataType"]
LISTING_DROPPED = ["variableDataText", "addressStreet", "addressCity", "hasAdditionalAttributions",
                   "list", "relaxed", "statusText", "brokerName", "detailUrl", "remarks", "scraped_at"]


@dataclass
class ListingCleaning:
    """State fitted by :func:`clean_listings`: the price and area caps."""
    price_cap: float | None
    area_cap: float | None

    def apply_caps(self, df: DataFrame) -> DataFrame:
        return apply_cap(apply_cap(df, "unformattedPrice", self.price_cap), "area", self.area_cap)


def usable_listings(df: DataFrame) -> DataFrame:
    """Listings with a known place and up to nine beds and baths, missing texts named."""
    out = df.where(F.col("addressStreet").isNotNull() & F.col("addressCity").isNotNull()
                   & F.col("addressState").isNotNull() & F.col("latitude").isNotNull()
                   & F.col("longitude").isNotNull())
    out = out.where((F.col("baths") < 10) & (F.col("beds") < 10))
    return fill_constant(out, {"variableDataType": "undisclosed", "variableDataText": "undisclosed",
                               "badgeInfo": "undisclosed", "pgapt": "Undisclosed"})


def clean_listings_steps(df: DataFrame) -> DataFrame:
    """The cleaning recipe up to (not including) the caps."""
    out = usable_listings(df)
    out = impute_group_median(out, "area", ["beds", "baths"])
    out = out.drop(*LISTING_DROPPED)
    deduped = drop_duplicate_keep_first(out, "row_id")
    return deduped.where(F.col("unformattedPrice") != 0).where(F.col("unformattedPrice") > 15000)


def drop_duplicate_keep_first(df: DataFrame, id_col: str) -> DataFrame:
    """Rows equal in every column but ``id_col`` collapse to the smallest id.
    A grouped min (partially aggregated before the shuffle) rather than a
    window, so repeated rows never gather in one task."""
    cols = [c for c in df.columns if c != id_col]
    return df.groupBy(*cols).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def clean_listings(df: DataFrame, price_q: float = 0.99, area_q: float = 0.99) -> tuple[DataFrame, ListingCleaning]:
    """Clean the raw listing scrape; returns the cleaned rows and the fitted caps."""
    # The cleaned rows feed two quantile passes and the output: materialise
    # them once in the checkpoint folder instead of recomputing the recipe.
    base = clean_listings_steps(df).checkpoint()
    state = ListingCleaning(cap_value(base, "unformattedPrice", price_q), cap_value(base, "area", area_q))
    return state.apply_caps(base), state


def recode(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Merge levels: values found in ``mapping`` are replaced, others stay."""
    return df.replace({k: v for k, v in mapping.items()}, subset=[col])


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Convert columns between types; without ``strict`` a value that does not
    convert becomes null instead of failing the job."""
    conv = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.withColumns({c: conv(c, t) for c, t in types.items()})


def sample_rows(df: DataFrame, id_col: str, n: int = 4, seed: int = 42) -> DataFrame:
    """Up to ``n`` rows chosen without replacement in seeded hash order; the
    choice does not depend on partitioning."""
    lead, h, idc = hash_order(id_col, seed)
    return df.orderBy(lead, h, idc).limit(n)


def household_features(df: DataFrame, parents: str = "parch", siblings: str = "sibsp") -> DataFrame:
    """family_size = parents/children + siblings/spouses aboard; alone = 1 when
    that is zero, else 0."""
    size = F.col(parents) + F.col(siblings)
    return df.withColumns({"family_size": size, "alone": F.when(size > 0, 0).otherwise(1)})
