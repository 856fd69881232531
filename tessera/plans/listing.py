"""Property-listing jobs: validation, cleaning, profiling, outliers, encoding,
scaling, splits and spatial neighbours.

Source: ``listing`` (a raw scrape, one row per ``row_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as fe
from tessera.operators import profiling as pr
from tessera.operators.relational import drop_duplicate_rows as _dedupe
from tessera.operators.relational import top_k
from tessera.operators.spatial import knn_join, neighbour_summary
from tessera.session import work_path
from tessera.sources.publish import publish_version
from tessera.sources.tables import read_table

NUMERIC = ["unformattedPrice", "beds", "baths", "area", "latitude", "longitude"]
SCALED = {"beds": "beds", "baths": "baths", "area": "area", "unformattedPrice": "price"}


def _listing(spark, root) -> DataFrame:
    return read_table(spark, root, "listing")


def cleaned_listings(spark: SparkSession, root: str) -> tuple[DataFrame, fe.ListingCleaning]:
    return fe.clean_listings(_listing(spark, root))


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """Clean the scrape, write the cleaned table and record the two caps."""
    df, state = cleaned_listings(spark, root)
    tables = work_path(spark, root, "listing")
    path, _ = publish_version(df, tables, "clean_listings")
    caps = spark.createDataFrame([("unformattedPrice", state.price_cap), ("area", state.area_cap)],
                                 "column_name string, cap double")
    publish_version(caps, tables, "clean_listings_caps")
    return spark.read.parquet(path)


def require_columns(spark: SparkSession, root: str) -> DataFrame:
    return fe.require_columns(_listing(spark, root), fe.LISTING_REQUIRED, fe.LISTING_OPTIONAL)


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root).select("row_id", "beds", "baths", "area")
    return fe.impute_group_median(df, "area", ["beds", "baths"], flag="area_filled").select(
        "row_id", "beds", "baths", "area", "area_filled")


def impute_group_mean(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root).select("row_id", "beds", "area")
    return fe.impute_group_mean(df, "area", ["beds"]).select("row_id", "beds", "area")


def cap_upper(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root).select("row_id", "unformattedPrice")
    cap = fe.cap_value(df, "unformattedPrice", 0.99)
    return fe.apply_cap(df, "unformattedPrice", cap, "price_capped").select("row_id", "price_capped")


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Report null shares, and write the listing table without the columns
    whose share exceeds 0.3."""
    report, kept = fe.drop_sparse_columns(_listing(spark, root), 0.3)
    publish_version(kept, work_path(spark, root, "listing"), "listing_dense")
    return report


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe(_listing(spark, root), "row_id", ignore=["scraped_at"]).select("row_id", "copies")


def collapse_rare(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root).select("row_id", "brokerName")
    return fe.collapse_rare(df, "brokerName", 10, name="broker").select("row_id", "broker")


def factorize(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root).select("row_id", "addressState")
    codes = fe.factorize_codes(df, "addressState", "row_id")
    return (df.join(codes, "addressState", "left")
              .select("row_id", F.coalesce("code", F.lit(-1)).cast("int").alias("state_code")))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    return fe.label_codes(_listing(spark, root), "addressState")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """row_id, one state_<level> column per state level, then the other
    listing columns unchanged."""
    df = _listing(spark, root)
    levels = _levels(df)
    return fe.one_hot(df, "addressState", prefix="state_", levels=levels).select(
        "row_id", *[f"state_{lv}" for lv in levels], *[c for c in df.columns if c != "row_id"])


def _levels(df: DataFrame) -> list[str]:
    return [r[0] for r in df.where(F.col("addressState").isNotNull()).select("addressState")
            .distinct().orderBy("addressState").collect()]


def bin_edges(spark: SparkSession, root: str) -> DataFrame:
    return _listing(spark, root).select("row_id", fe.bin_edges(F.col("beds"), [-1, 0, 1, 2, 11]).alias("beds_bin"))


def bin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root)
    _, expr = fe.quantile_bins(df, "area", 3)
    return df.select("row_id", expr.alias("area_bin"))


def property_features(spark: SparkSession, root: str) -> DataFrame:
    df, _ = cleaned_listings(spark, root)
    return fe.property_features(df).select("row_id", *fe.PROPERTY_FEATURES)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root)
    sc = fe.fit_standardize(df, list(SCALED))
    return sc.apply(df, {c: f"{n}_z" for c, n in SCALED.items()}).select(
        "row_id", *[f"{n}_z" for n in SCALED.values()])


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root)
    sc = fe.fit_minmax(df, list(SCALED))
    return sc.apply(df, {c: f"{n}_s" for c, n in SCALED.items()}).select(
        "row_id", *[f"{n}_s" for n in SCALED.values()])


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    return fe.split_train_test(_listing(spark, root).select("row_id"), "row_id", 0.2, 42)


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    return fe.split_stratified(labels, "doc_id", "quality", 0.2, 42).select("doc_id", "quality", "split")


def spatial_knn_join(spark: SparkSession, root: str) -> DataFrame:
    pts = _listing(spark, root).select("row_id", "latitude", "longitude")
    return knn_join(pts, pts, k=10)


def neighbour_features(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour summaries from the ten nearest training listings, by the split
    of all listings; training rows exclude themselves, test rows do not (their
    ids never occur among the training points)."""
    df, _ = cleaned_listings(spark, root)
    split = split_train_test(spark, root)
    train = df.join(split.where(F.col("split") == "train"), "row_id", "left_semi")
    pairs = knn_join(df, train, k=10, exclude_self=True)
    return neighbour_summary(pairs, train, ["area", "beds", "baths"])


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return pr.profile_columns(_listing(spark, root))


def missing_rates(spark: SparkSession, root: str) -> DataFrame:
    return pr.missing_rates(_listing(spark, root))


def missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pr.missing_patterns(_listing(spark, root))


def missing_correlation(spark: SparkSession, root: str) -> DataFrame:
    return pr.missing_correlation(_listing(spark, root))


def little_mcar_test(spark: SparkSession, root: str) -> DataFrame:
    return pr.little_mcar(_listing(spark, root), NUMERIC)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pr.correlation_pairs(_listing(spark, root), NUMERIC)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    df = _listing(spark, root)
    return pr.histogram(df, "unformattedPrice", 10, "raw").unionByName(
        pr.histogram(df, "unformattedPrice", 10, "log"))


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    return pr.density_curve(_listing(spark, root), "area", 200)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return pr.box_stats_by(_listing(spark, root), "addressState", "unformattedPrice").select(
        "addressState", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return pr.iqr_outliers(_listing(spark, root), "unformattedPrice", 1.5).select("row_id", "unformattedPrice")


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return pr.zscore_outliers(_listing(spark, root), "unformattedPrice", 3.0).select(
        "row_id", "unformattedPrice", "z")


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    return (pr.group_stats(_listing(spark, root), "addressCity", "unformattedPrice")
              .orderBy(F.desc_nulls_last("mean"), "addressCity"))


def ranked_group_mean(spark: SparkSession, root: str) -> DataFrame:
    return pr.ranked_group_mean(_listing(spark, root), "beds", "unformattedPrice", "mean_price")


def quantiles(spark: SparkSession, root: str) -> DataFrame:
    return pr.quantiles_long(_listing(spark, root), ["unformattedPrice", "area"], [0.25, 0.5, 0.75, 0.99])


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return pr.describe(_listing(spark, root), NUMERIC, [0.25, 0.5, 0.75])


def top_k_groups(spark: SparkSession, root: str, k: int = 10, bottom: bool = False) -> DataFrame:
    df = _listing(spark, root)
    med = pr.exact_quantiles(df, ["addressCity"], "unformattedPrice", [0.5]).select(
        "addressCity", F.col("q0").alias("median_price"))
    return top_k(med, "median_price", "addressCity", k, bottom).select("rank", "addressCity", "median_price")


# Reference SQL (DuckDB dialect).

LISTING_COLUMNS = ["row_id", "unformattedPrice", "beds", "baths", "area", "latitude", "longitude",
                   "addressZipcode", "addressStreet", "addressCity", "addressState", "variableDataType",
                   "variableDataText", "badgeInfo", "pgapt", "has3DModel", "isFeaturedListing", "list",
                   "hasAdditionalAttributions", "relaxed", "statusText", "brokerName", "detailUrl",
                   "remarks", "scraped_at"]


CAP_UPPER_SQL = """
WITH c AS (SELECT quantile_cont(unformattedPrice, 0.99) AS cap FROM listing)
SELECT row_id, CASE WHEN unformattedPrice > cap THEN cap ELSE unformattedPrice END AS price_capped
FROM listing, c
"""

IMPUTE_GROUP_MEDIAN_SQL = """
WITH m AS (SELECT beds, baths, quantile_cont(area, 0.5) AS med FROM listing
           WHERE beds IS NOT NULL AND baths IS NOT NULL AND area IS NOT NULL GROUP BY ALL)
SELECT row_id, l.beds, l.baths, coalesce(l.area, m.med) AS area,
       (l.area IS NULL AND m.med IS NOT NULL) AS area_filled
FROM listing l LEFT JOIN m ON l.beds = m.beds AND l.baths = m.baths
WHERE coalesce(l.area, m.med) IS NOT NULL
"""

IMPUTE_GROUP_MEAN_SQL = """
WITH m AS (SELECT beds, avg(area) AS mu FROM listing
           WHERE beds IS NOT NULL AND area IS NOT NULL GROUP BY beds)
SELECT row_id, l.beds, coalesce(l.area, m.mu) AS area
FROM listing l LEFT JOIN m ON l.beds = m.beds
"""

DROP_DUPLICATE_ROWS_SQL = (
    "SELECT min(row_id) AS row_id, count(*) AS copies FROM listing GROUP BY "
    + ", ".join(f'"{c}"' for c in LISTING_COLUMNS if c not in ("row_id", "scraped_at")))

COLLAPSE_RARE_SQL = """
WITH c AS (SELECT brokerName, count(*) AS n FROM listing WHERE brokerName IS NOT NULL GROUP BY 1)
SELECT row_id, CASE WHEN c.n < 10 THEN 'other' ELSE l.brokerName END AS broker
FROM listing l LEFT JOIN c USING (brokerName)
"""

FACTORIZE_SQL = """
WITH f AS (SELECT addressState, min(row_id) AS first FROM listing
           WHERE addressState IS NOT NULL GROUP BY 1),
c AS (SELECT addressState, CAST(row_number() OVER (ORDER BY first, addressState) - 1 AS INTEGER) AS code FROM f)
SELECT row_id, coalesce(c.code, -1) AS state_code FROM listing LEFT JOIN c USING (addressState)
"""

LABEL_ENCODE_SQL = """
SELECT addressState, CAST(row_number() OVER (ORDER BY addressState COLLATE "C") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT addressState FROM listing WHERE addressState IS NOT NULL)
"""

BIN_EDGES_SQL = """
SELECT row_id, CASE WHEN beds > -1 AND beds <= 0 THEN 0 WHEN beds > 0 AND beds <= 1 THEN 1
  WHEN beds > 1 AND beds <= 2 THEN 2 WHEN beds > 2 AND beds <= 11 THEN 3 END AS beds_bin
FROM listing
"""

BIN_QUANTILES_SQL = """
WITH e AS (SELECT quantile_cont(area, 1/3) AS e1, quantile_cont(area, 2/3) AS e2 FROM listing)
SELECT row_id, CASE WHEN area IS NULL THEN NULL WHEN area <= e1 THEN 0 WHEN area <= e2 THEN 1 ELSE 2 END
  AS area_bin
FROM listing, e
"""

CLEAN_LISTINGS_CTE = """
s1 AS (
  SELECT * REPLACE (coalesce(variableDataType, 'undisclosed') AS variableDataType,
                    coalesce(variableDataText, 'undisclosed') AS variableDataText,
                    coalesce(badgeInfo, 'undisclosed') AS badgeInfo,
                    coalesce(pgapt, 'Undisclosed') AS pgapt)
  FROM listing
  WHERE addressStreet IS NOT NULL AND addressCity IS NOT NULL AND addressState IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND baths < 10 AND beds < 10
), med AS (
  SELECT beds, baths, quantile_cont(area, 0.5) AS m FROM s1 WHERE area IS NOT NULL GROUP BY ALL
), s2 AS (
  SELECT s1.* REPLACE (coalesce(s1.area, med.m) AS area)
  FROM s1 LEFT JOIN med ON s1.beds = med.beds AND s1.baths = med.baths
  WHERE coalesce(s1.area, med.m) IS NOT NULL
), s3 AS (
  SELECT min(row_id) AS row_id, unformattedPrice, beds, baths, area, latitude, longitude,
         addressZipcode, addressState, variableDataType, badgeInfo, pgapt, has3DModel, isFeaturedListing
  FROM s2 GROUP BY ALL
), s4 AS (
  SELECT * FROM s3 WHERE unformattedPrice != 0 AND unformattedPrice > 15000
), caps AS (
  SELECT quantile_cont(unformattedPrice, 0.99) AS pc, quantile_cont(area, 0.99) AS ac FROM s4
), clean AS (
  SELECT row_id, CASE WHEN unformattedPrice > pc THEN pc ELSE unformattedPrice END AS unformattedPrice,
         beds, baths, CASE WHEN area > ac THEN ac ELSE area END AS area, latitude, longitude,
         addressZipcode, addressState, variableDataType, badgeInfo, pgapt, has3DModel, isFeaturedListing
  FROM s4, caps
)
"""

CLEAN_LISTINGS_SQL = "WITH " + CLEAN_LISTINGS_CTE + "SELECT * FROM clean"

PROPERTY_FEATURES_SQL = "WITH " + CLEAN_LISTINGS_CTE + """
, a AS (SELECT *, CASE WHEN area = 0 THEN 1.0 ELSE area END AS a FROM clean)
SELECT row_id, beds / a AS beds_per_area, baths / a AS baths_per_area, beds + baths AS rooms,
  (beds + baths) / a AS rooms_per_area, beds / (baths + 0.1) AS bed_bath_ratio,
  a / (beds + 1) AS area_per_bed, latitude * ln(1 + area) AS lat_area,
  longitude * ln(1 + area) AS lon_area
FROM a
"""


def _scale_sql(kind: str) -> str:
    if kind == "z":
        stats = ", ".join(f"avg({c}) AS m_{n}, stddev_pop({c}) AS s_{n}" for c, n in SCALED.items())
        cols = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{n} = 0 OR s_{n} IS NULL THEN 0.0 "
                         f"ELSE ({c} - m_{n}) / s_{n} END AS {n}_z" for c, n in SCALED.items())
    else:
        stats = ", ".join(f"min({c}) AS m_{n}, max({c}) - min({c}) AS s_{n}" for c, n in SCALED.items())
        cols = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{n} = 0 OR s_{n} IS NULL THEN 0.0 "
                         f"ELSE ({c} - m_{n}) / s_{n} END AS {n}_s" for c, n in SCALED.items())
    return f"WITH st AS (SELECT {stats} FROM listing) SELECT row_id, {cols} FROM listing, st"


STANDARDIZE_SQL = _scale_sql("z")
MINMAX_SCALE_SQL = _scale_sql("s")

SPLIT_TRAIN_TEST_SQL = """
WITH o AS (SELECT row_id, row_number() OVER (ORDER BY md5('42:' || row_id), row_id) AS pos,
                  count(*) OVER () AS n FROM listing)
SELECT row_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM o
"""

SPATIAL_KNN_JOIN_SQL = """
WITH p AS (SELECT row_id, radians(latitude) AS la, radians(longitude) AS lo, latitude, longitude
           FROM listing WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.row_id, b.row_id AS neighbour_id,
    2 * asin(sqrt(least(1.0, pow(sin((b.la - a.la) / 2), 2)
        + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) * 3958.8 AS distance_miles
  FROM p a JOIN p b ON a.row_id != b.row_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance_miles, neighbour_id) AS rank FROM d
)
SELECT row_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_miles FROM r WHERE rank <= 10
"""

MISSING_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
    f"round_even(100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*), 2) AS missing_percent "
    f"FROM listing" for c in LISTING_COLUMNS)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS correlation FROM listing"
    for a in NUMERIC for b in NUMERIC)

HISTOGRAM_SQL = """
WITH v AS (SELECT 'raw' AS scale, unformattedPrice AS x FROM listing WHERE unformattedPrice IS NOT NULL
           UNION ALL
           SELECT 'log', ln(1 + unformattedPrice) FROM listing WHERE unformattedPrice > -1),
r AS (SELECT scale, min(x) AS lo, max(x) AS hi FROM v GROUP BY scale),
b AS (SELECT v.scale, CASE WHEN r.hi = r.lo THEN 1
                 ELSE least(floor((x - r.lo) / ((r.hi - r.lo) / 10)) + 1, 10) END AS bin
      FROM v JOIN r USING (scale)),
g AS (SELECT scale, CAST(i AS INTEGER) AS bin, lo, hi FROM r, range(1, 11) t(i))
SELECT g.scale, g.bin, lo + (g.bin - 1) * (hi - lo) / 10 AS lower,
  CASE WHEN g.bin = 10 THEN hi ELSE lo + g.bin * (hi - lo) / 10 END AS upper,
  (SELECT count(*) FROM b WHERE b.scale = g.scale AND b.bin = g.bin) AS count
FROM g
"""

BOX_STATS_SQL = """
WITH q AS (SELECT addressState, quantile_cont(unformattedPrice, 0.25) AS q1,
             quantile_cont(unformattedPrice, 0.5) AS median, quantile_cont(unformattedPrice, 0.75) AS q3
           FROM listing WHERE unformattedPrice IS NOT NULL GROUP BY 1)
SELECT q.addressState, q1, median, q3,
  min(unformattedPrice) FILTER (WHERE unformattedPrice BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(unformattedPrice) FILTER (WHERE unformattedPrice BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE unformattedPrice < q1 - 1.5 * (q3 - q1) OR unformattedPrice > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN listing l ON l.addressState IS NOT DISTINCT FROM q.addressState
WHERE unformattedPrice IS NOT NULL
GROUP BY ALL
"""

IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(unformattedPrice, 0.25) AS q1, quantile_cont(unformattedPrice, 0.75) AS q3
           FROM listing)
SELECT row_id, unformattedPrice FROM listing, q
WHERE unformattedPrice < q1 - 1.5 * (q3 - q1) OR unformattedPrice > q3 + 1.5 * (q3 - q1)
"""

ZSCORE_OUTLIERS_SQL = """
WITH s AS (SELECT avg(unformattedPrice) AS mu, stddev_samp(unformattedPrice) AS sd FROM listing)
SELECT row_id, unformattedPrice, (unformattedPrice - mu) / sd AS z FROM listing, s
WHERE sd > 0 AND abs(unformattedPrice - mu) > 3 * sd
"""

GROUP_STATS_SQL = """
SELECT addressCity, round_even(avg(unformattedPrice), 0) AS mean,
  round_even(quantile_cont(unformattedPrice, 0.5), 0) AS median,
  round_even(min(unformattedPrice), 0) AS min, round_even(max(unformattedPrice), 0) AS max,
  count(unformattedPrice) AS count, round_even(stddev_samp(unformattedPrice), 0) AS std
FROM listing GROUP BY addressCity ORDER BY mean DESC NULLS LAST, addressCity
"""

RANKED_GROUP_MEAN_SQL = """
SELECT beds, avg(unformattedPrice) AS mean_price FROM listing WHERE beds IS NOT NULL
GROUP BY beds ORDER BY mean_price DESC NULLS LAST, beds
"""

QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS probability, quantile_cont({c}, {p}) AS value FROM listing"
    for c in ["unformattedPrice", "area"] for p in [0.25, 0.5, 0.75, 0.99])

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM listing" for c in NUMERIC)

TOP_K_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, addressCity) AS INTEGER) AS rank,
  addressCity, median_price
FROM (SELECT addressCity, quantile_cont(unformattedPrice, 0.5) AS median_price FROM listing
      WHERE unformattedPrice IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""



MISSING_PATTERNS_SQL = (
    "SELECT pattern, count(*) AS rows, count(*) / (SELECT count(*) FROM listing) AS share FROM ("
    "SELECT concat(" + ", ".join(f"CASE WHEN \"{c}\" IS NULL THEN '1' ELSE '0' END" for c in LISTING_COLUMNS)
    + ") AS pattern FROM listing) GROUP BY pattern")

MISSING_CORRELATION_SQL = (
    "WITH ind AS (SELECT " + ", ".join(f'CAST("{c}" IS NULL AS INTEGER) AS "{c}"' for c in LISTING_COLUMNS)
    + " FROM listing), s AS (SELECT count(*) AS t, "
    + ", ".join(f'sum("{c}") AS "n_{c}"' for c in LISTING_COLUMNS) + " FROM ind) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        f"(SELECT corr(\"{a}\", \"{b}\") FROM ind) AS correlation FROM s "
        f"WHERE \"n_{a}\" > 0 AND \"n_{a}\" < t AND \"n_{b}\" > 0 AND \"n_{b}\" < t"
        for a in LISTING_COLUMNS for b in LISTING_COLUMNS))
