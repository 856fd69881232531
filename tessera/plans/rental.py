"""Film-rental warehouse jobs.

Sources: ``category``, ``film_language``, ``city``, ``address``, ``store``,
``staff``, ``patron``, ``film``, ``film_category``, ``inventory``, ``rental``
and ``nation`` (countries).  Sources are first copied whole into a stage layer;
dimensions and the fact are built from the staged copies and published as new
versions that readers switch to only after their counts check out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import warehouse as wh
from tessera.operators.relational import value_counts as _value_counts
from tessera.operators.profiling import box_stats_by, distinct_values as _distinct_values
from tessera.operators.summaries import merge_summaries, summarise_values, summary_quantiles
from tessera.session import work_path
from tessera.sources.publish import (CountMismatch, publish_version, read_published, reconcile_counts,
                                     register_versions, stage_tables, write_version)
from tessera.sources.tables import conform, read_table

SOURCES = ["category", "film_language", "city", "address", "store", "staff", "patron",
           "film", "film_category", "inventory", "rental"]
GEO = ["address", "city", "nation"]


def _stage_root(spark, root):
    return work_path(spark, root, "rental", "stage")


def _warehouse_root(spark, root):
    return work_path(spark, root, "rental", "warehouse")


def _stage(spark: SparkSession, root: str, names: list[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Copy the named sources into the stage layer; returns the copy report and
    the staged tables."""
    stage = _stage_root(spark, root)
    report, paths = stage_tables({n: read_table(spark, root, n) for n in names}, stage)
    return report, {n: spark.read.parquet(paths[n]) for n in names}


def stage_source_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the eleven rental sources into the stage layer (each as a new
    stage version that readers switch to), failing on any count difference,
    and report source and staged counts per table."""
    report, _ = _stage(spark, root, SOURCES)
    return report


def _film_source_rows(s: dict[str, DataFrame]) -> int:
    return s["film"].join(s["film_category"].select("film_id"), "film_id").count()


def _build_film(s):
    return wh.film_dim(s["film"], s["film_category"], s["category"], s["film_language"])


def _build_customer(s):
    return wh.customer_dim(s["patron"], s["address"], s["city"], s["nation"])


def _build_store(s):
    return wh.store_dim(s["store"], s["address"], s["city"], s["nation"], s["staff"])


def _publish(spark, root, table, df):
    path, _ = publish_version(df, _warehouse_root(spark, root), table)
    return spark.read.parquet(path)


def _switch(spark: SparkSession, root: str, versions: dict[str, tuple[str, int]], sources: dict[str, int]) -> DataFrame:
    """Make written versions current in one step, together with table
    ``load_report`` that sets their row counts beside those of their sources."""
    warehouse = _warehouse_root(spark, root)
    report = spark.createDataFrame(
        [(name, sources[name], rows, sources[name] == rows) for name, (_, rows) in versions.items()],
        "table_name string, source_rows bigint, published_rows bigint, matched boolean")
    versions = versions | {"load_report": write_version(report, warehouse, "load_report")}
    register_versions(spark, warehouse, [(name, path, rows) for name, (path, rows) in versions.items()])
    return report


def _load_dimension(spark: SparkSession, root: str, name: str, df: DataFrame, source: DataFrame) -> DataFrame:
    version = write_version(df, _warehouse_root(spark, root), name)
    _switch(spark, root, {name: version}, {name: source.count()})
    return spark.read.parquet(version[0])


def _staged_with_nation(spark, root, names):
    _, staged = _stage(spark, root, names)
    staged["nation"] = read_table(spark, root, "nation")
    return staged


def film_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage the film sources, build the film dimension and publish it."""
    s = _staged_with_nation(spark, root, ["film", "film_category", "category", "film_language"])
    return _load_dimension(spark, root, "film_dim", _build_film(s), s["film"])


def customer_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    s = _staged_with_nation(spark, root, ["patron", "address", "city"])
    return _load_dimension(spark, root, "customer_dim", _build_customer(s), s["patron"])


def staff_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    s = _staged_with_nation(spark, root, ["staff"])
    return _load_dimension(spark, root, "staff_dim", wh.staff_dim(s["staff"]), s["staff"])


def store_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    s = _staged_with_nation(spark, root, ["store", "address", "city", "staff"])
    return _load_dimension(spark, root, "store_dim", _build_store(s), s["store"])


def _dimensions(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"film_dim": _build_film(s), "customer_dim": _build_customer(s),
            "staff_dim": wh.staff_dim(s["staff"]), "store_dim": _build_store(s)}


def _fact_from(s, dims):
    return wh.rental_fact(s["rental"], s["inventory"], dims["customer_dim"], dims["staff_dim"],
                          dims["store_dim"], dims["film_dim"])


def _load_warehouse(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Stage every source and write the dimensions and the fact.  Readers switch
    to all of them together, after the fact holds every rental; a run that stops
    earlier leaves them on the previous set.  Returns the count report and the fact."""
    s = _staged_with_nation(spark, root, SOURCES)
    warehouse = _warehouse_root(spark, root)
    sources = {
        "film_dim": _film_source_rows(s),
        "customer_dim": s["patron"].count(),
        "staff_dim": s["staff"].count(),
        "store_dim": s["store"].count(),
        "rental_fact": s["rental"].select("rental_id").distinct().count(),
    }
    versions = {name: write_version(df, warehouse, name) for name, df in _dimensions(s).items()}
    dims = {name: spark.read.parquet(path) for name, (path, _) in versions.items()}
    path, rows = versions["rental_fact"] = write_version(_fact_from(s, dims), warehouse, "rental_fact")
    if rows != sources["rental_fact"]:
        raise CountMismatch(f"rental_fact: wrote {rows} rows, expected {sources['rental_fact']}")
    return _switch(spark, root, versions, sources), spark.read.parquet(path)


def rental_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the four dimensions and the rental fact; returns the fact."""
    return _load_warehouse(spark, root)[1]


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole warehouse; returns source and published counts per table."""
    return _load_warehouse(spark, root)[0]


def _published_or_loaded(spark: SparkSession, root: str, table: str, load) -> DataFrame:
    """The current version of a warehouse table, loaded first if there is none."""
    try:
        return read_published(spark, _warehouse_root(spark, root), table)
    except FileNotFoundError:
        load(spark, root)
        return read_published(spark, _warehouse_root(spark, root), table)


def _updated_customers(spark: SparkSession, root: str) -> DataFrame:
    s = {name: read_table(spark, root, name) for name in ["patron_change", *GEO]}
    current = _published_or_loaded(spark, root, "customer_dim", customer_dimension_load)
    return wh.update_customer_dim(current, s["patron_change"], s["address"], s["city"], s["nation"])


def customer_dimension_update(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later patron extract into the published customer dimension and
    publish the result in its place."""
    return _publish(spark, root, "customer_dim", _updated_customers(spark, root))


def rental_fact_scd2_update(spark: SparkSession, root: str) -> DataFrame:
    """Merge the later patron extract into the customer dimension and give every
    rental the version that was valid when it began.  Readers switch to the new
    dimension and the new fact together."""
    warehouse = _warehouse_root(spark, root)
    fact = _published_or_loaded(spark, root, "rental_fact", _load_warehouse)
    customers = write_version(_updated_customers(spark, root), warehouse, "customer_dim")
    rekeyed = wh.rekey_customers(fact, read_table(spark, root, "rental"), spark.read.parquet(customers[0]))
    path, rows = write_version(rekeyed, warehouse, "rental_fact")
    if rows != fact.count():
        raise CountMismatch(f"rental_fact: wrote {rows} rows, expected {fact.count()}")
    register_versions(spark, warehouse, [("customer_dim", *customers), ("rental_fact", path, rows)])
    return spark.read.parquet(path)


def rental_category_report(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, returns and late returns by store country, film category and quarter."""
    s = {n: read_table(spark, root, n) for n in ["rental", "inventory", "film", "film_category", "category", "store", *GEO]}
    countries = s["nation"].select(F.col("n_nationkey").alias("country_id"), F.col("n_name").alias("store_country"))
    stores = (s["store"].select("store_id", "address_id").join(s["address"].select("address_id", "city_id"), "address_id", "left")
              .join(s["city"].select("city_id", "country_id"), "city_id", "left").join(countries, "country_id", "left")
              .select("store_id", "store_country"))
    return wh.rental_category_report(s["rental"], s["inventory"], s["film"], s["film_category"], s["category"], stores)


def actor_rental_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the actor dimension and the film-actor bridge, and share each film's rentals among its cast.

    Patrons stand in for actors: those who have a copy of a film on loan are its cast."""
    patron, inventory = read_table(spark, root, "patron"), read_table(spark, root, "inventory")
    rentals = wh.latest_rentals(read_table(spark, root, "rental")).select("rental_id", "inventory_id", "customer_id", "return_date")
    actors = wh.actor_dim(patron.withColumnRenamed("customer_id", "actor_id"))
    cast = (rentals.where("return_date is null").join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .withColumnRenamed("customer_id", "actor_id").join(patron.select(F.col("customer_id").alias("actor_id")), "actor_id", "left_semi"))
    written = [(name, *write_version(df, _warehouse_root(spark, root), name))
               for name, df in (("actor_dim", actors), ("film_actor_bridge", wh.weighted_bridge(cast, "film_id", "actor_id")))]
    register_versions(spark, _warehouse_root(spark, root), written)
    actors, bridge = (spark.read.parquet(path) for _, path, _ in written)
    return wh.actor_rentals(actors, bridge, rentals, inventory)


def _versions(prefix: str) -> str:
    return f"{prefix}_version_number smallint, {prefix}_valid_from timestamp_ntz, {prefix}_valid_through timestamp_ntz"


def _address(prefix: str) -> str:
    return (f"{prefix}_address varchar(64), {prefix}_district varchar(20), {prefix}_postal_code varchar(10), "
            f"{prefix}_phone_number varchar(20), {prefix}_city varchar(50), {prefix}_country varchar(50)")


#: Columns, types and lengths of the dimension tables.
DECLARED = {
    "staff_dim": "staff_key bigint, staff_last_update timestamp_ntz, staff_first_name varchar(45), staff_last_name varchar(45), "
                 f"staff_id bigint, staff_store_id bigint, {_versions('staff')}, staff_active varchar(3)",
    "customer_dim": "customer_key bigint, customer_last_update timestamp_ntz, customer_id bigint, "
                    "customer_first_name varchar(45), customer_last_name varchar(45), customer_email varchar(50), "
                    f"customer_active varchar(3), customer_created date, {_address('customer')}, {_versions('customer')}",
    "store_dim": f"store_key bigint, store_last_update timestamp_ntz, store_id bigint, {_address('store')}, "
                 "store_manager_staff_id bigint, store_manager_first_name varchar(45), store_manager_last_name varchar(45), "
                 + _versions("store"),
    "film_dim": "film_key bigint, film_id bigint not null, film_last_update timestamp_ntz, film_title varchar(64) not null, "
                "film_description string not null, film_release_year smallint not null, film_language varchar(20) not null, "
                "film_original_language varchar(20) not null, film_rental_duration smallint, film_rental_rate decimal(4,2), "
                "film_duration int, film_replacement_cost decimal(5,2), film_rating_code varchar(5), film_rating_text string, "
                + ", ".join(f"{flag} string" for flag in wh.FILM_FLAGS),
}
NEVER_UPDATED = "1970-01-01 00:00:00"


def declared_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the four dimensions into tables of declared types.  Rows that break the
    declaration go to ``<table>_quarantine`` with the rules they break.  All tables
    are switched together; returns the row counts per table."""
    warehouse = work_path(spark, root, "rental", "declared")
    built = _dimensions({n: read_table(spark, root, n) for n in [*SOURCES, "nation"]})
    written, report = [], []
    for name, ddl in DECLARED.items():
        schema = StructType.fromDDL(ddl)
        checked = built[name].withColumn("broken_rules", wh.broken_rules(schema)).checkpoint()
        good = conform(checked.where(F.size("broken_rules") == 0), schema, {name.replace("_dim", "_last_update"): NEVER_UPDATED})
        path, loaded = write_version(good, warehouse, name)
        bad_path, quarantined = write_version(checked.where(F.size("broken_rules") > 0), warehouse, f"{name}_quarantine")
        written += [(name, path, loaded), (f"{name}_quarantine", bad_path, quarantined)]
        report.append((name, checked.count(), loaded, quarantined))
    register_versions(spark, warehouse, written)
    return spark.createDataFrame(report, "table_name string, built_rows bigint, loaded_rows bigint, quarantined_rows bigint")


def rental_extract_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the rental extract into the current rental table (latest version
    per rental_id) and publish the merged table as a new version."""
    wroot = _warehouse_root(spark, root)
    changes = read_table(spark, root, "rental")
    try:
        current = read_published(spark, wroot, "rental_current")
    except FileNotFoundError:
        current = spark.createDataFrame([], changes.schema)
    merged = wh.merge_latest(current, changes, ["rental_id"], "last_update")
    path, _ = publish_version(merged, wroot, "rental_current")
    return spark.read.parquet(path)


def reconcile_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Compare distinct rental ids of the extract with the rows of the
    published rental fact (building it when none is published yet)."""
    expected = read_table(spark, root, "rental").select("rental_id").distinct().count()
    try:
        fact = read_published(spark, _warehouse_root(spark, root), "rental_fact")
    except FileNotFoundError:
        fact = rental_fact_load(spark, root)
    return reconcile_counts(spark, expected, fact.count(), strict=False)


def date_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Generate the 26-column date dimension over the span of rental and return
    dates and publish it."""
    r = read_table(spark, root, "rental")
    span = r.agg(F.min("rental_date").cast("date").alias("lo"),
                 F.max(F.greatest("rental_date", "return_date")).cast("date").alias("hi")).first()
    start = str(span["lo"]) if span["lo"] else "2020-01-01"
    end = str(span["hi"]) if span["hi"] else start
    return _publish(spark, root, "date_dim", wh.date_dim(spark, start, end))


def time_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Generate the dimension of all seconds of a day and publish it, once every
    time key of the rentals is found in it."""
    times = wh.time_dim(spark)
    keys = (read_table(spark, root, "rental").where(F.col("rental_date").isNotNull())
            .select(F.date_format("rental_date", "HHmmss").cast("int").alias("time_key")).distinct())
    unknown = keys.join(times, "time_key", "left_anti").count()
    if unknown:
        raise CountMismatch(f"time_dim lacks {unknown} time keys of the rentals")
    return _publish(spark, root, "time_dim", times)


def film_category_bridge(spark: SparkSession, root: str) -> DataFrame:
    bridge = wh.weighted_bridge(read_table(spark, root, "film_category"), "film_id", "category_id")
    return bridge.select(F.col("film_id").cast("long"), F.col("category_id").cast("int"), "weight")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null and length violations of the patron and film sources
    against the warehouse column rules."""
    patron = wh.check_constraints(read_table(spark, root, "patron"), "patron", keys=["customer_id"],
                                  not_null=["first_name", "last_name", "address_id"],
                                  lengths={"first_name": 45, "last_name": 45, "email": 50})
    film = wh.check_constraints(read_table(spark, root, "film"), "film", keys=["film_id"],
                                not_null=["title", "description", "release_year", "language_id"],
                                lengths={"title": 64})
    return patron.unionByName(film)


def _rental_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of every returned rental, in its latest version, with the store of its copy."""
    r = wh.latest_rentals(read_table(spark, root, "rental"))
    inv = read_table(spark, root, "inventory").select("inventory_id", "store_id")
    return (r.where(F.col("return_date").isNotNull())
              .join(inv, "inventory_id", "left")
              .select(F.col("store_id").cast("long").alias("store_id"), "rental_date",
                      ((F.unix_micros(F.col("return_date").cast("timestamp"))
                        - F.unix_micros(F.col("rental_date").cast("timestamp"))) / 3.6e9).alias("hours")))


def rental_duration_box(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of rental hours per store over the latest rental versions."""
    box = box_stats_by(_rental_hours(spark, root), "store_id", "hours")
    return box.select("store_id", F.col("n").alias("rentals"), "q1", "median", "q3",
                      F.col("outliers").alias("iqr_outliers"), F.col("negative"))


def rental_duration_rollup(spark: SparkSession, root: str, probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Approximate percentiles of rental hours by store and month, by store, and overall.

    Publishes one summary per store and month; the coarser levels are merged from these."""
    months = _rental_hours(spark, root).withColumn("rental_month", F.trunc("rental_date", "month"))
    warehouse = _warehouse_root(spark, root)
    path, _ = publish_version(summarise_values(months, ["store_id", "rental_month"], "hours"), warehouse, "rental_duration_summary")
    stored, out = spark.read.parquet(path), None
    for level, keys in (("month", ["store_id", "rental_month"]), ("store", ["store_id"]), ("all", [])):
        merged = stored if level == "month" else merge_summaries(stored, keys)
        rows = summary_quantiles(merged, probs).select(
            F.lit(level).alias("level"), *((F.col(k) if k in keys else F.lit(None).cast(stored.schema[k].dataType)).alias(k) for k in ("store_id", "rental_month")),
            "probability", F.col("values").alias("rentals"), F.col("quantile").alias("hours"))
        out = rows if out is None else out.unionByName(rows)
    return out


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of each film rating code, exact text."""
    return _value_counts(read_table(spark, root, "film"), "rating").select(
        "rating", "count", "percent")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_values(read_table(spark, root, "film"), ["rating", "special_features"])


# Reference SQL (DuckDB dialect).

FILM_DIMENSION_LOAD_SQL = """
WITH rows AS (
  SELECT f.*, c.name AS category_name, fc.category_id,
         rtrim(l.name) AS lang_name, rtrim(o.name) AS orig_name
  FROM film f JOIN film_category fc USING (film_id)
  JOIN category c ON c.category_id = fc.category_id
  JOIN film_language l ON l.language_id = f.language_id
  LEFT JOIN film_language o ON o.language_id = f.original_language_id
)
SELECT row_number() OVER (ORDER BY film_id, category_id) AS film_key,
  film_id, last_update AS film_last_update, title AS film_title,
  description AS film_description, release_year AS film_release_year,
  lang_name AS film_language, coalesce(orig_name, 'Not Applicable') AS film_original_language,
  rental_duration AS film_rental_duration, rental_rate AS film_rental_rate,
  length AS film_duration, replacement_cost AS film_replacement_cost,
  rating AS film_rating_code,
  CASE upper(rating) WHEN 'G' THEN 'General Audience'
    WHEN 'PG' THEN 'Parental Guidance Suggested' WHEN 'PG-13' THEN 'Parents Strongly Cautioned'
    WHEN 'R' THEN 'Restricted' WHEN 'NC-17' THEN 'Adults Only' ELSE 'Unknown Rating' END
    AS film_rating_text,
  CASE WHEN lower(special_features) LIKE '%trailers%' THEN 'YES' ELSE 'NO' END AS film_has_trailers,
  CASE WHEN lower(special_features) LIKE '%commentaries%' THEN 'YES' ELSE 'NO' END AS film_has_commentaries,
  CASE WHEN lower(special_features) LIKE '%deleted scenes%' THEN 'YES' ELSE 'NO' END AS film_has_deleted_scenes,
  CASE WHEN lower(special_features) LIKE '%behind the scenes%' THEN 'YES' ELSE 'NO' END AS film_has_behind_the_scenes,
  CASE WHEN lower(category_name) = 'action' THEN 'YES' ELSE 'NO' END AS film_in_category_action,
  CASE WHEN lower(category_name) = 'animation' THEN 'YES' ELSE 'NO' END AS film_in_category_animation,
  CASE WHEN lower(category_name) = 'children' THEN 'YES' ELSE 'NO' END AS film_in_category_children,
  CASE WHEN lower(category_name) = 'classics' THEN 'YES' ELSE 'NO' END AS film_in_category_classics,
  CASE WHEN lower(category_name) = 'comedy' THEN 'YES' ELSE 'NO' END AS film_in_category_comedy,
  CASE WHEN lower(category_name) = 'documentary' THEN 'YES' ELSE 'NO' END AS film_in_category_documentary,
  CASE WHEN lower(category_name) = 'drama' THEN 'YES' ELSE 'NO' END AS film_in_category_drama,
  CASE WHEN lower(category_name) = 'family' THEN 'YES' ELSE 'NO' END AS film_in_category_family,
  CASE WHEN lower(category_name) = 'foreign' THEN 'YES' ELSE 'NO' END AS film_in_category_foreign,
  CASE WHEN lower(category_name) = 'games' THEN 'YES' ELSE 'NO' END AS film_in_category_games,
  CASE WHEN lower(category_name) = 'horror' THEN 'YES' ELSE 'NO' END AS film_in_category_horror,
  CASE WHEN lower(category_name) = 'music' THEN 'YES' ELSE 'NO' END AS film_in_category_music,
  CASE WHEN lower(category_name) = 'new' THEN 'YES' ELSE 'NO' END AS film_in_category_new,
  CASE WHEN lower(category_name) = 'sci-fi' THEN 'YES' ELSE 'NO' END AS film_in_category_scifi,
  CASE WHEN lower(category_name) = 'sports' THEN 'YES' ELSE 'NO' END AS film_in_category_sports,
  CASE WHEN lower(category_name) = 'travel' THEN 'YES' ELSE 'NO' END AS film_in_category_travel
FROM rows
"""

CUSTOMER_DIMENSION_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY p.customer_id) AS customer_key,
  p.last_update AS customer_last_update, p.customer_id,
  p.first_name AS customer_first_name, p.last_name AS customer_last_name,
  p.email AS customer_email, p.active AS customer_active,
  CAST(p.create_date AS DATE) AS customer_created,
  CASE WHEN a.address2 IS NULL THEN a.address ELSE a.address || ' ' || a.address2 END
    AS customer_address,
  a.district AS customer_district, a.postal_code AS customer_postal_code,
  a.phone AS customer_phone_number, c.city AS customer_city, n.n_name AS customer_country,
  CAST(1 AS SMALLINT) AS customer_version_number, p.create_date AS customer_valid_from,
  TIMESTAMP '2999-01-01 00:00:00' AS customer_valid_through
FROM patron p JOIN address a ON a.address_id = p.address_id
JOIN city c ON c.city_id = a.city_id
JOIN nation n ON n.n_nationkey = c.country_id
"""

STAFF_DIMENSION_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY staff_id) AS staff_key,
  last_update AS staff_last_update, first_name AS staff_first_name,
  last_name AS staff_last_name, staff_id, store_id AS staff_store_id,
  CAST(1 AS SMALLINT) AS staff_version_number,
  TIMESTAMP '2000-01-01 00:00:00' AS staff_valid_from,
  TIMESTAMP '2999-01-01 00:00:00' AS staff_valid_through, active AS staff_active
FROM staff
"""

STORE_DIMENSION_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY s.store_id) AS store_key,
  s.last_update AS store_last_update, s.store_id,
  CASE WHEN a.address2 IS NULL THEN a.address ELSE a.address || ' ' || a.address2 END
    AS store_address,
  a.district AS store_district, a.postal_code AS store_postal_code,
  a.phone AS store_phone_number, c.city AS store_city, n.n_name AS store_country,
  s.manager_staff_id AS store_manager_staff_id, m.first_name AS store_manager_first_name,
  m.last_name AS store_manager_last_name, CAST(1 AS SMALLINT) AS store_version_number,
  TIMESTAMP '2000-01-01 00:00:00' AS store_valid_from,
  TIMESTAMP '2999-01-01 00:00:00' AS store_valid_through
FROM store s JOIN address a ON a.address_id = s.address_id
JOIN city c ON c.city_id = a.city_id
JOIN nation n ON n.n_nationkey = c.country_id
JOIN staff m ON m.staff_id = s.manager_staff_id
"""

LATEST_RENTALS_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn
                 FROM rental) WHERE rn = 1
)
"""

RENTAL_EXTRACT_UPSERT_SQL = "WITH " + LATEST_RENTALS_SQL + """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM latest
"""

RENTAL_FACT_LOAD_SQL = "WITH " + LATEST_RENTALS_SQL + """,
cust AS (""" + CUSTOMER_DIMENSION_LOAD_SQL + """),
stf AS (""" + STAFF_DIMENSION_LOAD_SQL + """),
sto AS (""" + STORE_DIMENSION_LOAD_SQL + """),
fd AS (""" + FILM_DIMENSION_LOAD_SQL + """),
fk AS (SELECT film_id, min(film_key) AS film_key FROM fd GROUP BY film_id)
SELECT r.rental_id,
  coalesce(cust.customer_key, 0) AS customer_key,
  coalesce(stf.staff_key, 0) AS staff_key,
  coalesce(fk.film_key, 0) AS film_key,
  coalesce(sto.store_key, 0) AS store_key,
  CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS rental_date_key,
  CASE WHEN r.return_date IS NULL THEN 0 ELSE CAST(strftime(r.return_date, '%Y%m%d') AS INTEGER) END
    AS return_date_key,
  CAST(strftime(r.rental_date, '%H%M%S') AS INTEGER) AS rental_time_key,
  CASE WHEN r.return_date IS NULL THEN 0 ELSE 1 END AS count_returns,
  1 AS count_rentals,
  CASE WHEN r.return_date IS NULL THEN NULL
       ELSE (epoch_us(r.return_date) - epoch_us(r.rental_date)) // 1000000 END AS rental_duration,
  r.last_update AS rental_last_update
FROM latest r
LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN fk ON fk.film_id = i.film_id
LEFT JOIN cust ON cust.customer_id = r.customer_id
  AND cust.customer_valid_from <= r.rental_date AND r.rental_date < cust.customer_valid_through
LEFT JOIN stf ON stf.staff_id = r.staff_id
  AND stf.staff_valid_from <= r.rental_date AND r.rental_date < stf.staff_valid_through
LEFT JOIN sto ON sto.store_id = i.store_id
  AND sto.store_valid_from <= r.rental_date AND r.rental_date < sto.store_valid_through
"""

CUSTOMER_DIMENSION_UPDATE_SQL = "WITH initial AS (" + CUSTOMER_DIMENSION_LOAD_SQL + """),
extract AS (
  SELECT DISTINCT NULL::BIGINT AS customer_key, * EXCLUDE (customer_key)
  FROM (""" + CUSTOMER_DIMENSION_LOAD_SQL.replace("FROM patron p", "FROM patron_change p") + """)
), ordered AS (
  SELECT *, row_number() OVER w AS r, first_value(greatest(customer_last_update, customer_valid_from)) OVER w AS begun,
    {'a': customer_first_name, 'b': customer_last_name, 'c': customer_email, 'd': customer_active, 'e': customer_created,
     'f': customer_address, 'g': customer_district, 'h': customer_postal_code, 'i': customer_phone_number,
     'j': customer_city, 'k': customer_country} AS told
  FROM (FROM initial UNION ALL FROM extract)
  WINDOW w AS (PARTITION BY customer_id ORDER BY customer_key NULLS LAST, customer_last_update)
), told AS (
  SELECT *, lag(told) OVER (PARTITION BY customer_id ORDER BY r) AS told_before
  FROM ordered WHERE r = 1 OR customer_last_update > begun
), versions AS (
  SELECT * REPLACE (CASE WHEN r = 1 THEN customer_valid_from ELSE customer_last_update END AS customer_valid_from,
                    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY r) AS SMALLINT) AS customer_version_number)
  FROM told WHERE r = 1 OR told IS DISTINCT FROM told_before
)
SELECT * EXCLUDE (r, begun, told, told_before) REPLACE (
  coalesce(customer_key, (SELECT count(*) FROM initial) + row_number() OVER (
    PARTITION BY customer_key IS NULL ORDER BY customer_id, customer_version_number)) AS customer_key,
  coalesce(lead(customer_valid_from) OVER (PARTITION BY customer_id ORDER BY r), customer_valid_through) AS customer_valid_through)
FROM versions
"""

RENTAL_FACT_SCD2_UPDATE_SQL = RENTAL_FACT_LOAD_SQL.replace(CUSTOMER_DIMENSION_LOAD_SQL, CUSTOMER_DIMENSION_UPDATE_SQL)

RENTAL_CATEGORY_REPORT_SQL = "WITH " + LATEST_RENTALS_SQL + """,
shares AS (SELECT film_id, category_id, 1.0 / count(*) OVER (PARTITION BY film_id) AS weight
           FROM (SELECT DISTINCT film_id, category_id FROM film_category))
SELECT n.n_name AS store_country, c.name AS category_name,
  CAST(year(r.rental_date) AS INTEGER) AS rental_year, CAST(quarter(r.rental_date) AS INTEGER) AS rental_quarter,
  sum(coalesce(weight, 1.0)) AS rentals,
  sum(CASE WHEN r.return_date IS NULL THEN 0.0 ELSE coalesce(weight, 1.0) END) AS returns,
  sum(CASE WHEN r.return_date > r.rental_date + to_hours(24 * CAST(f.rental_duration AS INTEGER)) THEN coalesce(weight, 1.0) ELSE 0.0 END)
    AS late_returns
FROM latest r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
LEFT JOIN shares h ON h.film_id = i.film_id LEFT JOIN category c ON c.category_id = h.category_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city t ON t.city_id = a.city_id LEFT JOIN nation n ON n.n_nationkey = t.country_id
GROUP BY ALL
"""

ACTOR_RENTAL_REPORT_SQL = "WITH " + LATEST_RENTALS_SQL + """,
film_rentals AS (SELECT film_id, r.customer_id, r.return_date FROM latest r JOIN inventory USING (inventory_id)),
pairs AS (SELECT DISTINCT film_id, customer_id FROM film_rentals SEMI JOIN patron USING (customer_id) WHERE return_date IS NULL),
shares AS (
  SELECT p.customer_id, count(DISTINCT p.film_id) AS films, sum(1.0 / members) AS rentals,
    sum(CASE WHEN r.return_date IS NOT NULL THEN 1.0 / members ELSE 0 END) AS returns
  FROM pairs p JOIN (SELECT film_id, CAST(count(*) AS DOUBLE) AS members FROM pairs GROUP BY film_id) USING (film_id)
  JOIN film_rentals r USING (film_id) GROUP BY p.customer_id
)
SELECT row_number() OVER (ORDER BY customer_id) AS actor_key, customer_id AS actor_id, first_name AS actor_first_name,
  last_name AS actor_last_name, coalesce(films, 0) AS films, coalesce(rentals, 0) AS rentals, coalesce(returns, 0) AS returns
FROM patron LEFT JOIN shares USING (customer_id)
"""

FILM_CATEGORY_BRIDGE_SQL = """
WITH pairs AS (SELECT DISTINCT film_id, category_id FROM film_category)
SELECT film_id, category_id, 1.0 / count(*) OVER (PARTITION BY film_id) AS weight FROM pairs
"""

CHECK_CONSTRAINTS_SQL = """
WITH pk AS (SELECT customer_id, count(*) AS n FROM patron GROUP BY customer_id),
fk AS (SELECT film_id, count(*) AS n FROM film GROUP BY film_id)
SELECT 'patron' AS table_name, 'key' AS rule, 'customer_id' AS column_name,
  CAST(coalesce(sum(CASE WHEN customer_id IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations FROM pk
UNION ALL SELECT 'patron', 'not_null', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM patron
UNION ALL SELECT 'patron', 'not_null', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM patron
UNION ALL SELECT 'patron', 'not_null', 'address_id', count(*) FILTER (WHERE address_id IS NULL) FROM patron
UNION ALL SELECT 'patron', 'length', 'first_name', count(*) FILTER (WHERE length(first_name) > 45) FROM patron
UNION ALL SELECT 'patron', 'length', 'last_name', count(*) FILTER (WHERE length(last_name) > 45) FROM patron
UNION ALL SELECT 'patron', 'length', 'email', count(*) FILTER (WHERE length(email) > 50) FROM patron
UNION ALL SELECT 'film', 'key', 'film_id',
  CAST(coalesce(sum(CASE WHEN film_id IS NULL OR n > 1 THEN n END), 0) AS BIGINT) FROM fk
UNION ALL SELECT 'film', 'not_null', 'title', count(*) FILTER (WHERE title IS NULL) FROM film
UNION ALL SELECT 'film', 'not_null', 'description', count(*) FILTER (WHERE description IS NULL) FROM film
UNION ALL SELECT 'film', 'not_null', 'release_year', count(*) FILTER (WHERE release_year IS NULL) FROM film
UNION ALL SELECT 'film', 'not_null', 'language_id', count(*) FILTER (WHERE language_id IS NULL) FROM film
UNION ALL SELECT 'film', 'length', 'title', count(*) FILTER (WHERE length(title) > 64) FROM film
"""

RENTAL_DURATION_BOX_SQL = "WITH " + LATEST_RENTALS_SQL + """,
h AS (
  SELECT i.store_id, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3.6e9 AS hours
  FROM latest r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  WHERE r.return_date IS NOT NULL
), q AS (
  SELECT store_id, count(*) AS rentals, quantile_cont(hours, 0.25) AS q1,
         quantile_cont(hours, 0.5) AS median, quantile_cont(hours, 0.75) AS q3
  FROM h GROUP BY store_id
)
SELECT q.store_id, q.rentals, q.q1, q.median, q.q3,
  count(*) FILTER (WHERE h.hours < q.q1 - 1.5 * (q.q3 - q.q1) OR h.hours > q.q3 + 1.5 * (q.q3 - q.q1))
    AS iqr_outliers,
  count(*) FILTER (WHERE h.hours < 0) AS negative
FROM q JOIN h ON h.store_id IS NOT DISTINCT FROM q.store_id
GROUP BY ALL
"""

VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS count,
  round_even(100.0 * count(*) / (SELECT count(*) FROM film), 2) AS percent
FROM film WHERE rating IS NOT NULL GROUP BY rating ORDER BY count DESC, rating
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'rating' AS column_name, rating AS value FROM film
UNION ALL
SELECT DISTINCT 'special_features', special_features FROM film
"""


def _stream_dims(spark, root):
    s = {n: read_table(spark, root, n) for n in SOURCES}
    s["nation"] = read_table(spark, root, "nation")
    return s, _dimensions(s)


def rental_stream_fact(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the rental fact from the rental extract read as a stream; the
    stream runs until all available input is processed, and the merged fact
    is returned."""
    from tessera.streaming import rental as st
    s, dims = _stream_dims(spark, root)
    state = work_path(spark, root, "rental", "stream")
    dims = {k: v.checkpoint() for k, v in dims.items()}
    q = st.maintain_rental_fact(st.rental_stream(spark, root), s["inventory"], dims, state)
    q.awaitTermination()
    return st.read_rental_fact(spark, state)


def rental_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rentals and returns per store, maintained from the rental stream."""
    from tessera.streaming import rental as st
    state = work_path(spark, root, "rental", "stream_daily")
    q = st.maintain_daily_counts(st.rental_stream(spark, root), read_table(spark, root, "inventory"), state)
    q.awaitTermination()
    return st.read_daily_counts(spark, state)


RENTAL_STREAM_FACT_SQL = RENTAL_FACT_LOAD_SQL

RENTAL_STREAM_DAILY_SQL = "WITH " + LATEST_RENTALS_SQL + """
SELECT i.store_id, CAST(r.rental_date AS DATE) AS rental_day, count(*) AS rentals,
       count(r.return_date) AS returns
FROM latest r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY ALL
"""
