"""Star-schema builders for the sales warehouse and the film-rental warehouse.

Dimension tables that are small by nature (nations, regions, categories,
languages) are broadcast; everything else is joined by key and left to adaptive
execution, which broadcasts a side only after measuring it and splits skewed
partitions of sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VarcharType

from tessera.functions.scalar import (date_key, join_address, sunday_week,
                                      time_key)
from tessera.operators.relational import latest_per_key, number_rows

VALID_THROUGH = "2999-01-01 00:00:00"
DIM_EPOCH = "2000-01-01 00:00:00"

# ---------------------------------------------------------------- sales ----


def sales_fact(orders: DataFrame, lineitem: DataFrame, split_date: str = "2000-01-01",
               with_id: bool = True) -> DataFrame:
    """Orders of two periods (before and from ``split_date``) joined to their
    line items and unioned with repeats kept.

    The two periods are unioned before the join: the periods are disjoint, so
    this equals the union of two joins while scanning and shuffling the line
    items once.  ``with_id`` adds the gap-free ``salestrans_id``."""
    split = F.lit(split_date).cast("timestamp_ntz")
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    periods = o.where(F.col("o_orderdate") < split).unionByName(o.where(F.col("o_orderdate") >= split))
    li = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
                         "l_quantity", "l_extendedprice", "l_shipdate")
    fact = periods.join(li, F.col("o_orderkey") == F.col("l_orderkey")).select(
        F.col("o_orderkey").alias("order_id"),
        F.col("l_partkey").alias("prod_id"),
        F.col("o_custkey").alias("cust_id"),
        F.col("l_suppkey").alias("supp_id"),
        date_key("o_orderdate").alias("date_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("sale_date"),
        F.col("l_shipdate").cast("timestamp_ntz").alias("ship_date"),
        F.col("l_quantity").cast("int").alias("quantity_sold"),
        F.col("l_extendedprice").cast("decimal(18,2)").alias("amount_sold"),
        F.col("l_linenumber"),
    )
    if not with_id:
        return fact.drop("l_linenumber")
    # The join is materialised once in the checkpoint folder; bucket counts and
    # numbering then read it instead of repeating the join.  Bucket bounds come
    # from the order keys alone.
    fact = fact.checkpoint()
    keys = periods.select(F.col("o_orderkey").alias("order_id"))
    # The required order, then further columns so that only identical rows tie.
    numbered = number_rows(fact, ["order_id", "l_linenumber", "prod_id", "supp_id", "amount_sold",
                                  "quantity_sold", "ship_date", "cust_id"], "salestrans_id", bounds_from=keys)
    return numbered.select("salestrans_id", "order_id", "prod_id", "cust_id", "supp_id", "date_id",
                           "sale_date", "ship_date", "quantity_sold", "amount_sold")


def product_quarter_sales(fact: DataFrame) -> DataFrame:
    """Quantity and amount per product, year and quarter of sale."""
    return (fact.groupBy("prod_id", F.year("sale_date").alias("year"),
                         F.quarter("sale_date").alias("quarter"))
                .agg(F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
                     F.sum("amount_sold").alias("total_amount")))


def customer_year_sales(fact: DataFrame) -> DataFrame:
    """Amount and distinct orders per customer and year of sale."""
    return (fact.groupBy("cust_id", F.year("sale_date").alias("year"))
                .agg(F.sum("amount_sold").alias("total_amount"),
                     F.count_distinct("order_id").alias("order_count")))


def yearly_product_totals(summary: DataFrame) -> DataFrame:
    """Per year: product-quarter rows, quantity and amount, ascending year."""
    return (summary.groupBy("year")
                   .agg(F.count(F.lit(1)).alias("product_quarters"),
                        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
                   .orderBy("year"))


def yearly_customer_totals(summary: DataFrame) -> DataFrame:
    """Per year: customers with a sale, amount and orders, ascending year."""
    return (summary.groupBy("year")
                   .agg(F.count(F.lit(1)).alias("active_customers"),
                        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
                        F.sum("order_count").cast("bigint").alias("total_orders"))
                   .orderBy("year"))


def campaign_sales(fact: DataFrame, promotions: DataFrame, promo_key: str = "p_partkey",
                   name_col: str = "p_brand", cost_col: str = "p_size") -> DataFrame:
    """Sales per promotion (name, cost); promotions sharing both merge and
    unsold ones are absent.  The fact is first reduced to one row per product,
    so the join sees products, not sales."""
    per_product = fact.groupBy("prod_id").agg(F.sum("amount_sold").alias("_amt"))
    promos = promotions.select(F.col(promo_key).alias("prod_id"),
                               F.col(name_col).alias("promo_name"),
                               F.col(cost_col).cast("int").alias("promo_cost"))
    return (per_product.join(promos, "prod_id")
            .groupBy("promo_name", "promo_cost")
            .agg(F.sum("_amt").cast("decimal(28,2)").alias("total_amount")))


def agent_territory_sales(fact: DataFrame, agents: DataFrame, customers: DataFrame,
                          nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Each order is credited to one agent (its lowest supplier); per agent and
    customer region, the agent's total over all regions.

    Orders are reduced to one row first (agent, customer, amount), so the
    customer join and the final aggregate see orders, not line items."""
    per_order = (fact.groupBy("order_id", "cust_id")
                     .agg(F.min("supp_id").alias("agent_id"),
                          F.sum(F.coalesce(F.col("amount_sold"), F.lit(0).cast("decimal(18,2)"))).alias("_amt")))
    geo = (customers.select(F.col("c_custkey").alias("cust_id"), "c_nationkey")
           .join(F.broadcast(nations.select("n_nationkey", "n_regionkey")),
                 F.col("c_nationkey") == F.col("n_nationkey"), "left")
           .join(F.broadcast(regions.select("r_regionkey", F.col("r_name").alias("region"))),
                 F.col("n_regionkey") == F.col("r_regionkey"), "left")
           .select("cust_id", "region"))
    by_region = (per_order.join(geo, "cust_id", "left")
                 .groupBy("agent_id", "region").agg(F.sum("_amt").alias("_amt")))
    names = agents.select(F.col("s_suppkey").alias("agent_id"), F.col("s_name").alias("agent_name"))
    return (by_region.join(names, "agent_id", "left")
            .select("agent_id", "agent_name", "region",
                    F.sum("_amt").over(Window.partitionBy("agent_id"))
                     .cast("decimal(28,2)").alias("agent_total"))
            .orderBy(F.desc("agent_total"), "agent_id", "region"))


def agent_assignment_report(fact: DataFrame, assigned: DataFrame, agents: DataFrame) -> DataFrame:
    """Sales per agent when each agent assigned to an order is credited with all of
    it, beside the total when only its lowest supplier is.  Repeated assignments
    count once, missing amounts as 0; an order without agents is credited to nobody."""
    orders = fact.groupBy("order_id").agg(
        F.min("supp_id").alias("single"), F.sum(F.coalesce(F.col("amount_sold"), F.lit(0).cast("decimal(18,2)"))).alias("amount"))
    nothing = F.lit(0).cast("decimal(28,2)")
    every = (assigned.select(F.col("agent_id").cast("long").alias("agent_id"), F.col("order_id").cast("long").alias("order_id"))
             .distinct().join(orders, "order_id").select("agent_id", F.lit(1).alias("n"), "amount", nothing.alias("alone")))
    single = orders.select(F.col("single").alias("agent_id"), F.lit(0).alias("n"), nothing.alias("amount"), F.col("amount").alias("alone"))
    totals = (every.unionByName(single).where("agent_id is not null").groupBy("agent_id")
              .agg(F.sum("n").alias("orders_credited"), F.sum("amount").cast("decimal(28,2)").alias("agent_total"),
                   F.sum("alone").cast("decimal(28,2)").alias("single_agent_total")))
    names = agents.select(F.col("s_suppkey").alias("agent_id"), F.col("s_name").alias("agent_name"))
    return totals.join(names, "agent_id", "left").select(
        "agent_id", "agent_name", "orders_credited", "agent_total", "single_agent_total",
        (F.col("agent_total") - F.col("single_agent_total")).cast("decimal(28,2)").alias("difference"))


def customer_profile_dim(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Customer with country and region; the country lookup is optional."""
    n = nations.select(F.col("n_nationkey"), F.col("n_name").alias("country_name"), "n_regionkey")
    r = regions.select("r_regionkey", F.col("r_name").alias("country_region"))
    return (customers.join(F.broadcast(n), F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .join(F.broadcast(r), F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .select(F.col("c_custkey").alias("cust_id"), F.col("c_name").alias("cust_name"),
                    F.col("c_mktsegment").alias("cust_segment"),
                    F.col("c_acctbal").alias("cust_balance"),
                    F.col("c_nationkey").cast("int").alias("country_id"),
                    "country_name", "country_region"))


def product_dim(parts: DataFrame) -> DataFrame:
    """Product with its category hierarchy flattened: the subcategory is the
    part type and the category its first word."""
    return parts.select(
        F.col("p_partkey").alias("prod_id"), F.col("p_name").alias("prod_name"),
        F.col("p_brand").alias("prod_brand"), F.col("p_size").cast("int").alias("prod_size"),
        F.col("p_retailprice").alias("prod_list_price"),
        F.col("p_type").alias("prod_subcategory"),
        F.substring_index(F.col("p_type"), " ", 1).alias("prod_category"))


def calendar_dim(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Ten columns per day from ``start`` to ``end`` inclusive.  The fiscal
    year and quarter equal the calendar ones."""
    days = spark.range(0, 1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))
    return days.select(
        date_key("d").alias("date_id"), F.col("d").alias("full_date"),
        F.year("d").alias("year"), F.quarter("d").alias("quarter"), F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"), sunday_week("d").alias("week"),
        F.date_format("d", "EEEE").alias("day_name"),
        F.year("d").alias("fiscal_year"), F.quarter("d").alias("fiscal_quarter"))


# ---------------------------------------------------------------- rental ---

RATING_TEXT = [  # rating code -> description; anything else is 'Unknown Rating'
    ("G", "General Audience"),
    ("PG", "Parental Guidance Suggested"),
    ("PG-13", "Parents Strongly Cautioned"),
    ("R", "Restricted"),
    ("NC-17", "Adults Only"),
]
# Special-feature names flagged on each film, and the sixteen flagged categories.
FEATURES = ["Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes"]
CATEGORIES = ["Action", "Animation", "Children", "Classics", "Comedy", "Documentary",
              "Drama", "Family", "Foreign", "Games", "Horror", "Music", "New", "Sci-Fi",
              "Sports", "Travel"]


def _flag_name(label: str) -> str:
    return "".join(ch for ch in label.lower().replace(" ", "_") if ch.isalnum() or ch == "_")


FILM_FLAGS = [*(f"film_has_{_flag_name(f)}" for f in FEATURES), *(f"film_in_category_{_flag_name(c)}" for c in CATEGORIES)]


def rating_text(code) -> F.Column:
    expr = None
    for value, text in RATING_TEXT:
        cond = F.upper(code) == F.lit(value)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr.otherwise("Unknown Rating")


def yes_no(cond) -> F.Column:
    return F.when(cond, "YES").otherwise("NO")


def scd2_initial(df: DataFrame, prefix: str, valid_from) -> DataFrame:
    """Type 2 columns of an initial load: version 1, valid from ``valid_from``
    (a column or a timestamp literal) through 2999-01-01."""
    start = valid_from if isinstance(valid_from, F.Column) else F.lit(valid_from).cast("timestamp_ntz")
    return df.withColumns({
        f"{prefix}_version_number": F.lit(1).cast("smallint"),
        f"{prefix}_valid_from": start.cast("timestamp_ntz"),
        f"{prefix}_valid_through": F.lit(VALID_THROUGH).cast("timestamp_ntz"),
    })


def film_dim(film: DataFrame, film_category: DataFrame, category: DataFrame,
             language: DataFrame) -> DataFrame:
    """One row per (film, category row) with rating text, feature flags and
    category flags; films without a category drop out."""
    lang = F.broadcast(language.select("language_id", F.rtrim("name").alias("lang_name")))
    cat = F.broadcast(category.select("category_id", F.col("name").alias("category_name")))
    orig = lang.select(F.col("language_id").alias("orig_id"), F.col("lang_name").alias("orig_name"))
    rows = (film.join(film_category.select("film_id", "category_id"), "film_id")
            .join(cat, "category_id")
            .join(lang, "language_id")
            .join(orig, F.col("original_language_id") == F.col("orig_id"), "left"))
    feats = F.lower(F.col("special_features"))
    cname = F.lower(F.col("category_name"))
    flags = {f"film_has_{_flag_name(f)}": yes_no(F.coalesce(feats.contains(f.lower()), F.lit(False)))
             for f in FEATURES}
    cats = {f"film_in_category_{_flag_name(c)}": yes_no(F.coalesce(cname == c.lower(), F.lit(False)))
            for c in CATEGORIES}
    shaped = rows.select(
        F.col("film_id").cast("long").alias("film_id"),
        F.col("category_id"),
        F.col("last_update").alias("film_last_update"),
        F.col("title").alias("film_title"),
        F.col("description").alias("film_description"),
        F.col("release_year").cast("smallint").alias("film_release_year"),
        F.col("lang_name").alias("film_language"),
        F.coalesce(F.col("orig_name"), F.lit("Not Applicable")).alias("film_original_language"),
        F.col("rental_duration").cast("smallint").alias("film_rental_duration"),
        F.col("rental_rate").cast("decimal(4,2)").alias("film_rental_rate"),
        F.col("length").cast("int").alias("film_duration"),
        F.col("replacement_cost").cast("decimal(5,2)").alias("film_replacement_cost"),
        F.col("rating").alias("film_rating_code"),
        rating_text(F.col("rating")).alias("film_rating_text"),
        *[v.alias(k) for k, v in flags.items()],
        *[v.alias(k) for k, v in cats.items()],
    )
    keyed = number_rows(shaped, ["film_id", "category_id"], "film_key")
    return keyed.select("film_key", *[c for c in shaped.columns if c != "category_id"])


def _address_geo(address: DataFrame, city: DataFrame, nation: DataFrame) -> DataFrame:
    """Address flattened with its city and country (inner matches)."""
    return (address.join(city.select("city_id", "city", "country_id"), "city_id")
            .join(F.broadcast(nation.select(F.col("n_nationkey").alias("country_id"),
                                            F.col("n_name").alias("country"))), "country_id")
            .select("address_id", join_address("address", "address2").alias("full_address"),
                    "district", "postal_code", "phone", "city", "country"))


def _customer_rows(patron: DataFrame, address: DataFrame, city: DataFrame, nation: DataFrame) -> DataFrame:
    """Patrons as first versions of the customer dimension, without keys."""
    rows = patron.join(_address_geo(address, city, nation), "address_id").select(
        F.col("last_update").alias("customer_last_update"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
        F.col("active").alias("customer_active"),
        F.to_date("create_date").alias("customer_created"),
        F.col("full_address").alias("customer_address"),
        F.col("district").alias("customer_district"),
        F.col("postal_code").alias("customer_postal_code"),
        F.col("phone").alias("customer_phone_number"),
        F.col("city").alias("customer_city"),
        F.col("country").alias("customer_country"),
        F.col("create_date").alias("_from"),
    )
    return scd2_initial(rows, "customer", F.col("_from")).drop("_from")


def customer_dim(patron: DataFrame, address: DataFrame, city: DataFrame, nation: DataFrame) -> DataFrame:
    """Type 2 customer dimension, initial load."""
    rows = _customer_rows(patron, address, city, nation)
    keyed = number_rows(rows, ["customer_id"], "customer_key")
    return keyed.select("customer_key", *rows.columns)


def update_customer_dim(current: DataFrame, changes: DataFrame, address: DataFrame, city: DataFrame,
                        nation: DataFrame) -> DataFrame:
    """Merge a later patron extract into the customer dimension.

    An extract row opens a version when it is later than the customer's first
    version and anything but its update time differs from the row before it; that
    version lasts until the next begins.  Versions keep the keys they have, and new
    ones continue the numbering.  The order of the extract does not matter, and
    merging it again changes nothing."""
    own = [c for c in current.columns if c not in ("customer_key", "customer_version_number", "customer_valid_through")]
    told = [c for c in own if c not in ("customer_last_update", "customer_id", "customer_valid_from")]
    extract = _customer_rows(changes, address, city, nation).select(*own).distinct()
    rows = (current.select("customer_key", "customer_version_number", *own)
            .unionByName(extract, allowMissingColumns=True).withColumn("_told", F.struct(*told)))
    # Of rows with the same update time, the version already held comes first.
    history = Window.partitionBy("customer_id").orderBy(
        F.coalesce(F.col("customer_version_number") > 1, F.lit(True)), "customer_last_update",
        F.col("customer_key").isNull(), "_told", "customer_valid_from")
    begun = F.first(F.greatest("customer_last_update", "customer_valid_from")).over(history)
    held = F.col("customer_key").isNotNull()
    rows = (rows.withColumns({"_row": F.row_number().over(history), "_begun": begun})
            .where(held | (F.col("_row") == 1) | (F.col("customer_last_update") > F.col("_begun")))
            .withColumn("_before", F.lag("_told").over(history))
            .where(held | (F.col("_row") == 1) | ~F.col("_told").eqNullSafe(F.col("_before")))
            .withColumn("customer_valid_from", F.when(held | (F.col("_row") == 1), F.col("customer_valid_from"))
                        .otherwise(F.col("customer_last_update"))))
    versions = Window.partitionBy("customer_id").orderBy("_row")
    merged = rows.select("customer_key", *own, F.row_number().over(versions).cast("smallint").alias("customer_version_number"),
                         F.coalesce(F.lead("customer_valid_from").over(versions), F.lit(VALID_THROUGH).cast("timestamp_ntz"))
                         .alias("customer_valid_through")).checkpoint()
    last = current.agg(F.max("customer_key")).first()[0] or 0
    opened = number_rows(merged.where("customer_key is null").drop("customer_key"),
                         ["customer_id", "customer_version_number"], "customer_key", start=last + 1)
    return merged.where("customer_key is not null").unionByName(opened).select(*current.columns)


def rekey_customers(fact: DataFrame, rentals: DataFrame, customer_d: DataFrame) -> DataFrame:
    """The rental fact with each rental's customer version at its rental date."""
    dated = latest_rentals(rentals).select("rental_id", "customer_id", "rental_date")
    keyed = _key_in_range(dated, customer_d, "customer_id", "customer_id", "customer_key", "customer", "rental_date")
    return fact.drop("customer_key").join(keyed.select("rental_id", "customer_key"), "rental_id").select(*fact.columns)


def rental_category_report(rentals: DataFrame, inventory: DataFrame, film: DataFrame, film_category: DataFrame,
                           category: DataFrame, stores: DataFrame) -> DataFrame:
    """Rentals, returns and late returns per store country, film category and quarter.

    A film's rentals are shared evenly among its categories.  ``stores`` has
    ``store_id`` and ``store_country``.  Missing links give null, never a lost rental.
    Rentals are counted per store and film before the small tables join."""
    copies = inventory.select("inventory_id", "store_id", "film_id")
    allowed = film.select("film_id", F.col("rental_duration").cast("int").alias("_days"))
    late = F.col("return_date") > F.col("rental_date") + F.make_dt_interval(days=F.col("_days"))
    counts = (latest_rentals(rentals).join(copies, "inventory_id", "left").join(allowed, "film_id", "left")
              .groupBy("store_id", "film_id", F.year("rental_date").alias("rental_year"),
                       F.quarter("rental_date").alias("rental_quarter"))
              .agg(F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returns"), F.count_if(late).alias("late_returns")))
    shares = weighted_bridge(film_category, "film_id", "category_id").join(
        category.select("category_id", F.col("name").alias("category_name")), "category_id", "left")
    weight = F.coalesce("weight", F.lit(1.0))
    return (counts.join(shares, "film_id", "left").join(stores, "store_id", "left")
            .groupBy("store_country", "category_name", "rental_year", "rental_quarter")
            .agg(*[F.sum(F.col(c) * weight).alias(c) for c in ("rentals", "returns", "late_returns")]))


def broken_rules(schema: StructType) -> Column:
    """The rules of a declared table that a row breaks, as an array of texts: a
    value longer than its varchar, or null where the column is declared not null."""
    rules = [F.when(F.length(f.name) > f.dataType.length, f"{f.name} is longer than {f.dataType.length}")
             for f in schema if isinstance(f.dataType, VarcharType)]
    rules += [F.when(F.col(f.name).isNull(), f"{f.name} is null") for f in schema if not f.nullable]
    return F.array_compact(F.array(*rules))


def staff_dim(staff: DataFrame) -> DataFrame:
    """Type 2 staff dimension, initial load; columns matched by name."""
    rows = staff.select(
        F.col("last_update").alias("staff_last_update"),
        F.col("first_name").alias("staff_first_name"),
        F.col("last_name").alias("staff_last_name"),
        F.col("staff_id").cast("long").alias("staff_id"),
        F.col("store_id").cast("long").alias("staff_store_id"),
        F.col("active").alias("staff_active"),
    )
    rows = scd2_initial(rows, "staff", DIM_EPOCH)
    keyed = number_rows(rows, ["staff_id"], "staff_key")
    return keyed.select("staff_key", "staff_last_update", "staff_first_name", "staff_last_name",
                        "staff_id", "staff_store_id", "staff_version_number", "staff_valid_from",
                        "staff_valid_through", "staff_active")


def store_dim(store: DataFrame, address: DataFrame, city: DataFrame, nation: DataFrame,
              staff: DataFrame) -> DataFrame:
    """Type 2 store dimension with address, country and manager name."""
    geo = _address_geo(address, city, nation)
    mgr = staff.select(F.col("staff_id").alias("manager_staff_id"),
                       F.col("first_name").alias("store_manager_first_name"),
                       F.col("last_name").alias("store_manager_last_name"))
    rows = (store.join(geo, "address_id").join(mgr, "manager_staff_id").select(
        F.col("last_update").alias("store_last_update"),
        F.col("store_id").cast("long").alias("store_id"),
        F.col("full_address").alias("store_address"),
        F.col("district").alias("store_district"),
        F.col("postal_code").alias("store_postal_code"),
        F.col("phone").alias("store_phone_number"),
        F.col("city").alias("store_city"),
        F.col("country").alias("store_country"),
        F.col("manager_staff_id").cast("long").alias("store_manager_staff_id"),
        "store_manager_first_name", "store_manager_last_name"))
    rows = scd2_initial(rows, "store", DIM_EPOCH)
    keyed = number_rows(rows, ["store_id"], "store_key")
    return keyed.select("store_key", *rows.columns)


def weighted_bridge(links: DataFrame, owner: str, member: str) -> DataFrame:
    """Distinct (owner, member) pairs weighted 1 / members of the owner, so each
    owner's weights sum to one."""
    pairs = links.select(owner, member).where(F.col(owner).isNotNull() & F.col(member).isNotNull()).distinct()
    per_owner = pairs.groupBy(owner).agg(F.count(F.lit(1)).alias("_m"))
    return (pairs.join(per_owner, owner)
            .select(owner, member, (F.lit(1.0) / F.col("_m")).alias("weight")))


def merge_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str],
                 version_col: str) -> DataFrame:
    """Upsert by key keeping the greatest version.  The merge is a max over a
    union, so merging the same rows again, or in any split and order, gives the
    same table."""
    return latest_per_key(current.unionByName(changes.select(*current.columns)), keys, version_col)


def latest_rentals(rental: DataFrame) -> DataFrame:
    """The rental extract reduced to one row per rental_id, latest last_update."""
    return latest_per_key(rental, ["rental_id"], "last_update")


def _key_in_range(facts: DataFrame, dim: DataFrame, fact_key: str, dim_nat: str,
                  dim_key: str, prefix: str, at: str) -> DataFrame:
    """Left join on natural key where valid_from <= at < valid_through; the
    surrogate key is 0 when nothing matches."""
    d = dim.select(F.col(dim_nat).alias("_nat"), F.col(dim_key).alias("_sk"),
                   F.col(f"{prefix}_valid_from").alias("_vf"),
                   F.col(f"{prefix}_valid_through").alias("_vt"))
    cond = ((F.col(fact_key) == F.col("_nat")) & (F.col("_vf") <= F.col(at))
            & (F.col(at) < F.col("_vt")))
    joined = facts.join(d, cond, "left")
    return joined.withColumn(dim_key, F.coalesce(F.col("_sk"), F.lit(0).cast("long"))) \
                 .drop("_nat", "_sk", "_vf", "_vt")


def rental_fact(rentals: DataFrame, inventory: DataFrame, customer_d: DataFrame,
                staff_d: DataFrame, store_d: DataFrame, film_d: DataFrame,
                deduplicate: bool = True) -> DataFrame:
    """Rental fact: one row per rental_id with dimension, date and time keys,
    counts and duration in seconds.  Open rentals have return key 0, no return
    count and a null duration."""
    r = latest_rentals(rentals) if deduplicate else rentals
    film_keys = film_d.groupBy("film_id").agg(F.min("film_key").alias("film_key"))
    # Copies find their film before rentals find their copy, so the many rentals move once less.
    copies = inventory.join(film_keys, "film_id", "left").select(
        "inventory_id", "film_key", F.col("store_id").alias("_store_id"))
    f = (r.join(copies, "inventory_id", "left")
          .withColumn("film_key", F.coalesce("film_key", F.lit(0).cast("long"))))
    f = _key_in_range(f, customer_d, "customer_id", "customer_id", "customer_key", "customer", "rental_date")
    f = _key_in_range(f, staff_d, "staff_id", "staff_id", "staff_key", "staff", "rental_date")
    f = _key_in_range(f, store_d, "_store_id", "store_id", "store_key", "store", "rental_date")
    returned = F.col("return_date").isNotNull()
    return f.select(
        F.col("rental_id").cast("long").alias("rental_id"),
        "customer_key", "staff_key", "film_key", "store_key",
        date_key("rental_date").alias("rental_date_key"),
        F.when(returned, date_key("return_date")).otherwise(0).cast("int").alias("return_date_key"),
        time_key("rental_date").alias("rental_time_key"),
        F.when(returned, 1).otherwise(0).cast("int").alias("count_returns"),
        F.lit(1).cast("int").alias("count_rentals"),
        F.when(returned, F.unix_micros(F.col("return_date").cast("timestamp"))
               - F.unix_micros(F.col("rental_date").cast("timestamp")))
         .otherwise(None).cast("bigint").alias("_us"),
        F.col("last_update").alias("rental_last_update"),
    ).withColumn("rental_duration", F.expr("_us div 1000000")).select(
        "rental_id", "customer_key", "staff_key", "film_key", "store_key", "rental_date_key",
        "return_date_key", "rental_time_key", "count_returns", "count_rentals",
        "rental_duration", "rental_last_update")


def date_dim(spark: SparkSession, start: str, end: str) -> DataFrame:
    """26-column calendar date dimension: key yyyyMMdd, four date labels, places
    in year, month and Sunday-based week, names, abbreviations and period labels."""
    days = spark.range(0, 1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))
    d = F.col("d")
    quarter = F.concat(F.lit("Q"), F.quarter(d).cast("string"))
    # Days before the month's first Sunday are week 1.
    week_in_month = F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7) + 1
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.date_format(d, "M/d/yy").alias("date_short"),
        F.date_format(d, "MMM d, yyyy").alias("date_medium"),
        F.date_format(d, "MMMM d, yyyy").alias("date_long"),
        F.date_format(d, "EEEE, MMMM d, yyyy").alias("date_full"),
        F.dayofyear(d).cast("smallint").alias("day_in_year"),
        F.dayofmonth(d).cast("smallint").alias("day_in_month"),
        yes_no(F.dayofmonth(d) == 1).alias("is_first_day_in_month"),
        yes_no(d == F.last_day(d)).alias("is_last_day_in_month"),
        F.date_format(d, "EEE").alias("day_abbreviation"),
        F.date_format(d, "EEEE").alias("day_name"),
        sunday_week(d).cast("smallint").alias("week_in_year"),
        week_in_month.cast("smallint").alias("week_in_month"),
        yes_no(F.dayofweek(d) == 1).alias("is_first_day_in_week"),
        yes_no(F.dayofweek(d) == 7).alias("is_last_day_in_week"),
        F.month(d).cast("smallint").alias("month_number"),
        F.date_format(d, "MMM").alias("month_abbreviation"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yy").alias("year2"),
        F.year(d).cast("smallint").alias("year4"),
        quarter.alias("quarter_name"),
        F.quarter(d).cast("smallint").alias("quarter_number"),
        F.concat_ws("-", F.year(d).cast("string"), quarter).alias("year_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month_number"),
        F.date_format(d, "yyyy-MMM").alias("year_month_abbreviation"),
    )


def promotion_dim(part: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per promotion (a part): name, category levels, cost, and the first
    and last order date of its sales, null when nothing was sold."""
    runs = (lineitem.select("l_partkey", "l_orderkey")
            .join(orders.select("o_orderkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
            .groupBy(F.col("l_partkey").alias("promo_id"))
            .agg(F.min("o_orderdate").alias("promo_begin_date"), F.max("o_orderdate").alias("promo_end_date")))
    promotions = part.select(
        F.col("p_partkey").cast("long").alias("promo_id"), F.col("p_brand").alias("promo_name"),
        F.col("p_type").alias("promo_subcategory"), F.substring_index("p_type", " ", 1).alias("promo_category"),
        F.col("p_size").cast("decimal(12,2)").alias("promo_cost"))
    return promotions.join(runs, "promo_id", "left").select(
        *promotions.columns, *(F.col(c).cast("timestamp_ntz").alias(c) for c in ("promo_begin_date", "promo_end_date")))


def time_dim(spark: SparkSession, step_seconds: int = 1) -> DataFrame:
    """One row per time of day: key HHmmss, label, hour, 12-hour clock and
    AM/PM, minute, second."""
    s = F.col("id")
    h, m, sec = (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    return spark.range(0, 86400, step_seconds).select(
        (h * 10000 + m * 100 + sec).cast("int").alias("time_key"),
        F.format_string("%02d:%02d:%02d", h, m, sec).alias("time_value"),
        h.alias("hours24"),
        F.when(h % 12 == 0, 12).otherwise(h % 12).alias("hours12"),
        F.when(h < 12, "AM").otherwise("PM").alias("am_pm"),
        m.alias("minutes"), sec.alias("seconds"))


def check_constraints(df: DataFrame, table: str, keys: Sequence[str] = (),
                      not_null: Sequence[str] = (),
                      lengths: dict[str, int] | None = None) -> DataFrame:
    """Violation counts of primary-key, NOT NULL and length rules.  Key
    violations count every row whose key repeats, plus null keys."""
    spark = df.sparkSession
    lengths = lengths or {}
    single = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null],
                    *[F.count_if(F.length(F.col(c)) > n).alias(f"len_{c}") for c, n in lengths.items()],
                    F.lit(0).alias("_z")).first()
    rows = [(table, "not_null", c, int(single[f"nn_{c}"])) for c in not_null]
    rows += [(table, "length", c, int(single[f"len_{c}"])) for c in lengths]
    out = spark.createDataFrame(rows, "table_name string, rule string, column_name string, violations bigint")
    for k in keys:
        dup = (df.groupBy(k).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.coalesce(F.sum(F.when(F.col(k).isNull() | (F.col("_n") > 1), F.col("_n"))),
                                 F.lit(0)).cast("bigint").alias("violations"))
                 .select(F.lit(table).alias("table_name"), F.lit("key").alias("rule"),
                         F.lit(k).alias("column_name"), "violations"))
        out = out.unionByName(dup)
    return out


def actor_dim(actor: DataFrame) -> DataFrame:
    """Actor dimension: names and a surrogate key in actor_id order."""
    rows = actor.select(F.col("actor_id").cast("long").alias("actor_id"),
                        F.col("first_name").alias("actor_first_name"),
                        F.col("last_name").alias("actor_last_name"),
                        F.col("last_update").alias("actor_last_update"))
    return number_rows(rows, ["actor_id"], "actor_key").select("actor_key", *rows.columns)


def actor_rentals(actors: DataFrame, cast: DataFrame, rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films, rentals and returns per actor, each rental shared by the weights of its film's cast.

    ``cast`` is a bridge of film_id, actor_id and weight.  Rentals are first counted per
    film, so a film that is rented often is one row when it meets its cast."""
    per_film = (rentals.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("film_id")
                .agg(F.count(F.lit(1)).alias("_rentals"), F.count("return_date").alias("_returns")))
    shares = (cast.join(per_film, "film_id", "left").groupBy("actor_id")
              .agg(F.count(F.lit(1)).alias("films"), F.sum(F.col("weight") * F.col("_rentals")).alias("rentals"),
                   F.sum(F.col("weight") * F.col("_returns")).alias("returns")))
    return actors.join(shares, "actor_id", "left").select(
        "actor_key", "actor_id", "actor_first_name", "actor_last_name", F.coalesce("films", F.lit(0)).alias("films"),
        F.coalesce("rentals", F.lit(0.0)).alias("rentals"), F.coalesce("returns", F.lit(0.0)).alias("returns"))
