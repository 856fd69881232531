"""What the warehouse jobs publish, and when readers see it."""

import os
import re
import shutil
import tempfile
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import warehouse as wh
from tessera.plans import listing, modelling, rental
from tessera.sources.publish import current_versions, read_published


@pytest.fixture
def tables(sf0001):
    """A copy of the source tables whose warehouse is still empty."""
    return copy_of(sf0001)


def copy_of(folder, without=()):
    """A copy that can be written to, also where the original can't."""
    target = tempfile.mkdtemp(prefix="run-")
    for name in set(os.listdir(folder)) - set(without):
        shutil.copyfile(os.path.join(folder, name), os.path.join(target, name))
    return target


def test_rental_warehouse_is_switched_as_a_whole(spark, tables, monkeypatch):
    warehouse = rental._warehouse_root(spark, tables)
    report = {r.table_name: r for r in rental.warehouse_refresh(spark, tables).collect()}
    assert set(report) == {"film_dim", "customer_dim", "staff_dim", "store_dim", "rental_fact"}
    before = {r.table_name: r for r in current_versions(spark, warehouse).collect()}
    assert set(before) == {*report, "load_report"} and len({r.published_at for r in before.values()}) == 1
    for name, row in report.items():
        assert read_published(spark, warehouse, name).count() == row.published_rows
        assert row.matched == (row.source_rows == row.published_rows)
    fact = wh.rental_fact
    monkeypatch.setattr(wh, "rental_fact", lambda *sources: fact(*sources).limit(3))
    with pytest.raises(rental.CountMismatch):
        rental.warehouse_refresh(spark, tables)
    assert {r.table_name: r for r in current_versions(spark, warehouse).collect()} == before


def test_dimension_load_reports_its_source_count(spark, tables):
    stores = rental.store_dimension_load(spark, tables).count()
    report = read_published(spark, rental._warehouse_root(spark, tables), "load_report").collect()
    source = spark.read.parquet(f"{tables}/store.parquet").count()
    assert [tuple(r) for r in report] == [("store_dim", source, stores, source == stores)]


def test_date_dimension(spark):
    days = {r.date_value: r for r in wh.date_dim(spark, "2023-12-30", "2024-02-04").collect()}
    assert len(days) == 37 and all(len(r) == 26 for r in days.values())
    first, sunday, last = days[date(2024, 1, 1)], days[date(2024, 1, 7)], days[date(2024, 1, 31)]
    assert (first.date_key, first.day_in_year, first.week_in_month, first.is_first_day_in_month) == (20240101, 1, 1, "YES")
    assert (sunday.week_in_month, sunday.is_first_day_in_week, sunday.is_last_day_in_week) == (2, "YES", "NO")
    assert (last.is_last_day_in_month, last.day_abbreviation, last.month_abbreviation, last.year2) == ("YES", "Wed", "Jan", "24")
    assert (last.quarter_name, last.year_quarter, last.year_month_number, last.year_month_abbreviation) == (
        "Q1", "2024-Q1", "2024-01", "2024-Jan")


def test_time_dimension_holds_every_second(spark, sf0001):
    times = rental.time_dimension_load(spark, sf0001)
    assert times.count() == times.select("time_key").distinct().count() == 86400
    assert tuple(times.where("time_key = 120005").first()) == (120005, "12:00:05", 12, 12, "PM", 0, 5)
    assert times.where("time_key = 0").first().hours12 == 12


def test_prediction_needs_a_saved_model(spark, tables):
    with pytest.raises(modelling.ModelNotFitted):
        modelling.predict_price(spark, tables)


def test_neighbours_are_training_listings_of_the_raw_split(spark, sf0001):
    rows = listing.cleaned_listings(spark, sf0001)[0].join(listing.split_train_test(spark, sf0001), "row_id").toPandas()
    train = rows[rows.split == "train"]
    got = {r.row_id: r for r in listing.neighbour_features(spark, sf0001).collect()}
    assert set(got) == set(rows.row_id)
    for row in rows.head(25).itertuples():
        others = train[train.row_id != row.row_id]
        near = others.assign(d=_miles(row.latitude, row.longitude, others.latitude, others.longitude)).nsmallest(10, "d")
        assert got[row.row_id].nn_min_dist == pytest.approx(near.d.min(), abs=1e-6)
        assert got[row.row_id].nn_mean_dist == pytest.approx(near.d.mean(), abs=1e-6)


def _miles(lat, lon, lats, lons):
    a, b, c, d = map(np.radians, (lat, lon, lats.astype(float), lons.astype(float)))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * 3958.8 * np.arcsin(np.sqrt(h))


def test_customer_versions_of_a_repeated_extract(spark, tables):
    first = rental.customer_dimension_update(spark, tables)
    again = rental.customer_dimension_update(spark, tables)
    assert first.where("customer_version_number > 1").count() > 0
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    keys = [r.customer_key for r in again.select("customer_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    current = read_published(spark, rental._warehouse_root(spark, tables), "customer_dim")
    assert current.exceptAll(again).isEmpty() and current.count() == len(keys)


def test_rentals_take_the_customer_version_of_their_date(spark, tables):
    loaded = {r.rental_id: r for r in rental.rental_fact_load(spark, tables).collect()}
    updated = {r.rental_id: r for r in rental.rental_fact_scd2_update(spark, tables).collect()}
    assert loaded.keys() == updated.keys() and loaded != updated
    versions = {(r.table_name, r.published_at) for r in current_versions(spark, rental._warehouse_root(spark, tables)).collect()}
    assert len({at for name, at in versions if name in ("customer_dim", "rental_fact")}) == 1
    changed = {r.customer_id for r in spark.read.parquet(f"{tables}/patron_change.parquet").collect()}
    for r in wh.latest_rentals(spark.read.parquet(f"{tables}/rental.parquet")).collect():
        if r.customer_id not in changed:
            assert loaded[r.rental_id] == updated[r.rental_id]
    again = {r.rental_id: r for r in rental.rental_fact_scd2_update(spark, tables).collect()}
    assert again == updated


def test_rows_that_break_the_declaration_are_set_aside(spark, sf0001):
    tables = copy_of(sf0001, without=["staff.parquet"])
    staff = spark.read.parquet(f"{sf0001}/staff.parquet")
    # A made-up name that is longer than declared.
    name = F.when(F.col("staff_id") == 1, F.repeat(F.lit("x"), F.lit(46))).otherwise(F.col("first_name"))
    staff.withColumn("first_name", name).write.parquet(f"{tables}/staff.parquet")
    report = {r.table_name: r for r in rental.declared_dimension_load(spark, tables).collect()}
    assert set(report) == set(rental.DECLARED)
    assert all(r.loaded_rows + r.quarantined_rows == r.built_rows > 0 for r in report.values())
    assert report["staff_dim"].quarantined_rows == 1
    warehouse = rental.work_path(spark, tables, "rental", "declared")
    bad = read_published(spark, warehouse, "staff_dim_quarantine").first()
    assert (bad.staff_id, bad.broken_rules) == (1, ["staff_first_name is longer than 45"])
    good = read_published(spark, warehouse, "staff_dim")
    assert good.columns == wh.staff_dim(staff).columns


def test_rentals_do_not_move_to_find_their_film(spark):
    at = "timestamp_ntz'2020-01-02 03:04:05'"
    rentals = spark.range(3).selectExpr("id as rental_id", f"{at} as rental_date", "id as inventory_id", "id as customer_id",
                                        "cast(null as timestamp_ntz) as return_date", "id as staff_id", f"{at} as last_update")
    # Copy 1 has no known film, and copy 2 is unknown itself.
    inventory = spark.createDataFrame([(0, 7, 1), (1, 8, 1)], "inventory_id long, film_id long, store_id long")
    films = spark.createDataFrame([(5, 7), (4, 7)], "film_key long, film_id long")
    customers, staff, stores = (spark.range(3).selectExpr(
        f"id as {n}_id", f"id + 10 as {n}_key", f"timestamp_ntz'2000-01-01' as {n}_valid_from", f"timestamp_ntz'2100-01-01' as {n}_valid_through")
        for n in ("customer", "staff", "store"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent around
    try:
        fact = wh.rental_fact(rentals, inventory, customers, staff, stores, films)
        plan = fact._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        got = [(r.rental_id, r.film_key, r.store_key) for r in fact.orderBy("rental_id").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(0, 4, 11), (1, 0, 11), (2, 0, 0)]
    moves = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)#", plan)
    assert [columns for columns, key in moves if "film_id" in key]
    assert not [columns for columns, key in moves if "film_id" in key and "rental_date" in columns]
