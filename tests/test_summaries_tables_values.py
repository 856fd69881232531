"""Quantile summaries, declared tables, and values of new listings from a saved model."""

import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import summaries
from tessera.operators import warehouse as wh
from tessera.plans import rental, valuation
from tessera.plans.modelling import ModelNotFitted
from tessera.sources.publish import read_published
from tessera.sources.typed_tables import TypedTable


def _close_in_rank(values, found, p):
    n = len(values)
    return (sum(v < found for v in values) <= (p + 0.01) * n + 1 and sum(v > found for v in values) <= (1 - p + 0.01) * n + 1
            and min(values) <= found <= max(values))


def test_merged_summaries_keep_ranks(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 40, 30_000), rng.lognormal(0, 3, 30_000))] + [(1, None)]
    parts = summaries.summarise_values(spark.createDataFrame(rows, "g int, v double").repartition(7), ["g"], "v")
    whole = summaries.summary_quantiles(summaries.merge_summaries(parts, []), [0.01, 0.5, 0.99]).collect()
    values = [v for _, v in rows if v is not None]
    assert all(r["values"] == len(values) and _close_in_rank(values, r["quantile"], r.probability) for r in whole) and len(whole) == 3
    assert summaries.merge_summaries(parts.limit(0), []).isEmpty()


def test_rental_hours_roll_up_from_stored_summaries(spark, sf001):
    found = rental.rental_duration_rollup(spark, sf001).collect()
    stores = {r.inventory_id: r.store_id for r in spark.read.parquet(f"{sf001}/inventory.parquet").collect()}
    groups = defaultdict(list)
    for r in wh.latest_rentals(spark.read.parquet(f"{sf001}/rental.parquet")).where("return_date is not null").collect():
        store, hours = stores.get(r.inventory_id), (r.return_date - r.rental_date).total_seconds() / 3600
        for key in (("month", store, r.rental_date.date().replace(day=1)), ("store", store, None), ("all", None, None)):
            groups[key].append(hours)
    assert len(found) == 5 * len(groups)
    for r in found:
        values = groups[r.level, r.store_id, r.rental_month]
        assert r.rentals == len(values) and _close_in_rank(values, r.hours, r.probability)


def test_left_out_columns_get_their_defaults(spark):
    table = TypedTable.declare(spark, tempfile.mkdtemp(prefix="run-"), "orders", "id bigint, state string default 'new', amount decimal(8,2)")
    table.insert(spark.createDataFrame([("open", 1)], "state string, id int"))
    table.insert(spark.createDataFrame([(2, 5)], "id int, amount int"))
    table.add_columns("note string, weight double default 1.5")
    assert sorted(map(tuple, table.rows().collect())) == [(1, "open", None, None, 1.5), (2, "new", 5, None, 1.5)]
    # The next version is declared alike and leaves the present one as it is.
    new = table.replaced_by(table.rows().select("id", F.lit("x").alias("note")))
    assert sorted(map(tuple, new.publish().collect())) == [(1, "new", None, "x", 1.5), (2, "new", None, "x", 1.5)]
    assert table.rows().where("note is null").count() == 2
    assert read_published(spark, table.folder, "orders").count() == 2


def test_new_listings_are_valued_by_the_saved_model(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "unit_listing.parquet"))
    early = F.col("scraped_at") < F.lit("2025-10-01").cast("timestamp_ntz")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "model")
    valuation.SpatialPriceModel.fit(raw.where(early), max_iter=15).save(path)
    model = valuation.SpatialPriceModel.load(spark, path)
    new = raw.where(~early)
    found = {r.row_id: r for r in model.value(new.withColumn("unformattedPrice", F.lit(None).cast("double"))).collect()}
    rows = {r.row_id: r for r in new.collect()}
    known = model.known.toPandas()
    usable = [r for r in rows.values() if None not in (r.addressStreet, r.latitude, r.longitude, r.beds, r.baths, r.area) and r.beds < 10 and r.baths < 10]
    assert {r.row_id for r in usable} <= found.keys() <= rows.keys()
    for r in usable[::20]:
        a, b, c, d = map(np.radians, (r.latitude, r.longitude, known.latitude, known.longitude))
        miles = np.arcsin(np.sqrt(np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2))
        near = known.assign(miles=miles.round(12)).sort_values(["miles", "row_id"]).row_id.head(10)
        assert found[r.row_id].comparables == near.tolist()
    asked = [(math.log1p(rows[k].unformattedPrice), math.log1p(r.predicted_price)) for k, r in found.items() if rows[k].unformattedPrice > 15000]
    middle = math.log1p(raw.where(early).where("unformattedPrice > 15000").agg(F.median("unformattedPrice")).first()[0])
    assert np.mean([abs(a - b) for a, b in asked]) < np.mean([abs(a - middle) for a, _ in asked])


def test_no_values_without_a_saved_model(spark):
    with pytest.raises(ModelNotFitted):
        valuation.value_units(spark, tempfile.mkdtemp(prefix="run-"), "2025-10-01")
