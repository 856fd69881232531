import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import profiling, warehouse as wh
from tessera.plans import passengers, rental
from tessera.session import work_path
from tessera.sources.publish import read_published
from tests.conftest import data_dir

rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)


def test_film_casts_share_all_rentals(spark, sf0001):
    report = rental.actor_rental_report(spark, sf0001)
    bridge = read_published(spark, rental._warehouse_root(spark, sf0001), "film_actor_bridge")
    assert all(abs(r.total - 1) < 1e-9 for r in bridge.groupBy("film_id").agg(F.sum("weight").alias("total")).collect())
    latest = wh.latest_rentals(spark.read.parquet(f"{sf0001}/rental.parquet"))
    credited = latest.join(spark.read.parquet(f"{sf0001}/inventory.parquet").select("inventory_id", "film_id"), "inventory_id").join(
        bridge.select("film_id").distinct(), "film_id").count()
    assert abs(report.agg(F.sum("rentals")).first()[0] - credited) < 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survival_tree_beats_constant_predictions(spark, scale):
    root = data_dir(scale)
    got = passengers.passenger_survival_model(spark, root).join(spark.read.parquet(f"{root}/passenger.parquet").drop("survived", "age"), "passenger_id").collect()
    train = [r for r in got if r.split == "train"]
    cost = sum(2 * (r.survived == 0 and r.prediction == 1) + (r.survived == 1 and r.prediction == 0) for r in train)
    assert cost < min(2 * sum(r.survived == 0 for r in train), sum(r.survived == 1 for r in train))
    alike = {}
    for r in got:
        alike.setdefault((r.pclass, r.title, r.embarked, r.sex, r.age, r.fare, r.family_size, r.alone), set()).add(r.prediction)
    assert all(len(p) == 1 for p in alike.values())
    matrix = read_published(spark, work_path(spark, root, "models"), "survival_confusion_matrix").collect()
    assert sum(r["count"] for r in matrix) == len(got) - len(train)


def test_passengers_are_completed_in_order(spark):
    # Names and fares are made up for the test.
    people = [(i, 1, 1, f"Doe, Mr. N{i}", "male", float(20 + i), 0, 0, 5.0, "S") for i in range(10)]
    people += [(10, 0, 1, "Doe, Mr. Old", "male", None, 1, 2, 5.0, "S"), (11, 0, 2, "Doe, Mr. Other", "male", float("nan"), 0, 0, 5.0, "S"),
               (12, 0, 1, "Roe, Dr. A", "male", 40.0, 0, 0, 5.0, "S"), (13, 0, 1, "Roe, Col. B", "male", None, 0, 0, 5.0, "S"),
               (14, 0, 1, "No title", "male", 30.0, 0, 0, 5.0, "S"), (15, 0, 1, "Doe, Mr. C", "male", 99.0, 0, 0, float("nan"), "S"),
               (16, 0, 1, "Doe, Mr. D", "male", 99.0, 0, 0, 5.0, None)]
    df = spark.createDataFrame(people, "passenger_id long, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, fare double, embarked string")
    got = {r.passenger_id: (r.title, r.age, r.family_size, r.alone) for r in passengers.clean_passengers(df).collect()}
    assert sorted(got) == [*range(11), 12, 13]
    assert got[10] == ("Mr", 24.5, 3, 0) and got[12] == ("other", 40.0, 0, 1) and got[13] == ("other", 40.0, 0, 1)


def test_little_statistic_against_its_formula(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(300, 3)) @ np.array([[1, .5, 0], [0, 1, .3], [0, 0, 2]])
    data[rng.random(data.shape) < 0.2] = np.nan
    df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in r] for r in data], "a double, b double, c double")
    known, mean = ~np.isnan(data), np.nanmean(data, axis=0)
    cov = np.array([[np.cov(data[(both := known[:, i] & known[:, j])][:, [i, j]].T)[0, 1] for j in range(3)] for i in range(3)])
    d2, dof = 0.0, -3
    for pattern in {tuple(k) for k in known if k.any()}:
        idx, mine = np.flatnonzero(pattern), data[(known == pattern).all(axis=1)]
        diff = mine[:, idx].mean(axis=0) - mean[idx]
        d2, dof = d2 + len(mine) * diff @ np.linalg.inv(cov[np.ix_(idx, idx)]) @ diff, dof + len(idx)
    got = profiling.little_mcar(df, ["a", "b", "c"]).first()
    assert got.dof == dof and abs(got.d2 / d2 - 1) < 1e-9 and abs(got.p_value - profiling.chi2_sf(d2, dof)) < 1e-9
    assert profiling.little_mcar(df.where("false"), ["a", "b", "c"]).first().dof == -3
