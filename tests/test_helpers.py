"""Smaller operators: recoding, casting, sampling, household features,
updates from a source, text-file pages, column exploration and seeding."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.operators import features as fe
from tessera.operators import profiling as pr
from tessera.operators import relational as rl
from tessera.operators import warehouse as wh


def test_recode_cast_and_sample(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 9)], "id int, pain int")
    assert [r.pain for r in fe.recode(df, "pain", {1: 1, 2: 1, 3: 2, 4: 2}).orderBy("id").collect()] == [1, 1, 2, 2, 9]
    txt = spark.createDataFrame([("1",), ("x",)], "v string")
    assert [r.v for r in fe.cast_columns(txt, {"v": "int"}).collect()] == [1, None]
    a = [r.id for r in fe.sample_rows(df, "id", 3, 7).collect()]
    b = [r.id for r in fe.sample_rows(df.repartition(3), "id", 3, 7).collect()]
    assert a == b and len(set(a)) == 3


def test_household_features(spark):
    df = spark.createDataFrame([(0, 0), (1, 2)], "parch int, sibsp int")
    assert [(r.family_size, r.alone) for r in fe.household_features(df).collect()] == [(0, 1), (3, 0)]


def test_update_from_keeps_each_target_row_once(spark):
    target = spark.createDataFrame([(1, None), (2, None), (3, None)], "agent int, order_id int")
    source = spark.createDataFrame([(1, 30), (1, 10), (2, 20)], "agent int, oid int")
    out = {r.agent: r.order_id for r in rl.update_from(target, source, ["agent"], {"order_id": "oid"}, "oid").collect()}
    assert out == {1: 10, 2: 20, 3: None}


def test_explore_column_dispatch(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b")], "x double, s string")
    assert pr.explore_column(df, "x").first().column_name == "x"
    assert {r.s: r["count"] for r in pr.explore_column(df, "s").collect()} == {"a": 2, "b": 1}


def test_actor_dim_keys(spark):
    actors = spark.createDataFrame([(5, "A", "B", None), (2, "C", "D", None)],
                                   "actor_id long, first_name string, last_name string, last_update timestamp")
    assert [(r.actor_key, r.actor_id) for r in wh.actor_dim(actors).orderBy("actor_key").collect()] == [(1, 2), (2, 5)]
