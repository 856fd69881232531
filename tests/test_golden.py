"""Small hand-built cases with known answers, including the boundaries the
generated tables do not reach."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import scalar as fx
from tessera.operators import features as fe
from tessera.operators import profiling as pr
from tessera.operators import retrieval as rt
from tessera.operators import warehouse as wh


def test_join_address(spark):
    df = spark.createDataFrame([("a", None), ("a", "b"), ("a", ""), (None, "b")], "l1 string, l2 string")
    got = [r[0] for r in df.select(fx.join_address("l1", "l2")).collect()]
    assert got == ["a", "a b", "a ", None]


def test_extract_title(spark):
    # A made-up passenger name for the test.
    df = spark.createDataFrame([("Doe, Mrs. Jane",), ("Doe",)], "name string")
    assert [r[0] for r in df.select(fx.extract_title("name")).collect()] == ["Mrs", None]


def test_sunday_week(spark):
    days = [date(2020, 1, 4), date(2020, 1, 5), date(2021, 1, 1), date(2028, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(fx.sunday_week("d")).collect()] == [1, 2, 1, 54]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r[0] for r in df.select(fx.round_half_even("x")).collect()] == [0, 2, 2]


def test_haversine_across_date_line(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5)], "a double, b double, c double, d double")
    rad, miles = df.select(fx.haversine("a", "b", "c", "d", radius=None), fx.haversine("a", "b", "c", "d")).first()
    assert rad == pytest.approx(0.0174533, abs=1e-7)
    assert miles == pytest.approx(69.094, abs=1e-3)


def test_quantiles_outliers_and_cap(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])] + [(9, None)],
                               "id int, x double")
    assert pr.quantile_values(df, "x", [0.25, 0.75, 0.99]) == pytest.approx([2, 4, 96.16])
    assert [r.x for r in pr.iqr_outliers(df, "x").collect()] == [100.0]
    assert pr.zscore_outliers(df, "x").count() == 0
    cap = fe.cap_value(df, "x", 0.99)
    capped = sorted((r.id, r.x) for r in fe.apply_cap(df, "x", cap).collect())
    assert capped[4][1] == pytest.approx(96.16) and capped[5][1] is None


def test_grouped_quantiles_match_numpy_on_a_hot_group(spark):
    rows = [("hot", float(v)) for v in np.random.default_rng(3).normal(size=5000)]
    rows += [("cold", float(v)) for v in (5.0, 1.0, 3.0)] + [("one", 7.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: (r.n, r.q0, r.q1) for r in pr.exact_quantiles(df, ["g"], "x", [0.1, 0.5]).collect()}
    for g in ("hot", "cold", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(np.quantile(vals, 0.1))
        assert got[g][2] == pytest.approx(np.quantile(vals, 0.5))


def test_bin_edges_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in (-1, 0, 1, 2, 3, 11, 12)], "b double")
    got = [r[0] for r in df.select(fe.bin_edges(F.col("b"), [-1, 0, 1, 2, 11])).collect()]
    assert got == [None, 0, 1, 2, 3, 3, None]


def test_collapse_rare_threshold(spark):
    rows = [(i, "a") for i in range(9)] + [(100 + i, "b") for i in range(10)] + [(200, None)]
    df = spark.createDataFrame(rows, "id int, name string")
    out = {r.id: r.name for r in fe.collapse_rare(df, "name", 10).collect()}
    assert out[0] == "other" and out[100] == "b" and out[200] is None


def test_factorize_and_label_codes(spark):
    df = spark.createDataFrame([(1, "true"), (2, "false"), (3, "true")], "id int, v string")
    fact = {r.v: r.code for r in fe.factorize_codes(df, "v", "id").collect()}
    lab = {r.v: r.code for r in fe.label_codes(df, "v").collect()}
    assert [fact[v] for v in ("true", "false", "true")] == [0, 1, 0]
    assert [lab[v] for v in ("true", "false", "true")] == [1, 0, 1]


def test_standardize_population(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    sc = fe.fit_standardize(df, ["x"])
    got = [r[0] for r in sc.apply(df, {"x": "z"}).select("z").collect()]
    assert got[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6) and got[3] is None


def test_mmr_prefers_diverse_candidate(spark):
    def unit(deg):
        return [math.cos(math.radians(deg)), math.sin(math.radians(deg))]
    corpus = spark.createDataFrame([(1, unit(10)), (2, unit(15)), (3, unit(-40))], "cid long, embedding array<double>")
    queries = spark.createDataFrame([(0, unit(0))], "qid long, embedding array<double>")
    cand = rt.vector_top_k(queries, corpus, 3, "qid", "cid")
    picked = rt.mmr_select(cand, corpus, queries, k=2, lam=0.5).orderBy("pick_order").collect()
    assert [r.cid for r in picked] == [1, 3]


def test_rank_fusion_ties_keep_first_seen(spark):
    hits = spark.createDataFrame([(1, 0, "a", 1), (1, 0, "b", 2), (1, 0, "c", 3), (1, 1, "b", 1), (1, 1, "a", 2)],
                                 "q int, l int, item string, rank int")
    out = rt.fuse_ranks(hits, "q", "item", "l", "rank").orderBy("fused_rank").collect()
    assert [r.item for r in out] == ["a", "b", "c"]
    assert out[0].score == pytest.approx(0.032522, abs=1e-6) and out[2].score == pytest.approx(0.015873, abs=1e-6)


def test_relevance_gate(spark):
    rows = [(1, True), (1, True), (1, True), (1, False), (2, True), (2, True), (2, False), (2, False)]
    hits = spark.createDataFrame(rows, "q int, ok boolean")
    got = {r.q: r.verdict for r in rt.relevance_gate(hits, "q", "ok").collect()}
    assert got == {1: "pass", 2: "fail"}


def test_agent_total_spans_regions(spark):
    fact = spark.createDataFrame([(1, 10, 7, 10.0), (2, 20, 7, 5.0)],
                                 "order_id long, cust_id long, supp_id long, amount double").select(
        "order_id", "cust_id", "supp_id", F.col("amount").cast("decimal(18,2)").alias("amount_sold"))
    customers = spark.createDataFrame([(10, 1), (20, 2)], "c_custkey long, c_nationkey int")
    nations = spark.createDataFrame([(1, 1), (2, 2)], "n_nationkey int, n_regionkey int")
    regions = spark.createDataFrame([(1, "A"), (2, "B")], "r_regionkey int, r_name string")
    agents = spark.createDataFrame([(7, "seven")], "s_suppkey long, s_name string")
    rows = wh.agent_territory_sales(fact, agents, customers, nations, regions).collect()
    assert sorted((r.region, float(r.agent_total)) for r in rows) == [("A", 15.0), ("B", 15.0)]


def test_film_dimension_category_rows(spark):
    film = spark.createDataFrame(
        [(i, 1, None, "PG-13", "trailers") for i in (1, 2, 3)],
        "film_id long, language_id int, original_language_id int, rating string, special_features string")
    film = film.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("last_update", "timestamp"), ("title", "string"), ("description", "string"), ("release_year", "smallint"),
        ("rental_duration", "smallint"), ("rental_rate", "decimal(4,2)"), ("length", "int"),
        ("replacement_cost", "decimal(5,2)")]])
    fc = spark.createDataFrame([(2, 1), (3, 1), (3, 2)], "film_id long, category_id int")
    cat = spark.createDataFrame([(1, "Action"), (2, "sci-fi")], "category_id int, name string")
    lang = spark.createDataFrame([(1, "English" + " " * 13)], "language_id int, name string")
    dim = wh.film_dim(film, fc, cat, lang).orderBy("film_key").collect()
    assert [r.film_id for r in dim] == [2, 3, 3] and [r.film_key for r in dim] == [1, 2, 3]
    assert dim[0].film_language == "English" and dim[0].film_original_language == "Not Applicable"
    assert dim[0].film_rating_text == "Parents Strongly Cautioned" and dim[0].film_has_trailers == "YES"
    assert dim[2].film_in_category_scifi == "YES" and dim[2].film_in_category_action == "NO"


def test_quantiles_of_few_values_and_hot_groups(spark):
    rng = np.random.default_rng(3)
    values = {None: rng.integers(0, 10, 4000).astype(float), "few": np.array([2.0, 2.0, 7.0]), "wide": rng.normal(size=500)}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("few", None), ("few", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    got = {r.g: r for r in pr.exact_quantiles(df, ["g"], "x", probs, ranges=5).collect()}
    assert set(got) == set(values)
    for g, vs in values.items():
        assert got[g].n == len(vs) and [got[g][f"q{i}"] for i in range(5)] == pytest.approx(np.quantile(vs, probs))


def test_description_of_an_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    got = {r.column_name: r for r in pr.describe(df, ["a", "b"]).collect()}
    assert (got["a"]["count"], got["a"].p50, got["b"]["count"], got["b"].p50) == (2, 2.0, 0, None)
    assert {r.column_name for r in pr.describe(df.limit(0), ["a", "b"]).collect()} == {"a", "b"}


def test_profile_of_columns(spark):
    df = spark.createDataFrame([(1, "a"), (3, None), (3, "b"), (None, "b")], "n int, t string")
    got = {r.column_name: tuple(r)[1:] for r in pr.profile_columns(df).collect()}
    assert got == {"n": ("int", 4, 1, 2, 1.0, 3.0, pytest.approx(7 / 3)), "t": ("string", 4, 1, 2, None, None, None)}


def test_profile_groups_the_values_of_one_column_at_a_time(spark):
    df = spark.createDataFrame([("a", 0.0, None), ("A", -0.0, None), ("a", None, None)], "s string, x double, `odd name` int")
    got = pr.profile_columns(df)
    assert [(r.column_name, r.missing, r.distinct_values) for r in got.collect()] == [("s", 0, 2), ("x", 1, 1), ("odd name", 3, 0)]
    assert "Expand" not in got._jdf.queryExecution().toString()  # no wide row for each value of every column
