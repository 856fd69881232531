"""The streamed rental fact and daily counts must equal their batch
versions after all input, also when the input arrives over several runs."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.operators import warehouse as wh
from tessera.plans import rental as rp
from tessera.sources.tables import read_table
from tessera.streaming import rental as st
from tessera.streaming.batches import newest_attempts
from tests.conftest import data_dir


def test_stream_in_pieces_equals_batch(spark):
    root = data_dir("sf0.01")
    rental = read_table(spark, root, "rental")
    src = tempfile.mkdtemp(prefix="run-")
    state = tempfile.mkdtemp(prefix="run-")
    parts = rental.withColumn("_p", F.pmod(F.xxhash64("rental_id", "last_update"), F.lit(4)))
    # First run sees two of the four files, the restarted run all four.
    for p in (0, 1):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(f"{src}/rental.parquet")
    sources = {n: read_table(spark, root, n) for n in rp.SOURCES + ["nation"]}
    dims = {k: v.checkpoint() for k, v in rp._dimensions(sources).items()}
    inv = sources["inventory"]

    def run():
        stream = st.rental_stream(spark, src, max_files_per_trigger=1)
        st.maintain_rental_fact(stream, inv, dims, state).awaitTermination()
        stream = st.rental_stream(spark, src, max_files_per_trigger=1)
        st.maintain_daily_counts(stream, inv, state).awaitTermination()

    run()
    for p in (2, 3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(f"{src}/rental.parquet")
    run()
    run()  # nothing new: the result must not change
    batch_fact = wh.rental_fact(rental, inv, dims["customer_dim"], dims["staff_dim"], dims["store_dim"], dims["film_dim"])
    rows = lambda d: sorted((tuple(r) for r in d.collect()), key=repr)
    assert rows(st.read_rental_fact(spark, state)) == rows(batch_fact.select(*st.read_rental_fact(spark, state).columns))
    latest = wh.latest_rentals(rental).withColumn("rental_day", F.to_date("rental_date"))
    daily = (latest.join(inv.select("inventory_id", F.col("store_id").cast("long")), "inventory_id", "left")
             .groupBy("store_id", "rental_day").agg(F.count(F.lit(1)).alias("rentals"),
                                                    F.count("return_date").alias("returns")))
    assert rows(st.read_daily_counts(spark, state)) == rows(daily.select("store_id", "rental_day", "rentals", "returns"))
    assert len(os.listdir(os.path.join(state, "fact_log"))) >= 4


def test_rows_of_one_large_batch_stay_spread(spark):
    log = spark.range(0, 4000, 1, 4).selectExpr("id", "0 as batch", "concat('a', id % 2) as attempt")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a log too large to be sent around
    try:
        parts = newest_attempts(log).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r["count"] for r in parts] == [500] * 4
