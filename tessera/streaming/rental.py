"""Rental fact and daily store counts maintained from the rental extract read
as a stream.

Each micro-batch is handled by ``foreachBatch`` and written to a new attempt
folder below a folder named after its batch id.  The query checkpoint replays
a batch that was not committed, with the same input; readers use one attempt
per batch (the newest), so a restarted run neither loses nor doubles rows and
nothing is ever deleted.  Readers merge the batch folders on read:

* fact: per rental_id the row with the greatest rental_last_update, so a row
  arriving after a later version of its rental never overwrites it;
* daily counts: each batch recomputes the days it touched (including the
  days of earlier versions of its rentals) from the merged rental state; per
  day the newest batch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import warehouse as wh
from tessera.operators.relational import latest_per_key
from tessera.streaming.batches import new_attempt, newest_attempts, run_batches, table_stream


def rental_stream(spark: SparkSession, source_root: str, table: str = "rental",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The rental table of ``source_root`` as a file stream."""
    return table_stream(spark, source_root, table, max_files_per_trigger)


def maintain_rental_fact(stream: DataFrame, inventory: DataFrame, dims: dict[str, DataFrame],
                         state_root: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each batch's rentals into the fact log under ``state_root``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = wh.rental_fact(batch, inventory, dims["customer_dim"], dims["staff_dim"],
                              dims["store_dim"], dims["film_dim"], deduplicate=True)
        rows.write.parquet(new_attempt(f"{state_root}/fact_log", batch_id))
    return run_batches(stream, upsert, f"{state_root}/fact_checkpoint", available_now)


def read_rental_fact(spark: SparkSession, state_root: str) -> DataFrame:
    log = newest_attempts(spark.read.parquet(f"{state_root}/fact_log")).drop("batch", "attempt")
    return latest_per_key(log, ["rental_id"], "rental_last_update")


def maintain_daily_counts(stream: DataFrame, inventory: DataFrame, state_root: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per (store, rental day) counts of rentals and returns over the
    latest version of each rental."""
    spark = stream.sparkSession
    inv = inventory.select("inventory_id", F.col("store_id").cast("long").alias("store_id"))
    state_path, daily_path = f"{state_root}/rental_log", f"{state_root}/daily_log"

    def update(batch: DataFrame, batch_id: int) -> None:
        latest_batch = wh.latest_rentals(batch)
        latest_batch.write.parquet(new_attempt(state_path, batch_id))
        log = newest_attempts(spark.read.parquet(state_path)).drop("attempt")
        ids = latest_batch.select("rental_id").distinct()
        touched = (log.join(ids, "rental_id", "left_semi")
                   .select(F.to_date("rental_date").alias("rental_day")).distinct())
        current = wh.latest_rentals(log.drop("batch"))
        counts = (current.withColumn("rental_day", F.to_date("rental_date"))
                  .join(touched, "rental_day", "left_semi")
                  .join(inv, "inventory_id", "left")
                  .groupBy("store_id", "rental_day")
                  .agg(F.count(F.lit(1)).alias("rentals"), F.count("return_date").alias("returns")))
        markers = touched.select(F.lit(None).cast("long").alias("store_id"), "rental_day",
                                 F.lit(None).cast("long").alias("rentals"), F.lit(None).cast("long").alias("returns"),
                                 F.lit(True).alias("marker"))
        (counts.withColumn("marker", F.lit(False)).unionByName(markers)
               .write.parquet(new_attempt(daily_path, batch_id)))
    return run_batches(stream, update, f"{state_root}/daily_checkpoint", available_now)


def read_daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    log = newest_attempts(spark.read.parquet(f"{state_root}/daily_log")).drop("attempt")
    newest = log.where("marker").groupBy("rental_day").agg(F.max("batch").alias("batch"))
    return (log.where(~F.col("marker")).join(newest, ["rental_day", "batch"])
               .select("store_id", "rental_day", "rentals", "returns"))
