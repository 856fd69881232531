"""What streaming jobs share: tables read as streams, and logs with one folder a batch.

A batch that was not committed is run again with the same input.  Each run writes an attempt
folder of its own, and readers use the newest attempt of a batch, so nothing is lost,
doubled or deleted."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def new_attempt(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}/attempt=a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def newest_attempts(log: DataFrame) -> DataFrame:
    """Rows of the newest attempt of each batch.

    A batch may hold nearly all rows, so they stay where they are: the list of attempts,
    one row a batch, is sent to them."""
    newest = log.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return log.join(F.broadcast(newest), ["batch", "attempt"], "left_semi")


def table_stream(spark: SparkSession, source_root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``source_root`` as a file stream.  The glob matches
    the table whether it is one parquet file or a folder of part files."""
    schema = spark.read.parquet(f"{source_root}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_root}/{table}.parquet*")


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
