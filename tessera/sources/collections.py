"""Named vector collections in one store, each with its own columns.  Appends
never rewrite earlier rows, and any later session can reopen a collection by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_to_collection(rows: DataFrame, store: str, name: str) -> None:
    """Append ``rows`` to collection ``name`` under ``store``; earlier rows,
    including identical ones, are kept."""
    rows.drop("collection").write.mode("append").parquet(f"{store}/{name}")


def read_collection(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Every row ever appended to ``name``."""
    return spark.read.parquet(f"{store}/{name}").select(F.lit(name).alias("collection"), "*")
