"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.session import shared_root


def written(rows: DataFrame) -> DataFrame:
    """Write rows to a new table below the shared folder and read it: they are computed once, survive lost
    executors, and take less room than a checkpoint."""
    path = f"{shared_root(rows.sparkSession)}/tessera/steps/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_and(rows: DataFrame, more: str) -> StructType:
    """Schema of the column ``row`` of a table, whatever its fields are called, and further columns."""
    return StructType([rows.schema["row"], *StructType.fromDDL(more)])
