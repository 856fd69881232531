"""Copying, staging and versioned publishing of tables.

Nothing is overwritten or deleted.  Each build of a table is written to a
fresh version folder, counted from its own files, checked, and only then
registered in an append-only catalog of versions; readers take the latest
registered version.  A run that stops part way leaves the catalog - and so
every reader - on the previous versions.  Old versions stay until an operator
retires them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType)

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("source_rows", LongType()),
    StructField("staged_rows", LongType()),
    StructField("matched", BooleanType()),
])


class CountMismatch(RuntimeError):
    """A written table does not hold the rows its source promised."""


def copy_table(source: DataFrame, root: str, table: str, register: bool = True) -> tuple[int, int, str]:
    """Copy every row of ``source`` as a new version of ``table`` under
    ``root``; return the source count, the count read back from the written
    files and the version path."""
    source_rows = source.count()
    path, written = write_version(source, root, table)
    if register:
        register_version(source.sparkSession, root, table, path, written)
    return source_rows, written, path


def stage_tables(sources: Mapping[str, DataFrame], stage_root: str,
                 strict: bool = True) -> tuple[DataFrame, dict[str, str]]:
    """Copy each source whole into a new stage version and report the source
    and staged counts; also return the staged paths by name.  Rows are not
    deduplicated, trimmed or cast.  In strict mode a differing count fails the
    run after all copies."""
    spark = next(iter(sources.values())).sparkSession
    rows, paths = [], {}
    for name, df in sources.items():
        src, staged, paths[name] = copy_table(df, stage_root, name, register=False)
        rows.append((name.lower(), src, staged, src == staged))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    bad = [r[0] for r in rows if not r[3]]
    if strict and bad:
        raise CountMismatch(f"staged counts differ from source for: {', '.join(bad)}")
    # The stage set becomes current as a whole once every copy checked out.
    register_versions(spark, stage_root, [(n, paths[n], r[2]) for n, r in zip(sources, rows)])
    return report, paths


CATALOG_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("path", StringType()),
    StructField("rows", LongType()),
    StructField("published_at", LongType()),
])


def new_version_path(root: str, table: str) -> str:
    """A folder name no earlier run has used: time stamp plus random suffix."""
    return f"{root}/{table}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def register_version(spark: SparkSession, root: str, table: str, path: str, rows: int) -> None:
    """Append a catalog entry making ``path`` the current version of ``table``."""
    register_versions(spark, root, [(table, path, rows)])


def register_versions(spark: SparkSession, root: str, entries: list[tuple[str, str, int]]) -> None:
    """Register several versions with one catalog append, so readers switch to
    all of them together."""
    stamp = time.time_ns() // 1000
    rows = [(t, p, n, stamp) for t, p, n in entries]
    spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_catalog")


def write_version(df: DataFrame, root: str, table: str) -> tuple[str, int]:
    """Write ``df`` to a new version folder of ``table`` and count it from the
    written files, without registering it."""
    path = new_version_path(root, table)
    df.write.mode("errorifexists").parquet(path)
    return path, df.sparkSession.read.parquet(path).count()


def publish_version(df: DataFrame, warehouse_root: str, table: str,
                    expected_rows: int | None = None) -> tuple[str, int]:
    """Write ``df`` as a new version of ``table``, verify it and register it.

    Returns (version path, rows).  When ``expected_rows`` is given and differs
    from the written count the version is not registered and CountMismatch is
    raised, so readers stay on the previous version."""
    spark = df.sparkSession
    path, rows = write_version(df, warehouse_root, table)
    if expected_rows is not None and rows != expected_rows:
        raise CountMismatch(f"{table}: wrote {rows} rows, expected {expected_rows}")
    register_version(spark, warehouse_root, table, path, rows)
    return path, rows


def current_path(spark: SparkSession, root: str, table: str) -> str:
    row = (current_versions(spark, root)
           .where(F.col("table_name") == table).select("path").first())
    if row is None:
        raise FileNotFoundError(f"no published version of {table} under {root}")
    return row["path"]


def current_versions(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Latest registered version of every published table."""
    try:
        cat = spark.read.schema(CATALOG_SCHEMA).parquet(f"{warehouse_root}/_catalog")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":  # without a catalog, nothing has been published
            raise
        cat = spark.createDataFrame([], CATALOG_SCHEMA)
    return (cat.groupBy("table_name")
               .agg(F.max(F.struct("published_at", "path", "rows")).alias("v"))
               .select("table_name", "v.path", "v.rows", "v.published_at"))


def read_published(spark: SparkSession, warehouse_root: str, table: str) -> DataFrame:
    """The current version of a published table."""
    return spark.read.parquet(current_path(spark, warehouse_root, table))


RECONCILE_SCHEMA = StructType([
    StructField("expected_rows", LongType()),
    StructField("actual_rows", LongType()),
    StructField("difference", LongType()),
    StructField("matched", BooleanType()),
])


def reconcile_counts(spark: SparkSession, expected: int, actual: int,
                     strict: bool = False) -> DataFrame:
    """One report row comparing two counts; strict mode raises on a mismatch."""
    diff = actual - expected
    if strict and diff != 0:
        raise CountMismatch(f"expected {expected} rows, found {actual}")
    return spark.createDataFrame([(expected, actual, diff, diff == 0)], RECONCILE_SCHEMA)
