"""Table access: parquet tables by name, CSV, typed table definitions and
appends.  Replacing a table is done by publishing a new version (see
:mod:`tessera.sources.publish`), never by deleting files.

Every reader returns a lazy DataFrame so Catalyst can push filters and column
selections into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Headered CSV.  Pass a schema for large inputs: inference costs a full
    extra pass over the files."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export with a header row into a folder that must not exist yet."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def append_rows(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """INSERT ... SELECT: columns are always matched by name, never by position."""
    if columns is not None:
        df = df.select(*columns)
    df.write.mode("append").parquet(path)


def define_table(spark: SparkSession, schema: StructType,
                 defaults: Mapping[str, object] | None = None) -> DataFrame:
    """An empty typed table; ``defaults`` fill columns absent from later loads
    (see :func:`conform`)."""
    df = spark.createDataFrame([], schema)
    if defaults:
        df = df.withColumns({k: F.lit(v).cast(schema[k].dataType) for k, v in defaults.items()})
    return df


def conform(df: DataFrame, schema: StructType,
            defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select ``df`` into a declared schema by column name: casts each column,
    fills missing ones with their default (or null) and drops extras."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def add_column(df: DataFrame, name: str, data_type) -> DataFrame:
    """ALTER TABLE ADD COLUMN: a nullable column of the given type."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def define_view(df: DataFrame, name: str) -> DataFrame:
    """A named, replaceable query."""
    df.createOrReplaceTempView(name)
    return df


def sql_transform(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL transform (CTEs included) against the given DataFrames, each
    referenced in the text as ``{name}``."""
    return spark.sql(sql, **tables)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              fetch_size: int = 5000, properties: dict | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_col`` (one
    query per partition), fetching ``fetch_size`` rows per round trip."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_col is not None:
        reader = (reader.option("partitionColumn", partition_col).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
