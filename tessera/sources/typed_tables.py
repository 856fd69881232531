"""Catalog tables with declared column types and defaults.

A declared table is known to SQL by a name of its own, and its files lie in a version folder
(see :mod:`tessera.sources.publish`).  Rows are inserted by column name: what an insert
leaves out gets its default.  Changing rows that are loaded writes the next version, so readers
of the present one are not disturbed, and nothing is dropped or overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.publish import new_version_path, register_version


@dataclass(frozen=True)
class TypedTable:
    """A declared table: its ``name``, its name in SQL (``sql_name``) and where its files lie."""

    spark: SparkSession
    folder: str
    name: str
    sql_name: str
    path: str

    @classmethod
    def declare(cls, spark: SparkSession, folder: str, name: str, columns: str) -> TypedTable:
        """Create an empty table from SQL column definitions, such as ``id bigint, state string default 'new'``."""
        table = cls(spark, folder, name, f"{name}_{uuid.uuid4().hex}", new_version_path(folder, name))
        spark.sql(f"CREATE TABLE {table.sql_name} ({columns}) USING parquet LOCATION '{table.path}'")
        return table

    def rows(self) -> DataFrame:
        return self.spark.table(self.sql_name)

    def insert(self, rows: DataFrame) -> None:
        """Add rows by column name; values that don't fit their type fail the insert."""
        names = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(f"INSERT INTO {self.sql_name} ({names}) SELECT {names} FROM {{rows}}", rows=rows)

    def add_columns(self, columns: str) -> None:
        """Add nullable columns; rows that are loaded hold null, or the default that is given."""
        self.spark.sql(f"ALTER TABLE {self.sql_name} ADD COLUMNS ({columns})")

    def replaced_by(self, rows: DataFrame) -> TypedTable:
        """The next version of this table, declared alike, with other rows."""
        new = TypedTable(self.spark, self.folder, self.name, f"{self.name}_{uuid.uuid4().hex}", new_version_path(self.folder, self.name))
        self.spark.sql(f"CREATE TABLE {new.sql_name} LIKE {self.sql_name} USING parquet LOCATION '{new.path}'")
        new.insert(rows)
        return new

    def publish(self) -> DataFrame:
        """Make this the current version for readers of the folder, and return its rows."""
        register_version(self.spark, self.folder, self.name, self.path, self.rows().count())
        return self.rows()
