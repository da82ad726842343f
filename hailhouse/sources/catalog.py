"""External Parquet tables in the session catalog. The catalog never manages their data files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import SparkSession

from hailhouse.schemas import Columns, to_ddl, quoted


class TableName(NamedTuple):
    """A catalog table identifier. ``str()`` returns its quoted, qualified SQL name."""

    database: str
    table: str

    def __str__(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.table)}"


def sanitize_name(name: str) -> str:
    """Return a name valid in any catalog. Altered names get a hash suffix to avoid collisions."""
    cleaned = re.sub("[^a-z0-9_]", "_", name.lower())[:100].lstrip("_")
    return (
        name
        if name and cleaned == name
        else f"{cleaned or 'table'}_{_short_hash(name)}"
    )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_sql_string_literal(location)}"
    )


def create_table(
    spark: SparkSession,
    name: TableName,
    columns: Columns,
    location: str,
    partition_keys: Sequence[str] = (),
) -> None:
    """Create an external table at ``location``.

    An existing external table is recreated if its schema differs; its data files are untouched.
    """
    if spark.catalog.tableExists(str(name)):
        if dict(spark.table(str(name)).dtypes) == dict(columns):
            return
        if spark.catalog.getTable(str(name)).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} has other columns, and dropping it would delete its files"
            )
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    quoted_keys = ", ".join(map(quoted, partition_keys))
    partition_clause = f"PARTITIONED BY ({quoted_keys})" if quoted_keys else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(columns)}) USING parquet"
        f" OPTIONS (compression 'snappy') {partition_clause} LOCATION {_sql_string_literal(location)}"
    )


def sync_partitions(spark: SparkSession, name: TableName) -> None:
    """Sync the catalog's partitions and cached file listings with the table's directories."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def set_location(spark: SparkSession, name: TableName, location: str) -> None:
    """Point a table at a new location. The switch is atomic for readers."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(location)}")


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:8]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
