"""Register the lake's tables in the catalog or as session-scoped temp views."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat_ws, size

from hailhouse.frames import run_concurrently
from hailhouse.functions.labels import payment_label, pickup_time_bucket
from hailhouse.lake import Lake
from hailhouse.operators.marts import CORE_MARTS, MARTS
from hailhouse.operators.registry import check_compatibility, get_table_definitions
from hailhouse.schemas import MONTH_COLUMNS, TRIP_DATASETS, ZONE_LOOKUP, table_name
from hailhouse.sources import catalog
from hailhouse.sources.catalog import TableName
from hailhouse.sources.monthly_table import MonthlyTable

log = logging.getLogger(__name__)

ALL_TRIPS_VIEW = "all_taxi_trips"


class TableRegistrationError(ValueError):
    """Raised when some schemas fail to register. Those not listed in ``reasons`` succeeded."""

    def __init__(self, reasons: Mapping[str, str]) -> None:
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in reasons.items())
        )
        self.reasons = reasons


def register_trusted(lake: Lake) -> list[TableName]:
    """Register the three trusted tables. Rerun to sync newly written partitions.

    A table that is already registered, possibly from a pinned schema, keeps its columns.
    """
    _create_database(lake, lake.trusted_database)
    tables = _trusted_tables(lake)

    def register(dataset: str) -> TableName:
        name = TableName(lake.trusted_database, table_name(dataset))
        table = tables[dataset]
        table.create()
        if not lake.spark.catalog.tableExists(str(name)):
            catalog.create_table(
                lake.spark, name, table.columns, table.path, list(MONTH_COLUMNS)
            )
        catalog.sync_partitions(lake.spark, name)
        return name

    return run_concurrently(lake.spark, register, tables)


def register_marts(lake: Lake, marts: Sequence[str] = CORE_MARTS) -> list[TableName]:
    """Register published marts as catalog tables that automatically track new versions."""
    _create_database(lake, lake.refined_database)
    names = [TableName(lake.refined_database, mart) for mart in marts]
    run_concurrently(
        lake.spark, lambda name: lake.mart(name.table).register(name), names
    )
    return names


def register_definitions(lake: Lake, definitions: DataFrame) -> None:
    """Register a catalog table for each definition returned by ``get_table_definitions``.

    Marts go to the refined database and all other tables to the trusted one, with names
    normalized by ``catalog.sanitize_name``. Schemas without fields are skipped. A rejected
    definition does not block the others; ``TableRegistrationError`` is raised at the end.
    """
    if errors := _register_tables(lake, definitions):
        raise TableRegistrationError(errors)


def register_schema_version(lake: Lake, versions: DataFrame, version_no: int) -> None:
    """Register a pinned version like ``register_definitions``, rejecting breaking changes."""
    is_pinned = col("version_no") == version_no
    rejected = check_compatibility(versions).where(
        is_pinned & (col("status") != "accepted")
    )
    errors = dict(
        rejected.select("schema_name", concat_ws(": ", "status", "conflicts")).collect()
    )
    accepted = versions.where(~col("schema_name").isin(list(errors)))
    if errors := errors | _register_tables(
        lake, get_table_definitions(accepted, version_no)
    ):
        raise TableRegistrationError(errors)


def register_views(lake: Lake) -> None:
    """Create a temp view for each existing trusted table, plus one of all trips with labels."""
    for dataset, table in _trusted_tables(lake).items():
        if table.exists():
            table.read().createOrReplaceTempView(table_name(dataset))
    labels = {
        "payment_label": payment_label(col("payment_type")),
        "span": pickup_time_bucket(),
    }
    lake.trips().withColumns(labels).createOrReplaceTempView(ALL_TRIPS_VIEW)


def _register_tables(lake: Lake, definitions: DataFrame) -> dict[str, str]:
    for database in (lake.trusted_database, lake.refined_database):
        _create_database(lake, database)
    errors = {}
    for schema_name, fields in definitions.where(size("columns") > 0).toLocalIterator():
        try:
            _register_table(lake, catalog.sanitize_name(schema_name), fields)
        except (AnalysisException, ValueError) as error:
            log.error("the catalog refused the table %r: %s", schema_name, error)
            errors[schema_name] = str(error)
    return errors


def _register_table(lake: Lake, table: str, fields: Sequence[Row]) -> None:
    columns = {field.column_name: field.data_type for field in fields}
    partition_keys = (
        list(MONTH_COLUMNS) if any(field.is_partition for field in fields) else []
    )
    if table in MARTS and not partition_keys:
        name = TableName(lake.refined_database, table)
        lake.mart(table).register(name, columns)
    else:
        name = TableName(lake.trusted_database, table)
        path = f"{lake.root}/trusted/{table}"
        lake.storage.make_folder(path)
        catalog.create_table(lake.spark, name, columns, path, partition_keys)
        if partition_keys:
            catalog.sync_partitions(lake.spark, name)
    if (catalog_columns := dict(lake.spark.table(str(name)).dtypes)) != columns:
        raise ValueError(f"the catalog shows the columns {catalog_columns}")


def _trusted_tables(lake: Lake) -> dict[str, MonthlyTable]:
    trip_tables = {name: lake.trip_table(name) for name in TRIP_DATASETS}
    return trip_tables | {ZONE_LOOKUP: lake.zone_table()}


def _create_database(lake: Lake, name: str) -> None:
    """Create a database located away from the data, since dropping it deletes its directory."""
    catalog.create_database(lake.spark, name, f"{lake.root}/catalog/{name}")
