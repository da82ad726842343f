"""Builders for small test source tables. Rows specify only their overrides of a default trip."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hailhouse import Lake
from hailhouse.operators.conform import combine_trips, to_trusted
from hailhouse.plans import inputs
from hailhouse.schemas import FILE_COLUMNS, GREEN, YELLOW, to_ddl
from hailhouse.sources.feeds import ArchiveFeed

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_LISTING_COLUMNS = {
    "object_key": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp_ntz",
}
_DRIFTED_COLUMNS = {
    "passenger_count": "bigint",
    "ratecodeid": "int",
    "payment_type": "string",
    "congestion_surcharge": "string",
}

TABLE_SCHEMAS = {
    "green_trips": {**GREEN.source_columns, **FILE_COLUMNS},
    "yellow_trips": {**YELLOW.source_columns, **FILE_COLUMNS},
    "yellow_reissues": {
        name: _DRIFTED_COLUMNS.get(name, data_type)
        for name, data_type in {**YELLOW.source_columns, **FILE_COLUMNS}.items()
        if name != "store_and_fwd_flag"
    },
    "zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "zone_csv_lines": {"fetched_on": "date", "line_no": "bigint", "line": "string"},
    "trip_csv_lines": {
        "file_name": "string",
        "dataset": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "landing_objects": _LISTING_COLUMNS,
    "trusted_objects": _LISTING_COLUMNS,
    "ingest_requests": {
        "request_id": "bigint",
        "dataset": "string",
        "year_data": "string",
        "month_interval": "string",
    },
    "schema_versions": {
        "schema_name": "string",
        "version_no": "int",
        "definition": "string",
    },
}


def trip(
    pickup: str | datetime | None = "2019-01-15 10:00",
    seconds: float | None = 600,
    file: tuple[int, int] | None = None,
    route: tuple[int | None, int | None] = (1, 2),
    **overrides,
) -> dict:
    """Build a source row for any trip table. The file month defaults to the pickup month."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    file = file or ((start.year, start.month) if start else (2019, 1))
    return {
        "vendorid": 1,
        "lpep_pickup_datetime": start,
        "lpep_dropoff_datetime": end,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": end,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "store_and_fwd_flag": "N",
        "ratecodeid": 1,
        "passenger_count": 1,
        "payment_type": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "file_year": file[0],
        "file_month": file[1],
    } | overrides


def reissued_trip(*args, **overrides) -> dict:
    """Build a row in the drifted schema, where the payment type is a string."""
    return trip(*args, **{"payment_type": "1"} | overrides)


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    columns = TABLE_SCHEMAS[name]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def make_archive(spark: SparkSession, **datasets: Iterable[dict]) -> ArchiveFeed:
    return ArchiveFeed(
        {name: make_df(spark, f"{name}_trips", rows) for name, rows in datasets.items()}
    )


def land(lake: Lake, **datasets: Iterable[dict]) -> None:
    inputs.land(lake, make_archive(lake.spark, **datasets))


def make_reissue_archive(spark: SparkSession, rows: Iterable[dict]) -> ArchiveFeed:
    return ArchiveFeed({"yellow": make_df(spark, "yellow_reissues", rows)})


def make_trusted_trips(spark: SparkSession, **datasets: Iterable[dict]) -> DataFrame:
    """Build operator input: trips in the trusted schema, with taxi type and source file columns."""
    raw_dfs = make_archive(spark, **datasets).trips
    return combine_trips(
        {name: to_trusted(raw_dfs[name], name, FILE_COLUMNS) for name in raw_dfs}
    )


def make_zone_lookup(
    spark: SparkSession, boroughs: Mapping[int, str | None]
) -> DataFrame:
    rows = [(zone, borough, f"Zone {zone}", None) for zone, borough in boroughs.items()]
    return make_df(spark, "zone_lookup", rows).toDF(
        "location_id", "borough", "zone", "service_zone"
    )


def make_line_rows(*prefix, lines: Iterable[str], first: int = 1) -> list[tuple]:
    """Build a ``(*prefix, line_no, line)`` row for each line, numbered from ``first``."""
    return [(*prefix, line_no, line) for line_no, line in enumerate(lines, first)]


def write_data_dir(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_source_file(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write a monthly Parquet file in the publisher's format: mixed-case names, no file columns."""
    table = make_arrow_table(name, rows).drop_columns(list(FILE_COLUMNS))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.rename_columns({"vendorid": "VendorID", "ratecodeid": "RatecodeID"}), path
    )


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(path: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``path`` to its modification time."""
    root = local(path)
    files = (file for file in root.rglob("*.parquet") if file.is_file())
    return {str(file.relative_to(root)): file.stat().st_mtime_ns for file in files}


def corrupt_files(path: str, pattern: str = "part-*.parquet") -> None:
    """Simulate corruption by overwriting data files with zeros, so that reading them fails."""
    files = list(local(path).rglob(pattern))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))
