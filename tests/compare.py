"""Compare Spark and DuckDB results as multisets of rows with matching column names and types."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hailhouse.plans.expected import with_shared_ctes
from hailhouse.sources.monthly_table import MonthlyTable

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(with_shared_ctes(sql))
        types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        expected_rows = _arrow_to_multiset(expected.to_arrow_table())
    actual_rows = _arrow_to_multiset(result.toArrow())
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus: {extra[:3]}, lacking: {missing[:3]}"


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, or of scalar values for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def count_rows_by_month(table: MonthlyTable) -> Counter:
    return to_multiset(table.read(), "year", "month")


def _arrow_to_multiset(table: pa.Table) -> Counter:
    columns = [
        (
            [_normalize_float(value) for value in column.to_pylist()]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns))


def _normalize_float(value: float | None) -> float | str | None:
    """Round to 12 significant digits to ignore differences caused by the order of operations."""
    if value is None:
        return None
    return "NaN" if math.isnan(value) else float(f"{value:.12g}")
