"""Conversion of source data to the trusted schema, and metrics on conversion losses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, trim

from hailhouse.frames import create_local_df, union_by_name
from hailhouse.functions.conversions import convert
from hailhouse.months import month_columns
from hailhouse.schemas import (
    FILE_COLUMNS,
    TRIP_KEY,
    TripDataset,
    to_ddl,
    get_trip_dataset,
)

# Columns whose source type or string format is known to vary.
WATCHED_COLUMNS = (
    "pickup_datetime",
    "rate_code_id",
    "passenger_count",
    "payment_type",
    "congestion_surcharge",
)


class MissingColumnsError(ValueError):
    """Raised when a source file is missing columns required to identify or locate its trips."""


def to_trusted(raw: DataFrame, dataset: str, keep: Iterable[str] = ()) -> DataFrame:
    """Conform source rows to the trusted schema, plus pickup year and month and ``keep`` columns.

    No rows are dropped. Values that fail conversion and missing optional columns become null.
    Any other columns outside the trusted schema are dropped.
    """
    spec = get_trip_dataset(dataset)
    source_fields = _source_columns(raw, spec)
    projection: dict[str, Column | str] = {}
    for column, to_type in spec.columns.items():
        if column not in source_fields:
            projection[column] = lit(None).cast(to_type)
            continue
        name, from_type = source_fields[column]
        projection[column] = (
            name if from_type == to_type else convert(col(name), from_type, to_type)
        )
    projection |= month_columns(projection["pickup_datetime"]) | {
        name: name for name in keep
    }
    return raw.select(*projection.values()).toDF(*projection)


def trusted_key(raw: DataFrame, dataset: str) -> dict[str, Column]:
    """Return ``TRIP_KEY`` expressions over source rows, converted as in ``to_trusted``."""
    spec = get_trip_dataset(dataset)
    return {
        column: convert(col(name), from_type, spec.columns[column])
        for column, (name, from_type) in _source_columns(raw, spec).items()
        if column in TRIP_KEY
    }


def trusted_rows(
    spark: SparkSession, source_dfs: Sequence[DataFrame], dataset: str
) -> DataFrame:
    """Conform and union zero or more DataFrames of differing schemas, keeping the file columns."""
    source_dfs = source_dfs or [empty_source_df(spark, dataset)]
    return union_by_name(to_trusted(df, dataset, FILE_COLUMNS) for df in source_dfs)


def empty_source_df(spark: SparkSession, dataset: str) -> DataFrame:
    """Create an empty DataFrame with the dataset's expected source schema."""
    return create_local_df(
        spark, [], to_ddl({**get_trip_dataset(dataset).source_columns, **FILE_COLUMNS})
    )


def with_trusted_names(raw: DataFrame, dataset: str) -> DataFrame:
    """Apply the trusted column names without casting, so codes such as 1 and 1.5 stay distinct."""
    source_fields = _source_columns(raw, get_trip_dataset(dataset))
    renamed = raw.withColumnsRenamed(
        {name: column for column, (name, _) in source_fields.items()}
    )
    return renamed.withColumns(month_columns("pickup_datetime"))


def drifted_columns(raw: DataFrame, dataset: str) -> dict[str, Column]:
    """Return the columns with type drift, converted to their expected source type as on load."""
    spec = get_trip_dataset(dataset)
    trusted_types = {
        spec.source_name(name): data_type for name, data_type in spec.columns.items()
    }
    conversions = {}
    for name, actual_type in raw.dtypes:
        expected_type = spec.source_columns.get(name.lower(), actual_type)
        if actual_type != expected_type:
            intermediate_type = (
                trusted_types.get(name.lower(), expected_type)
                if actual_type == "string"
                else expected_type
            )
            conversions[name] = convert(col(name), actual_type, intermediate_type).cast(
                expected_type
            )
    return conversions


def missing_columns(raw: DataFrame, dataset: str) -> set[str]:
    """Return the trusted columns that are missing from the source."""
    spec = get_trip_dataset(dataset)
    return set(spec.columns) - set(_source_columns(raw, spec))


def combine_trips(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the trips of several datasets, tagging each row with its ``taxi_type``."""
    return union_by_name(
        df.select(lit(get_trip_dataset(dataset).taxi_type).alias("taxi_type"), "*")
        for dataset, df in tables.items()
    )


def conversion_losses(
    raw: DataFrame, dataset: str, columns: Sequence[str] = WATCHED_COLUMNS
) -> DataFrame:
    """Count missing, invalid and truncated source values for each given trusted column.

    All columns are counted in a single pass. Empty input gives a row of zeros per column.
    """
    spec = get_trip_dataset(dataset)
    source_fields = _source_columns(raw, spec)
    column_metrics = []
    for column in columns:
        to_type = spec.columns[column]
        name, from_type = source_fields.get(column, (None, to_type))
        value = col(name) if name else lit(None).cast(to_type)
        converted = convert(value, from_type, to_type)
        is_missing = value.isNull()
        if from_type == "string":
            is_missing = is_missing | (trim(value) == "")
        may_truncate = from_type not in ("string", to_type) and to_type in (
            "int",
            "bigint",
        )
        is_truncated = converted != value if may_truncate else lit(False)
        column_metrics.append(
            struct(
                lit(column).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(is_missing).alias("n_missing"),
                count_if(~is_missing & converted.isNull()).alias("n_bad"),
                count_if(is_truncated).alias("n_truncated"),
            )
        )
    return raw.agg(array(*column_metrics).alias("reports")).select(inline("reports"))


def _source_columns(raw: DataFrame, spec: TripDataset) -> dict[str, tuple[str, str]]:
    """Map each trusted column present in the source to its source name and type, ignoring case."""
    fields_by_name = {name.lower(): (name, data_type) for name, data_type in raw.dtypes}
    if missing := [name for name in spec.renames if name not in fields_by_name]:
        raise MissingColumnsError(
            f"the {spec.name} source lacks the columns {', '.join(missing)}"
        )
    source_names = {column: spec.source_name(column) for column in spec.columns}
    return {
        column: fields_by_name[name]
        for column, name in source_names.items()
        if name in fields_by_name
    }
