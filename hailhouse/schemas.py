"""Dataset definitions and trusted table schemas for the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps column names to Spark SQL types, in table order.
Columns = Mapping[str, str]

# Columns that identify a row's month partition and its monthly source file.
MONTH_COLUMNS: Columns = {"year": "int", "month": "int"}
FILE_COLUMNS: Columns = {"file_year": "int", "file_month": "int"}

# Trips have no unique ID; these columns are the closest thing to a natural key.
TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

DEFAULT_YEARS = (2019, 2020)

# Maps lowercase source ID columns to their names in the trusted tables.
ID_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for readers and CREATE TABLE."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Escape and quote a name for use as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class TripDataset:
    """Source column mapping and trusted table schema for one taxi type."""

    name: str
    taxi_type: str
    time_prefix: str
    columns: Columns
    dropped_columns: Columns = field(default_factory=dict)

    @property
    def renames(self) -> dict[str, str]:
        """Source-to-trusted column renames. These columns are required in every source file."""
        time_columns = ("pickup_datetime", "dropoff_datetime")
        return ID_RENAMES | {
            self.time_prefix + column: column for column in time_columns
        }

    def source_name(self, column: str) -> str:
        """Return the lowercase source name of a trusted column."""
        return next((old for old, new in self.renames.items() if new == column), column)

    @property
    def source_columns(self) -> Columns:
        """The typical source file schema, which stores codes and counts as doubles."""
        return {
            self.source_name(name): "double" if data_type == "int" else data_type
            for name, data_type in {**self.columns, **self.dropped_columns}.items()
        }


GREEN = TripDataset(
    name="green",
    taxi_type="Green",
    time_prefix="lpep_",
    columns={
        "vendor_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "rate_code_id": "int",
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        "passenger_count": "int",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "int",
        "trip_type": "int",
        "congestion_surcharge": "double",
    },
)

YELLOW = TripDataset(
    name="yellow",
    taxi_type="Yellow",
    time_prefix="tpep_",
    columns={
        "vendor_id": "bigint",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "passenger_count": "int",
        "trip_distance": "double",
        "rate_code_id": "int",
        "store_and_fwd_flag": "string",
        "pickup_location_id": "bigint",
        "dropoff_location_id": "bigint",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
    dropped_columns={"airport_fee": "double"},
)

TRIP_DATASETS = {dataset.name: dataset for dataset in (GREEN, YELLOW)}
TAXI_TYPES = tuple(dataset.taxi_type for dataset in TRIP_DATASETS.values())

ZONE_LOOKUP = "zone_lookup"
ZONE_COLUMNS: Columns = {
    "location_id": "int",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

DATASETS = (*TRIP_DATASETS, ZONE_LOOKUP)

# Columns that consumers of each mart depend on. A published version may include more.
MART_COLUMNS: Mapping[str, Columns] = {
    "payment_method_type": {"payment_type": "string", "total_payment": "int"},
    "passenger_taxi_type": {"total_passenger": "int", "taxi_type": "string"},
    "pickup_time_span_taxi_type": {
        "span": "string",
        "total": "int",
        "taxi_type": "string",
        "timeslot": "string",
    },
    "trip_month_span_taxi_type": {
        "span": "string",
        "count": "int",
        "month": "int",
        "taxi_type": "string",
    },
}


def get_trip_dataset(name: str) -> TripDataset:
    """Look up a trip dataset by name, raising ValueError if it is unknown."""
    if name not in TRIP_DATASETS:
        raise ValueError(
            f"unknown trip dataset {name!r}; expected one of {list(TRIP_DATASETS)}"
        )
    return TRIP_DATASETS[name]


def table_name(dataset: str) -> str:
    """Return the name used for a dataset's raw directory, trusted directory and catalog table."""
    return f"{dataset}_taxi"
