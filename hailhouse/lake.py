"""A data lake with raw, trusted and refined zones under one root directory."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailhouse.operators.conform import combine_trips
from hailhouse.schemas import (
    MART_COLUMNS,
    TRIP_DATASETS,
    ZONE_COLUMNS,
    ZONE_LOOKUP,
    Columns,
    table_name,
    get_trip_dataset,
)
from hailhouse.sources.monthly_table import MonthlyTable
from hailhouse.sources.raw_zone import RawZone
from hailhouse.sources.scratch import create_scratch_dir
from hailhouse.sources.storage import Storage
from hailhouse.sources.trip_table import TripTable
from hailhouse.sources.versioned_table import VersionedTable


class Lake:
    """Resolves table locations. Holds no run state, so any run can open an existing lake."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trusted_database: str = "trusted",
        refined_database: str = "refined",
    ) -> None:
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root).rstrip("/")
        self.trusted_database = trusted_database
        self.refined_database = refined_database

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory, with unique database names."""
        suffix = uuid4().hex[:12]
        return cls(
            spark,
            create_scratch_dir(spark, "lake"),
            f"trusted_{suffix}",
            f"refined_{suffix}",
        )

    @property
    def raw(self) -> RawZone:
        """The raw zone, which holds the ingested source files."""
        return RawZone(self.storage, self.root)

    def trip_table(self, dataset: str) -> TripTable:
        """Return the trusted table for 'green' or 'yellow' trips."""
        columns = get_trip_dataset(dataset).columns
        return TripTable(
            self.storage, f"{self.root}/trusted/{table_name(dataset)}", columns
        )

    def zone_table(self) -> MonthlyTable:
        """Return the trusted zone lookup table, partitioned by load month."""
        return self.monthly_table(f"trusted/{table_name(ZONE_LOOKUP)}", ZONE_COLUMNS)

    def monthly_table(self, relative_path: str, columns: Columns) -> MonthlyTable:
        """Return a table partitioned by year and month at a path relative to the lake root."""
        return MonthlyTable(self.storage, f"{self.root}/{relative_path}", columns)

    def mart(self, name: str) -> VersionedTable:
        """Return a versioned table in the refined zone. Core marts enforce their schema."""
        return VersionedTable(
            self.storage, f"{self.root}/refined/{name}", MART_COLUMNS.get(name)
        )

    def trips(self, years: Sequence[int] | None = None) -> DataFrame:
        """Union both trusted trip tables, tagged by ``taxi_type`` and pruned to ``years`` if set."""
        trips = combine_trips(
            {name: self.trip_table(name).read() for name in TRIP_DATASETS}
        )
        return trips if years is None else trips.where(col("year").isin(list(years)))
