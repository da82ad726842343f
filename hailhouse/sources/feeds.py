"""Feeds that provide source files for ingestion."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from hailhouse.months import Month, in_files
from hailhouse.sources.monthly_files import MonthlyFiles
from hailhouse.sources.object_keys import SOURCE_TRIP_KEYS, SOURCE_ZONE_KEY
from hailhouse.sources.storage import Storage
from hailhouse.sources.text_files import read_small_file


class TripFeed(Protocol):
    """A source of monthly trip files. The raw zone also implements this protocol."""

    def trip_files(
        self, dataset: str, months: Iterable[Month] | None = None
    ) -> list[DataFrame]:
        """Read the files for ``months`` (default: all), with ``file_year`` and ``file_month``.

        Returns one DataFrame per distinct schema, preserving source column names and types.
        """


class Feed(TripFeed, Protocol):
    """A source of trip files and the zone lookup file."""

    def zone_file(self) -> DataFrame | None:
        """Read the zone lookup CSV as ``line_no`` and ``line``, or return None if it is missing."""


class FolderFeed(MonthlyFiles):
    """The publisher's folder or bucket, with files such as
    ``trip data/green_tripdata_2019-06.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(Storage(spark, root), root.rstrip("/"), SOURCE_TRIP_KEYS)

    def listed(self, dataset: str) -> list[Month]:
        self._check_reachable()
        return super().listed(dataset)

    def zone_file(self) -> DataFrame | None:
        self._check_reachable()
        path = f"{self.root}/{SOURCE_ZONE_KEY}"
        return (
            read_small_file(self.storage.spark, path)
            if self.storage.exists(path)
            else None
        )

    def _check_reachable(self) -> None:
        """Raise if the source root is missing, so it is not mistaken for an empty source."""
        if not self.storage.exists(self.root):
            raise FileNotFoundError(f"the source {self.root} cannot be reached")


@dataclass(frozen=True)
class ArchiveFeed:
    """A table-backed feed in which each (``file_year``, ``file_month``) group is one file."""

    trips: Mapping[str, DataFrame] = field(default_factory=dict)
    zone_lines: DataFrame | None = None

    def trip_files(
        self, dataset: str, months: Iterable[Month] | None = None
    ) -> list[DataFrame]:
        if dataset not in self.trips:
            return []
        trips_df = self.trips[dataset]
        return [trips_df if months is None else trips_df.where(in_files(months))]

    def zone_file(self) -> DataFrame | None:
        return self.zone_lines

    def holding(self, condition: Column) -> ArchiveFeed:
        """Return a copy with only the matching trip files, to simulate an earlier snapshot."""
        return replace(
            self, trips={name: df.where(condition) for name, df in self.trips.items()}
        )
