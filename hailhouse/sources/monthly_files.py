"""Read a directory of monthly Parquet files whose schemas may differ."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import islice
from posixpath import split
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from hailhouse.frames import run_concurrently, union_by_name
from hailhouse.months import Month
from hailhouse.schemas import FILE_COLUMNS
from hailhouse.sources.object_keys import MonthlyKeyTemplate
from hailhouse.sources.storage import Storage


class MonthlyUnit(NamedTuple):
    """Metadata for one month of data. ``schema`` is None if it must be read from the footer."""

    dataset: str
    file: Month
    path: str
    n_bytes: int
    schema: StructType | None = None


class MonthlyFiles:
    """Reader for one Parquet file, or one directory of part files, per dataset and month."""

    def __init__(
        self, storage: Storage, root: str, key_template: MonthlyKeyTemplate
    ) -> None:
        self.storage = storage
        self.root = root
        self.keys = key_template

    def path(self, dataset: str, month: Month) -> str:
        """Return the path of a month's file, whether or not it exists."""
        return f"{self.root}/{self.keys.key(dataset, month)}"

    def listed(self, dataset: str) -> list[Month]:
        """List the months whose key exists, oldest first. Only exact key matches count."""
        directory, prefix = split(self.keys.prefix % dataset)
        pattern = re.compile(
            rf"{re.escape(prefix)}(-?\d+){self.keys.separator}(-?\d+)\.parquet"
        )
        months = []
        for name in self.storage.names(f"{self.root}/{directory}"):
            if match := pattern.fullmatch(name):
                month = Month(*map(int, match.groups()))
                if self.keys.key(dataset, month) == f"{directory}/{name}":
                    months.append(month)
        return sorted(months)

    def units(
        self, dataset: str, months: Iterable[Month] | None = None
    ) -> list[MonthlyUnit]:
        """Return the complete units for ``months`` (default: all), oldest first."""
        available = self.listed(dataset)
        selected = (
            available if months is None else sorted(set(months).intersection(available))
        )
        units = (self._unit(dataset, month) for month in selected)
        return [unit for unit in units if unit]

    def files(self, dataset: str, months: Iterable[Month] | None = None) -> list[Month]:
        """Return the months that have a complete unit, optionally limited to ``months``."""
        return [unit.file for unit in self.units(dataset, months)]

    def is_in_parts(self, unit: MonthlyUnit) -> bool:
        """Return whether a unit is stored as multiple Parquet part files."""
        return len(list(islice(self.storage.names(unit.path), 2))) > 1

    def read(
        self, units: Sequence[MonthlyUnit], apart: bool = False
    ) -> list[DataFrame]:
        """Read the units, adding ``file_year`` and ``file_month`` columns.

        Returns one DataFrame per schema, because Parquet schema merging fails on mixed numeric
        and string types. Units with the same schema share one scan unless ``apart`` is set.
        """
        spark = self.storage.spark
        to_infer = [unit.path for unit in units if unit.schema is None]
        inferred = run_concurrently(
            spark, lambda path: spark.read.parquet(path).schema, to_infer
        )
        schemas = {unit.path: unit.schema for unit in units} | dict(
            zip(to_infer, inferred)
        )
        by_schema = defaultdict(list)
        for unit in units:
            by_schema[schemas[unit.path]].append(unit)
        if apart:
            return [
                union_by_name(self._scan(s, [unit]) for unit in group)
                for s, group in by_schema.items()
            ]
        return [self._scan(schema, group) for schema, group in by_schema.items()]

    def trip_files(
        self, dataset: str, months: Iterable[Month] | None = None
    ) -> list[DataFrame]:
        """Read the files for ``months`` (default: all), returning one DataFrame per schema."""
        return self.read(self.units(dataset, months))

    def file_columns(self, dataset: str) -> dict[str, Column]:
        """Return ``file_year`` and ``file_month`` expressions for a scan of the dataset's files."""
        return self.keys.file_columns(self.storage.uri(self.root), dataset)

    def _unit(self, dataset: str, month: Month) -> MonthlyUnit | None:
        path = self.path(dataset, month)
        return MonthlyUnit(dataset, month, path, self.storage.size(path))

    def _scan(self, schema: StructType, units: Sequence[MonthlyUnit]) -> DataFrame:
        df = self.storage.spark.read.schema(schema).parquet(
            *(unit.path for unit in units)
        )
        if len(units) > 1:
            return df.withColumns(self.file_columns(units[0].dataset))
        return df.selectExpr(
            "*", *map("{:d} AS {}".format, units[0].file, FILE_COLUMNS)
        )
