"""Small tables that are overwritten atomically and retain their version history.

data/<id>/                          immutable plain Parquet, one directory per write
_versions/<number>.json             points to a version's data; creating it is the commit
_symlink_format_manifest/manifest   the current version's files, for engines outside Spark
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hailhouse.frames import union_by_name
from hailhouse.schemas import Columns, to_ddl
from hailhouse.sources import catalog
from hailhouse.sources.catalog import TableName
from hailhouse.sources.storage import Storage


class VersionNotFoundError(LookupError):
    """The requested version does not exist, or the table has no versions."""


class VersionConflictError(RuntimeError):
    """A concurrent run committed first, so rows derived from the previous version are stale."""


class ColumnTypeChangeError(ValueError):
    """A column changed type. Columns may be added or dropped between versions, but not retyped."""


class SchemaMismatchError(ValueError):
    """A column in the table's declared schema is missing from a version or has a different type."""


@dataclass(frozen=True)
class StagedVersion:
    """Data that has been written but not yet committed."""

    folder: str
    columns: Columns


@dataclass(frozen=True)
class Version(StagedVersion):
    """A committed version. ``notes`` holds writer metadata, committed atomically with the data."""

    number: int
    committed_at: str
    notes: Mapping[str, Any]


def next_version_number(version: Version | None) -> int:
    """Return the next version number, or 0 for a table's first version."""
    return version.number + 1 if version else 0


class VersionedTable:
    """A versioned mart or summary table that supports concurrent writers."""

    def __init__(
        self, storage: Storage, path: str, declared: Columns | None = None
    ) -> None:
        self.storage = storage
        self.path = path
        self.declared = declared or {}
        self.manifest_path = f"{path}/_symlink_format_manifest/manifest"
        self._registration_path = f"{path}/_catalog_table.json"

    def numbers(self) -> list[int]:
        """List all version numbers. They are contiguous, so a binary search finds the last one."""

        def is_unused(number: int) -> bool:
            return not self.storage.exists(self._version_path(number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return list(range(bisect_left(range(upper_bound), True, key=is_unused)))

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the latest."""
        if number is None:
            number = max(self.numbers(), default=0)
        text = self.storage.read_text(self._version_path(number))
        if text is None:
            raise VersionNotFoundError(f"{self.path} has no version {number}")
        return Version(**json.loads(text))

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in self.numbers()]

    def version_at(self, timestamp: datetime) -> Version:
        """Return the version as of ``timestamp``, which must be timezone-aware."""
        for version in map(self.version, reversed(self.numbers())):
            if datetime.fromisoformat(version.committed_at) <= timestamp:
                return version
        raise VersionNotFoundError(f"{self.path} had no version at {timestamp}")

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        return self.rows_of(self.version(number))

    def rows_of(self, version: StagedVersion) -> DataFrame:
        """Read a staged or committed version as a snapshot unaffected by later commits."""
        return self.storage.spark.read.schema(to_ddl(version.columns)).parquet(
            self._location(version)
        )

    def read_all(self) -> DataFrame:
        """Read all versions, with each row's version number in a ``version`` column."""
        numbers = range(self.version().number + 1)
        return union_by_name(
            self.read(n).select(lit(n).alias("version"), "*") for n in numbers
        )

    def manifest(self) -> list[str]:
        """Return the data files listed in the manifest."""
        return (self.storage.read_text(self.manifest_path) or "").splitlines()

    def publish(
        self,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        number: int | None = None,
    ) -> Version:
        """Publish ``df`` as the table's new version. See ``commit`` for the other arguments."""
        return self.commit(self.write_draft(df), metadata, number)

    def write_draft(self, df: DataFrame) -> StagedVersion:
        """Stage ``df`` in a new directory that is invisible to readers until committed."""
        staged = StagedVersion(f"data/{uuid4().hex}", dict(df.dtypes))
        df.write.parquet(self._location(staged), compression="snappy")
        return staged

    def commit(
        self,
        staged: StagedVersion,
        metadata: Mapping[str, Any] | None = None,
        number: int | None = None,
    ) -> Version:
        """Commit staged data as the current version, using the next available number.

        If the data was derived from the current version, the caller must pass the ``number`` it
        expects to commit, so that the commit fails instead of overwriting a concurrent update.
        """
        while True:
            current = self.latest()
            self._check_types(staged, current)
            if number not in (None, next_version_number(current)):
                raise VersionConflictError(
                    f"the next version of {self.path} is not {number}"
                )
            now = datetime.now(timezone.utc).isoformat()
            version = Version(
                staged.folder,
                staged.columns,
                next_version_number(current),
                now,
                metadata or {},
            )
            if self.storage.claim(
                self._version_path(version.number), json.dumps(asdict(version))
            ):
                self.refresh_readers()
                return version

    def restore(self, number: int) -> Version:
        """Republish an earlier version without copying data or losing history."""
        target = self.version(number)
        return self.commit(target, {**target.notes, "restored_from": number})

    def register(self, name: TableName, columns: Columns | None = None) -> None:
        """Register a catalog table that tracks the latest version's files.

        Its schema follows each new version unless pinned by ``columns``. A table with a pinned
        schema can also be registered before its first version exists.
        """
        placeholder_dir = f"{self.path}/data/none"
        self.storage.make_folder(placeholder_dir)
        catalog.create_table(
            self.storage.spark, name, columns or self.version().columns, placeholder_dir
        )
        self.storage.write_text(self._registration_path, json.dumps([*name, columns]))
        self.refresh_readers()

    def refresh_readers(self) -> None:
        """Point the manifest and the catalog table at the latest version.

        A slow writer may overwrite a newer writer's update, so recheck the latest version afterwards.
        """
        synced_version = None
        while (latest := self.latest()) != synced_version:
            location = self._location(latest)
            files = sorted(self.storage.names(location))
            self.storage.write_text(
                self.manifest_path, "".join(f"{location}/{f}\n" for f in files)
            )
            self._move_catalog_table(latest)
            synced_version = latest

    def _check_types(self, staged: StagedVersion, current: Version | None) -> None:
        if mismatched := [
            name
            for name, dtype in self.declared.items()
            if staged.columns.get(name) != dtype
        ]:
            raise SchemaMismatchError(
                f"{self.path} needs {mismatched} as in ({to_ddl(self.declared)})"
            )
        current_types = current.columns if current else {}
        retyped = [
            name
            for name, dtype in staged.columns.items()
            if current_types.get(name, dtype) != dtype
        ]
        if retyped:
            raise ColumnTypeChangeError(
                f"readers of {self.path} rely on the types of {retyped}"
            )

    def _move_catalog_table(self, version: Version) -> None:
        if registration := self.storage.read_text(self._registration_path):
            *name_parts, pinned_columns = json.loads(registration)
            spark = self.storage.spark
            name = TableName(*name_parts)
            location = self._location(version)
            if spark.catalog.tableExists(str(name)):
                catalog.create_table(
                    spark, name, pinned_columns or version.columns, location
                )
                catalog.set_location(spark, name, location)

    def _location(self, version: StagedVersion) -> str:
        return f"{self.path}/{version.folder}"

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"
