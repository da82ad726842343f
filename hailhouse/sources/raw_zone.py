"""The raw zone: source data stored as delivered, one unit per dataset and month."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hailhouse.frames import run_concurrently
from hailhouse.months import Month
from hailhouse.operators.conform import drifted_columns
from hailhouse.schemas import FILE_COLUMNS
from hailhouse.sources.monthly_files import MonthlyFiles, MonthlyUnit
from hailhouse.sources.monthly_table import list_month_partitions
from hailhouse.sources.object_keys import RAW_TRIP_KEYS, RAW_ZONE_KEY
from hailhouse.sources.storage import Storage

_RECEIPT_FILE = "_receipt.json"

# Filename prefix for part files with type drift, and the directory for their converted copies.
DRIFTED_PREFIX = "drifted-"
CONVERTED_FOLDER = "converted"


class RawZone(MonthlyFiles):
    """Stores each unit as a directory of Parquet files with a manifest of their size and schema.

    Units are staged and then renamed into place. Where renames are not atomic, as on object
    stores, the manifest is used to detect partial copies. Data that another tool wrote to a
    unit's key also counts as landed if it is a single file or has a ``_SUCCESS`` marker.

    Streams read with a fixed schema. A file with type drift is landed unchanged, but its part
    files are prefixed so that streams skip them and read a converted copy instead.
    """

    def __init__(self, storage: Storage, root: str) -> None:
        super().__init__(storage, root, RAW_TRIP_KEYS)
        self.zone_path = f"{root}/{RAW_ZONE_KEY}"

    def land(self, dataset: str, df: DataFrame) -> list[Month]:
        """Write each source file in ``df`` as its own unit and return the landed months.

        One shuffle-free job writes all units, which are then committed one by one, oldest first.
        """
        drift_casts = drifted_columns(df, dataset)
        if drift_casts:
            converted_zone = RawZone(self.storage, f"{self.root}/{CONVERTED_FOLDER}")
            converted_zone.land(dataset, df.withColumns(drift_casts))
        schema = df.drop(*FILE_COLUMNS).schema

        def finalize_unit(unit_dir: str) -> None:
            for name in list(self.storage.names(unit_dir)) if drift_casts else ():
                self.storage.move(
                    f"{unit_dir}/{name}", f"{unit_dir}/{DRIFTED_PREFIX}{name}"
                )
            self._seal(unit_dir, schema)

        with self.storage.staging(f"{self.root}/raw") as staging_dir:
            df.write.partitionBy(*FILE_COLUMNS).parquet(
                staging_dir, compression="snappy"
            )
            staged_paths = list_month_partitions(self.storage, staging_dir)
            run_concurrently(df.sparkSession, finalize_unit, staged_paths.values())
            for month in sorted(staged_paths):
                self._place(staged_paths[month], dataset, month, schema)
        return sorted(staged_paths)

    def _place(
        self, staged_path: str, dataset: str, month: Month, schema: StructType
    ) -> None:
        """Commit a staged unit to its key. Overwrite a partial copy, but keep a complete one."""
        path = self.path(dataset, month)
        if not self.storage.exists(path):
            self.storage.move(staged_path, path)
        elif self._unit(dataset, month) is None:
            staged_df = self.storage.spark.read.schema(schema).parquet(staged_path)
            staged_df.write.parquet(path, mode="overwrite", compression="snappy")
            self._seal(path, schema)

    def _seal(self, unit_dir: str, schema: StructType) -> None:
        manifest = {"bytes": self.storage.size(unit_dir), "schema": schema.jsonValue()}
        self.storage.write_text(f"{unit_dir}/{_RECEIPT_FILE}", json.dumps(manifest))

    def _unit(self, dataset: str, month: Month) -> MonthlyUnit | None:
        unit = super()._unit(dataset, month)
        if not self.storage.is_folder(unit.path):
            return unit
        text = self.storage.read_text(f"{unit.path}/{_RECEIPT_FILE}")
        if text is None:
            return unit if self.storage.exists(f"{unit.path}/_SUCCESS") else None
        manifest = json.loads(text)
        if unit.n_bytes != manifest["bytes"] + len(text):
            return None
        schema = StructType.fromJson(manifest["schema"])
        return unit._replace(n_bytes=manifest["bytes"], schema=schema)
