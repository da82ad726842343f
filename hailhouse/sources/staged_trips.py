"""Write monthly trip files partitioned by pickup month, with one scan and minimal shuffling.

Nearly all pickups fall in the month of their source file, so the task that reads them also writes
them, and the output file only needs to be moved. The few late-arriving trips and bad timestamps
would make every task write small files to many other partitions. The same write routes these
out-of-month trips to a dedicated partition, and only that partition is reread and shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailhouse.frames import run_concurrently, create_local_df, union_by_name
from hailhouse.months import Month, in_months, month_columns
from hailhouse.operators.layout import TARGET_FILE_BYTES, repartition_by_month
from hailhouse.schemas import FILE_COLUMNS, MONTH_COLUMNS, to_ddl
from hailhouse.settings import create_sized_session
from hailhouse.sources.monthly_table import MonthlyTable, list_month_partitions
from hailhouse.sources.trip_table import TripTable

# Sentinel partition for out-of-month trips; no real trip has month 0.
_OUT_OF_MONTH_PARTITION = Month(0, 0)
_IN_FILE_MONTH = "year = file_year AND month = file_month"
_RECEIPT_FILE = "_receipt.json"


class StagedTrips:
    """Trips in a hidden staging directory, partitioned like their target table."""

    def __init__(
        self, table: MonthlyTable, path: str, target_bytes: int = TARGET_FILE_BYTES
    ):
        self.table = table
        self.folder = MonthlyTable(table.storage, path, table.stored_columns())
        self._target_bytes = target_bytes

    def write(self, trips: DataFrame) -> None:
        """Overwrite the staged data. ``trips`` must have ``file_year`` and ``file_month``."""
        partition_cols = {
            name: expr(f"if({_IN_FILE_MONTH}, {name}, 0)") for name in MONTH_COLUMNS
        }
        self.folder.replace(trips.withColumns(partition_cols))

    def seal(self, load: str) -> None:
        """Write a manifest that marks ``load`` as fully staged."""
        storage = self.table.storage
        path = self.folder.path
        manifest = {"load": load, "bytes": storage.size(path)}
        storage.write_text(f"{path}/{_RECEIPT_FILE}", json.dumps(manifest))

    def holds(self, load: str) -> bool:
        """Return whether the manifest matches ``load`` and the current size of the staged files."""
        storage = self.table.storage
        path = self.folder.path
        text = storage.read_text(f"{path}/{_RECEIPT_FILE}")
        if text is None:
            return False
        return json.loads(text) == {
            "load": load,
            "bytes": storage.size(path) - len(text),
        }

    def strays(self) -> DataFrame:
        """Read trips picked up outside their file's month, ready for ``repartition_by_month``."""
        return self._read_strays(
            create_sized_session(self.table.storage.spark, self._target_bytes)
        )

    def rows(self) -> DataFrame:
        """Read all staged trips."""
        in_month_df = self.folder.read().where(~in_months([_OUT_OF_MONTH_PARTITION]))
        return union_by_name([in_month_df, self._read_strays(in_month_df.sparkSession)])

    @cached_property
    def reach(self) -> dict[Month, set[Month]]:
        """Mapping from each source file's month to the pickup months it contains."""
        pickup_months = {month: {month} for month in self._own_folders()}
        for file_month, month in self._stray_months:
            pickup_months.setdefault(file_month, set()).add(month)
        return pickup_months

    def commit(
        self,
        overwrite_months: Collection[Month] = (),
        retained_df: DataFrame | None = None,
    ) -> None:
        """Commit staged trips, discarding old rows in ``overwrite_months`` except ``retained_df``."""
        out_of_month_df = self.strays()
        if overwrite_months:
            df = repartition_by_month(
                out_of_month_df.where(in_months(overwrite_months))
            )
            self.table.replace_months(
                df if retained_df is None else union_by_name([df, retained_df]),
                overwrite_months,
            )
        if any(month not in overwrite_months for _, month in self._stray_months):
            self.table.append(
                repartition_by_month(
                    out_of_month_df.where(~in_months(overwrite_months))
                )
            )
        self.move_files()

    def move_files(self) -> None:
        """Move the in-month data files into the table. Can be rerun to resume after a failure."""
        storage = self.table.storage
        partitions = self._own_folders()

        def move_partition(month: Month) -> None:
            storage.move_files(partitions[month], self.table.month_path(month))

        run_concurrently(storage.spark, move_partition, partitions)

    @cached_property
    def _stray_months(self) -> list[tuple[Month, Month]]:
        """Distinct mismatched (file month, pickup month) pairs, bounded by the number of months."""
        pairs_df = self._read_strays(self.table.storage.spark).select(
            *FILE_COLUMNS, *MONTH_COLUMNS
        )
        return [
            (Month(*row[:2]), Month(*row[2:])) for row in pairs_df.distinct().collect()
        ]

    def _read_strays(self, spark: SparkSession) -> DataFrame:
        path = self.folder.month_path(_OUT_OF_MONTH_PARTITION)
        schema = to_ddl(self.folder.columns)
        if not self.table.storage.exists(path):
            return create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .parquet(path)
            .withColumns(month_columns("pickup_datetime"))
        )

    def _own_folders(self) -> dict[Month, str]:
        partitions = list_month_partitions(self.table.storage, self.folder.path)
        return {
            month: path
            for month, path in partitions.items()
            if month != _OUT_OF_MONTH_PARTITION
        }


@contextmanager
def staged_trips(
    table: MonthlyTable, trips: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> Iterator[StagedTrips]:
    """Stage trips for a table and delete any uncommitted data on exit."""
    table.check_batch_fed()
    with table.storage.staging(table.path) as path:
        staged = StagedTrips(table, path, target_bytes)
        staged.write(trips)
        yield staged


@contextmanager
def staged_load(
    table: TripTable, trips: DataFrame, load: str, target_bytes: int = TARGET_FILE_BYTES
) -> Iterator[StagedTrips]:
    """Like ``staged_trips``, but reuse intact staged data if this ``load`` was killed mid-commit.

    Recovery does not read ``trips``. The reused directory belongs to another run and is kept.
    """
    table.check_batch_fed()
    for path in (
        table.storage.left_in_staging(table.path) if table.ledger().pending else ()
    ):
        if (orphaned := StagedTrips(table, path, target_bytes)).holds(load):
            yield orphaned
            return
    with staged_trips(table, trips, target_bytes) as staged:
        staged.seal(load)
        yield staged
