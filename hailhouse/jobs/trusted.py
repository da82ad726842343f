"""Load raw trip files into the trusted tables.

Rows are partitioned by pickup month rather than source file month, and one file can span many
partitions. Rebuilding a partition therefore requires every file that contributes to it, and a
new file must append to partitions, never overwrite them.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from hailhouse.frames import compute_fingerprint, union_by_name
from hailhouse.lake import Lake
from hailhouse.months import Month, in_files, in_months
from hailhouse.operators.conform import trusted_rows
from hailhouse.operators.layout import TARGET_FILE_BYTES
from hailhouse.schemas import MONTH_COLUMNS
from hailhouse.settings import create_sized_session
from hailhouse.sources.monthly_files import MonthlyUnit
from hailhouse.sources.staged_trips import StagedTrips, staged_load, staged_trips
from hailhouse.sources.trip_table import TripTable

log = logging.getLogger(__name__)

LOAD_MODES = ("overwrite", "append", "incremental")


def load_trips(
    lake: Lake,
    dataset: str,
    mode: str = "overwrite",
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[Month]:
    """Load a dataset's raw directory into its trusted table and return the files that were read.

    * ``overwrite`` replaces the rows of every raw file and is idempotent.
    * ``append`` appends the entire raw directory on every run.
    * ``incremental`` loads only new or partially loaded files, exactly once.

    Each file is read once. Output files are about ``target_bytes``, estimated from input size.
    Except in append mode, a load interrupted during commit resumes from its staged data.
    """
    table = lake.trip_table(dataset)
    ledger = table.ledger()
    if mode not in LOAD_MODES:
        raise ValueError(
            f"unknown load mode {mode!r}; expected one of {list(LOAD_MODES)}"
        )
    if mode == "append" and ledger.incremental:
        raise ValueError(
            f"{table.path} is loaded incrementally; appending would double its rows"
        )

    completed_files = ledger.loaded - ledger.pending if mode == "incremental" else ()
    units = lake.raw.units(
        dataset, set(lake.raw.listed(dataset)).difference(completed_files)
    )
    files = [unit.file for unit in units]
    table.create()
    if not units:
        log.info("no raw %s files to load", dataset)
        return files

    trips = read_partitioned_by_size(lake, dataset, units, target_bytes)
    if mode == "append":
        append_trips(table, trips, target_bytes)
    else:
        sizes = [unit.n_bytes for unit in units]
        fingerprint = compute_fingerprint(
            trips, files, sizes, table.columns, target_bytes
        )
        with staged_load(table, trips, fingerprint, target_bytes) as staged:
            replace_file_rows(table, files, staged, incremental=mode == "incremental")
    log.info("loaded %d %s files", len(files), dataset)
    return files


def rebuild_months(lake: Lake, dataset: str, months: Sequence[Month]) -> None:
    """Rebuild the given month partitions from the raw zone, leaving all others unchanged.

    Only raw files that contribute to these partitions are read, and any corrections to their
    rows in these partitions are reverted. Rows from sources missing from the raw zone, such as
    CSV deliveries, are preserved.
    """
    table = lake.trip_table(dataset)
    table.check_finished(months=months)
    ledger = table.ledger()
    source_files = ledger.files_reaching(months)
    # Exclude files that are not loaded yet; a later incremental load will add them.
    units = lake.raw.units(dataset, source_files & ledger.loaded)
    other_files = source_files.difference(unit.file for unit in units)
    retained_trips = table.read_as_stored(months).where(in_files(other_files))
    trips = read_partitioned_by_size(lake, dataset, units).where(in_months(months))
    with staged_trips(table, trips) as staged, table.repairing(months):
        staged.commit(months, retained_trips)


def append_trips(
    table: TripTable, trips: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Append the trusted rows of complete source files, even if they are already loaded."""
    with staged_trips(table, trips, target_bytes) as staged:
        with table.writing(staged.reach, whole=True):
            staged.commit()


def replace_file_rows(
    table: TripTable,
    files: Collection[Month],
    staged: StagedTrips,
    *,
    incremental: bool = False,
) -> dict[Month, int]:
    """Replace any existing rows from the given source files with the staged trips.

    Only partitions with rows to delete are rewritten, and their retained rows are not shuffled.
    Returns the number of rows deleted from each of these partitions.
    """
    is_replaced, counts = in_files(files), []
    if affected_months := table.ledger().months_of(files):
        by_month = table.read_as_stored(affected_months).groupBy(*MONTH_COLUMNS)
        counts = by_month.agg(count_if(is_replaced), count_if(~is_replaced)).collect()
    deleted_counts = {
        Month(*month): n_deleted for *month, n_deleted, _ in counts if n_deleted
    }
    mixed_months = [
        Month(*month)
        for *month, n_deleted, n_retained in counts
        if n_deleted and n_retained
    ]
    months_by_file = {file: staged.reach.get(file, ()) for file in files}
    with table.writing(months_by_file, whole=True, incremental=incremental):
        staged.commit(
            deleted_counts,
            (
                table.read_as_stored(mixed_months).where(~is_replaced)
                if mixed_months
                else None
            ),
        )
    return deleted_counts


def read_partitioned_by_size(
    lake: Lake,
    dataset: str,
    units: Sequence[MonthlyUnit],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Read raw units into the trusted schema, with one task per ``target_bytes`` of each unit.

    Each task reads at least one Parquet row group from a single unit. Single-file units share a
    scan, so the query plan does not grow with their number. Each multipart unit needs its own
    scan, which coalesces its part files without mixing in those of another unit.
    """
    unit_groups = defaultdict(list)
    for unit in units:
        unit_groups[lake.raw.is_in_parts(unit)].append(unit)

    def read_group(is_multipart: bool) -> DataFrame:
        session = create_sized_session(
            lake.spark, target_bytes, merge_files=is_multipart
        )
        layouts = Lake(session, lake.root).raw.read(
            unit_groups[is_multipart], apart=is_multipart
        )
        return trusted_rows(session, layouts, dataset)

    return union_by_name(map(read_group, list(unit_groups) or [False]))
