"""Compact the small files that accumulate in older partitions from late-arriving trips."""

from __future__ import annotations

import logging

from hailhouse.frames import union_by_name
from hailhouse.lake import Lake
from hailhouse.months import Month
from hailhouse.operators.layout import TARGET_FILE_BYTES
from hailhouse.operators.listings import build_small_file_report
from hailhouse.schemas import table_name
from hailhouse.settings import create_sized_session
from hailhouse.sources.listing import list_objects

log = logging.getLogger(__name__)


def compact_months(
    lake: Lake, dataset: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[Month]:
    """Compact partitions with at least twice their target file count and return their months.

    The threshold avoids rewriting a large partition for just a few small files. Partitions are
    selected from the file listing alone, and the table's rows are unchanged.
    """
    table = lake.trip_table(dataset)
    table.check_finished()
    objects = list_objects(lake.spark, lake.root, f"trusted/{table_name(dataset)}")
    fragmented_df = build_small_file_report(objects, target_bytes).where(
        "excess_files >= target_files"
    )
    months = [Month(row.year, row.month) for row in fragmented_df.collect()]
    if months:
        source_table = Lake(
            create_sized_session(lake.spark, target_bytes), lake.root
        ).trip_table(dataset)
        table.replace_months(union_by_name(source_table.read_apart(months)))
    log.info("compacted %d months of %s", len(months), table.path)
    return months
