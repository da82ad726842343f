"""Running pickup counts by hour and borough, updated as late trips arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailhouse.frames import cached
from hailhouse.lake import Lake
from hailhouse.months import month_columns, collect_months
from hailhouse.operators.demand import count_hourly_borough_pickups
from hailhouse.schemas import DEFAULT_YEARS, MONTH_COLUMNS
from hailhouse.settings import create_isolated_session
from hailhouse.sources.monthly_table import MonthlyTable
from hailhouse.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    start,
    read_trip_stream,
)

_STATE_PARTITIONS = 8


def get_hourly_table(lake: Lake) -> MonthlyTable:
    """Return the table of pickup counts by hour and borough."""
    columns = {"hour_start": "timestamp_ntz", "borough": "string", "trips": "bigint"}
    return lake.monthly_table("refined/borough_hourly_pickups", columns)


def start_hourly_counts(
    lake: Lake,
    zones: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates the table returned by ``get_hourly_table``.

    State is bounded to one count per borough and hour in ``years``, regardless of trip volume,
    so it never needs to be evicted and a few state store partitions are enough.
    """
    session = create_isolated_session(
        lake.spark, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    )
    trips = read_trip_stream(Lake(session, lake.root), years, trigger.max_files)
    counts = count_hourly_borough_pickups(trips, zones)
    table = get_hourly_table(lake)
    table.create()
    writer = counts.writeStream.outputMode("update").foreachBatch(
        partial(upsert_hours, table)
    )
    return start(writer, lake, "hourly", trigger)


def upsert_hours(table: MonthlyTable, totals: DataFrame, _batch_id: int) -> None:
    """Upsert hourly totals by rewriting their months. Totals only grow, so replays are idempotent."""
    with cached(totals.withColumns(month_columns("hour_start"))) as updates_df:
        existing_df = table.read_as_stored(collect_months(updates_df))
        table.replace_months(
            updates_df.unionByName(existing_df)
            .repartition(_STATE_PARTITIONS, *MONTH_COLUMNS)
            .groupBy(*MONTH_COLUMNS, "hour_start", "borough")
            .agg(F.max("trips").alias("trips"))
        )
