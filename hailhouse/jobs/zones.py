"""Load zone lookup deliveries and enrich trips with zone attributes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from hailhouse.frames import union_by_name
from hailhouse.lake import Lake
from hailhouse.months import Month, in_months, month_columns
from hailhouse.operators.demand import with_zones
from hailhouse.operators.joins import fits_broadcast
from hailhouse.operators.layout import repartition_by_month
from hailhouse.operators.zones import (
    clean_deliveries,
    get_delivery_dates,
    zone_history,
    parse_zone_lines,
)
from hailhouse.schemas import FILE_COLUMNS, ZONE_COLUMNS
from hailhouse.sources.monthly_table import MonthlyTable
from hailhouse.sources.staged_trips import staged_trips
from hailhouse.sources.text_files import read_small_file
from hailhouse.sources.versioned_table import VersionedTable

ZONE_LOAD_MODES = ("overwrite", "append")


def load_zone_file(
    lake: Lake, load_date: date, mode: str = "overwrite", path: str | None = None
) -> None:
    """Load every row of a zone CSV with a header. ``path`` defaults to the raw lookup file."""
    lines = read_small_file(lake.spark, path or lake.raw.zone_path)
    write_zones(lake, parse_zone_lines(lines), load_date, mode)


def append_zone_files(lake: Lake, paths: Mapping[date, str]) -> None:
    """Append several zone CSVs in one write, partitioned by each file's load month."""
    zone_dfs = [
        _with_load_month(parse_zone_lines(read_small_file(lake.spark, paths[day])), day)
        for day in paths
    ]
    lake.zone_table().create()
    if zone_dfs:
        lake.zone_table().append(repartition_by_month(union_by_name(zone_dfs)))


def write_zones(
    lake: Lake, zones: DataFrame, load_date: date, mode: str = "overwrite"
) -> None:
    """Write zones to the trusted table's month partition for ``load_date``, not the system date.

    ``overwrite`` replaces that partition and ``append`` adds to it.
    """
    if mode not in ZONE_LOAD_MODES:
        raise ValueError(
            f"unknown load mode {mode!r}; expected one of {list(ZONE_LOAD_MODES)}"
        )
    df = _with_load_month(zones, load_date)
    if mode == "append":
        lake.zone_table().append(df)
    else:
        lake.zone_table().replace_months(df, [Month(load_date.year, load_date.month)])


def read_current_zones(lake: Lake) -> DataFrame:
    """Read the latest load month of trusted zones, deduplicated by ID to avoid join fan-out."""
    table = lake.zone_table()
    id_column, *attribute_columns = ZONE_COLUMNS
    return (
        table.read()
        .where(in_months(sorted(table.months())[-1:]) & isnotnull(id_column))
        .groupBy(col(id_column).cast("bigint").alias(id_column))
        .agg(F.max(struct(*attribute_columns)).alias("description"))
        .select(id_column, "description.*")
    )


def write_trips_with_zones(
    lake: Lake, trips: DataFrame, zones: DataFrame
) -> MonthlyTable:
    """Replace the trips' months of ``refined/trips_with_zones``, which names both ends' zones.

    Trips that lie by month, as those of the trusted tables do, stay so through a broadcast join.
    Those that lie by source file bring their file columns and are written as in a load.
    """
    zone_names = zones.select("location_id", "borough", "zone")
    can_broadcast = fits_broadcast(zone_names)
    enriched = with_zones(trips, zone_names, can_broadcast)
    table = lake.monthly_table("refined/trips_with_zones", dict(enriched.dtypes))
    if can_broadcast and set(FILE_COLUMNS) <= set(trips.columns):
        with staged_trips(table, enriched) as staged:
            staged.commit(
                set().union(*staged.reach.values()).intersection(table.months())
            )
    else:
        table.replace_months(
            enriched if can_broadcast else repartition_by_month(enriched)
        )
    return table


def write_snapshots(lake: Lake, lines: DataFrame) -> None:
    """Clean each month's latest delivery and write it as that month's zone snapshot.

    Months with no delivery in ``lines`` are left unchanged.
    """
    latest_by_month = {
        Month(day.year, day.month): day for day in get_delivery_dates(lines)
    }
    snapshots = clean_deliveries(
        lines.where(col("fetched_on").isin(list(latest_by_month.values())))
    )
    table = _snapshot_table(lake)
    table.replace_months(
        repartition_by_month(snapshots.withColumns(month_columns("fetched_on"))),
        latest_by_month,
    )
    # A delivery with no valid zones still creates an empty snapshot that supersedes older ones.
    table.create(latest_by_month)


def read_snapshot_as_of(lake: Lake, month: Month) -> DataFrame:
    """Read the latest snapshot as of ``month``, without filling missing zones from older ones."""
    table = _snapshot_table(lake)
    eligible_months = sorted(
        partition for partition in table.months() if partition <= month
    )
    return table.read().where(in_months(eligible_months[-1:]))


def publish_zone_history(lake: Lake, lines: DataFrame) -> VersionedTable:
    """Publish the validity periods of each zone's attributes (SCD Type 2)."""
    table = lake.mart("zone_history")
    table.publish(zone_history(lines))
    return table


def _with_load_month(zones: DataFrame, load_date: date) -> DataFrame:
    return zones.selectExpr(
        *(
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in ZONE_COLUMNS.items()
        ),
        f"{load_date.year} AS year",
        f"{load_date.month} AS month",
    )


def _snapshot_table(lake: Lake) -> MonthlyTable:
    return lake.monthly_table("trusted/zone_snapshots", ZONE_COLUMNS)
