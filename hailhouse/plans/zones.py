"""Load zone lookup deliveries, track their history and enrich trips with zone attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailhouse.frames import run_concurrently
from hailhouse.jobs import zones
from hailhouse.lake import Lake
from hailhouse.months import Month
from hailhouse.operators.zones import get_delivery_dates, count_pickups_by_borough_as_of
from hailhouse.plans import inputs
from hailhouse.schemas import FILE_COLUMNS, MONTH_COLUMNS, TRIP_KEY
from hailhouse.sources.text_files import write_small_file


def trusted_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each CSV delivery to its load month's partition and return the trusted zone table."""
    lake = Lake.scratch(spark)
    lines = _read_zone_lines(spark, data_dir)

    def write_delivery(delivery_date: date) -> str:
        path = f"{lake.root}/deliveries/{delivery_date}/zone_lookup.csv"
        write_small_file(
            inputs.get_zone_delivery(lines, delivery_date, ensure_header=True), path
        )
        return path

    dates = get_delivery_dates(lines)
    zones.append_zone_files(
        lake, dict(zip(dates, run_concurrently(spark, write_delivery, dates)))
    )
    return lake.zone_table().read()


def zone_latest_snapshot(
    spark: SparkSession, data_dir: str, as_of: Month = Month(2019, 12)
) -> DataFrame:
    """Return the latest cleaned monthly zone snapshot as of the given month."""
    lake = Lake.scratch(spark)
    zones.write_snapshots(lake, _read_zone_lines(spark, data_dir))
    return zones.read_snapshot_as_of(lake, as_of)


def zone_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each zone's attribute history with effective date ranges (SCD Type 2)."""
    return zones.publish_zone_history(
        Lake.scratch(spark), _read_zone_lines(spark, data_dir)
    ).read()


def trips_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by their pickup zone's borough as of the pickup date."""
    return count_pickups_by_borough_as_of(
        inputs.trips(spark, data_dir), _read_zone_lines(spark, data_dir)
    )


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with the borough and name of their pickup and dropoff zones.

    The result is written to a table partitioned by month and read back.
    """
    period_cols = (*MONTH_COLUMNS, *FILE_COLUMNS)
    trips = inputs.trips(spark, data_dir).select(
        "taxi_type", *TRIP_KEY, "total_amount", *period_cols
    )
    table = zones.write_trips_with_zones(
        Lake.scratch(spark), trips, inputs.zones(spark, data_dir)
    )
    return table.read().drop(*period_cols)


def _read_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "zone_csv_lines")
