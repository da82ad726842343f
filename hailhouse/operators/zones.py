"""Parse deliveries of the zone lookup CSV and track zone changes over time.

Input lines have the columns ``line_no`` and ``line``, plus ``fetched_on`` for multiple deliveries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    equal_null,
    from_csv,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hailhouse.functions.clock import pickup_date
from hailhouse.schemas import ZONE_COLUMNS, to_ddl

_ATTRIBUTE_COLUMNS = ("borough", "zone", "service_zone")

# Quotes are escaped by doubling and backslashes are literal; Spark defaults to backslash escapes.
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a typed row. Non-integer IDs become null."""
    raw_id = col("location_id")
    location_id = when(raw_id.rlike(r"\A[+-]?[0-9]+\z"), raw_id.try_cast("int"))
    return _fields(lines).select(location_id.alias("location_id"), *_ATTRIBUTE_COLUMNS)


def clean_deliveries(lines: DataFrame) -> DataFrame:
    """Drop invalid IDs and deduplicate by delivery and ID, keeping the first line."""
    return (
        _fields(lines)
        .where(col("location_id").rlike(r"\A[0-9]{1,9}\z"))
        .groupBy("fetched_on", col("location_id").try_cast("int").alias("location_id"))
        .agg(min_by(struct(*_ATTRIBUTE_COLUMNS), "line_no").alias("description"))
        .select("fetched_on", "location_id", "description.*")
    )


def get_delivery_dates(lines: DataFrame) -> list[date]:
    """Return the delivery dates in ascending order, including deliveries with no valid zones."""
    return sorted(
        row.fetched_on for row in lines.select("fetched_on").distinct().collect()
    )


def zone_history(lines: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each zone's attributes; ``valid_to`` is exclusive.

    A version ends at the first delivery that changes or omits the zone, and otherwise stays open.
    """
    fetched_on = col("fetched_on")
    next_delivery_date = array_min(
        F.filter(_delivery_date_array(lines), lambda day: day > fetched_on)
    )
    zone_window = Window.partitionBy("location_id").orderBy("fetched_on")
    previous = lag(struct(col("following").alias("day"), *_ATTRIBUTE_COLUMNS)).over(
        zone_window
    )
    is_same_version = equal_null(
        previous, struct(fetched_on.alias("day"), *_ATTRIBUTE_COLUMNS)
    )
    return (
        clean_deliveries(lines)
        .withColumn("following", next_delivery_date)
        .withColumn("starts", ~is_same_version)
        .withColumn(
            "valid_from", F.max(when(col("starts"), fetched_on)).over(zone_window)
        )
        .groupBy("location_id", "valid_from", *_ATTRIBUTE_COLUMNS)
        .agg(max_by("following", "fetched_on").alias("valid_to"))
        .select("location_id", "valid_from", "valid_to", *_ATTRIBUTE_COLUMNS)
    )


def count_pickups_by_borough_as_of(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Count trips per delivery and pickup borough, using the zone lookup as of the pickup date.

    Trips are pre-aggregated by day and zone to avoid join skew from high-volume zones.
    """
    effective_date = array_max(
        F.filter(_delivery_date_array(lines), lambda day: day <= col("day"))
    )
    boroughs = clean_deliveries(lines).select("fetched_on", "location_id", "borough")
    return (
        trips.groupBy(
            pickup_date().alias("day"), col("pickup_location_id").alias("location_id")
        )
        .count()
        .withColumn("fetched_on", effective_date)
        .join(boroughs, ["fetched_on", "location_id"], "left")
        .groupBy("fetched_on", "borough")
        .agg(F.sum("count").alias("trips"))
    )


def _fields(lines: DataFrame) -> DataFrame:
    """Parse the zone columns as strings, line by line so a malformed quote affects only one row."""
    fields = from_csv(
        "line", to_ddl(dict.fromkeys(ZONE_COLUMNS, "string")), _CSV_OPTIONS
    )
    return (
        lines.where("line_no <> 1 AND line <> ''")
        .withColumn("fields", fields)
        .select(*lines.columns, "fields.*")
    )


def _delivery_date_array(lines: DataFrame) -> Column:
    return lit([day.isoformat() for day in get_delivery_dates(lines)]).cast(
        "array<date>"
    )
