"""Wall-clock arithmetic on trip timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` interpret TIMESTAMP_NTZ values in the
session time zone, which shifts times near a DST transition. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval

# Durations outside these bounds, in seconds, are likely taximeter errors.
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 10_800


def pickup_date() -> Column:
    """Return the pickup date."""
    return col("pickup_datetime").cast("date")


def pickup_in_years(years: Sequence[int]) -> Column:
    """Match pickups in the given years, using range predicates that need no derived column."""
    predicates = [
        f"(pickup_datetime >= TIMESTAMP_NTZ '{year:04d}-01-01'"
        f" AND pickup_datetime < TIMESTAMP_NTZ '{year + 1:04d}-01-01')"
        for year in years
    ]
    return expr(" OR ".join(predicates) or "false")


def duration_seconds() -> Column:
    """Return the trip duration, truncated to whole seconds."""
    return expr("CAST(dropoff_datetime - pickup_datetime AS BIGINT)")


def ends_within_a_day() -> Column:
    """Return whether dropoff follows pickup by at most 24 hours, or null if either is null."""
    return expr(
        "dropoff_datetime > pickup_datetime"
        " AND dropoff_datetime - pickup_datetime <= INTERVAL 24 HOURS"
    )


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_start(timestamp) + make_dt_interval(lit(0), hour(timestamp))
