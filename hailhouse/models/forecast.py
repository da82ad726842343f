"""Daily pickup forecasts per zone: exponentially weighted level times weekday seasonality."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

# Demand can collapse within weeks, so a day's weight in the level halves every two weeks.
_HALF_LIFE_DAYS = 14

# Trip count at which a zone's weekday seasonality has the same weight as the citywide prior.
_CITY_PRIOR_TRIPS = 500


def forecast_pickups(
    daily_pickups: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a ``forecast`` for every zone in ``zones`` and every date in the inclusive range.

    ``daily_pickups`` is the materialized output of ``count_daily_pickups``. All dates before
    ``start_date`` are used as history; the rest are ignored.
    """
    age_days = datediff(lit(start_date), "pickup_date")
    history = daily_pickups.where(age_days > 0)
    lags = range(1, (history.agg(F.max(age_days)).first()[0] or 1) + 1)
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weighted_trips = (
        col("trips") * F.pow(decay, age_days) / sum(decay**lag for lag in lags)
    )
    # Normalize by weekday frequency so an extra occurrence in the history does not inflate its share.
    weekday_counts = Counter((start_date - timedelta(lag)).weekday() for lag in lags)
    weekday_weights = lit(
        [len(lags) / 7 / max(weekday_counts[day], 1) for day in range(7)]
    )
    weekday_totals = history.groupBy(
        "location_id", weekday("pickup_date").alias("weekday")
    ).agg(
        F.sum(col("trips") * weekday_weights[weekday("pickup_date")]).alias("trips"),
        F.sum(weighted_trips).alias("recent"),
    )
    zone_window = Window.partitionBy("location_id")
    weekday_window = Window.partitionBy("weekday")
    city_share = try_divide("city_trips", F.sum("city_trips").over(zone_window))
    smoothed_share = (col("trips") + _CITY_PRIOR_TRIPS * city_share) / (
        F.sum("trips").over(zone_window) + _CITY_PRIOR_TRIPS
    )
    forecast_dates = sequence(lit(start_date), lit(end_date))
    weekday_dates = F.filter(forecast_dates, lambda day: weekday(day) == col("weekday"))
    return (
        zones.selectExpr("location_id", "explode(sequence(0, 6)) AS weekday")
        .join(weekday_totals, ["location_id", "weekday"], "left")
        .fillna(0, ["trips", "recent"])
        .withColumn("city_trips", F.sum("trips").over(weekday_window))
        .withColumn(
            "forecast",
            zeroifnull(7 * smoothed_share * F.sum("recent").over(zone_window)),
        )
        .select("location_id", explode(weekday_dates).alias("pickup_date"), "forecast")
    )
