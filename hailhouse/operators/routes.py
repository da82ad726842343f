"""Trip volume and duration statistics per route, an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hailhouse.functions.clock import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    duration_seconds,
)
from hailhouse.schemas import ROUTE_KEY


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Add the trip duration as ``seconds`` and keep only trips within the valid range."""
    return trips.withColumn("seconds", duration_seconds()).where(
        col("seconds").between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)
    )


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per route, excluding those with a null pickup or dropoff zone."""
    return (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("trips"))
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips with a known route.

    Route cardinality is bounded by the number of zone pairs, so partial aggregation shuffles
    no more data than a sketch would, and ``est_trips`` is exact.
    """
    route_counts = count_trips_by_route(trips)
    return (
        route_counts.withColumn("all_trips", route_counts.agg(F.sum("trips")).scalar())
        .where(col("trips") / col("all_trips") >= min_share)
        .withColumnRenamed("trips", "est_trips")
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration per route.

    Both are derived from a histogram with one-second bins, which has under 11,000 rows per route.
    """
    histogram = (
        filter_valid_durations(trips)
        .dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY, "seconds")
        .count()
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(route_window.orderBy("seconds"))
        )
        .withColumn("trips", F.sum("count").over(route_window))
        .groupBy(*ROUTE_KEY, "trips")
        .agg(
            expr("min(seconds) FILTER (WHERE 2 * so_far >= trips) AS median_seconds"),
            expr("min(seconds) FILTER (WHERE 10 * so_far >= 9 * trips) AS p90_seconds"),
        )
    )


def observed_links(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return an edge for each inter-zone route with at least ``min_trips`` valid-duration trips.

    Edges have ``origin``, ``target`` and the mean duration truncated to whole ``seconds``.
    """
    return (
        filter_valid_durations(trips)
        .where("pickup_location_id <> dropoff_location_id")
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("trips"), expr("sum(seconds) DIV count(*) AS seconds"))
        .where(col("trips") >= min_trips)
        .selectExpr(
            "pickup_location_id AS origin", "dropoff_location_id AS target", "seconds"
        )
    )
