"""Demand and route reports for trips in the reporting years."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailhouse.lake import Lake
from hailhouse.operators import demand, routes, sketches, zone_graph
from hailhouse.plans.inputs import trips, zones
from hailhouse.schemas import DEFAULT_YEARS


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between boroughs for each taxi type."""
    return demand.borough_flows(trips(spark, data_dir), zones(spark, data_dir))


def top_pickup_zones_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones per three-hour span and taxi type."""
    return demand.top_pickup_zones(trips(spark, data_dir), zones(spark, data_dir))


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2020 demand with 2019 per pickup zone and month."""
    return demand.year_over_year(trips(spark, data_dir), *DEFAULT_YEARS)


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickup counts per zone, with a trailing seven-day mean."""
    date_range = date(min(DEFAULT_YEARS), 1, 1), date(max(DEFAULT_YEARS), 12, 31)
    daily_pickups = demand.count_daily_pickups(trips(spark, data_dir))
    return demand.with_rolling_weekly_mean(
        demand.fill_missing_dates(daily_pickups, zones(spark, data_dir), *date_range)
    )


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, a lower bound on the required fleet size."""
    return demand.compute_peak_concurrent_trips(trips(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration percentiles for typical and slow trips on each route."""
    return routes.compute_duration_percentiles(trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.1% of all trips."""
    return routes.frequent_routes(trips(spark, data_dir))


def approx_distinct_trips_and_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts per month and year from stored monthly sketches."""
    table = Lake.scratch(spark).mart("distinct_sketches")
    table.publish(sketches.build_monthly_sketches(trips(spark, data_dir)))
    return sketches.estimate_distinct_counts(table.read())


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile fares per taxi type and time of day."""
    return sketches.fare_percentiles(trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the graph of passenger trips."""
    return zone_graph.compute_pagerank(trips(spark, data_dir), zones(spark, data_dir))


def zone_fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths between zones by travel time over observed routes.

    Includes zone pairs that have no direct trips.
    """
    return zone_graph.compute_shortest_paths(
        routes.observed_links(trips(spark, data_dir))
    )
