"""Build the marts, in full or incrementally, and read back the published results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailhouse.frames import union_by_name
from hailhouse.jobs import refined
from hailhouse.lake import Lake
from hailhouse.operators import marts
from hailhouse.plans import inputs
from hailhouse.plans.trusted import LAST_QUARTER
from hailhouse.schemas import TRIP_DATASETS


def refined_build_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the four core marts from the trusted tables in one run."""
    lake = inputs.create_trusted_lake(spark, data_dir)
    refined.build_marts(lake)
    return refined.read_core_marts(lake)


def mart_payment_method_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per method across both taxi types."""
    return _publish_and_read_mart(spark, data_dir, marts.PAYMENT_MART)


def mart_passenger_taxi_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per taxi type."""
    return _publish_and_read_mart(spark, data_dir, marts.PASSENGER_MART)


def mart_pickup_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per three-hour span of the day and taxi type."""
    return _publish_and_read_mart(spark, data_dir, marts.SPAN_MART)


def mart_trip_month_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar month and taxi type, aggregated across years."""
    return _publish_and_read_mart(spark, data_dir, marts.MONTH_MART)


def mart_passengers_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passenger counts per taxi type."""
    return _publish_and_read_mart(spark, data_dir, marts.RIDER_MART)


def mart_backfill_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2017, 2023)
) -> DataFrame:
    """Backfill one passenger mart per year, with zeros for taxi types that have no trips."""
    lake = Lake.scratch(spark)
    refined.backfill_years(lake, inputs.all_trips(spark, data_dir), years)
    return union_by_name(
        refined.yearly_passenger_mart(lake, year)
        .read()
        .select(lit(year).alias("year"), "taxi_type", "total_passenger")
        for year in years
    )


def trip_summary_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip summary, build the core marts from it alone, and return the summary."""
    lake = Lake.scratch(spark)
    summary = refined.publish_summary(lake, inputs.trips(spark, data_dir))
    refined.publish_marts(lake, summary)
    return summary.drop("trips_unknown")


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the month mart before and after incrementally merging the last quarter's files.

    November is submitted twice to exercise idempotency.
    """
    lake = inputs.create_raw_lake(spark, inputs.load_trip_archive(spark, data_dir))
    ingested_files = {
        file for dataset in TRIP_DATASETS for file in lake.raw.files(dataset)
    }
    initial_version = refined.refresh_month_mart(
        lake, ingested_files.difference(LAST_QUARTER)
    )
    october, november, december = LAST_QUARTER
    for file in (october, november, november, december):
        refined.refresh_month_mart(lake, [file])
    mart = lake.mart(marts.MONTH_MART)
    before_df = mart.rows_of(initial_version).selectExpr(
        "taxi_type", "month", "count AS count_before"
    )
    return (
        mart.read()
        .join(before_df, ["taxi_type", "month"], "left")
        .select("taxi_type", "month", "span", "count_before", "count")
        .fillna(0, "count_before")
    )


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per hour of the day and roll them up into three-hour spans."""
    return marts.count_trips_by_hour_and_span(
        marts.to_trip_metrics(inputs.trips(spark, data_dir))
    )


def monthly_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares, tips and totals by month, taxi type and payment code."""
    return marts.revenue_by_payment(inputs.trips(spark, data_dir))


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, mart_name: str
) -> DataFrame:
    lake = inputs.create_trusted_lake(spark, data_dir)
    refined.build_marts(lake, names=[mart_name])
    return lake.mart(mart_name).read()
