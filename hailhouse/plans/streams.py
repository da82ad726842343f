"""Run the streaming jobs over source files that arrive in three deliveries.

After each delivery the query starts, processes all available data and stops, so each subsequent
run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from hailhouse.frames import run_concurrently
from hailhouse.functions.conversions import sum_cents
from hailhouse.jobs.refined import read_core_marts
from hailhouse.lake import Lake
from hailhouse.plans import inputs
from hailhouse.schemas import GREEN, MONTH_COLUMNS, TRIP_DATASETS, TRIP_KEY, YELLOW
from hailhouse.sources.feeds import ArchiveFeed
from hailhouse.streaming.hourly_pickups import get_hourly_table, start_hourly_counts
from hailhouse.streaming.marts import start_mart_updates
from hailhouse.streaming.month_close import MonthClose
from hailhouse.streaming.repeats import get_deduplicated_table, start_deduplication
from hailhouse.streaming.trusted import start_trusted_load


def stream_raw_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into the trusted tables and summarize the result.

    Returns the row count, first and last pickup, and revenue per taxi type and month.
    """
    lake = Lake.scratch(spark)

    def stream_dataset(dataset: str) -> None:
        source = inputs.load_trip_archive(spark, data_dir, dataset)
        _stream_deliveries(lake, source, lambda: start_trusted_load(lake, dataset))

    run_concurrently(spark, stream_dataset, TRIP_DATASETS)
    return (
        lake.trips()
        .groupBy("taxi_type", *MONTH_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            sum_cents("total_amount").alias("total_cents"),
        )
    )


def stream_refined_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four core marts on each micro-batch and return their final contents."""
    lake = Lake.scratch(spark)
    _stream_deliveries(
        lake,
        inputs.load_trip_archive(spark, data_dir),
        lambda: start_mart_updates(lake),
    )
    return read_core_marts(lake)


def stream_borough_hourly_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per hourly window and borough, updating past windows for late-arriving trips."""
    lake = Lake.scratch(spark)
    zones = inputs.zones(spark, data_dir)
    _stream_deliveries(
        lake,
        inputs.load_trip_archive(spark, data_dir),
        lambda: start_hourly_counts(lake, zones),
    )
    return get_hourly_table(lake).read().drop(*MONTH_COLUMNS)


def stream_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate green trip records, including those resent in later files."""
    lake = Lake.scratch(spark)
    source = inputs.load_trip_archive(spark, data_dir, GREEN.name)
    _stream_deliveries(lake, source, lambda: start_deduplication(lake, GREEN.name))
    return (
        get_deduplicated_table(lake, GREEN.name)
        .read()
        .select(*TRIP_KEY, "fare_amount", "total_amount")
    )


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and too-late row counts per yellow pickup month, and whether it is closed."""
    lake = Lake.scratch(spark)
    month_close = MonthClose(lake, YELLOW.name)
    _stream_deliveries(
        lake, inputs.load_trip_archive(spark, data_dir, YELLOW.name), month_close.start
    )
    return month_close.status()


def _stream_deliveries(
    lake: Lake, source: ArchiveFeed, start_query: Callable[[], StreamingQuery]
) -> None:
    for delivery in inputs.split_into_deliveries(source):
        inputs.land(lake, delivery)
        start_query().awaitTermination()
