"""Load the source tables of a data directory, each stored at ``<data_dir>/<name>.parquet``.

``green_trips``, ``yellow_trips``      rows of the monthly files, with file_year and file_month
``yellow_reissues``                    reissued versions of some yellow files, with schema drift
``zone_lookup``                        the current zone lookup table
``zone_csv_lines``, ``trip_csv_lines`` CSV deliveries, one row per line
``landing_objects``, ``trusted_objects`` object-store listings
``ingest_requests``, ``schema_versions`` arguments of ingest runs; the schema registry
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailhouse.frames import run_concurrently, create_local_df
from hailhouse.functions.clock import pickup_in_years
from hailhouse.jobs.ingest import ingest_available
from hailhouse.jobs.trusted import append_trips
from hailhouse.lake import Lake
from hailhouse.months import files_through
from hailhouse.operators.conform import combine_trips, to_trusted, with_trusted_names
from hailhouse.operators.marts import aggregate_metrics, to_trip_metrics
from hailhouse.schemas import DEFAULT_YEARS, FILE_COLUMNS, TRIP_DATASETS, YELLOW
from hailhouse.sources.feeds import ArchiveFeed
from hailhouse.sources.scratch import checkpoint


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from Parquet without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_trip_archive(
    spark: SparkSession, data_dir: str, *datasets: str
) -> ArchiveFeed:
    """Load the given trip datasets (both by default) as a feed of monthly files."""
    names = datasets or tuple(TRIP_DATASETS)
    tables = run_concurrently(
        spark, lambda name: table(spark, data_dir, f"{name}_trips"), names
    )
    return ArchiveFeed(dict(zip(names, tables)))


def load_full_archive(spark: SparkSession, data_dir: str) -> ArchiveFeed:
    """Load both trip tables and the latest zone file delivery, if any, as a feed."""
    source = load_trip_archive(spark, data_dir)
    lines = table(spark, data_dir, "zone_csv_lines")
    if latest_date := lines.agg(F.max("fetched_on")).first()[0]:
        return replace(
            source, zone_lines=get_zone_delivery(lines, latest_date, ensure_header=True)
        )
    return source


def load_reissue_archive(spark: SparkSession, data_dir: str) -> ArchiveFeed:
    """Load the reissued yellow files as a feed."""
    return ArchiveFeed({YELLOW.name: table(spark, data_dir, "yellow_reissues")})


def all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of both datasets in the trusted schema, with taxi type and source file."""
    return _load_combined_trips(
        spark, data_dir, lambda raw_df, name: to_trusted(raw_df, name, FILE_COLUMNS)
    )


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with a pickup in the reporting years."""
    return all_trips(spark, data_dir).where(pickup_in_years(DEFAULT_YEARS))


def aggregate_metrics_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate ``trips`` by source file and checkpoint the result.

    Marts can then be built from any subset of files without rescanning the trips.
    """
    return checkpoint(
        aggregate_metrics(to_trip_metrics(trips(spark, data_dir), keep=FILE_COLUMNS))
    )


def load_uncast_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips like ``trips``, but without casting, so codes stay exactly as reported."""
    return _load_combined_trips(spark, data_dir, with_trusted_names).where(
        pickup_in_years(DEFAULT_YEARS)
    )


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone lookup table with the trusted column names."""
    return table(spark, data_dir, "zone_lookup").selectExpr(
        "locationid AS location_id", "borough", "zone_name AS zone", "service_zone"
    )


def get_zone_delivery(
    lines: DataFrame, delivery_date: date, ensure_header: bool = False
) -> DataFrame:
    """Return the lines of the zone file delivered on the given date.

    The first line of a file is read as the header. If line 1 is missing, ``ensure_header``
    inserts an empty placeholder so that the loader does not skip the first zone instead.
    """
    delivery = lines.where(col("fetched_on") == delivery_date).select("line_no", "line")
    if not ensure_header:
        return delivery
    empty_header = create_local_df(
        lines.sparkSession, [(1, "")], "line_no bigint, line string"
    )
    return (
        delivery.unionByName(empty_header)
        .groupBy("line_no")
        .agg(F.max("line").alias("line"))
    )


def split_into_deliveries(source: ArchiveFeed) -> list[ArchiveFeed]:
    """Split a feed into three deliveries: through June 2019, the rest of 2019, and after 2019."""
    by_june = files_through(2019, 6)
    by_december = files_through(2019, 12)
    return [
        source.holding(predicate)
        for predicate in (by_june, ~by_june & by_december, ~by_december)
    ]


def create_raw_lake(spark: SparkSession, source: ArchiveFeed) -> Lake:
    """Create a scratch lake and ingest all of the source's trip files into its raw layer."""
    lake = Lake.scratch(spark)
    land(lake, source)
    return lake


def land(lake: Lake, source: ArchiveFeed) -> None:
    """Ingest the source's trip files that are not yet in the raw layer."""
    run_concurrently(
        lake.spark,
        lambda dataset: ingest_available(lake, source, dataset),
        source.trips,
    )


def create_trusted_lake(spark: SparkSession, data_dir: str, *datasets: str) -> Lake:
    """Create a scratch lake and load the given trusted trip tables (both by default)."""
    lake = Lake.scratch(spark)
    append_trusted(lake, data_dir, *datasets)
    return lake


def append_trusted(
    lake: Lake, data_dir: str, *datasets: str, files: Column | None = None
) -> None:
    """Append source rows directly to the trusted tables, optionally filtered by ``files``."""

    def append_dataset(dataset: str) -> None:
        df = to_trusted(
            table(lake.spark, data_dir, f"{dataset}_trips"), dataset, FILE_COLUMNS
        )
        append_trips(lake.trip_table(dataset), df if files is None else df.where(files))

    run_concurrently(lake.spark, append_dataset, datasets or TRIP_DATASETS)


def _load_combined_trips(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    source = load_trip_archive(spark, data_dir)
    return combine_trips(
        {name: transform(raw_df, name) for name, raw_df in source.trips.items()}
    )
