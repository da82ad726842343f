"""Queries that ingest source files or plan ingestion and loads from requests and listings."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from hailhouse.frames import run_concurrently, create_local_df, union_by_name
from hailhouse.jobs.ingest import (
    IngestResult,
    ingest,
    ingest_months,
    ingest_requested,
    parse_months,
)
from hailhouse.lake import Lake
from hailhouse.operators import listings
from hailhouse.operators.zones import get_delivery_dates
from hailhouse.plans import inputs
from hailhouse.schemas import (
    DEFAULT_YEARS,
    FILE_COLUMNS,
    TRIP_DATASETS,
    YELLOW,
    ZONE_LOOKUP,
)
from hailhouse.sources.feeds import ArchiveFeed
from hailhouse.sources.object_keys import RAW_ZONE_KEY
from hailhouse.sources.text_files import read_small_file

_LANDING_SCHEMA = (
    "dataset string, file_year int, file_month int, raw_key string, status string"
)


def ingest_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both datasets for 2019 and 2020 and return each month's status and raw row count."""
    lake = Lake.scratch(spark)
    source = inputs.load_trip_archive(spark, data_dir)
    requests = [
        (dataset, str(year), "1-12")
        for dataset in TRIP_DATASETS
        for year in DEFAULT_YEARS
    ]
    results = run_concurrently(
        spark, lambda request: ingest(lake, source, *request), requests
    )
    return _with_landed_row_counts(lake, chain.from_iterable(results))


def ingest_skip_landed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest yellow trips up to mid-2020, then request 2019 to 2021 from the republished source.

    Only the months that are still missing are copied.
    """
    lake = Lake.scratch(spark)
    initial_months = parse_months("2019", "1-12") + parse_months("2020", "1-6")
    ingest_months(
        lake,
        inputs.load_trip_archive(spark, data_dir, YELLOW.name),
        YELLOW.name,
        initial_months,
    )
    rerun_months = [
        month
        for year in ("2019", "2020", "2021")
        for month in parse_months(year, "1-12")
    ]
    results = ingest_months(
        lake, inputs.load_reissue_archive(spark, data_dir), YELLOW.name, rerun_months
    )
    return _with_landed_row_counts(lake, results).drop("dataset", "raw_key")


def ingest_requested_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the ingest requests and return each requested file's status and row or line count."""
    lake = Lake.scratch(spark)
    requests = inputs.table(spark, data_dir, "ingest_requests")
    results = ingest_requested(
        lake, inputs.load_full_archive(spark, data_dir), requests
    )
    return _with_landed_row_counts(lake, results)


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each zone lookup delivery in order and return the landed file's lines.

    Only the first delivery is copied.
    """
    lake = Lake.scratch(spark)
    lines = inputs.table(spark, data_dir, "zone_csv_lines")
    delivery_dates = get_delivery_dates(lines)
    for day in delivery_dates:
        ingest(
            lake,
            ArchiveFeed(zone_lines=inputs.get_zone_delivery(lines, day)),
            ZONE_LOOKUP,
        )
    landed_lines = (
        read_small_file(spark, lake.raw.zone_path) if delivery_dates else lines
    )
    return landed_lines.select(lit(RAW_ZONE_KEY).alias("raw_key"), "line")


def landing_month_range_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and raw key of each requested file, or the request's validation error."""
    requests = inputs.table(spark, data_dir, "ingest_requests")
    return listings.expand_requests(requests).drop("dataset")


def landing_new_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly file is new, landed, stale or orphaned."""
    return listings.get_landing_status(inputs.table(spark, data_dir, "landing_objects"))


def file_plan_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of output files for a full load of each raw folder."""
    return listings.estimate_output_file_counts(
        inputs.table(spark, data_dir, "landing_objects")
    )


def trusted_small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small and excess files left by appends in the trusted tables' monthly partitions."""
    return listings.build_small_file_report(
        inputs.table(spark, data_dir, "trusted_objects")
    )


def _with_landed_row_counts(lake: Lake, results: Iterable[IngestResult]) -> DataFrame:
    """Return the ingest results with each file's row count read back from the raw zone."""
    report = create_local_df(lake.spark, results, _LANDING_SCHEMA)
    raw_dfs = [
        df.select(lit(dataset).alias("dataset"), *FILE_COLUMNS)
        for dataset in TRIP_DATASETS
        for df in lake.raw.trip_files(dataset)
    ]
    if lake.storage.exists(lake.raw.zone_path):
        zone_lines = read_small_file(lake.spark, lake.raw.zone_path)
        raw_dfs.append(zone_lines.select(lit(ZONE_LOOKUP).alias("dataset")))
    join_key = struct("dataset", *FILE_COLUMNS).alias("unit")
    row_counts = (
        union_by_name([report.limit(0), *raw_dfs])
        .groupBy(join_key)
        .agg(count("*").alias("n_rows"))
    )
    return (
        report.select("*", join_key)
        .join(row_counts, "unit", "left")
        .drop("unit")
        .fillna(0, "n_rows")
    )
