"""Load, correct and read the trusted trip tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from hailhouse.frames import union_by_name
from hailhouse.functions.conversions import sum_cents
from hailhouse.jobs import corrections
from hailhouse.jobs.compaction import compact_months
from hailhouse.jobs.ingest import ingest_months
from hailhouse.jobs.registration import ALL_TRIPS_VIEW, register_views
from hailhouse.jobs.trusted import load_trips
from hailhouse.lake import Lake
from hailhouse.months import (
    Month,
    files_through,
    in_files,
    in_months,
    months_between,
    collect_months,
    months_of,
)
from hailhouse.operators import layout
from hailhouse.operators.conform import to_trusted
from hailhouse.operators.demand import aggregate_daily_totals
from hailhouse.operators.joins import join_by_month
from hailhouse.plans import inputs
from hailhouse.schemas import (
    DEFAULT_YEARS,
    FILE_COLUMNS,
    GREEN,
    MONTH_COLUMNS,
    TRIP_KEY,
    YELLOW,
)
from hailhouse.sources.scratch import checkpoint

LAST_QUARTER = months_of(2020, 10, 12)


def trusted_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trusted green table from the raw layer and return its rows."""
    return _load_and_read_table(spark, data_dir, GREEN.name)


def trusted_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trusted yellow table from the raw layer and return its rows."""
    return _load_and_read_table(spark, data_dir, YELLOW.name)


def trusted_mixed_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trusted yellow table from original and reissued raw files with different schemas."""
    lake = inputs.create_raw_lake(spark, inputs.load_reissue_archive(spark, data_dir))
    inputs.land(lake, inputs.load_trip_archive(spark, data_dir, YELLOW.name))
    load_trips(lake, YELLOW.name)
    return lake.trip_table(YELLOW.name).read()


def trusted_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month after each of two append loads: files through 2019, then all files."""
    source = inputs.load_trip_archive(spark, data_dir, GREEN.name)
    lake = inputs.create_raw_lake(spark, source.holding(files_through(2019)))
    table = lake.trip_table(GREEN.name)
    load_trips(lake, GREEN.name, "append")
    initial_counts = checkpoint(count_rows_by_month(table.read(), "rows_first"))
    inputs.land(lake, source)
    load_trips(lake, GREEN.name, "append")
    return join_monthly_reports(
        initial_counts, count_rows_by_month(table.read(), "rows_second")
    )


def trusted_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month before and after loading the last quarter's files one at a time."""
    source = inputs.load_trip_archive(spark, data_dir, YELLOW.name)
    lake = inputs.create_raw_lake(spark, source.holding(~in_files(LAST_QUARTER)))
    table = lake.trip_table(YELLOW.name)
    load_trips(lake, YELLOW.name, "incremental")
    before_df = checkpoint(count_rows_by_month(table.read(), "rows_before"))
    for file in LAST_QUARTER:
        ingest_months(lake, source, YELLOW.name, [file])
        load_trips(lake, YELLOW.name, "incremental")
    load_trips(lake, YELLOW.name, "incremental")
    return join_monthly_reports(
        before_df, count_rows_by_month(table.read(), "rows_after", _total_cents())
    )


def trusted_restate_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace original files with their reissued versions and report the changes per month."""
    lake = inputs.create_trusted_lake(spark, data_dir, YELLOW.name)
    before_df = checkpoint(
        count_rows_by_month(lake.trip_table(YELLOW.name).read(), "rows_before")
    )
    changes_df = corrections.restate_files(
        lake, inputs.load_reissue_archive(spark, data_dir), YELLOW.name
    )
    after_df = count_rows_by_month(
        lake.trip_table(YELLOW.name).read(), "rows_after", _total_cents()
    )
    return join_monthly_reports(before_df, changes_df, after_df)


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, updated, deleted and inserted trips for each reissued file."""
    reissues = inputs.load_reissue_archive(spark, data_dir)
    originals = inputs.load_trip_archive(spark, data_dir)
    report = corrections.compare_file_versions(
        Lake.scratch(spark), reissues, YELLOW.name, originals
    )
    return report.read()


def trusted_upsert_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reissued trips by key and return every yellow trip with its merge action."""
    lake = inputs.create_trusted_lake(spark, data_dir, YELLOW.name)
    actions = corrections.upsert_trips(
        lake, inputs.load_reissue_archive(spark, data_dir), YELLOW.name
    )
    merged_df = lake.trip_table(YELLOW.name).read()
    in_affected_months = in_months(collect_months(actions))
    affected_df = join_by_month(
        merged_df.where(in_affected_months), actions, TRIP_KEY, nulls_match=True
    )
    return (
        union_by_name([affected_df, merged_df.where(~in_affected_months)])
        .select(*TRIP_KEY, "fare_amount", "tip_amount", "total_amount", "action")
        .fillna("kept", "action")
    )


def trusted_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate yellow records, returning each with its first file and occurrence count."""
    raw_df = inputs.table(spark, data_dir, "yellow_trips")
    table = corrections.write_distinct_trips(Lake.scratch(spark), raw_df, YELLOW.name)
    return table.read().select(*TRIP_KEY, "total_amount", *FILE_COLUMNS, "copies")


def trusted_sized_write(
    spark: SparkSession, data_dir: str, max_file_rows: int | None = None
) -> DataFrame:
    """Write yellow trips with a per-file row limit and return file statistics per month.

    The limit defaults to 1% of the table's rows.
    """
    trips = to_trusted(inputs.table(spark, data_dir, "yellow_trips"), YELLOW.name)
    row_limit = max_file_rows or max(math.ceil(trips.count() / 100), 1)
    table = Lake.scratch(spark).monthly_table("trusted/yellow_taxi", YELLOW.columns)
    table.append(layout.repartition_by_row_limit(trips, row_limit))
    return layout.compute_file_stats(table.read())


def trusted_compact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the green table after three incremental loads.

    Returns row and file counts per monthly partition, before and after compaction.
    """
    lake = Lake.scratch(spark)
    for delivery in inputs.split_into_deliveries(
        inputs.load_trip_archive(spark, data_dir, GREEN.name)
    ):
        inputs.land(lake, delivery)
        load_trips(lake, GREEN.name, "incremental")

    def get_partition_stats(stage: str) -> DataFrame:
        return layout.compute_file_stats(lake.trip_table(GREEN.name).read()).selectExpr(
            *MONTH_COLUMNS, f"n_rows AS rows_{stage}", f"n_files AS files_{stage}"
        )

    before_df = checkpoint(get_partition_stats("before"))
    compact_months(lake, GREEN.name)
    return join_monthly_reports(before_df, get_partition_stats("after"))


def trusted_pruned_read(
    spark: SparkSession,
    data_dir: str,
    start_month: Month = Month(2019, 12),
    end_month: Month = Month(2020, 4),
) -> DataFrame:
    """Aggregate daily trip counts and revenue for a range of months, using partition pruning."""
    trips = inputs.create_trusted_lake(spark, data_dir).trips()
    return aggregate_daily_totals(
        trips.where(in_months(months_between(start_month, end_month)))
    )


def trips_unified_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips in the reporting years from the view that unions both trusted tables."""
    register_views(inputs.create_trusted_lake(spark, data_dir))
    detail_cols = ("total_amount", "payment_label", "span", "ehail_fee", "trip_type")
    return (
        spark.table(ALL_TRIPS_VIEW)
        .where(col("year").isin(*DEFAULT_YEARS))
        .select("taxi_type", *TRIP_KEY, *detail_cols, *MONTH_COLUMNS)
    )


def count_rows_by_month(
    df: DataFrame, count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count rows per month as ``count_col``, along with any additional aggregates."""
    return df.groupBy(*MONTH_COLUMNS).agg(count("*").alias(count_col), *extra_aggs)


def join_monthly_reports(*reports: DataFrame) -> DataFrame:
    """Combine reports into one row per month, filling missing metrics with 0."""
    combined_df = union_by_name(reports)
    metric_cols = [name for name in combined_df.columns if name not in MONTH_COLUMNS]
    return combined_df.groupBy(*MONTH_COLUMNS).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    )


def _load_and_read_table(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    lake = inputs.create_raw_lake(
        spark, inputs.load_trip_archive(spark, data_dir, dataset)
    )
    load_trips(lake, dataset)
    return lake.trip_table(dataset).read()


def _total_cents() -> Column:
    return sum_cents("total_amount").alias("total_cents")
