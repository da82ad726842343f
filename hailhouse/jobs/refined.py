"""Build and publish the marts in the refined zone."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hailhouse.frames import compute_fingerprint, run_concurrently, union_by_name
from hailhouse.functions.clock import pickup_in_years
from hailhouse.lake import Lake
from hailhouse.months import Month
from hailhouse.operators.conform import combine_trips, trusted_rows
from hailhouse.operators.marts import (
    CORE_MARTS,
    MARTS,
    MONTH_MART,
    PASSENGER_MART,
    month_mart,
    passenger_mart,
    union_marts,
    aggregate_metrics,
    to_trip_metrics,
)
from hailhouse.schemas import DEFAULT_YEARS, TRIP_DATASETS
from hailhouse.sources.scratch import checkpoint
from hailhouse.sources.versioned_table import (
    Version,
    VersionedTable,
    next_version_number,
)

log = logging.getLogger(__name__)

SUMMARY = "trip_summary"


class MartPublishError(RuntimeError):
    """Some marts failed to publish and keep their previous version. All others were published."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = failures


def build_marts(
    lake: Lake, years: Sequence[int] = DEFAULT_YEARS, names: Sequence[str] = CORE_MARTS
) -> dict[str, Version]:
    """Publish marts for the given pickup years from a single scan of the trusted tables.

    Each version records its years and source files in metadata for incremental refreshes.
    If a build wrote its summary but not all its marts, rerunning it publishes the remaining
    marts from that summary, provided that the trusted tables' files are unchanged.
    """
    if unknown := set(names) - set(MARTS):
        raise ValueError(
            f"unknown marts {sorted(unknown)}; expected some of {list(MARTS)}"
        )
    tables = {dataset: lake.trip_table(dataset) for dataset in TRIP_DATASETS}
    files = {dataset: sorted(table.ledger().reach) for dataset, table in tables.items()}
    is_streamed = any(table.last_batch() is not None for table in tables.values())
    metadata = {} if is_streamed else {"years": sorted(years), "files": files}
    trips_df = lake.trips(years)
    if len(names) <= 1:
        return publish_marts(lake, to_trip_metrics(trips_df), names, metadata)

    fingerprint = compute_fingerprint(trips_df, sorted(years), sorted(names), metadata)
    summary = lake.mart(SUMMARY).latest()
    if summary and summary.notes.get("basis") == fingerprint:
        published = _get_build_versions(lake, summary.notes["build"], names)
        if pending := [name for name in names if name not in published]:
            metrics_df = lake.mart(SUMMARY).rows_of(summary)
            return published | publish_marts(
                lake, metrics_df, pending, metadata | summary.notes
            )
    build_metadata = {"build": uuid4().hex, "basis": fingerprint}
    return publish_marts(
        lake,
        publish_summary(lake, trips_df, build_metadata),
        names,
        metadata | build_metadata,
    )


def publish_summary(
    lake: Lake, trips_df: DataFrame, metadata: Mapping[str, Any] | None = None
) -> DataFrame:
    """Publish the pre-aggregated summary that any mart can be built from, and read it back."""
    table = lake.mart(SUMMARY)
    return table.rows_of(
        table.publish(aggregate_metrics(to_trip_metrics(trips_df)), metadata)
    )


def publish_marts(
    lake: Lake,
    metrics_df: DataFrame,
    names: Sequence[str] = CORE_MARTS,
    metadata: Mapping[str, Any] | None = None,
) -> dict[str, Version]:
    """Publish a new version of each mart. Failures are raised after all marts are attempted."""
    published, failures = {}, {}

    def publish(name: str) -> None:
        try:
            published[name] = lake.mart(name).publish(MARTS[name](metrics_df), metadata)
        except Exception as error:
            log.error("the mart %s was not published: %s", name, error)
            failures[name] = error

    run_concurrently(lake.spark, publish, names)
    if failures:
        raise MartPublishError(failures) from next(iter(failures.values()))
    return published


def read_core_marts(lake: Lake) -> DataFrame:
    """Return the union of the current versions of the four core marts."""
    return union_marts({name: lake.mart(name).read() for name in CORE_MARTS})


def backfill_years(lake: Lake, trips_df: DataFrame, years: Sequence[int]) -> None:
    """Publish a separate passenger mart for each year from a single scan of the trips."""
    counts_df = checkpoint(
        trips_df.where(col("year").isin(list(years)))
        .groupBy("year", "taxi_type")
        .agg(count("*").alias("trips"))
    )

    def publish(year: int) -> None:
        yearly_passenger_mart(lake, year).publish(
            passenger_mart(counts_df.where(f"year = {year:d}"))
        )

    run_concurrently(lake.spark, publish, years)


def yearly_passenger_mart(lake: Lake, year: int) -> VersionedTable:
    """Return the table that ``backfill_years`` publishes for a year."""
    return lake.mart(f"{PASSENGER_MART}_by_year/{year}")


def refresh_month_mart(
    lake: Lake,
    file_months: Collection[Month] | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
) -> Version:
    """Incrementally refresh the month mart from raw files, optionally limited to ``file_months``.

    Only unprocessed files are read. Each version lists its source files in metadata, so the
    counts and the file list are committed atomically. Without metadata for these years, the mart
    is recomputed from the trusted tables, including corrections, plus raw files not yet loaded.
    """
    table = lake.mart(MONTH_MART)
    current = table.latest()
    can_merge = current is not None and current.notes.get("years") == sorted(years)
    if current and not can_merge:
        file_months = None

    source_files, new_trips = {}, {}
    for dataset in TRIP_DATASETS:
        trusted_table = lake.trip_table(dataset)
        recorded_files = (
            current.notes["files"][dataset]
            if can_merge
            else trusted_table.ledger().reach
        )
        processed_files = set(map(Month._make, recorded_files))
        candidates = lake.raw.listed(dataset) if file_months is None else file_months
        new_files = lake.raw.units(dataset, set(candidates) - processed_files)
        source_files[dataset] = sorted(
            processed_files.union(entry.file for entry in new_files)
        )
        if new_files or not can_merge:
            trusted_dfs = (
                [trusted_table.read()] if processed_files and not can_merge else []
            )
            incremental_df = trusted_rows(lake.spark, lake.raw.read(new_files), dataset)
            new_trips[dataset] = union_by_name([incremental_df, *trusted_dfs])
    if not new_trips:
        log.info("the month mart already covers these files")
        table.refresh_readers()
        return current

    metrics_dfs = [
        to_trip_metrics(combine_trips(new_trips).where(pickup_in_years(years)))
    ]
    if can_merge:
        metrics_dfs.append(
            table.rows_of(current).selectExpr("taxi_type", "month", "count AS trips")
        )
    metadata = {"years": sorted(years), "files": source_files}
    return table.publish(
        month_mart(union_by_name(metrics_dfs)), metadata, next_version_number(current)
    )


def _get_build_versions(
    lake: Lake, build_id: str, names: Sequence[str]
) -> dict[str, Version]:
    """Return each mart's latest version if it was published by the given build."""
    latest = {name: lake.mart(name).latest() for name in names}
    return {
        name: version
        for name, version in latest.items()
        if version and version.notes.get("build") == build_id
    }
