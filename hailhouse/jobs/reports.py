"""Publish reports as versioned tables in the lake's refined zone."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hailhouse.frames import union_by_name
from hailhouse.jobs.zones import read_current_zones
from hailhouse.lake import Lake
from hailhouse.models import anomalies, clusters, forecast, tariff
from hailhouse.months import Month, months_of
from hailhouse.operators import (
    demand,
    listings,
    marts,
    quality,
    routes,
    sketches,
    zone_graph,
)
from hailhouse.operators.conform import (
    combine_trips,
    conversion_losses,
    empty_source_df,
    trusted_rows,
)
from hailhouse.schemas import DEFAULT_YEARS, TRIP_DATASETS
from hailhouse.sources.listing import list_objects
from hailhouse.sources.scratch import checkpoint
from hailhouse.sources.versioned_table import Version

_FORECAST_DAYS = 28


@dataclass(frozen=True)
class ReportContext:
    """Report inputs for the selected years. Tables are only opened on access."""

    lake: Lake
    years: Sequence[int]

    @property
    def trips(self) -> DataFrame:
        """Trusted trips with a pickup in the selected years."""
        return self.lake.trips(self.years)

    @property
    def files(self) -> list[Month]:
        """The monthly source files expected for the selected years."""
        return [month for year in self.years for month in months_of(year)]

    @property
    def raw_layouts(self) -> dict[str, list[DataFrame]]:
        """Unmodified raw DataFrames for ``files``, keyed by dataset."""
        return {
            name: self.lake.raw.trip_files(name, self.files) for name in TRIP_DATASETS
        }

    @property
    def landed(self) -> DataFrame:
        """All trips in the selected years' source files, regardless of pickup date."""
        spark, layouts = self.lake.spark, self.raw_layouts
        return combine_trips(
            {name: trusted_rows(spark, layouts[name], name) for name in layouts}
        )

    @property
    def zones(self) -> DataFrame:
        """The most recently loaded zone lookup."""
        return read_current_zones(self.lake)

    @property
    def period(self) -> tuple[date, date]:
        """The first and last dates of the selected years."""
        return date(min(self.years), 1, 1), date(max(self.years), 12, 31)


def _year_over_year(scope: ReportContext) -> DataFrame:
    years = max(scope.years) - 1, max(scope.years)
    return demand.year_over_year(scope.lake.trips(years), *years)


def _daily_demand(scope: ReportContext) -> DataFrame:
    daily = demand.count_daily_pickups(scope.trips)
    return demand.with_rolling_weekly_mean(
        demand.fill_missing_dates(daily, scope.zones, *scope.period)
    )


def _forecast(scope: ReportContext) -> DataFrame:
    last_day = scope.period[1]
    forecast_period = last_day + timedelta(1), last_day + timedelta(_FORECAST_DAYS)
    daily = checkpoint(demand.count_daily_pickups(scope.trips))
    return forecast.forecast_pickups(daily, scope.zones, *forecast_period)


def _conversion_losses(scope: ReportContext) -> DataFrame:
    losses = union_by_name(
        conversion_losses(raw_df, dataset).withColumn("dataset", lit(dataset))
        for dataset, layouts in scope.raw_layouts.items()
        for raw_df in layouts or [empty_source_df(scope.lake.spark, dataset)]
    )
    counts = (
        F.sum(name).alias(name) for name in losses.columns if name.startswith("n_")
    )
    return losses.groupBy("dataset", "column_name").agg(*counts)


def _small_files(scope: ReportContext) -> DataFrame:
    return listings.build_small_file_report(
        list_objects(scope.lake.spark, scope.lake.root, "trusted")
    )


REPORTS: Mapping[str, Callable[[ReportContext], DataFrame]] = {
    "file_volumes": lambda s: quality.file_volumes(s.landed, s.files),
    "late_arrivals": lambda s: quality.late_arrivals(s.landed),
    "trip_faults": lambda s: quality.count_quality_violations(s.landed, s.zones),
    "conversion_losses": _conversion_losses,
    "small_files": _small_files,
    "trips_by_hour": lambda s: marts.count_trips_by_hour_and_span(
        marts.to_trip_metrics(s.trips)
    ),
    "revenue_by_payment": lambda s: marts.revenue_by_payment(s.trips),
    "trips_net_of_reversals": lambda s: quality.aggregate_net_of_reversals(s.trips),
    "borough_flows": lambda s: demand.borough_flows(s.trips, s.zones),
    "top_pickup_zones": lambda s: demand.top_pickup_zones(s.trips, s.zones),
    "zone_year_over_year": _year_over_year,
    "zone_daily_demand": _daily_demand,
    "peak_trips_under_way": lambda s: demand.compute_peak_concurrent_trips(s.trips),
    "route_travel_times": lambda s: routes.compute_duration_percentiles(s.trips),
    "frequent_routes": lambda s: routes.frequent_routes(s.trips),
    "distinct_trips": lambda s: sketches.estimate_distinct_counts(
        sketches.build_monthly_sketches(s.trips)
    ),
    "fare_percentiles": lambda s: sketches.fare_percentiles(s.trips),
    "zone_flow_rank": lambda s: zone_graph.compute_pagerank(s.trips, s.zones),
    "fastest_connections": lambda s: zone_graph.compute_shortest_paths(
        routes.observed_links(s.trips)
    ),
    "tariffs": lambda s: tariff.fit_tariffs(s.trips),
    "zone_clusters": lambda s: clusters.cluster_zones(clusters.zone_profiles(s.trips)),
    "zone_forecast": _forecast,
    "suspect_trips": lambda s: anomalies.score_trips(s.trips).where(
        "suspect IS NOT NULL"
    ),
}


def publish_report(
    lake: Lake, name: str, years: Sequence[int] = DEFAULT_YEARS
) -> Version:
    """Build the report for ``years`` and publish it as the new version of ``refined/<name>``."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; expected one of {list(REPORTS)}")
    return lake.mart(name).publish(
        REPORTS[name](ReportContext(lake, years)), {"years": sorted(years)}
    )
