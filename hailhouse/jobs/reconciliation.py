"""Reconcile source row counts against the trusted tables and the published marts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from hailhouse.frames import create_local_df, union_by_name
from hailhouse.jobs.csv_loads import deliveries
from hailhouse.lake import Lake
from hailhouse.operators.marts import (
    MONTH_MART,
    PASSENGER_MART,
    PAYMENT_MART,
    SPAN_MART,
    TOTAL_COLUMNS,
)
from hailhouse.schemas import DEFAULT_YEARS, TAXI_TYPES, TRIP_DATASETS
from hailhouse.sources.feeds import TripFeed

_MART_METRICS = {
    "passenger_mart": PASSENGER_MART,
    "span_mart": SPAN_MART,
    "month_mart": MONTH_MART,
}


class ReconciliationError(RuntimeError):
    """Raised when rows were lost or duplicated between stages, or a mart is stale."""


class ReconciliationCounts(NamedTuple):
    """Row counts per stage for one taxi type, plus counts of rows excluded from the marts."""

    source_rows: int
    trusted_rows: int
    no_pickup: int
    other_years: int
    passenger_mart: int
    span_mart: int
    month_mart: int
    no_payment_code: int

    @property
    def mart_trips(self) -> int:
        """Expected trip total in each mart that is grouped by taxi type."""
        return self.trusted_rows - self.no_pickup - self.other_years


def reconcile(
    lake: Lake, source: TripFeed | None = None, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Validate row counts and return one ``ReconciliationCounts`` row per taxi type.

    Each metric is computed from the table it describes. Source counts cover ``source`` (the raw
    zone by default) plus CSV deliveries. Raises ``ReconciliationError`` on any mismatch.
    """
    counts = Counter()
    for spec in TRIP_DATASETS.values():
        csv_deliveries = deliveries(lake.trip_table(spec.name))
        counts[spec.taxi_type, "source_rows"] = sum(
            delivery.trips for delivery in csv_deliveries
        )
    for taxi_type, metric, count in _compute_row_counts(
        lake, source or lake.raw, years
    ).collect():
        counts[taxi_type, metric] += count
    totals_by_type = {
        taxi_type: ReconciliationCounts(
            *(counts[taxi_type, metric] for metric in ReconciliationCounts._fields)
        )
        for taxi_type in TAXI_TYPES
    }

    expected_payments = sum(
        totals.mart_trips - totals.no_payment_code for totals in totals_by_type.values()
    )
    checks = [("payment_mart", counts[None, "payment_mart"], expected_payments)]
    for taxi_type, totals in totals_by_type.items():
        checks.append(
            (f"{taxi_type} trusted_rows", totals.trusted_rows, totals.source_rows)
        )
        checks += [
            (f"{taxi_type} {metric}", getattr(totals, metric), totals.mart_trips)
            for metric in _MART_METRICS
        ]
    if mismatches := [
        f"{name} is {actual}, not {expected}"
        for name, actual, expected in checks
        if actual != expected
    ]:
        raise ReconciliationError("; ".join(mismatches))

    schema = ", ".join(
        [
            "taxi_type string",
            *(f"{metric} bigint" for metric in ReconciliationCounts._fields),
        ]
    )
    return create_local_df(
        lake.spark, [(name, *totals) for name, totals in totals_by_type.items()], schema
    )


def _compute_row_counts(
    lake: Lake, source: TripFeed, years: Sequence[int]
) -> DataFrame:
    """Return a small DataFrame of counts by ``taxi_type`` and metric name (``figure``)."""
    in_years = col("year").isin(list(years))
    trusted_counts_df = (
        lake.trips()
        .groupBy("taxi_type")
        .agg(
            F.count("*").alias("trusted_rows"),
            count_if(isnull("year")).alias("no_pickup"),
            count_if(~in_years).alias("other_years"),
            count_if(in_years & isnull("payment_type")).alias("no_payment_code"),
        )
        .unpivot("taxi_type", None, "figure", "count")
    )
    source_dfs = [
        df.selectExpr(
            f"'{spec.taxi_type}' AS taxi_type", "'source_rows' AS figure", "1 AS count"
        )
        for spec in TRIP_DATASETS.values()
        for df in source.trip_files(spec.name)
    ]
    mart_dfs = [
        lake.mart(name)
        .read()
        .withColumns({"figure": lit(metric), "count": col(TOTAL_COLUMNS[name])})
        for metric, name in {**_MART_METRICS, "payment_mart": PAYMENT_MART}.items()
    ]
    return (
        union_by_name([trusted_counts_df, *source_dfs, *mart_dfs])
        .groupBy("taxi_type", "figure")
        .sum("count")
    )
