"""Approximate aggregations using fixed-size, mergeable sketches built in each task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    percentile_approx,
    when,
    xxhash64,
)

from hailhouse.functions.labels import pickup_time_bucket
from hailhouse.schemas import ROUTE_KEY, TRIP_KEY

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14

# The rank error of an approximate quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 5_000


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of trips and routes per taxi type and month."""
    # xxhash64 skips nulls, so (null, 5) and (5, null) would collide without the null flags.
    trip_hash = xxhash64(*TRIP_KEY, *map(isnull, TRIP_KEY))
    route_hash = when(
        isnotnull(ROUTE_KEY[0]) & isnotnull(ROUTE_KEY[1]), xxhash64(*ROUTE_KEY)
    )
    return trips.groupBy("taxi_type", "year", "month").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(trip_hash, _SKETCH_PRECISION).alias("trip_sketch"),
        hll_sketch_agg(route_hash, _SKETCH_PRECISION).alias("route_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month and per year. Yearly rows have a null month."""
    year_keys = ["taxi_type", "year"]
    return sketches.groupingSets(
        [[*year_keys, "month"], year_keys], *year_keys, "month"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("trip_sketch")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("route_sketch")).alias("distinct_routes"),
    )


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive fares per taxi type and span."""
    quantiles = percentile_approx("fare_amount", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        trips.where("fare_amount > 0 AND fare_amount < DOUBLE('Infinity')")
        .groupBy("taxi_type", pickup_time_bucket().alias("span"))
        .agg(count("*").alias("trips"), quantiles.alias("fares"))
        .selectExpr(
            "taxi_type",
            "span",
            "trips",
            "fares[0] AS p50",
            "fares[1] AS p90",
            "fares[2] AS p99",
        )
    )
