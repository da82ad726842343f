"""Data marts, each defined once as an aggregation of additive trip metrics (``tallies``).

The metrics hold trip counts by taxi type, payment code, month and hour. A mart accepts either
per-trip metrics, in which case it reads only the columns it needs, or the stored summary,
from which every mart can be built without rescanning the trips.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, substring

from hailhouse.frames import union_by_name
from hailhouse.functions.conversions import count_as_int, sum_cents
from hailhouse.functions.labels import month_name, payment_label, span_label
from hailhouse.schemas import TAXI_TYPES

PAYMENT_MART = "payment_method_type"
PASSENGER_MART = "passenger_taxi_type"
SPAN_MART = "pickup_time_span_taxi_type"
MONTH_MART = "trip_month_span_taxi_type"
RIDER_MART = "passengers_served_taxi_type"
CORE_MARTS = (PAYMENT_MART, PASSENGER_MART, SPAN_MART, MONTH_MART)

# Trip count and label columns of the core marts.
TOTAL_COLUMNS = {
    PAYMENT_MART: "total_payment",
    PASSENGER_MART: "total_passenger",
    SPAN_MART: "total",
    MONTH_MART: "count",
}
_LABEL_COLUMNS = {PAYMENT_MART: "payment_type", SPAN_MART: "span", MONTH_MART: "span"}

_MEASURES = ("trips", "passengers", "trips_unknown")


def to_trip_metrics(trips: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return one metrics row per trip, with the ``keep`` columns as extra grouping keys."""
    return trips.selectExpr(
        *keep,
        "taxi_type",
        "payment_type AS payment_code",
        "year",
        "month",
        "hour(pickup_datetime) AS hour",
        "1L AS trips",
        "coalesce(passenger_count, 0L) AS passengers",
        "if(passenger_count IS NULL, 1L, 0L) AS trips_unknown",
    )


def aggregate_metrics(tallies: DataFrame) -> DataFrame:
    """Sum the metrics by key, producing a few thousand rows regardless of trip volume."""
    group_keys = [name for name in tallies.columns if name not in _MEASURES]
    return tallies.groupBy(*group_keys).agg(*_sums(_MEASURES))


def payment_mart(tallies: DataFrame) -> DataFrame:
    """Count payments per method. Unmapped codes get separate rows, so a null label may repeat."""
    return (
        tallies.where("payment_code IS NOT NULL")
        .groupBy("payment_code")
        .agg(_total("total_payment"))
        .select(
            payment_label(col("payment_code")).alias("payment_type"), "total_payment"
        )
    )


def passenger_mart(tallies: DataFrame) -> DataFrame:
    """Count trips per taxi type. Despite its name, ``total_passenger`` is not a passenger count."""
    return (
        _fill_missing_taxi_types(tallies, ["trips"])
        .groupBy("taxi_type")
        .agg(_total("total_passenger"))
        .select("total_passenger", "taxi_type")
    )


def rider_mart(tallies: DataFrame) -> DataFrame:
    """Count passengers, trips and trips with a null passenger count per taxi type."""
    measures = ["passengers", "trips", "trips_unknown"]
    return (
        _fill_missing_taxi_types(tallies, measures)
        .groupBy("taxi_type")
        .agg(*_sums(measures))
    )


def span_mart(tallies: DataFrame) -> DataFrame:
    """Count pickups per taxi type and three-hour span, ordered by time of day."""
    return (
        tallies.groupBy("taxi_type", span_label(col("hour")).alias("span"))
        .agg(_total("total"))
        .select("span", "total", "taxi_type", substring("span", 1, 2).alias("timeslot"))
        .orderBy("timeslot", "taxi_type")
    )


def month_mart(tallies: DataFrame) -> DataFrame:
    """Count trips per taxi type and calendar month across all years, ordered by month."""
    return (
        tallies.groupBy("taxi_type", "month")
        .agg(_total("count"))
        .select(month_name(col("month")).alias("span"), "count", "month", "taxi_type")
        .orderBy("month", "taxi_type")
    )


MARTS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    PAYMENT_MART: payment_mart,
    PASSENGER_MART: passenger_mart,
    SPAN_MART: span_mart,
    MONTH_MART: month_mart,
    RIDER_MART: rider_mart,
}


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four core marts into one table with columns mart, taxi_type, label and total."""
    return union_by_name(
        df.withColumnsRenamed(
            {TOTAL_COLUMNS[name]: "total", _LABEL_COLUMNS.get(name, "label"): "label"}
        ).withColumn("mart", lit(name))
        for name, df in marts.items()
    ).select("mart", "taxi_type", "label", "total")


def count_trips_by_hour_and_span(tallies: DataFrame) -> DataFrame:
    """Count trips per taxi type and hour, adding the total for each hour's three-hour span."""
    return (
        tallies.groupBy("taxi_type", "hour")
        .agg(*_sums(["trips"]))
        .withColumn("span", span_label(col("hour")))
        .withColumn(
            "span_total", F.sum("trips").over(Window.partitionBy("taxi_type", "span"))
        )
    )


def revenue_by_payment(trips: DataFrame) -> DataFrame:
    """Sum fares, tips and totals in cents per taxi type, month and payment code."""
    return (
        trips.groupBy(
            "taxi_type", "year", "month", col("payment_type").alias("payment_code")
        )
        .agg(
            count("*").alias("trips"),
            sum_cents("fare_amount").alias("fare_cents"),
            sum_cents("tip_amount").alias("tip_cents"),
            sum_cents("total_amount").alias("total_cents"),
        )
        .withColumn(
            "tip_rate", expr("if(fare_cents > 0, tip_cents / fare_cents, NULL)")
        )
    )


def _sums(measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]


def _total(output_column: str) -> Column:
    return count_as_int(F.sum("trips")).alias(output_column)


def _fill_missing_taxi_types(tallies: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Append a row of zeros per taxi type so that types without trips still appear."""
    zero_rows = tallies.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(TAXI_TYPES))).alias("taxi_type"),
        *(lit(0).alias(name) for name in measures),
    )
    return tallies.select("taxi_type", *measures).unionByName(zero_rows)
