"""Data quality reports for trips. Per-file reports require ``file_year`` and ``file_month``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from hailhouse.frames import create_local_df
from hailhouse.functions.clock import ends_within_a_day
from hailhouse.months import Month, in_files, month_number
from hailhouse.operators.demand import with_zones
from hailhouse.operators.joins import join_lookup
from hailhouse.schemas import FILE_COLUMNS, MONTH_COLUMNS, TAXI_TYPES, TRIP_KEY, to_ddl
from hailhouse.sources.scratch import materialize

# Upper bounds for a valid distance in miles, metered fare and total amount.
MAX_MILES = 100
MAX_FARE = 500
MAX_TOTAL = 1_000

# Spark orders NaN above every number, so the upper bounds also exclude it.
HAS_VALID_DISTANCE = f"trip_distance > 0 AND trip_distance <= {MAX_MILES}"
HAS_VALID_FARE = f"fare_amount > 0 AND fare_amount <= {MAX_FARE}"


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Return the count and share of each file's trips by lag from pickup month to file month."""
    file_keys = ("taxi_type", *FILE_COLUMNS)
    months_late = month_number(*FILE_COLUMNS) - month_number()
    return (
        trips.groupBy(*file_keys, months_late.alias("months_late"))
        .agg(count("*").alias("trips"))
        .withColumn(
            "share", col("trips") / F.sum("trips").over(Window.partitionBy(*file_keys))
        )
    )


def count_quality_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count total rows, violations of each rule and clean rows per taxi type, file and vendor."""
    violations = {
        "no_time": expr("pickup_datetime IS NULL OR dropoff_datetime IS NULL"),
        "bad_duration": ends_within_a_day().eqNullSafe(False),
        "bad_distance": expr(f"({HAS_VALID_DISTANCE}) IS NOT TRUE"),
        "bad_total": expr(f"(total_amount BETWEEN 0 AND {MAX_TOTAL}) IS NOT TRUE"),
        "unknown_zone": expr("pickup_listed IS NULL OR dropoff_listed IS NULL"),
    }
    return (
        with_zones(trips, zones.selectExpr("location_id", "true AS listed"))
        .withColumns(violations)
        .groupBy("taxi_type", *FILE_COLUMNS, "vendor_id")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in violations),
            count_if(~greatest(*violations)).alias("n_clean"),
        )
    )


def file_volumes(trips: DataFrame, file_months: Sequence[Month]) -> DataFrame:
    """Compare each expected file's row count with the mean of the three preceding files.

    ``status`` is 'missing', 'low' (under half the mean), 'high' (over twice the mean) or 'usual'.
    Missing files are excluded from the mean.
    """
    file_keys = ("taxi_type", *FILE_COLUMNS)
    expected_files = create_local_df(
        trips.sparkSession,
        [(taxi_type, *month) for taxi_type in TAXI_TYPES for month in file_months],
        to_ddl({"taxi_type": "string", **FILE_COLUMNS}),
    )
    row_counts = (
        trips.where(in_files(file_months))
        .groupBy(*file_keys)
        .agg(count("*").alias("n_rows"))
    )
    trailing_window = (
        Window.partitionBy("taxi_type").orderBy(*FILE_COLUMNS).rowsBetween(-3, -1)
    )
    status = (
        when(isnull("n_rows"), "missing")
        .when(expr("n_rows < usual_rows / 2"), "low")
        .when(expr("n_rows > usual_rows * 2"), "high")
        .otherwise("usual")
    )
    return (
        expected_files.join(row_counts, list(file_keys), "left")
        .withColumn("usual_rows", avg("n_rows").over(trailing_window))
        .withColumn("status", status)
        .fillna(0, "n_rows")
    )


def aggregate_net_of_reversals(trips: DataFrame) -> DataFrame:
    """Count trips per taxi type and month, net of refunds.

    A reversal repeats a trip with its total negated, so the marts count such a trip twice. Here
    a reversal is not counted as a trip and cancels one charge with the same key and amount, if
    any. The small set of reversal keys is materialized first, so that unmatched trips can be
    aggregated directly by month.
    """
    month_keys = ("taxi_type", *MONTH_COLUMNS)
    transactions = trips.select(
        *month_keys,
        struct("taxi_type", *TRIP_KEY, F.abs("total_amount").alias("amount")).alias(
            "bill"
        ),
        (col("total_amount") < 0).alias("is_reversal"),
    )
    reversal_keys = materialize(
        transactions.where("is_reversal").select("bill").distinct()
    )
    return (
        join_lookup(
            transactions, reversal_keys.withColumn("refunded", lit(True)), ["bill"]
        )
        .groupBy(*month_keys, when(col("refunded"), col("bill")))
        .agg(count("*").alias("n_rows"), count_if("is_reversal").alias("reversals"))
        .groupBy(*month_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("reversals").alias("reversals"),
            expr("sum(least(reversals, n_rows - reversals)) AS cancelled"),
        )
        .withColumn("net_trips", expr("n_rows - reversals - cancelled"))
    )
