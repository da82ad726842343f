"""Estimation of each taxi type's metered tariff by linear regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop

from hailhouse.operators.quality import HAS_VALID_DISTANCE, HAS_VALID_FARE
from hailhouse.operators.routes import filter_valid_durations

METERED_RATE = 1

# Below these relative tolerances, a variance or determinant is rounding error and treated as zero.
_VARIANCE_TOLERANCE = 1e-22
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit fare = ``base_fare`` + ``per_mile`` * miles + ``per_minute`` * minutes by least squares.

    With two predictors there is a closed-form solution in terms of means and covariances, so one
    aggregation fits all taxi types. The coefficients are null if either predictor is constant or
    the two are collinear.
    """
    metered_trips = (
        filter_valid_durations(trips)
        .where(
            f"rate_code_id = {METERED_RATE} AND {HAS_VALID_DISTANCE} AND {HAS_VALID_FARE}"
        )
        .selectExpr(
            "taxi_type", "trip_distance AS x", "seconds / 60 AS t", "fare_amount AS y"
        )
    )
    moments = metered_trips.groupBy("taxi_type").agg(
        count("*").alias("trips"),
        *(avg(name).alias(name) for name in "xty"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("xx", "tt", "yy", "xt", "xy", "ty")
        ),
    )
    has_unique_solution = (
        f"xx > {_VARIANCE_TOLERANCE} * x * x AND tt > {_VARIANCE_TOLERANCE} * t * t"
        f" AND xx * tt - xt * xt > {_COLLINEARITY_TOLERANCE} * xx * tt"
    )
    return (
        moments.selectExpr(
            "*", f"if({has_unique_solution}, xx * tt - xt * xt, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(tt * xy - xt * ty) / determinant AS per_mile",
            "(xx * ty - xt * xy) / determinant AS per_minute",
        )
        .selectExpr(
            "taxi_type",
            "trips",
            "y - per_mile * x - per_minute * t AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(yy - per_mile * xy - per_minute * ty)) AS rmse",
        )
    )
