"""Train models on trip data and generate predictions for held-out trips and dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailhouse.functions.clock import pickup_in_years
from hailhouse.models import anomalies, clusters, duration, forecast, payment, tariff
from hailhouse.operators.demand import count_daily_pickups, fill_missing_dates
from hailhouse.plans import inputs
from hailhouse.schemas import ROUTE_KEY, TRIP_KEY
from hailhouse.sources.scratch import checkpoint, create_scratch_dir

_TRAINING_YEARS, _PREDICTED_YEARS = [2019], [2020]
_FORECAST_PERIOD = date(2020, 12, 1), date(2020, 12, 31)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxi type's base fare, price per mile and price per minute."""
    return tariff.fit_tariffs(inputs.load_uncast_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on 2019 trips; return actual and predicted durations for 2020."""
    trips = duration.measured_rides(inputs.trips(spark, data_dir)).select(
        "taxi_type", "pickup_datetime", *ROUTE_KEY, "trip_distance", "seconds"
    )
    model_path = f"{create_scratch_dir(spark, 'model')}/duration"
    duration.train_duration_model(
        trips.where(pickup_in_years(_TRAINING_YEARS)), model_path
    )
    return duration.predict_durations(
        trips.where(pickup_in_years(_PREDICTED_YEARS)), model_path
    )


def payment_method_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on 2019 trips; predict each 2020 trip's card payment probability."""
    trips = payment.card_or_cash_trips(inputs.load_uncast_trips(spark, data_dir))
    model_path = f"{create_scratch_dir(spark, 'model')}/payment"
    payment.train_payment_model(
        trips.where(pickup_in_years(_TRAINING_YEARS)), model_path
    )
    scored_df = payment.predict_card_probability(
        trips.where(pickup_in_years(_PREDICTED_YEARS)), model_path
    )
    return scored_df.select(
        "taxi_type",
        "pickup_datetime",
        "pickup_location_id",
        "is_card",
        "card_probability",
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily pickups in December 2020 with a forecast from earlier data."""
    daily_pickups = checkpoint(count_daily_pickups(inputs.trips(spark, data_dir)))
    zones = inputs.zones(spark, data_dir)
    forecast_df = forecast.forecast_pickups(daily_pickups, zones, *_FORECAST_PERIOD)
    actual_df = fill_missing_dates(daily_pickups, zones, *_FORECAST_PERIOD)
    return actual_df.join(forecast_df, ["location_id", "pickup_date"])


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return clusters.cluster_zones(clusters.zone_profiles(inputs.trips(spark, data_dir)))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for fare, distance and duration anomalies relative to its route and hour."""
    columns = ("taxi_type", *TRIP_KEY, "fare_amount", "trip_distance")
    return anomalies.score_trips(inputs.all_trips(spark, data_dir).select(*columns))
