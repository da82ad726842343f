"""Trip duration prediction from features known at pickup.

The model is multiplicative: a baseline duration (distance at a default pace) times one factor
each for taxi type, distance band, hour of week, pickup zone, dropoff zone and route. Factors are
fitted in that order, each to the residuals of the previous ones. The model is stored as a table
of ``level``, such as 'hour_of_week=17', and ``effect``, the logarithm of its multiplier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, struct, when

from hailhouse.frames import union_by_name
from hailhouse.functions.clock import MAX_TRIP_SECONDS, MIN_TRIP_SECONDS
from hailhouse.operators.joins import fits_broadcast, join_lookup
from hailhouse.operators.quality import HAS_VALID_DISTANCE
from hailhouse.operators.routes import filter_valid_durations
from hailhouse.schemas import ROUTE_KEY
from hailhouse.sources.scratch import checkpoint

# A factor is identified by its input columns. Each factor group takes one pass over the trips.
Factor = tuple[str, ...]
_TRIP_FACTORS = (("taxi_type",), ("distance_band",), ("hour_of_week",))
_PLACE_FACTORS = (ROUTE_KEY[:1], ROUTE_KEY[1:], ROUTE_KEY)

_DEFAULT_SECONDS_PER_MILE = 260
_DEFAULT_MILES = 2.0
_OVERHEAD_MILES = 0.5

# Pseudo-count of zero-effect trips added to each level, which shrinks rare levels towards zero.
_PRIOR_RIDES = 5


def measured_rides(trips: DataFrame) -> DataFrame:
    """Return trips with a valid distance and duration, adding the duration as ``seconds``."""
    return filter_valid_durations(trips).where(HAS_VALID_DISTANCE)


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Fit the model to the ``seconds`` column and save it to a new directory.

    Only partial aggregates per combination of levels are shuffled, never individual trips.
    """
    trips = _with_baseline_duration(trips)
    trip_effects = checkpoint(_fit(trips, _TRIP_FACTORS))
    location_effects = _fit(_apply(trips, trip_effects, _TRIP_FACTORS), _PLACE_FACTORS)
    union_by_name([trip_effects, location_effects]).write.parquet(path)


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds`` from a saved model. Missing and unseen levels have no effect."""
    model = trips.sparkSession.read.schema("level string, effect double").parquet(path)
    predictions = _apply(
        _with_baseline_duration(trips), model, _TRIP_FACTORS + _PLACE_FACTORS
    )
    seconds = expr(
        f"least(greatest(exp(log_seconds), {MIN_TRIP_SECONDS}), {MAX_TRIP_SECONDS})"
    )
    return predictions.select(*trips.columns, seconds.alias("predicted_seconds"))


def _with_baseline_duration(trips: DataFrame) -> DataFrame:
    """Add the derived factor columns and the baseline prediction, ``log_seconds``."""
    log_miles = f"ln(if({HAS_VALID_DISTANCE}, trip_distance, {_DEFAULT_MILES}) + {_OVERHEAD_MILES})"
    return trips.selectExpr(
        "*",
        f"floor({log_miles} * 4) AS distance_band",
        "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0) AS hour_of_week",
        f"{log_miles} + ln({_DEFAULT_SECONDS_PER_MILE}) AS log_seconds",
    )


def _fit(trips: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Estimate each level's effect as the smoothed mean residual of its trips."""
    columns = dict.fromkeys(column for factor in factors for column in factor)
    residuals = trips.groupBy(*columns).agg(
        count("*").alias("rides"), expr("sum(ln(seconds) - log_seconds) AS error")
    )
    effects = []
    for i, factor in enumerate(factors):
        level_window = Window.partitionBy(*factor)
        effect_col = f"effect_{i}"
        mean = F.sum("error").over(level_window) / (
            F.sum("rides").over(level_window) + _PRIOR_RIDES
        )
        residuals = residuals.withColumn(
            effect_col, when(_level(factor).isNotNull(), mean).otherwise(0)
        )
        residuals = residuals.withColumn("error", expr(f"error - rides * {effect_col}"))
        effects.append(
            struct(_level(factor).alias("level"), col(effect_col).alias("effect"))
        )
    return residuals.select(inline(array(*effects))).dropna().dropDuplicates(["level"])


def _apply(trips: DataFrame, model: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    can_broadcast = fits_broadcast(model)
    for factor in factors:
        trips = (
            join_lookup(
                trips.withColumn("level", _level(factor)),
                model,
                ["level"],
                small=can_broadcast,
            )
            .withColumn("log_seconds", expr("log_seconds + coalesce(effect, 0)"))
            .drop("level", "effect")
        )
    return trips


def _level(factor: Factor) -> Column:
    """Build the join key for a trip's factor level; null if any of the factor's columns is null."""
    return expr(
        " || ',' || ".join(f"'{column}=' || STRING({column})" for column in factor)
    )
