"""Detect anomalous trips by comparing their fare, distance and duration with a peer group.

The three measures are compared on a log scale after removing the citywide hour-of-day effect.
A trip's peers are the other valid trips on its route, falling back to trips of similar distance
when the route has too few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, greatest, lit, zeroifnull

from hailhouse.functions.clock import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    duration_seconds,
)
from hailhouse.operators.joins import join_lookup
from hailhouse.operators.quality import HAS_VALID_DISTANCE, HAS_VALID_FARE
from hailhouse.schemas import ROUTE_KEY
from hailhouse.sources.scratch import checkpoint

ANOMALY_THRESHOLD = 5.0
MIN_PEERS = 5

# A reversal duplicates a trip with a negated fare, so abs() scores it like the original.
_MEASURES = {
    "fare": "abs(fare_amount)",
    "distance": "trip_distance",
    "duration": "seconds",
}

# Clamp values to these bounds so that zero and infinity get high but finite scores.
_LEAST, _MOST = 0.01, 1e9

# Shrink each group's variance towards a prior with this pseudo-count and standard deviation, so
# that a few near-identical trips do not make every other trip an outlier.
_PRIOR_PEERS, _PRIOR_SPREAD = 4, 0.2


def score_trips(trips: DataFrame) -> DataFrame:
    """Add each trip's duration (``seconds``), peer group type (``peers``) and anomaly scores.

    ``fare_z``, ``distance_z`` and ``duration_z`` are signed z-scores, null when no comparison is
    possible. ``score`` is the largest absolute z-score, and ``suspect`` names the corresponding
    measure if the score is at least ``ANOMALY_THRESHOLD``.
    """
    measures = _with_measures(trips)
    stats = checkpoint(
        measures.where("is_peer = 1")
        .groupBy(*ROUTE_KEY, "band", "hour")
        .agg(
            count("*").alias("n"),
            *(F.sum(name).alias(f"{name}_sum") for name in _MEASURES),
            *(expr(f"sum({name} * {name}) AS {name}_squares") for name in _MEASURES),
        )
    )
    effects = _hour_effects(stats)
    measures = measures.withColumns(
        {name: col(name) - effects[name] for name in _MEASURES}
    )
    for peer_type, keys in (("route", ROUTE_KEY), ("band", ["band"])):
        measures = join_lookup(
            measures, _peer_sums(stats, keys, effects, peer_type), keys
        )

    score_cols = [f"{name}_z" for name in _MEASURES]
    when_clauses = " ".join(
        f"WHEN abs({name}_z) = score THEN '{name}'" for name in _MEASURES
    )
    return (
        measures.selectExpr(
            "*",
            f"CASE WHEN route_sums.n - is_peer >= {MIN_PEERS} THEN 'route'"
            f" WHEN band_sums.n - is_peer >= {MIN_PEERS} THEN 'distance' END AS peers",
        )
        .selectExpr(
            "*",
            "CASE peers WHEN 'route' THEN route_sums WHEN 'distance' THEN band_sums END AS sums",
        )
        .selectExpr(*trips.columns, "seconds", "peers", *map(_z_score, _MEASURES))
        .withColumn("distance_z", expr("if(peers = 'route', distance_z, NULL)"))
        .withColumn("score", greatest(*map(F.abs, score_cols)))
        .withColumn(
            "suspect",
            expr(f"CASE WHEN score < {ANOMALY_THRESHOLD} THEN NULL {when_clauses} END"),
        )
    )


def _with_measures(trips: DataFrame) -> DataFrame:
    has_valid_duration = f"seconds BETWEEN {MIN_TRIP_SECONDS} AND {MAX_TRIP_SECONDS}"
    is_peer = f"{has_valid_duration} AND {HAS_VALID_DISTANCE} AND {HAS_VALID_FARE}"
    log_exprs = [
        f"if(isnan({value}) OR {value} IS NULL, NULL,"
        f" ln(least(greatest({value}, {_LEAST}D), {_MOST}D))) AS {name}"
        for name, value in _MEASURES.items()
    ]
    return (
        trips.withColumn("seconds", duration_seconds())
        .selectExpr("*", *log_exprs, f"if({is_peer}, 1, 0) AS is_peer")
        .selectExpr("*", "hour(pickup_datetime) AS hour", "floor(distance * 4) AS band")
    )


def _hour_effects(stats: DataFrame) -> dict[str, Column]:
    """Return, for each measure, the average deviation from the route mean at a row's ``hour``."""
    by_route = Window.partitionBy(*ROUTE_KEY)
    share = col("n") / F.sum("n").over(by_route)
    residuals = {
        name: col(f"{name}_sum") - share * F.sum(f"{name}_sum").over(by_route)
        for name in _MEASURES
    }
    means = (
        expr(f"sum({name}) / (sum(n) + {_PRIOR_PEERS}) AS {name}") for name in _MEASURES
    )
    by_hour = (
        stats.dropna(subset=ROUTE_KEY)
        .withColumns(residuals)
        .groupBy("hour")
        .agg(*means)
    )
    hourly = {row.hour: row for row in by_hour.collect()}

    def lookup_effect(name: str) -> Column:
        effects = lit(
            [hourly[hour][name] if hour in hourly else 0.0 for hour in range(24)]
        )
        return zeroifnull(get(effects, "hour"))

    return {name: lookup_effect(name) for name in _MEASURES}


def _peer_sums(
    stats: DataFrame, keys: Sequence[str], effects: dict[str, Column], peer_type: str
) -> DataFrame:
    """Return each peer group's count, sums and sums of squares, with hour effects removed."""
    agg_exprs = ["sum(n) AS n"]
    for name in _MEASURES:
        effect = f"{name}_effect"
        agg_exprs += [
            f"sum({name}_sum - n * {effect}) AS {name}_sum",
            f"sum({name}_squares - 2 * {effect} * {name}_sum + n * pow({effect}, 2))"
            f" AS {name}_squares",
        ]
    return (
        stats.withColumns(
            {f"{name}_effect": effect for name, effect in effects.items()}
        )
        .groupBy(*keys)
        .agg(expr(f"struct({', '.join(agg_exprs)}) AS {peer_type}_sums"))
    )


def _z_score(name: str) -> str:
    """Return SQL for a leave-one-out z-score, so that a trip cannot bias its own baseline."""
    n = "(sums.n - is_peer)"
    mean = f"((sums.{name}_sum - is_peer * {name}) / {n})"
    sum_sq_dev = (
        f"(sums.{name}_squares - is_peer * pow({name}, 2) - {n} * pow({mean}, 2))"
    )
    variance = f"({sum_sq_dev} + {_PRIOR_PEERS * _PRIOR_SPREAD**2}D) / ({n} - 1 + {_PRIOR_PEERS})"
    return f"({name} - {mean}) / sqrt({variance} * (1 + 1 / {n})) AS {name}_z"
