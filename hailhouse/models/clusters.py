"""K-means clustering of pickup zones by their time-of-day demand profile."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    count,
    expr,
    lit,
    sqrt,
    zip_with,
)

from hailhouse.functions.labels import TIME_BUCKET_HOURS, TIME_BUCKETS
from hailhouse.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Try the default initialization first, then random restarts if it leaves a cluster empty.
_INIT_MODES = ("k-means||", *["random"] * 20)
_TOLERANCE = 1e-9


def zone_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``trips`` and ``profile`` for each zone with at least ``min_trips`` pickups.

    The profile is the fraction of the zone's trips in each three-hour bucket.
    """
    count_exprs = [
        f"count_if(hour DIV {TIME_BUCKET_HOURS} = {bucket})"
        for bucket in range(len(TIME_BUCKETS))
    ]
    return (
        trips.selectExpr(
            "pickup_location_id AS location_id", "hour(pickup_datetime) AS hour"
        )
        .dropna()
        .groupBy("location_id")
        .agg(
            count("*").alias("trips"),
            array(
                *(expr(f"{count_expr} / count(*)") for count_expr in count_exprs)
            ).alias("profile"),
        )
        .where(col("trips") >= min_trips)
    )


def cluster_zones(
    profiles: DataFrame, n_clusters: int = 4, max_iterations: int = 1_000
) -> DataFrame:
    """Return each zone's k-means ``cluster`` and its ``distance`` from the centroid.

    ``n_clusters`` is capped at the number of distinct profiles. Clusters are numbered from 0
    in order of their smallest zone id. Logs a warning if the model has not converged after
    ``max_iterations``.
    """
    profiles = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    distinct_profiles = checkpoint(
        profiles.groupBy("profile")
        .agg(count("*").alias("zones"), F.min("location_id").alias("first_id"))
        .sortWithinPartitions("first_id")
    ).withColumn("features", array_to_vector("profile"))
    n_distinct = distinct_profiles.count()
    if n_distinct == 0:
        return profiles.selectExpr(
            "location_id", "trips", "0 AS cluster", "0D AS distance"
        )

    model, cluster_order = _fit(
        distinct_profiles, min(n_clusters, n_distinct), max_iterations
    )
    if model.summary.numIter >= max_iterations:
        log.warning(
            "the zone clusters have not converged in %d iterations", max_iterations
        )
    centroids = lit([centroid.tolist() for centroid in model.clusterCenters()])
    squared_diffs = zip_with(
        "profile", centroids[col("prediction")], lambda a, b: (a - b) * (a - b)
    )
    return model.transform(profiles).select(
        "location_id",
        "trips",
        (array_position(lit(cluster_order), col("prediction")) - 1)
        .cast("int")
        .alias("cluster"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit(
    profiles: DataFrame, n_clusters: int, max_iterations: int
) -> tuple[KMeansModel, list[int]]:
    """Fit a model with no empty clusters; return it and its cluster ids sorted by minimum zone id."""
    for seed, init_mode in enumerate(_INIT_MODES):
        model = KMeans(
            k=max(n_clusters, 2),
            solver="row",
            initMode=init_mode,
            seed=seed,
            weightCol="zones",
            maxIter=max_iterations,
            tol=_TOLERANCE,
        ).fit(profiles)
        min_zone_ids = dict(
            model.transform(profiles).groupBy("prediction").min("first_id").collect()
        )
        if len(min_zone_ids) == n_clusters:
            return model, sorted(min_zone_ids, key=min_zone_ids.get)
    raise RuntimeError(f"no start gave {n_clusters} non-empty clusters")
