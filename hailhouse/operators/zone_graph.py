"""Iterative graph algorithms with zones as nodes and routes as edges.

Trips are aggregated into edges once. Each pass then joins, aggregates and checkpoints, which
truncates the lineage and limits recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from hailhouse.frames import union_by_name
from hailhouse.operators.joins import fits_broadcast
from hailhouse.operators.routes import count_trips_by_route
from hailhouse.sources.scratch import checkpoint

_ITERATIONS_PER_PASS = 8

# Path cost packs seconds into the high bits and hop count into the low bits, so a single min()
# finds the shortest duration and breaks ties by fewest hops.
_COST_PER_SECOND = 2**24


def compute_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's ``arrivals`` and trip-weighted PageRank ``score``.

    With probability ``damping``, the random walk follows a random outgoing trip. Otherwise, and
    always from zones without departures, it teleports to a random zone. Iteration stops once the
    L1 change in scores over a pass is less than ``tolerance`` times the total score.
    """
    zone_ids = zones.select("location_id")
    routes = checkpoint(
        count_trips_by_route(trips)
        .toDF("location_id", "target", "trips")
        .join(zone_ids, "location_id", "semi")
        .join(zone_ids.toDF("target"), "target", "semi")
    )
    probability = (
        damping * col("trips") / F.sum("trips").over(Window.partitionBy("location_id"))
    )
    transitions = _materialize_edges(
        routes.select("location_id", "target", probability.alias("chance"))
    )

    # Scores only need normalizing at the end, and arrival counts are a good initial estimate.
    ranks = _sum_by_zone(
        zone_ids.selectExpr(
            "location_id", "0L AS arrivals", "1D AS score", "0D AS before"
        ),
        routes.selectExpr(
            "target AS location_id", "trips AS arrivals", "trips AS score"
        ),
        routes.selectExpr("location_id", "trips AS departures"),
    )
    while True:
        ranks = checkpoint(ranks)
        total, delta, teleport_score = ranks.selectExpr(
            "sum(score)",
            "sum(abs(score - before))",
            f"avg(score * if(departures > 0, {1 - damping}D, 1D))",
        ).first()
        if total is None or delta < tolerance * total:
            return ranks.select(
                "location_id", "arrivals", (col("score") / total).alias("score")
            )
        scores = _propagate_scores(
            ranks.select("location_id", "score"), transitions, teleport_score
        )
        ranks = _sum_by_zone(
            scores, ranks.drop("before").withColumnRenamed("score", "before")
        )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by ``seconds``, breaking ties by fewest hops (``links``).

    ``edges`` has ``origin``, ``target`` and positive ``seconds``. Each pass extends only the
    paths improved by the previous pass, until no path improves.
    """
    cost_expr = f"seconds * {_COST_PER_SECOND}L + 1 AS cost"
    paths = checkpoint(
        edges.selectExpr("origin", "target", cost_expr, "true AS improved")
    )
    outgoing_edges = _materialize_edges(
        paths.drop("improved").toDF("target", "next", "price")
    )
    # The join fans out, so repartition across all cores even when there are few paths.
    n_partitions = edges.sparkSession.sparkContext.defaultParallelism

    while not (frontier := paths.where("improved")).isEmpty():
        extended_paths = (
            frontier.repartition(n_partitions, "origin")
            .join(outgoing_edges, "target")
            .where("next <> origin")
            .selectExpr("origin", "next AS target", "cost + price AS cost")
        )
        paths = checkpoint(
            union_by_name([extended_paths, paths.withColumn("known", col("cost"))])
            .groupBy("origin", "target")
            .agg(
                F.min("cost").alias("cost"),
                expr("NOT min(cost) <=> min(known) AS improved"),
            )
        )
    return paths.selectExpr(
        "origin AS from_location_id",
        "target AS to_location_id",
        f"cost DIV {_COST_PER_SECOND} AS seconds",
        f"INT(cost % {_COST_PER_SECOND}) AS links",
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, teleport_score: float
) -> DataFrame:
    """Run one pass of PageRank iterations.

    Holding the teleport score constant within a pass does not change the converged result.
    """
    base_scores = scores.withColumn("score", lit(teleport_score))
    for _ in range(_ITERATIONS_PER_PASS):
        scored_edges = scores.join(transitions, "location_id")
        contributions = scored_edges.selectExpr(
            "target AS location_id", "score * chance AS score"
        )
        scores = _sum_by_zone(contributions, base_scores)
    return scores


def _sum_by_zone(*dfs: DataFrame) -> DataFrame:
    combined = union_by_name(dfs)
    sums = (
        F.sum(name).alias(name) for name in combined.columns if name != "location_id"
    )
    return combined.groupBy("location_id").agg(*sums)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Checkpoint the edges and add a broadcast hint if they are small enough."""
    edges = checkpoint(edges)
    return broadcast(edges) if fits_broadcast(edges) else edges
