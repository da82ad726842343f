"""Tests comparing the iterative zone graph algorithms with direct solutions on small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from hailhouse.operators.zone_graph import compute_shortest_paths, compute_pagerank
from hailhouse.plans import reports
from tests.builders import trip, make_trusted_trips, make_zone_lookup
from tests.compare import to_multiset, fetch_sql_rows


def assert_is_stationary(ranks_df, zone_ids: list[int], routes: list[tuple]) -> None:
    """Check arrival counts and compare PageRank scores with the exact stationary distribution."""
    zone_index = {zone: index for index, zone in enumerate(zone_ids)}
    n = len(zone_index)
    adjacency = np.zeros((n, n))
    for origin, target in routes:
        if origin in zone_index and target in zone_index:
            adjacency[zone_index[origin], zone_index[target]] += 1
    departures = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        adjacency, departures, out=np.full_like(adjacency, 1 / n), where=departures > 0
    )
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )

    rows = sorted(ranks_df.collect(), key=lambda row: zone_index[row.location_id])
    assert [row.arrivals for row in rows] == adjacency.sum(axis=0).tolist()
    assert [row.score for row in rows] == pytest.approx(expected_scores, rel=1e-7)


def floyd_warshall(edges: list[tuple]) -> dict[tuple, int]:
    """Compute all-pairs shortest paths by travel time in seconds, breaking ties by fewest hops."""
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    zone_index = {zone: index for index, zone in enumerate(zones)}
    cost = np.full((len(zones), len(zones)), np.inf)
    for origin, target, seconds in edges:
        cost[zone_index[origin], zone_index[target]] = seconds * 1000 + 1
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return {
        (zones[origin], zones[target], *divmod(int(cost[origin, target]), 1000)): 1
        for origin, target in np.argwhere(np.isfinite(cost))
        if origin != target
    }


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    zone_ids = [
        row[0] for row in fetch_sql_rows("SELECT locationid FROM zone_lookup", data_dir)
    ]
    routes = fetch_sql_rows(
        "SELECT pulocationid, dolocationid FROM reported_trips", data_dir
    )
    assert_is_stationary(reports.zone_flow_rank(spark, data_dir), zone_ids, routes)


def test_pagerank_converges_with_two_zone_cycle(spark):
    routes = [(1, 2), (2, 1), (3, 1), (3, 3), (3, 4), (3, 99), (None, 1)]
    trips_df = make_trusted_trips(spark, green=[trip(route=route) for route in routes])
    zones_df = make_zone_lookup(spark, dict.fromkeys(range(1, 6)))
    assert_is_stationary(
        compute_pagerank(trips_df, zones_df), list(range(1, 6)), routes
    )


def test_fastest_connections_match_floyd_warshall(spark, data_dir):
    expected = floyd_warshall(fetch_sql_rows("FROM observed_links", data_dir))
    assert to_multiset(reports.zone_fastest_connections(spark, data_dir)) == expected


@pytest.mark.usefixtures("any_lookup_size")
def test_finds_long_paths_and_breaks_ties_by_fewest_hops(spark):
    cycle_edges = [(zone, (zone + 1) % 15, 60) for zone in range(15)]
    edges = [*cycle_edges, (0, 3, 180), (2, 12, 601), (-5, 2**40, 70)]
    edges_df = spark.createDataFrame(
        edges, "origin bigint, target bigint, seconds bigint"
    )
    shortest_paths = to_multiset(compute_shortest_paths(edges_df))
    assert shortest_paths == floyd_warshall(edges)
    assert {(0, 3, 180, 1), (2, 12, 600, 10), (1, 0, 840, 14)} <= set(shortest_paths)
