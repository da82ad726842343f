"""Test the demand and route reports on densely clustered trips against brute-force results."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from hailhouse.operators import demand, quality, routes
from tests.builders import trip, make_trusted_trips, make_zone_lookup
from tests.compare import to_multiset


def test_peak_concurrency_handles_ties_and_minute_and_day_boundaries(spark):
    rng = random.Random(1)
    midnight = datetime(2019, 3, 10)
    rides = [
        (
            midnight
            + timedelta(days=rng.randrange(3), seconds=20 * rng.randint(-9, 9)),
            rng.choice([0.5, 20, 40, 60, 180, 86_380, 86_400]),
        )
        for _ in range(400)
    ]
    peaks = {}
    for ts in sorted({start for start, _ in rides}):
        n_active = sum(
            0 <= (ts - start).total_seconds() < seconds for start, seconds in rides
        )
        if n_active > peaks.get(ts.date(), (0,))[0]:
            peaks[ts.date()] = (n_active, ts)

    actual_df = demand.compute_peak_concurrent_trips(
        make_trusted_trips(spark, green=[trip(*ride) for ride in rides])
    )
    assert to_multiset(actual_df) == {
        ("Green", day, *peak): 1 for day, peak in peaks.items()
    }


def test_duration_percentiles_use_nearest_rank(spark):
    rng, durations = random.Random(2), {}
    for n_trips in range(1, 23):
        durations[n_trips, 1] = sorted(rng.randint(60, 75) for _ in range(n_trips))
    rows = [
        trip(seconds=s + 0.9, route=route)
        for route in durations
        for s in durations[route]
    ]

    def get_decile(seconds: list[int], decile: int) -> int:
        return seconds[math.ceil(len(seconds) * decile / 10) - 1]

    assert set(
        to_multiset(
            routes.compute_duration_percentiles(make_trusted_trips(spark, yellow=rows))
        )
    ) == {
        (*route, len(seconds), get_decile(seconds, 5), get_decile(seconds, 9))
        for route, seconds in durations.items()
    }


@pytest.mark.usefixtures("any_lookup_size")
def test_zone_join_preserves_one_row_per_trip(spark):
    rows = [trip(route=(1, 1))] * 300 + [trip(route=(None, 2)), trip(route=(2, 99))]
    zones_df = make_zone_lookup(spark, {1: "North", 2: "South"})
    enriched_df = demand.with_zones(make_trusted_trips(spark, green=rows), zones_df)
    assert to_multiset(enriched_df, "pickup_borough", "dropoff_borough") == {
        ("North", "North"): 300,
        (None, "South"): 1,
        ("South", None): 1,
    }


def test_reversal_cancels_one_charge_with_matching_trip_and_amount(spark):
    rows = [
        *[trip(total_amount=12.0)] * 3,
        trip(total_amount=-12.0, payment_type=4),
        trip(total_amount=-5.0),
        trip(total_amount=-12.0, vendorid=2),
        trip(total_amount=None),
    ]
    (summary,) = quality.aggregate_net_of_reversals(
        make_trusted_trips(spark, green=rows)
    ).collect()
    assert (
        summary.n_rows,
        summary.reversals,
        summary.cancelled,
        summary.net_trips,
    ) == (7, 3, 1, 3)
