"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from hailhouse.operators.sketches import build_monthly_sketches
from hailhouse.plans import inputs, reports
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Use the larger sample for these tests, because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in fetch_sql_rows("FROM exact_distinct_counts", data_dir)
    }
    rows = reports.approx_distinct_trips_and_routes(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_rows, *distinct_counts = exact_counts[row[:3]]
        assert row.n_rows == n_rows
        assert [row.distinct_trips, row.distinct_routes] == pytest.approx(
            distinct_counts, rel=0.05
        )


def test_serialized_sketch_size_is_bounded(spark, large_sample_dir):
    sketches_df = build_monthly_sketches(inputs.trips(spark, large_sample_dir))
    assert sketches_df.agg(F.max(length("trip_sketch"))).first()[0] < 20_000


def test_fare_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    fares_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows("FROM sorted_fares", data_dir)
    }
    rows = reports.approx_fare_percentiles(spark, data_dir).collect()
    assert len(rows) == len(fares_by_group)
    for row in rows:
        fares = fares_by_group[row.taxi_type, row.span]
        assert row.trips == len(fares)
        for quantile, fare in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert fare in fares
            assert bisect_left(fares, fare) <= (quantile + 0.002) * len(fares) + 1
            assert bisect_right(fares, fare) >= (quantile - 0.002) * len(fares) - 1
