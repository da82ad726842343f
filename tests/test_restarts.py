"""Test which work a restarted job reuses from an interrupted run and which it recomputes."""

from __future__ import annotations

from contextlib import nullcontext
from uuid import uuid4

import pytest

from hailhouse import Lake, Month
from hailhouse.jobs.corrections import restate_files
from hailhouse.jobs.refined import SUMMARY, MartPublishError, build_marts
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators.marts import CORE_MARTS, MARTS, MONTH_MART
from hailhouse.sources.staged_trips import StagedTrips
from hailhouse.sources.storage import Storage
from hailhouse.sources.trip_table import TripTable
from tests.builders import make_archive, land, local, corrupt_files, trip
from tests.compare import to_multiset, count_rows_by_month

JANUARY, FEBRUARY, MARCH = (Month(2019, month) for month in (1, 2, 3))
TRIPS = [
    *[trip("2019-01-05")] * 2,
    trip(None, vendorid=None),
    trip("2019-02-05"),
    trip("2019-01-31", file=FEBRUARY),
]
EXPECTED_MONTH_COUNTS = {JANUARY: 3, FEBRUARY: 1, Month(None, None): 1}


def simulate_load_crash(lake: Lake, target_class: type, method_name: str) -> None:
    """Abort a load after the given method runs, skipping cleanup as a killed application would."""
    original_method = getattr(target_class, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise ConnectionError("the cluster is gone")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            Storage,
            "staging",
            lambda _, path: nullcontext(f"{path}/_staging-{uuid4().hex}"),
        )
        patch.setattr(target_class, method_name, call_then_fail)
        load_trips(lake, "green", "incremental")


@pytest.fixture
def landed(lake) -> Lake:
    land(lake, green=TRIPS)
    return lake


@pytest.fixture
def half_built(landed, monkeypatch) -> Lake:
    """Return a lake with no yellow trips and every core mart published except the month mart."""
    load_trips(landed, "green")
    load_trips(landed, "yellow")
    with monkeypatch.context() as patch, pytest.raises(MartPublishError):
        patch.setitem(MARTS, MONTH_MART, lambda metrics_df: 1 / 0)
        build_marts(landed)
    return landed


def test_load_interrupted_during_commit_resumes_without_rereading_raw_files(landed):
    simulate_load_crash(landed, TripTable, "append")
    corrupt_files(f"{landed.root}/raw")

    assert load_trips(landed, "green", "incremental") == [JANUARY, FEBRUARY]

    table = landed.trip_table("green")
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS
    assert len(list(local(table.path).glob("_staging-*"))) == 1


@pytest.mark.parametrize("step", [(StagedTrips, "write"), (Storage, "move_files")])
def test_staged_trips_are_not_reused_if_manifest_or_files_are_missing(landed, step):
    simulate_load_crash(landed, *step)
    corrupt_files(landed.trip_table("green").path, "_staging-*/*/*/*.parquet")
    load_trips(landed, "green", "incremental")
    assert count_rows_by_month(landed.trip_table("green")) == EXPECTED_MONTH_COUNTS


def test_staged_trips_are_not_reused_after_new_files_are_ingested(landed):
    simulate_load_crash(landed, TripTable, "append")
    land(landed, green=[trip("2019-03-05")])
    load_trips(landed, "green", "incremental")
    assert count_rows_by_month(landed.trip_table("green")) == EXPECTED_MONTH_COUNTS | {
        MARCH: 1
    }


def test_resumed_build_publishes_missing_marts_without_reading_trips(half_built):
    corrupt_files(half_built.trip_table("green").path)
    version_numbers = {
        name: version.number for name, version in build_marts(half_built).items()
    }
    assert version_numbers == dict.fromkeys(CORE_MARTS, 0)
    assert to_multiset(half_built.mart(MONTH_MART).read(), "month", "count") == {
        (1, 3): 1,
        (2, 1): 1,
    }


def test_interrupted_build_is_recomputed_after_restatement(spark, half_built):
    restate_files(half_built, make_archive(spark, green=[trip("2019-02-05")]), "green")
    build_marts(half_built)
    assert to_multiset(half_built.mart(MONTH_MART).read(), "month", "count") == {
        (1, 2): 1,
        (2, 1): 1,
    }


def test_interrupted_build_is_recomputed_for_different_years(half_built):
    build_marts(half_built, [2020])
    assert half_built.mart(MONTH_MART).read().isEmpty()


def test_completed_build_is_not_reused(half_built):
    build_marts(half_built)
    build_marts(half_built)
    assert all(
        half_built.mart(name).numbers() == [0, 1] for name in (SUMMARY, *CORE_MARTS)
    )
