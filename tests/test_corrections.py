"""Test file restatements and trip upserts after the source reissues data."""

from __future__ import annotations

import pytest

from hailhouse import Month
from hailhouse.jobs.corrections import (
    compare_file_versions,
    restate_files,
    upsert_trips,
)
from hailhouse.jobs.refined import build_marts, refresh_month_mart
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators import joins
from hailhouse.operators.marts import MONTH_MART
from hailhouse.plans import inputs
from hailhouse.plans.trusted import trusted_upsert_reissued_trips
from hailhouse.sources.trip_table import TripTable, IncompleteLoadError
from tests.builders import (
    list_data_files,
    land,
    make_reissue_archive,
    reissued_trip,
    corrupt_files,
    trip,
    write_data_dir,
)
from tests.compare import to_multiset

MAY = Month(2019, 5)
ORIGINAL_TRIPS = [
    trip("2019-01-05", total_amount=1.0),
    trip("2019-04-30", total_amount=2.0),
    trip("2019-03-31", file=MAY, total_amount=3.0),
    *[trip("2019-05-05", total_amount=4.0)] * 2,
    trip("2019-05-06", total_amount=5.0),
    trip(None, file=MAY, vendorid=None, total_amount=6.0),
]
REISSUED_MAY_TRIPS = [
    reissued_trip("2019-04-29", file=MAY, total_amount=20.0),
    reissued_trip("2019-05-05", total_amount=40.0),
    reissued_trip("2019-05-06", total_amount=5.0),
    reissued_trip(None, file=MAY, vendorid=None, total_amount=60.0),
]
RESTATED_TOTALS = {
    (1, 1.0): 1,
    (4, 2.0): 1,
    (4, 20.0): 1,
    (5, 40.0): 1,
    (5, 5.0): 1,
    (None, 60.0): 1,
}


@pytest.fixture
def table(lake) -> TripTable:
    land(lake, yellow=ORIGINAL_TRIPS)
    load_trips(lake, "yellow", "incremental")
    return lake.trip_table("yellow")


@pytest.fixture
def reissues(spark):
    return make_reissue_archive(spark, REISSUED_MAY_TRIPS)


@pytest.fixture
def joined_months(monkeypatch) -> dict[str, set]:
    """Record the join type and fact-side months of each lookup join, grouped by join strategy."""
    joins_by_strategy = {"broadcast": set(), "shuffled": set()}
    original_join = joins._join

    def record_join(facts, lookup, keys, how, nulls_match):
        strategy = "shuffled" if "_salt" in keys else "broadcast"
        joins_by_strategy[strategy].update(
            (how, month) for month in to_multiset(facts, "month")
        )
        return original_join(facts, lookup, keys, how, nulls_match)

    monkeypatch.setattr(joins, "_join", record_join)
    return joins_by_strategy


def read_totals(table: TripTable) -> dict:
    return to_multiset(table.read(), "month", "total_amount")


def test_file_versions_are_compared_on_common_columns(lake, reissues):
    land(lake, yellow=ORIGINAL_TRIPS)
    (diff,) = compare_file_versions(lake, reissues, "yellow").read().collect()
    assert (diff.rows_before, diff.rows_after) == (5, 4)
    assert (diff.unchanged, diff.corrected, diff.dropped, diff.added) == (1, 2, 2, 1)


def test_restatement_replaces_file_rows_in_all_affected_partitions(
    lake, table, reissues
):
    january_files = list_data_files(f"{table.path}/year=2019/month=1")
    report_df = restate_files(lake, reissues, "yellow")

    row_changes = to_multiset(report_df, "month", "rows_removed", "rows_added")
    assert set(row_changes) == {(3, 1, 0), (4, 0, 1), (5, 3, 2), (None, 1, 1)}
    assert read_totals(table) == RESTATED_TOTALS
    assert list_data_files(f"{table.path}/year=2019/month=1") == january_files

    restate_files(lake, reissues, "yellow")
    assert load_trips(lake, "yellow", "incremental") == []
    assert read_totals(table) == RESTATED_TOTALS


def test_interrupted_restatement_blocks_reads_until_retried(
    lake, table, reissues, monkeypatch
):
    def replace_one_month_and_fail(self, df, _months):
        original_replace(self, df.where("month = 4"))
        raise ConnectionError("the cluster is gone")

    original_replace = TripTable.replace_months
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TripTable, "replace_months", replace_one_month_and_fail)
        restate_files(lake, reissues, "yellow")

    with pytest.raises(IncompleteLoadError):
        table.read()
    restate_files(lake, reissues, "yellow")
    assert read_totals(table) == RESTATED_TOTALS


def test_files_can_be_restated_after_overwrite_load(lake, reissues):
    land(lake, yellow=ORIGINAL_TRIPS)
    load_trips(lake, "yellow", "overwrite")
    restate_files(lake, reissues, "yellow")
    assert read_totals(lake.trip_table("yellow")) == RESTATED_TOTALS


@pytest.mark.parametrize("correct", [restate_files, upsert_trips])
def test_correction_does_not_read_unaffected_partitions(lake, table, reissues, correct):
    corrupt_files(table.month_path(Month(2019, 1)))
    correct(lake, reissues, "yellow")
    assert to_multiset(table.read_as_stored([MAY]), "total_amount") == {40.0: 1, 5.0: 1}


def test_loading_previously_upserted_file_does_not_duplicate_rows(spark, lake, table):
    june_trips = [
        reissued_trip("2019-06-05", total_amount=7.0),
        reissued_trip("2019-01-31", file=(2019, 6)),
    ]
    upsert_trips(lake, make_reissue_archive(spark, june_trips), "yellow")
    upserted_totals = read_totals(table)
    inputs.land(
        lake,
        make_reissue_archive(
            spark, [*june_trips, reissued_trip("2019-06-06", total_amount=8.0)]
        ),
    )
    assert load_trips(lake, "yellow", "incremental") == [(2019, 6)]
    assert read_totals(table) == {**upserted_totals, (6, 8.0): 1}


def test_refresh_preserves_corrections_and_skips_loaded_files(lake, table, reissues):
    restate_files(lake, reissues, "yellow")
    load_trips(lake, "green")
    build_marts(lake, [2019], [MONTH_MART])
    corrupt_files(f"{lake.root}/raw")
    land(lake, yellow=[trip("2019-06-05")])
    for years in ([2019], [2019, 2020]):
        refresh_month_mart(lake, years=years)
        counts = to_multiset(lake.mart(MONTH_MART).read(), "month", "count")
        assert set(counts) == {(1, 1), (4, 2), (5, 2), (6, 1)}


@pytest.mark.usefixtures("any_lookup_size")
def test_upsert_replaces_by_key_and_preserves_unmatched_rows(lake, table, reissues):
    march_files = list_data_files(f"{table.path}/year=2019/month=3")
    expected_totals = RESTATED_TOTALS | {(3, 3.0): 1}

    assert to_multiset(upsert_trips(lake, reissues, "yellow"), "action") == {
        "replaced": 3,
        "inserted": 1,
    }
    assert read_totals(table) == expected_totals
    assert list_data_files(f"{table.path}/year=2019/month=3") == march_files

    assert to_multiset(upsert_trips(lake, reissues, "yellow"), "action") == {
        "replaced": 4
    }
    assert read_totals(table) == expected_totals


def test_large_upsert_does_not_shuffle_month_with_few_late_trips(
    spark, tmp_path, monkeypatch, joined_months
):
    april_trips = [trip("2019-04-30", seconds) for seconds in range(200)]
    may_trips = [trip("2019-05-05", seconds) for seconds in (1, 2, 3)]
    may_updates = [
        reissued_trip("2019-05-05", seconds, total_amount=40.0) for seconds in (2, 3, 4)
    ] * 50
    late_trips = [
        reissued_trip("2019-04-30", seconds, MAY, total_amount=20.0)
        for seconds in (1, 1, None)
    ]
    input_dir = write_data_dir(
        tmp_path,
        yellow_trips=april_trips + may_trips,
        yellow_reissues=may_updates + late_trips,
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)

    assert to_multiset(
        trusted_upsert_reissued_trips(spark, input_dir), "action", "total_amount"
    ) == {
        ("kept", 12.0): 200,
        ("replaced", 40.0): 100,
        ("inserted", 40.0): 50,
        ("replaced", 20.0): 2,
        ("inserted", 20.0): 1,
    }
    assert joined_months["shuffled"] == {("anti", 5), ("left", 5)}
    assert joined_months["broadcast"] == {("semi", 4), ("anti", 4), ("left", 4)}


@pytest.mark.usefixtures("any_lookup_size")
@pytest.mark.parametrize("n_corrected", [0, 1, 20])
def test_upsert_updates_any_fraction_of_partition(spark, lake, n_corrected):
    land(lake, yellow=[trip("2019-05-05", seconds) for seconds in range(20)])
    load_trips(lake, "yellow")
    updates = [
        reissued_trip("2019-05-05", seconds, total_amount=7.0)
        for seconds in range(n_corrected)
    ]

    actions_df = upsert_trips(lake, make_reissue_archive(spark, updates), "yellow")

    assert [row.action for row in actions_df.collect()] == ["replaced"] * n_corrected
    amounts = sorted(
        row.total_amount for row in lake.trip_table("yellow").read().collect()
    )
    assert amounts == [7.0] * n_corrected + [12.0] * (20 - n_corrected)
