"""Test building, refreshing, registering and reconciling the marts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hailhouse import Lake, Month
from hailhouse.jobs import refined
from hailhouse.jobs.reconciliation import ReconciliationError, reconcile
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators import marts
from hailhouse.operators.marts import (
    MONTH_MART,
    PASSENGER_MART,
    PAYMENT_MART,
    SPAN_MART,
)
from tests.builders import land, local, corrupt_files, trip
from tests.compare import to_multiset

GREEN = [
    trip("2019-01-05 23:00"),
    trip("2020-01-05 01:00", payment_type=0),
    trip("2018-06-01"),
]
YELLOW = [
    trip("2019-12-05 12:00", payment_type=6),
    trip("2019-02-05", payment_type=None),
]


@pytest.fixture
def loaded(lake) -> Lake:
    land(lake, green=GREEN, yellow=YELLOW)
    load_trips(lake, "green")
    load_trips(lake, "yellow")
    return lake


def month_counts(lake: Lake) -> set:
    return set(to_multiset(lake.mart(MONTH_MART).read(), "taxi_type", "month", "count"))


def read_published_values(lake: Lake, mart_name: str, column: str) -> list:
    tables = [pq.read_table(local(path)) for path in lake.mart(mart_name).manifest()]
    return [value for table in tables for value in table[column].to_pylist()]


def test_build_reads_only_selected_years(loaded):
    corrupt_files(f"{loaded.trip_table('green').path}/year=2019")
    corrupt_files(f"{loaded.trip_table('yellow').path}/year=2019")

    refined.build_marts(loaded, [2018, 2020])

    assert to_multiset(loaded.mart(PASSENGER_MART).read()) == {
        (2, "Green"): 1,
        (0, "Yellow"): 1,
    }
    assert month_counts(loaded) == {("Green", 1, 1), ("Green", 6, 1)}


def test_published_marts_are_sorted_and_do_not_merge_unlabelled_codes(loaded):
    refined.build_marts(loaded)
    assert read_published_values(loaded, SPAN_MART, "timeslot") == [
        "00",
        "00",
        "12",
        "21",
    ]
    assert read_published_values(loaded, MONTH_MART, "month") == [1, 2, 12]
    assert to_multiset(loaded.mart(PAYMENT_MART).read()) == {
        ("Credit card", 1): 1,
        (None, 1): 2,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int32_count_overflow_fails_only_affected_mart(spark, lake, set_option, ansi):
    set_option("spark.sql.ansi.enabled", ansi)
    metrics_df = spark.createDataFrame(
        [("Green", 1, 1, 0, 2**31 - 1), ("Yellow", 1, 1, 0, 1)],
        "taxi_type string, payment_code int, month int, hour int, trips bigint",
    )
    with pytest.raises(
        refined.MartPublishError, match="does not fit 32 bits"
    ) as exc_info:
        refined.publish_marts(lake, metrics_df)

    assert list(exc_info.value.failures) == [PAYMENT_MART]
    assert [lake.mart(name).numbers() for name in marts.CORE_MARTS] == [
        [],
        [0],
        [0],
        [0],
    ]


def test_unknown_mart_raises(lake):
    with pytest.raises(ValueError, match="unknown marts"):
        refined.build_marts(lake, names=["tips"])


def test_backfill_leaves_other_years_unchanged(loaded):
    refined.backfill_years(loaded, loaded.trips(), [2018, 2019])
    refined.backfill_years(loaded, loaded.trips(), [2019])
    tables = [refined.yearly_passenger_mart(loaded, year) for year in (2018, 2019)]
    assert [table.numbers() for table in tables] == [[0], [0, 1]]
    assert to_multiset(tables[0].read()) == {(1, "Green"): 1, (0, "Yellow"): 1}


def test_refresh_is_incremental_and_idempotent(lake):
    land(lake, green=GREEN)
    refined.refresh_month_mart(lake)
    corrupt_files(f"{lake.root}/raw")
    land(lake, green=[trip("2020-03-01"), trip("2020-01-31", file=(2020, 3))])

    version_numbers = [
        refined.refresh_month_mart(lake, [Month(2020, 3)]).number for _ in range(2)
    ]

    assert version_numbers == [1, 1]
    assert month_counts(lake) == {("Green", 1, 3), ("Green", 3, 1)}


def test_refresh_after_full_build_does_not_double_count(loaded):
    refined.build_marts(loaded, names=[MONTH_MART])
    counts_before = month_counts(loaded)
    refined.refresh_month_mart(loaded, [Month(2019, 1)])
    assert month_counts(loaded) == counts_before


def test_reconciliation_fails_on_duplicate_rows_and_mart_mismatch(loaded):
    refined.build_marts(loaded)
    reconciliation_df = reconcile(loaded).select(
        "taxi_type", "other_years", "no_payment_code"
    )
    assert set(to_multiset(reconciliation_df)) == {("Green", 1, 0), ("Yellow", 0, 1)}

    payment_mart = loaded.mart(PAYMENT_MART)
    payment_mart.publish(payment_mart.read().dropna())
    with pytest.raises(ReconciliationError, match="^payment_mart is 1, not 3$"):
        reconcile(loaded)

    load_trips(loaded, "yellow", "append")
    with pytest.raises(ReconciliationError, match="Yellow trusted_rows is 4, not 2"):
        reconcile(loaded)
