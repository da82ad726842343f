"""Tests for streaming jobs, including batch replay after a failure before the checkpoint commit."""

from __future__ import annotations

import os

import pytest

from hailhouse import Lake, Month
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators.marts import CORE_MARTS, MONTH_MART
from hailhouse.plans import inputs
from hailhouse.sources.feeds import ArchiveFeed
from hailhouse.sources.storage import Storage
from hailhouse.sources.trip_table import TripTable
from hailhouse.sources.versioned_table import VersionedTable
from hailhouse.streaming.files import TriggerConfig
from hailhouse.streaming.hourly_pickups import get_hourly_table, start_hourly_counts
from hailhouse.streaming.marts import start_mart_updates
from hailhouse.streaming.month_close import MonthClose
from hailhouse.streaming.repeats import get_deduplicated_table, start_deduplication
from hailhouse.streaming.trusted import start_trusted_load
from tests.builders import (
    list_data_files,
    make_df,
    land,
    local,
    make_reissue_archive,
    reissued_trip,
    trip,
    make_zone_lookup,
)
from tests.compare import to_multiset, count_rows_by_month

JANUARY_FILE = [*[trip("2019-01-05 10:00")] * 2, trip("2087-01-01", file=(2019, 1))]
FEBRUARY_FILE = [
    trip("2019-02-05 10:00"),
    trip("2019-01-05 10:00", file=(2019, 2)),
    trip(None, file=(2019, 2)),
]


def delete_last_batch_commit(lake: Lake) -> None:
    """Delete the latest commit from the lake's only checkpoint to force a replay of that batch."""
    last_commit = max(local(lake.root).glob("checkpoints/*/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def stream_with_replay(lake: Lake, start_query) -> None:
    for rows in (JANUARY_FILE, FEBRUARY_FILE):
        land(lake, green=rows)
        start_query().awaitTermination()
    delete_last_batch_commit(lake)
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == 1


def test_trusted_stream_writes_rows_exactly_once(lake):
    stream_with_replay(lake, lambda: start_trusted_load(lake, "green"))
    row_counts = count_rows_by_month(lake.trip_table("green"))
    assert row_counts == {(2019, 1): 3, (2019, 2): 1, (2087, 1): 1, (None, None): 1}


@pytest.mark.parametrize("step", [(TripTable, "note_batch"), (Storage, "move_files")])
def test_trusted_stream_recovers_partial_batch_on_restart(lake, monkeypatch, step):
    def fail_unless_january(self, *args):
        if not str(args[0]).endswith("2019/month=1"):
            raise ConnectionError("the cluster is gone")
        original_step(self, *args)

    land(lake, green=JANUARY_FILE + FEBRUARY_FILE)
    original_step = getattr(*step)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the cluster is gone"
    ):
        patch.setattr(*step, fail_unless_january)
        start_trusted_load(lake, "green").awaitTermination()
    start_trusted_load(lake, "green").awaitTermination()
    row_counts = count_rows_by_month(lake.trip_table("green"))
    assert row_counts == {(2019, 1): 3, (2019, 2): 1, (2087, 1): 1, (None, None): 1}


def test_new_file_with_old_modification_time_is_not_skipped(lake):
    land(lake, green=JANUARY_FILE)
    start_trusted_load(lake, "green").awaitTermination()
    land(lake, green=FEBRUARY_FILE)
    for part_file in local(lake.root).glob("raw/green_taxi/trip_2019_02.parquet/*"):
        os.utime(part_file, (1e9, 1e9))
    start_trusted_load(lake, "green").awaitTermination()
    assert lake.trip_table("green").read().count() == 6


def test_table_rejects_mixing_streaming_and_batch_loads(lake):
    land(lake, green=JANUARY_FILE, yellow=JANUARY_FILE)
    start_trusted_load(lake, "green").awaitTermination()
    load_trips(lake, "yellow")
    with pytest.raises(ValueError, match="fed by a stream"):
        load_trips(lake, "green")
    with pytest.raises(ValueError, match="fed by batch loads"):
        start_trusted_load(lake, "yellow")


def test_running_stream_processes_new_files_in_micro_batches(lake):
    query = start_trusted_load(
        lake, "green", TriggerConfig(every="0.1 seconds", max_files=1)
    )
    try:
        land(lake, green=JANUARY_FILE + FEBRUARY_FILE)
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.trip_table("green").read().count() == 6


def test_marts_get_one_version_per_batch(lake):
    stream_with_replay(lake, lambda: start_mart_updates(lake))
    assert [lake.mart(name).numbers() for name in CORE_MARTS] == [[0, 1]] * 4
    assert to_multiset(lake.mart(MONTH_MART).read(), "month", "count") == {
        (1, 3): 1,
        (2, 1): 1,
    }


def test_mart_stream_recovers_partially_committed_batch_on_restart(lake, monkeypatch):
    def fail_month_mart_commit(self, *args):
        if self.path.endswith(MONTH_MART):
            raise ConnectionError("the cluster is gone")
        return original_commit(self, *args)

    land(lake, green=JANUARY_FILE)
    original_commit = VersionedTable.commit
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the cluster is gone"
    ):
        patch.setattr(VersionedTable, "commit", fail_month_mart_commit)
        start_mart_updates(lake).awaitTermination()
    start_mart_updates(lake).awaitTermination()

    assert [lake.mart(name).numbers() for name in CORE_MARTS] == [[0]] * 4
    assert to_multiset(lake.mart(MONTH_MART).read(), "month", "count") == {(1, 2): 1}


def test_missing_checkpoint_raises(lake):
    stream_with_replay(lake, lambda: start_mart_updates(lake))
    (local(lake.root) / "checkpoints").rename(local(lake.root) / "mislaid")
    with pytest.raises(Exception, match="the checkpoint was lost"):
        start_mart_updates(lake).awaitTermination()


@pytest.mark.usefixtures("any_lookup_size")
def test_late_arriving_trips_update_earlier_hourly_counts(spark, lake):
    zones_df = make_zone_lookup(spark, {1: "North"})
    original_conf = spark.conf.getAll
    stream_with_replay(lake, lambda: start_hourly_counts(lake, zones_df))
    assert spark.conf.getAll == original_conf
    hourly_counts = to_multiset(
        get_hourly_table(lake).read(), "month", "borough", "trips"
    )
    assert hourly_counts == {(1, "North", 3): 1, (2, "North", 1): 1}


def test_deduplication_state_persists_across_restarts(lake):
    stream_with_replay(lake, lambda: start_deduplication(lake, "green"))
    row_counts = count_rows_by_month(get_deduplicated_table(lake, "green"))
    assert row_counts == {(2019, 1): 1, (2019, 2): 1, (2087, 1): 1, (None, None): 1}


def test_closed_month_is_immutable(lake):
    month_close = MonthClose(lake, "green")
    stream_with_replay(lake, month_close.start)
    assert month_close.closed().isEmpty()

    land(lake, green=[trip("2019-04-01"), trip("2019-01-09", file=(2019, 4))])
    month_close.start().awaitTermination()
    expected_closed = {(2019, 1, 3): 1, (2019, 2, 1): 1}
    assert to_multiset(month_close.closed()) == expected_closed
    files_before = list_data_files(lake.root)

    # The March file arrives out of order, after the April file has closed February.
    land(lake, green=[trip("2019-03-01"), trip("2019-02-28", file=(2019, 3))])
    month_close.start().awaitTermination()
    assert to_multiset(month_close.closed()) == expected_closed
    assert files_before.items() < list_data_files(lake.root).items()
    assert to_multiset(month_close.diverted(), "month", "reason") == {
        (None, "no_pickup"): 1,
        (1, "too_late"): 1,
        (2, "month_closed"): 1,
    }


def test_month_close_handles_one_part_file_per_batch_in_reverse_order(spark, lake):
    rows = [
        trip(f"2019-0{month}-05", file=(2019, file))
        for month in (1, 2)
        for file in (1, 2, 3)
    ]
    partitioned_df = make_df(spark, "green_trips", rows).repartitionByRange(
        2, "lpep_pickup_datetime"
    )
    inputs.land(lake, ArchiveFeed({"green": partitioned_df}))
    for age, part_file in enumerate(sorted(local(lake.root).glob("raw/*/*/*.parquet"))):
        os.utime(part_file, (1e9 - age, 1e9 - age))

    month_close = MonthClose(lake, "green")
    query = month_close.start(TriggerConfig(max_files=1))
    query.awaitTermination()
    assert query.lastProgress.batchId == 5
    assert set(to_multiset(month_close.status())) == {
        (2019, 1, 2, 1, True),
        (2019, 2, 3, 0, False),
    }
    assert to_multiset(month_close.diverted(), "reason", "file_month") == {
        ("too_late", 3): 1
    }


def test_schema_drift_does_not_block_running_stream(spark, lake):
    drifted_rows = [
        reissued_trip("2019-02-05", payment_type=text) for text in (" 1", "1.5", "CARD")
    ]
    land(lake, yellow=JANUARY_FILE)
    query = start_trusted_load(lake, "yellow", TriggerConfig(every="0.1 seconds"))
    try:
        inputs.land(lake, make_reissue_archive(spark, drifted_rows))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(lake.trip_table("yellow").read(), "payment_type") == {
        1: 4,
        None: 2,
    }
    (raw_df,) = lake.raw.trip_files("yellow", [Month(2019, 2)])
    assert set(to_multiset(raw_df, "payment_type")) == {" 1", "1.5", "CARD"}
