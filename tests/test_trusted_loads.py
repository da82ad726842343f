"""Tests for loading, rebuilding and compacting the trusted trip tables."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailhouse import Month
from hailhouse.jobs.compaction import compact_months
from hailhouse.jobs.ingest import ingest_available
from hailhouse.jobs.refined import build_marts
from hailhouse.jobs.trusted import load_trips, rebuild_months
from hailhouse.operators.conform import MissingColumnsError
from hailhouse.schemas import FILE_COLUMNS, GREEN
from hailhouse.sources.feeds import ArchiveFeed, FolderFeed
from hailhouse.sources.staged_trips import StagedTrips
from hailhouse.sources.trip_table import TripTable, IncompleteLoadError
from tests.builders import (
    make_arrow_table,
    list_data_files,
    make_df,
    land,
    local,
    corrupt_files,
    trip,
    make_trusted_trips,
)
from tests.compare import to_multiset, count_rows_by_month

JANUARY = Month(2019, 1)
FEBRUARY = Month(2019, 2)
NO_MONTH = Month(None, None)
FIRST_FILE = [trip("2019-01-05"), trip("2019-01-05"), trip(None)]
SECOND_FILE = [
    trip("2019-02-05"),
    trip("2019-01-31", file=FEBRUARY),
    trip(None, file=FEBRUARY),
]
EXPECTED_MONTH_COUNTS = {JANUARY: 3, FEBRUARY: 1, NO_MONTH: 2}


@pytest.fixture
def table(lake) -> TripTable:
    return lake.trip_table("green")


def test_load_writes_snappy_files_partitioned_by_pickup_month(lake, table):
    land(lake, green=FIRST_FILE + SECOND_FILE)
    assert load_trips(lake, "green") == [JANUARY, FEBRUARY]

    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS
    first_part, second_part = local(table.path).glob("year=2019/month=1/*.parquet")
    for footer in map(pq.read_metadata, (first_part, second_part)):
        assert footer.row_group(0).column(0).compression == "SNAPPY"
        assert footer.schema.names == [*GREEN.columns, *FILE_COLUMNS]
    assert not list(local(table.path).glob("_staging-*"))


@pytest.mark.parametrize(
    "mode, copies", [("overwrite", 1), ("incremental", 1), ("append", 2)]
)
def test_load_is_idempotent_except_in_append_mode(lake, table, mode, copies):
    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", mode)
    load_trips(lake, "green", mode)
    assert count_rows_by_month(table) == {JANUARY: 2 * copies, NO_MONTH: copies}


@pytest.mark.parametrize("mode", ["append", "incremental"])
def test_load_preserves_existing_data_files(lake, table, mode):
    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", mode)
    files_before = list_data_files(table.path)
    land(lake, green=SECOND_FILE)
    load_trips(lake, "green", mode)
    assert files_before.items() < list_data_files(table.path).items()


def test_incremental_load_reads_only_new_files(lake, table):
    land(lake, green=FIRST_FILE)
    assert load_trips(lake, "green", "incremental") == [JANUARY]
    land(lake, green=SECOND_FILE)
    assert load_trips(lake, "green", "incremental") == [FEBRUARY]
    assert load_trips(lake, "green", "incremental") == []
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS
    assert table.read().columns == list(table.columns)


@pytest.mark.parametrize("written", ["false", "month = 1", "true"])
def test_interrupted_load_blocks_reads_and_recovers_on_retry(
    lake, table, monkeypatch, written
):
    def append_then_fail(self, df):
        original_append(self, df.where(written))
        raise ConnectionError("the cluster is gone")

    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", "incremental")
    load_trips(lake, "yellow", "incremental")
    land(lake, green=SECOND_FILE)
    original_append = TripTable.append
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TripTable, "append", append_then_fail)
        load_trips(lake, "green", "incremental")

    with pytest.raises(IncompleteLoadError):
        build_marts(lake)
    null_partition_file = next(local(table.path).glob("year=__*/*/*.parquet"))
    assert load_trips(lake, "green", "incremental") == [FEBRUARY]
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS
    assert null_partition_file.exists() == (written != "true")


def test_load_ignores_uncommitted_output_from_killed_application(lake, table):
    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", "incremental")
    task_output_dir = local(table.path) / "_temporary/0/task_1_0001_m_000000"
    shutil.copytree(local(table.path) / "year=2019", task_output_dir / "year=2018")

    land(lake, green=SECOND_FILE)
    load_trips(lake, "green", "incremental")
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS


def test_incrementally_loaded_table_rejects_append(lake):
    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", "incremental")
    with pytest.raises(ValueError, match="incrementally"):
        load_trips(lake, "green", "append")


def test_load_rejects_non_empty_table_without_ledger(spark, lake, table):
    land(lake, green=FIRST_FILE)
    table.append(make_trusted_trips(spark, green=FIRST_FILE))
    with pytest.raises(ValueError, match="no ledger"):
        load_trips(lake, "green")


@pytest.mark.parametrize("first", ["overwrite", "append"])
def test_incremental_load_can_follow_overwrite_or_append(lake, table, first):
    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", first)
    land(lake, green=SECOND_FILE)
    assert load_trips(lake, "green", "incremental") == [FEBRUARY]
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS


@pytest.mark.parametrize("arguments", [("blue",), ("green", "merge")])
def test_unknown_taxi_type_or_load_mode_raises(lake, arguments):
    with pytest.raises(ValueError, match="unknown"):
        load_trips(lake, *arguments)


def test_load_fails_on_missing_source_column(spark, lake, table):
    incomplete_df = make_df(spark, "green_trips", FIRST_FILE).drop("pulocationid")
    ingest_available(lake, ArchiveFeed({"green": incomplete_df}), "green")
    with pytest.raises(MissingColumnsError, match="pulocationid"):
        load_trips(lake, "green", "incremental")
    assert count_rows_by_month(table) == {}


def test_load_normalizes_column_types_and_name_casing(spark, lake, table, tmp_path):
    baseline = make_arrow_table("green_trips", [trip(payment_type=2)]).drop_columns(
        list(FILE_COLUMNS)
    )
    type_overrides = {
        "ehail_fee": pa.null(),
        "vendorid": pa.int32(),
        "payment_type": pa.int64(),
        "passenger_count": pa.float32(),
        "fare_amount": pa.decimal128(9, 2),
        "lpep_pickup_datetime": pa.timestamp("ms", "UTC"),
    }
    columns = baseline.to_pydict() | {"fare_amount": [10]}
    schema = pa.schema(
        {
            field.name: type_overrides.get(field.name, field.type)
            for field in baseline.schema
        }
    )
    drifted = pa.table(columns, schema).rename_columns(
        [name.upper() for name in columns]
    )
    (tmp_path / "trip data").mkdir()
    for month, arrow_table in enumerate([baseline, drifted], start=1):
        pq.write_table(
            arrow_table, tmp_path / f"trip data/green_tripdata_2019-0{month}.parquet"
        )

    ingest_available(lake, FolderFeed(spark, str(tmp_path)), "green")
    load_trips(lake, "green")
    assert list(to_multiset(table.read()).values()) == [2]


def test_rebuild_overwrites_only_target_partitions(lake, table):
    land(lake, green=FIRST_FILE + SECOND_FILE)
    load_trips(lake, "green", "append")
    load_trips(lake, "green", "append")
    table.append(table.read_as_stored().where("month = 2").replace(2, 7, "month"))
    february_files = list_data_files(f"{table.path}/year=2019/month=2")

    rebuild_months(lake, "green", [JANUARY, Month(2019, 7)])

    assert count_rows_by_month(table) == {JANUARY: 3, FEBRUARY: 2, NO_MONTH: 4}
    assert list_data_files(f"{table.path}/year=2019/month=2") == february_files


def test_rebuild_reads_only_raw_files_with_rows_in_target_partitions(lake, table):
    land(lake, green=[*FIRST_FILE, *SECOND_FILE, trip("2019-03-05")])
    load_trips(lake, "green")
    corrupt_files(lake.raw.path("green", Month(2019, 3)))
    corrupt_files(table.month_path(JANUARY))
    rebuild_months(lake, "green", [JANUARY])
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS | {(2019, 3): 1}


def test_interrupted_rebuild_blocks_reads_and_recovers_on_retry(
    lake, table, monkeypatch
):
    land(lake, green=FIRST_FILE + SECOND_FILE)
    load_trips(lake, "green")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StagedTrips, "move_files", lambda self: 1 / 0)
        rebuild_months(lake, "green", [JANUARY])
    with pytest.raises(IncompleteLoadError):
        table.read()
    rebuild_months(lake, "green", [JANUARY])
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS


def test_rebuild_defers_unloaded_files_to_next_load(lake, table):
    land(lake, green=FIRST_FILE)
    load_trips(lake, "green", "incremental")
    land(lake, green=SECOND_FILE)
    rebuild_months(lake, "green", [JANUARY])
    load_trips(lake, "green", "incremental")
    assert count_rows_by_month(table) == EXPECTED_MONTH_COUNTS


def test_compaction_merges_small_files_and_preserves_rows(lake, table):
    for rows in (FIRST_FILE, SECOND_FILE):
        land(lake, green=rows)
        load_trips(lake, "green", "incremental")
    rows_before = sorted(map(str, table.read_as_stored().collect()))
    february_files = list_data_files(f"{table.path}/year=2019/month=2")

    assert set(compact_months(lake, "green")) == {JANUARY, NO_MONTH}

    assert len(list_data_files(table.path)) == 3
    assert list_data_files(f"{table.path}/year=2019/month=2") == february_files
    assert sorted(map(str, table.read_as_stored().collect())) == rows_before
    assert compact_months(lake, "green") == []
    assert load_trips(lake, "green", "incremental") == []
