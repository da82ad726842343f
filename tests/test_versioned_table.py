"""Tests for atomic publishing and time travel on versioned tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from hailhouse.frames import run_concurrently
from hailhouse.jobs.registration import register_marts
from hailhouse.operators.changes import diff, build_change_log
from hailhouse.plans import snapshots
from hailhouse.plans.expected import load_expected_sql
from hailhouse.sources.versioned_table import (
    ColumnTypeChangeError,
    VersionNotFoundError,
    VersionConflictError,
    VersionedTable,
)
from tests.builders import list_data_files, local
from tests.compare import assert_matches_sql, to_multiset


@pytest.fixture
def table(lake) -> VersionedTable:
    return lake.mart("numbers")


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def read_manifest_ids(table: VersionedTable) -> list[int]:
    """Return the sorted IDs from the files in the manifest, as a non-Spark reader sees them."""
    arrow_tables = [pq.read_table(local(path)) for path in table.manifest()]
    return sorted(
        row_id
        for arrow_table in arrow_tables
        for row_id in arrow_table["id"].to_pylist()
    )


def test_publish_replaces_rows_and_retains_previous_version(spark, table):
    table.publish(spark.range(3))
    files_before = list_data_files(table.path)
    table.publish(spark.range(7, 9))

    assert collect_ids(table.read()) == read_manifest_ids(table) == [7, 8]
    assert collect_ids(table.read(0)) == [0, 1, 2]
    assert files_before.items() < list_data_files(table.path).items()


def test_reading_unknown_version_raises(spark, table):
    with pytest.raises(VersionNotFoundError):
        table.read()
    table.publish(spark.range(1))
    for version_number in (-1, 1):
        with pytest.raises(VersionNotFoundError):
            table.read(version_number)


def test_finds_version_as_of_timestamp(spark, table):
    timestamps = [datetime.now(timezone.utc)]
    for _ in range(2):
        table.publish(spark.range(1))
        timestamps.append(datetime.now(timezone.utc))

    assert [table.version_at(timestamp).number for timestamp in timestamps[1:]] == [
        0,
        1,
    ]
    with pytest.raises(VersionNotFoundError):
        table.version_at(timestamps[0])


def test_uncommitted_draft_is_invisible_and_consumes_no_version_number(spark, table):
    table.publish(spark.range(1))
    table.write_draft(spark.range(5, 9))
    assert collect_ids(table.read()) == read_manifest_ids(table) == [0]

    assert table.publish(spark.range(1, 2)).number == 1
    assert to_multiset(table.read_all()) == {(0, 0): 1, (1, 1): 1}


def test_concurrent_commits_get_distinct_versions(spark, table):
    drafts = [
        table.write_draft(spark.range(n, n + 1, numPartitions=1)) for n in range(8)
    ]
    versions = run_concurrently(spark, table.commit, drafts)

    assert (
        sorted(version.number for version in versions)
        == table.numbers()
        == list(range(8))
    )
    assert collect_ids(table.read_all()) == list(range(8))
    assert read_manifest_ids(table) == collect_ids(table.read())


def test_publish_from_stale_version_raises_conflict(spark, table):
    table.publish(spark.range(1))
    table.publish(spark.range(2), number=1)
    with pytest.raises(VersionConflictError):
        table.publish(spark.range(3), number=1)
    assert collect_ids(table.read()) == [0, 1]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.publish(spark.range(1))
    table.publish(spark.range(1).selectExpr("id", "'new' AS note"))
    with pytest.raises(ColumnTypeChangeError, match="id"):
        table.publish(spark.range(1).selectExpr("STRING(id) AS id"))
    assert table.numbers() == [0, 1]


def test_restore_creates_new_version_visible_to_all_readers(spark, lake, table):
    table.publish(spark.range(1), {"run": "good"})
    (name,) = register_marts(lake, ["numbers"])
    table.publish(spark.range(5))
    assert collect_ids(spark.table(str(name))) == [0, 1, 2, 3, 4]
    files_before = list_data_files(table.path)

    restored = table.restore(0)

    assert (restored.number, restored.notes) == (2, {"run": "good", "restored_from": 0})
    assert (
        collect_ids(table.read())
        == read_manifest_ids(table)
        == collect_ids(spark.table(str(name)))
        == [0]
    )
    assert list_data_files(table.path) == files_before


def test_diff_handles_duplicate_rows_and_nulls(spark):
    old_df = spark.createDataFrame(
        [(None, 1), (None, 1), ("a", 2)], "label string, n int"
    )
    new_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("a", 2), ("a", 2)], old_df.schema
    )
    assert to_multiset(diff(old_df, new_df)) == {
        ("removed", None, 1): 1,
        ("added", "a", 2): 2,
    }


def test_change_log_tracks_deleted_and_reinserted_records(spark):
    rows = [(0, "a", 1), (1, "a", 1), (3, "a", 1), (2, None, 5), (3, None, None)]
    versions_df = spark.createDataFrame(rows, "version int, key string, n int")
    assert set(to_multiset(build_change_log(versions_df, ["key"], "n", latest=3))) == {
        ("a", 0, "insert", None, 1),
        ("a", 2, "delete", 1, None),
        ("a", 3, "insert", None, 1),
        (None, 2, "insert", None, 5),
        (None, 3, "update", 5, None),
    }


def test_manifest_of_overwritten_mart_points_to_latest_version(spark, data_dir):
    snapshot_df = snapshots.snapshot_manifest_read(spark, data_dir)
    assert all(local(path).is_file() for path in to_multiset(snapshot_df, "data_file"))
    assert_matches_sql(
        snapshot_df.drop("data_file"),
        load_expected_sql("mart_trip_month_span"),
        data_dir,
    )
