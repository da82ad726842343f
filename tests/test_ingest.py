"""Test ingestion of source files into the raw zone."""

from __future__ import annotations

import logging

import pyarrow.parquet as pq
import pytest

from hailhouse import Month
from hailhouse.jobs.ingest import ingest, ingest_available, ingest_requested
from hailhouse.sources.feeds import ArchiveFeed, FolderFeed
from tests.builders import (
    make_archive,
    list_data_files,
    make_df,
    local,
    make_reissue_archive,
    reissued_trip,
    trip,
    write_source_file,
)
from tests.compare import to_multiset

JANUARY, FEBRUARY, MARCH = (Month(2020, month) for month in (1, 2, 3))
TRIPS = [
    trip("2020-01-05"),
    trip("2020-01-05"),
    trip(None, file=JANUARY),
    trip("2020-03-05"),
]


def statuses(results) -> list[str]:
    return [result.status for result in results]


def count_landed_rows(lake, dataset="green") -> dict:
    (raw_df,) = lake.raw.trip_files(dataset)
    return to_multiset(raw_df, "file_year", "file_month")


def test_ingest_defaults_to_first_two_months_of_2020(spark, lake):
    results = ingest(lake, make_archive(spark, green=TRIPS), "green")
    assert [(result.raw_key, result.status) for result in results] == [
        ("raw/green_taxi/trip_2020_01.parquet", "copied"),
        ("raw/green_taxi/trip_2020_02.parquet", "absent"),
    ]


def test_ingest_continues_after_missing_month(spark, lake):
    results = ingest(lake, make_archive(spark, green=TRIPS), "green", "2020", "1-3")
    assert statuses(results) == ["copied", "absent", "copied"]
    assert count_landed_rows(lake) == {JANUARY: 3, MARCH: 1}


@pytest.mark.parametrize(
    "arguments",
    [
        ("Green",),
        ("all",),
        ("green", "20"),
        ("green", "2020\n"),
        *(
            ("green", "2020", interval)
            for interval in ("5-3", "0-2", "1-13", "7", " 1-2")
        ),
    ],
)
def test_invalid_arguments_are_rejected_before_copying(spark, lake, arguments):
    with pytest.raises(ValueError):
        ingest(lake, make_archive(spark, green=TRIPS), *arguments)
    assert not list(local(lake.root).iterdir())


def test_ingested_file_is_never_overwritten(spark, lake, caplog):
    ingest(lake, make_archive(spark, yellow=TRIPS), "yellow")
    files_before = list_data_files(lake.raw.path("yellow", JANUARY))

    reissued_source = make_reissue_archive(
        spark, [reissued_trip("2020-01-09"), reissued_trip("2020-02-09")]
    )
    with caplog.at_level(logging.WARNING):
        results = ingest(lake, reissued_source, "yellow")

    assert statuses(results) == ["skipped", "copied"]
    assert "trip_2020_01.parquet" in caplog.text
    assert list_data_files(lake.raw.path("yellow", JANUARY)) == files_before
    raw_dfs = lake.raw.trip_files("yellow")
    assert [dict(df.dtypes)["payment_type"] for df in raw_dfs] == ["double", "string"]


def test_ingest_preserves_source_schema_and_values(spark, lake, tmp_path):
    source_path = tmp_path / "trip data" / "green_tripdata_2020-01.parquet"
    write_source_file(source_path, "green_trips", TRIPS)
    for invalid_name in (
        "green_tripdata_2020-2.parquet",
        "green_tripdata_2020-02.parquet.tmp",
    ):
        write_source_file(source_path.with_name(invalid_name), "green_trips", TRIPS)

    results = ingest(lake, FolderFeed(spark, str(tmp_path)), "green")

    assert statuses(results) == ["copied", "absent"]
    assert pq.read_table(local(lake.raw.path("green", JANUARY))).equals(
        pq.read_table(source_path)
    )


def test_missing_source_directory_raises(spark, lake, tmp_path):
    source = FolderFeed(spark, str(tmp_path / "unmounted"))
    for dataset in ("green", "zone_lookup"):
        with pytest.raises(FileNotFoundError):
            ingest(lake, source, dataset)


@pytest.mark.parametrize("lost_file", ["part-*.parquet", "_receipt.json"])
def test_incomplete_copy_is_reingested(spark, lake, lost_file):
    source = make_archive(spark, green=TRIPS)
    ingest(lake, source, "green")
    next(local(lake.raw.path("green", JANUARY)).glob(lost_file)).unlink()
    assert lake.raw.files("green") == []

    assert statuses(ingest(lake, source, "green")) == ["copied", "absent"]
    assert count_landed_rows(lake) == {JANUARY: 3}


def test_externally_written_files_count_as_ingested(spark, lake):
    write_source_file(local(lake.raw.path("green", JANUARY)), "green_trips", TRIPS[:1])
    spark.read.parquet(lake.raw.path("green", JANUARY)).write.parquet(
        lake.raw.path("green", MARCH)
    )

    assert ingest_available(lake, make_archive(spark, green=TRIPS), "green") == []
    assert count_landed_rows(lake) == {JANUARY: 1, MARCH: 1}


def test_zone_lookup_is_ingested_once_and_preserves_line_order(spark, lake, caplog):
    def make_zone_feed(*lines) -> ArchiveFeed:
        return ArchiveFeed(
            zone_lines=spark.createDataFrame(lines, "line_no bigint, line string")
        )

    first_feed = make_zone_feed((3, '2,"Süd, 港" '), (1, "header"), (2, ""))
    assert statuses(ingest(lake, ArchiveFeed(), "zone_lookup")) == ["absent"]
    assert statuses(
        ingest(lake, first_feed, "zone_lookup", "no year", "no months")
    ) == ["copied"]
    with caplog.at_level(logging.WARNING):
        assert statuses(ingest(lake, make_zone_feed((1, "newer")), "zone_lookup")) == [
            "skipped"
        ]

    assert "zone_lookup.csv" in caplog.text
    assert local(lake.raw.zone_path).read_text("utf-8") == 'header\n\n2,"Süd, 港" \n'


def test_overlapping_requests_ingest_each_file_once(spark, lake):
    requests = [
        (1, "green", None, None),
        (2, "green", "2020", "1-3"),
        (3, "green", "2020", "9-4"),
        (4, "zone_lookup", None, None),
    ]
    source = make_archive(spark, green=TRIPS)
    results = ingest_requested(
        lake, source, make_df(spark, "ingest_requests", requests)
    )
    assert [(result.file_month, result.status) for result in results] == [
        (1, "copied"),
        (2, "absent"),
        (3, "copied"),
        (None, "absent"),
    ]
    assert count_landed_rows(lake) == {JANUARY: 3, MARCH: 1}
