"""Test the lake on non-local file systems, which have different rename and path semantics."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from hailhouse import Lake
from hailhouse.jobs.compaction import compact_months
from hailhouse.jobs.reconciliation import reconcile
from hailhouse.jobs.refined import build_marts
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators.marts import PASSENGER_MART
from hailhouse.sources.storage import SINGLE_WRITER_KEY, UnsafeCommitError
from tests.builders import land, trip
from tests.compare import to_multiset


def test_lake_supports_hadoop_viewfs(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.city.link./lake", tmp_path.as_uri())
    lake = Lake(spark, "viewfs://city/lake")
    for period in ((2019, 1), (2019, 2)):
        land(
            lake,
            green=[trip(file=period), trip(file=(2020, period[1]))],
            yellow=[trip(file=period)],
        )
        for dataset in ("green", "yellow"):
            load_trips(lake, dataset, "incremental")
        build_marts(lake)

    assert compact_months(lake, "green") == [(2019, 1)]
    assert (
        len(
            to_multiset(
                lake.trip_table("green").read_as_stored(), "file_year", "file_month"
            )
        )
        == 4
    )
    assert to_multiset(reconcile(lake), "trusted_rows") == {4: 1, 2: 1}
    mart_df = spark.read.parquet(*lake.mart(PASSENGER_MART).manifest())
    assert to_multiset(mart_df) == {(4, "Green"): 1, (2, "Yellow"): 1}


class FakeObjectStore:
    """Local file system wrapper that reports the s3a scheme to simulate an object store."""

    def __init__(self, files) -> None:
        self._files = files
        self.resolvePath = Mock(
            **{"return_value.toUri.return_value.getScheme.return_value": "s3a"}
        )

    def __getattr__(self, name: str):
        return getattr(self._files, name)


def test_publish_to_object_store_requires_single_writer_setting(
    spark, lake, set_option
):
    lake.storage._files = FakeObjectStore(lake.storage._files)
    report = lake.mart("report")
    with pytest.raises(UnsafeCommitError, match=SINGLE_WRITER_KEY):
        report.publish(spark.range(1))
    assert report.numbers() == []
    set_option(SINGLE_WRITER_KEY, "true")
    assert report.publish(spark.range(1)).number == 0
