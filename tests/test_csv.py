"""Test ingestion of trip and zone CSV files. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
from collections import Counter
from datetime import date
from io import StringIO

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailhouse import Month
from hailhouse.jobs import zones
from hailhouse.jobs.reconciliation import reconcile
from hailhouse.jobs.refined import build_marts
from hailhouse.jobs.trusted import load_trips, rebuild_months
from hailhouse.operators.marts import MONTH_MART
from hailhouse.operators.zones import parse_zone_lines
from tests.builders import make_df, land, local, make_line_rows
from tests.compare import to_multiset

HEADER = "VendorID, lpep_pickup_datetime ,fare_amount"
LINES = [
    HEADER,
    "1,2018-09-01 10:00:00,9.5",
    "",
    HEADER,
    "1,2018-09",
    "x,2018-02-30 10:00:00, 7 ",
]
ZONE_IDS = st.integers(-(2**31), 2**31 - 1)
ZONE_TEXTS = st.text(' ",\\#\tNa港', max_size=6)


@pytest.fixture
def folder(tmp_path) -> str:
    (tmp_path / "first file.csv").write_text("\r\n".join(LINES))
    (tmp_path / "second.csv.gz").write_bytes(
        gzip.compress(b"fare_amount,note,vendorid\n3,hi,2\n")
    )
    return str(tmp_path)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(records=st.lists(st.tuples(ZONE_IDS, *[ZONE_TEXTS] * 3), min_size=20))
def test_zone_records_round_trip_through_csv(spark, records):
    buffer = StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = make_line_rows(
        date(2020, 1, 1), lines=["header", *buffer.getvalue().split("\n")]
    )

    expected = [
        (zone_id, *(text or None for text in texts)) for zone_id, *texts in records
    ]
    assert to_multiset(
        parse_zone_lines(make_df(spark, "zone_csv_lines", lines))
    ) == Counter(expected * 2)


def test_zone_loads_are_partitioned_by_load_month(lake):
    path = local(lake.raw.zone_path)
    path.parent.mkdir(parents=True)
    path.write_text(
        'id,borough,zone,service\n1,North,"Old ""Town"", East",Inner\nx,South\n'
    )
    for month, mode in [(1, "append"), (2, "overwrite")] * 2:
        zones.load_zone_file(lake, date(2021, month, 15), mode)

    assert to_multiset(lake.zone_table().read(), "month", "location_id", "zone") == {
        (1, 1, 'Old "Town", East'): 2,
        (1, None, None): 2,
        (2, 1, 'Old "Town", East'): 1,
        (2, None, None): 1,
    }
    assert to_multiset(zones.read_current_zones(lake), "location_id", "borough") == {
        (1, "North"): 1
    }


def test_zone_snapshot_overwrites_only_its_month_partition(spark, lake):
    snapshots = {
        date(2019, 1, 10): ["1,North", "2,South"],
        date(2019, 3, 10): ["1,West", "2,South"],
        date(2019, 3, 20): ["1,East"],
        date(2019, 6, 10): [],
    }
    for load_date, lines in snapshots.items():
        rows = make_line_rows(load_date, lines=["header", *lines])
        zones.write_snapshots(lake, make_df(spark, "zone_csv_lines", rows))

    def read_boroughs(year: int, month: int) -> set[str]:
        return set(
            to_multiset(zones.read_snapshot_as_of(lake, Month(year, month)), "borough")
        )

    assert read_boroughs(2018, 12) == read_boroughs(2019, 6) == set()
    assert read_boroughs(2019, 2) == {"North", "South"}
    assert read_boroughs(2019, 5) == {"East"}
