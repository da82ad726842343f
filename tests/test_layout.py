"""Test output file sizing and the shuffles it requires."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from hailhouse.jobs.compaction import compact_months
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators import layout
from hailhouse.plans import inputs
from hailhouse.plans.expected import load_expected_sql
from hailhouse.sources.feeds import ArchiveFeed
from tests.builders import make_df, land, trip
from tests.compare import assert_matches_sql, to_multiset


def test_consolidating_out_of_period_trips_preserves_all_rows(spark, data_dir):
    trips_df = (
        inputs.create_trusted_lake(spark, data_dir, "green").trip_table("green").read()
    )
    assert_matches_sql(trips_df, load_expected_sql("trusted_green"), data_dir)


def test_out_of_period_trips_from_multiple_files_share_one_output_file(lake):
    file_months = [(2019, month) for month in range(1, 7)]
    land(
        lake, green=[trip("2002-12-31", file=file_month) for file_month in file_months]
    )
    min_file_bytes = min(raw_file.n_bytes for raw_file in lake.raw.units("green"))
    load_trips(lake, "green", target_bytes=min_file_bytes)
    assert to_multiset(layout.compute_file_stats(lake.trip_table("green").read())) == {
        (2002, 12, 6, 1, 6): 1
    }


def test_skewed_month_is_split_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = spark.range(200_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS fare",
        "2019 AS year",
        "if(id % 3 = 0, id % 12, 0) + 1 AS month",
    )
    counts_df = (
        layout.repartition_by_month(df)
        .groupBy(spark_partition_id())
        .agg(count_distinct("fare"))
    )
    assert max(n_rows for _partition_id, n_rows in counts_df.collect()) < 40_000


def test_month_under_target_size_is_one_file_despite_skew(spark):
    rows = [trip("2019-01-05")] * 5_000 + [
        trip(f"2019-0{month}-05") for month in range(2, 7)
    ]
    source = ArchiveFeed({"green": make_df(spark, "green_trips", rows).repartition(6)})
    lake = inputs.create_raw_lake(spark, source)
    load_trips(lake, "green")
    assert to_multiset(
        layout.compute_file_stats(lake.trip_table("green").read()), "n_files"
    ) == {1: 6}


def test_compaction_splits_large_month_by_target_size(spark, lake, sample_dir):
    table = lake.trip_table("yellow")
    table.append(
        inputs.trips(spark, sample_dir)
        .where("year = 2019 AND month = 1")
        .repartition(8)
    )
    n_rows = table.read().count()
    n_bytes = lake.storage.size(table.path)

    compact_months(lake, "yellow", target_bytes=int(n_bytes / 1.5))

    assert to_multiset(
        layout.compute_file_stats(table.read()), "n_rows", "n_files"
    ) == {(n_rows, 2): 1}


@pytest.mark.usefixtures("any_lookup_size")
def test_row_limit_minimizes_file_count_even_for_duplicate_rows(spark, lake):
    month_expr = (
        "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN 2 WHEN id = 9 THEN 3 END"
    )
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "0 AS fare",
        f"if({month_expr} IS NULL, NULL, 2019) AS year",
        f"{month_expr} AS month",
    )
    table = lake.monthly_table("sized", {"fare": "int"})
    repartitioned_df = layout.repartition_by_row_limit(df, 100)
    assert set(to_multiset(repartitioned_df.select(spark_partition_id()))) == set(
        range(11)
    )
    table.append(repartitioned_df)
    assert set(to_multiset(layout.compute_file_stats(table.read()))) == {
        (2019, 1, 700, 7, 100),
        (2019, 2, 200, 2, 100),
        (2019, 3, 1, 1, 1),
        (None, None, 99, 1, 99),
    }
