"""Test source record deduplication on write and the shuffles it requires."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from hailhouse.jobs.corrections import write_distinct_trips
from hailhouse.operators import layout
from hailhouse.operators.changes import deduplicate_records
from hailhouse.operators.conform import to_trusted
from hailhouse.schemas import FILE_COLUMNS
from hailhouse.sources.monthly_table import MonthlyTable
from tests.builders import make_df, trip
from tests.compare import to_multiset
from tests.test_plans import count_plan_nodes

EDGE_CASE_TRIPS = [
    *[trip("2019-01-31", file=(2019, month)) for month in (3, 1, 2)],
    *[
        trip("2019-02-05", total_amount=amount)
        for amount in (0.0, -0.0, math.nan, math.nan, None)
    ],
    *[trip("2019-02-06", payment_type=code) for code in (1, 1.5)],
    *[trip(None, vendorid=None, route=(None, None))] * 2,
    trip("2088-01-01", file=(2019, 1)),
]


def to_sorted_strings(df: DataFrame) -> list[str]:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture
def small_tasks(set_option) -> None:
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "24000")


def test_deduplication_shuffles_once_without_sorting(spark, lake, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        MonthlyTable, "replace_months", lambda _, df, __: written_dfs.append(df)
    )
    write_distinct_trips(
        lake, make_df(spark, "yellow_trips", EDGE_CASE_TRIPS), "yellow"
    )
    (df,) = written_dfs
    assert count_plan_nodes(df, "Exchange") == 1
    assert count_plan_nodes(df, "Broadcast") == count_plan_nodes(df, "Sort") == 0
    assert int(df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "trips",
    [
        [],
        EDGE_CASE_TRIPS,
        EDGE_CASE_TRIPS + [trip("2019-01-31")] * 500,
        EDGE_CASE_TRIPS + [trip(None, total_amount=amount) for amount in range(500)],
        [trip()] * 500,
    ],
    ids=["empty", "odd", "hot record", "hot null key", "one record"],
)
def test_stored_records_match_group_by_deduplication(spark, lake, trips):
    raw_df = make_df(spark, "yellow_trips", trips)
    expected_df = to_trusted(
        deduplicate_records(raw_df), "yellow", [*FILE_COLUMNS, "copies"]
    )
    assert to_sorted_strings(
        write_distinct_trips(lake, raw_df, "yellow").read()
    ) == to_sorted_strings(expected_df)


def test_string_pickups_are_partitioned_by_parsed_value_and_deduplicated_by_raw_value(
    spark, lake
):
    pickups = ["2019-03-01 10:00:00", " 2019-03-01 10:00:00", "soon", "soon", None]
    raw_df = make_df(spark, "yellow_trips", [trip()])
    raw_df = raw_df.withColumn("TPEP_pickup_datetime", explode(lit(pickups)))
    stored_df = write_distinct_trips(lake, raw_df, "yellow").read()
    assert to_multiset(stored_df, "month", "copies") == {
        (3, 1): 2,
        (None, 2): 1,
        (None, 1): 1,
    }


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("n_rows, n_crowded", [(5_000, 0), (50_000, 10_000)])
def test_partition_size_is_bounded_regardless_of_table_size_or_skew(
    spark, n_rows, n_crowded
):
    """The null key exceeds the 1,000-row partition target only in the larger table."""
    df = spark.range(n_rows).selectExpr(
        "if(id % 5 = 0, NULL, id) AS key",
        "make_date(2019, least(id % 5, 2) + 1, 1) AS day",
    )
    repartitioned_df, hot_key_df = layout.repartition_by_month_and_key(
        df, col("day"), [col("key")]
    )
    row_counts = to_multiset(repartitioned_df.select(spark_partition_id(), "day"))
    assert len({partition_id for partition_id, _ in row_counts}) == len(row_counts)
    assert max(row_counts.values()) < 1_200 and row_counts.total() == n_rows - n_crowded
    assert [row.key for row in hot_key_df.collect()] == [None] * n_crowded
