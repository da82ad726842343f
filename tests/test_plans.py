"""Test scans, shuffles and broadcasts in physical plans."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from hailhouse import Lake, Month
from hailhouse.frames import create_local_df
from hailhouse.jobs.trusted import read_partitioned_by_size
from hailhouse.months import files_through, in_months, months_between
from hailhouse.operators import joins, layout, marts
from hailhouse.operators.conform import to_trusted
from hailhouse.operators.demand import aggregate_daily_totals
from hailhouse.plans import inputs, predictions, reports, validation, zones
from hailhouse.schemas import FILE_COLUMNS
from hailhouse.sources.feeds import ArchiveFeed
from hailhouse.sources.staged_trips import staged_trips
from tests.builders import corrupt_files
from tests.compare import to_multiset


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(df: DataFrame, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", explain_plan(df), re.MULTILINE))


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df)))
    return set(re.findall(r"(?:[lt]pep_)?(\w+):", schemas))


@pytest.fixture(scope="module")
def trusted(spark, sample_dir) -> Lake:
    return inputs.create_trusted_lake(spark, sample_dir)


@pytest.mark.parametrize(
    "name, columns",
    [
        (marts.PAYMENT_MART, {"payment_type"}),
        (marts.PASSENGER_MART, set()),
        (marts.SPAN_MART, {"pickup_datetime"}),
        (marts.MONTH_MART, set()),
        (marts.RIDER_MART, {"passenger_count"}),
    ],
)
def test_mart_uses_one_pruned_scan_per_table_and_one_aggregation(
    trusted, name, columns
):
    mart_df = marts.MARTS[name](marts.to_trip_metrics(trusted.trips([2019, 2020])))
    assert get_scanned_columns(mart_df) == columns
    assert count_plan_nodes(mart_df, "Scan parquet") == 2
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[year#\d+ IN \(2019,2020\)", explain_plan(mart_df)
            )
        )
        == 2
    )
    assert explain_plan(mart_df).count("hashpartitioning") == 1
    assert "partial_sum" in explain_plan(mart_df)


@pytest.mark.parametrize("target_bytes", [5_000, layout.TARGET_FILE_BYTES])
def test_load_scans_each_raw_file_once_without_shuffle(spark, sample_dir, target_bytes):
    lake = inputs.create_raw_lake(
        spark, inputs.load_trip_archive(spark, sample_dir, "green")
    )
    raw_files = lake.raw.units("green")
    trips_df = read_partitioned_by_size(lake, "green", raw_files, target_bytes)
    assert count_plan_nodes(trips_df, "Scan parquet") == 1 and len(
        trips_df.inputFiles()
    ) == len(raw_files)
    assert count_plan_nodes(trips_df, "Exchange") == 0
    assert trips_df.rdd.getNumPartitions() == sum(
        -(-raw_file.n_bytes // target_bytes) for raw_file in raw_files
    )

    table = lake.trip_table("green")
    n_rows = trips_df.count()
    with staged_trips(table, trips_df) as staged:
        corrupt_files(f"{lake.root}/raw")
        assert 0 < staged.strays().count() < 0.05 * n_rows
        staged.commit()
    assert table.read().count() == n_rows


def test_single_and_multipart_raw_files_each_map_to_one_partition(spark, sample_dir):
    source_df = inputs.table(spark, sample_dir, "green_trips")
    multipart_df = source_df.where(files_through(2019, 3)).repartition(4)
    lake = inputs.create_raw_lake(spark, ArchiveFeed({"green": multipart_df}))
    inputs.land(lake, ArchiveFeed({"green": source_df}))
    raw_files = lake.raw.units("green")

    trips_df = read_partitioned_by_size(lake, "green", raw_files)

    assert count_plan_nodes(trips_df, "Scan parquet") == 3 + 1
    assert to_multiset(trips_df, *FILE_COLUMNS) == to_multiset(source_df, *FILE_COLUMNS)
    row_counts = to_multiset(trips_df.select(spark_partition_id(), *FILE_COLUMNS))
    assert (
        len(row_counts)
        == len({partition_id for partition_id, *_ in row_counts})
        == len(raw_files)
    )


def test_repartition_by_row_limit_scans_and_shuffles_once(spark, sample_dir):
    trips_df = to_trusted(inputs.table(spark, sample_dir, "yellow_trips"), "yellow")
    repartitioned_df = layout.repartition_by_row_limit(trips_df, 300)
    assert (
        count_plan_nodes(repartitioned_df, "Scan parquet")
        == count_plan_nodes(repartitioned_df, "Exchange")
        == 1
    )
    assert "yellow_trips.parquet" in explain_plan(repartitioned_df)


def test_netting_reversals_shuffles_only_refunded_charges(spark, sample_dir):
    net_df = validation.trips_net_of_reversals(spark, sample_dir)
    assert explain_plan(net_df).count("yellow_trips.parquet") == 1
    assert (
        count_plan_nodes(net_df, "BroadcastHashJoin") == 1
        and count_plan_nodes(net_df, "Exchange") == 2
    )
    assert "CASE WHEN refunded" in explain_plan(net_df)


def test_period_filter_prunes_other_partitions(spark, sample_dir):
    lake = inputs.create_trusted_lake(spark, sample_dir)
    period_filter = in_months(months_between(Month(2019, 12), Month(2020, 4)))
    expected = to_multiset(aggregate_daily_totals(lake.trips().where(period_filter)))
    for partition_glob in ("year=2019/month=[1-9]", "year=2020/month=12", "year=__*/*"):
        corrupt_files(lake.root, f"{partition_glob}/*.parquet")
    assert (
        to_multiset(aggregate_daily_totals(lake.trips().where(period_filter)))
        == expected
    )


@pytest.mark.parametrize(
    "query, n_columns",
    [
        (reports.borough_flows, 5),
        (reports.top_pickup_zones_by_span, 4),
        (reports.zone_year_over_year, 2),
        (reports.zone_daily_demand, 3),
        (reports.peak_trips_under_way, 2),
        (reports.route_travel_times, 4),
        (reports.approx_fare_percentiles, 2),
        (validation.late_arrival_report, 3),
        (zones.trips_by_zone_as_of, 5),
        (predictions.fare_model, 5),
    ],
)
def test_reports_prune_columns_and_stay_in_the_jvm(spark, sample_dir, query, n_columns):
    report_df = query(spark, sample_dir)
    assert len(get_scanned_columns(report_df)) == n_columns
    assert explain_plan(report_df).count("yellow_trips.parquet") == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", explain_plan(report_df)
    )


@pytest.fixture
def skewed_facts(spark) -> DataFrame:
    """Return a fact table where a third of the join keys are 1 and another third are null."""
    return spark.range(30_000, numPartitions=24).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how, nulls_match):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (4, "c"), (None, "d")], "key int, v string"
    )
    join_condition = expr("f.key <=> l.key" if nulls_match else "f.key = l.key")
    expected_df = (
        skewed_facts.alias("f")
        .join(lookup_df.alias("l"), join_condition, how)
        .drop(lookup_df.key)
    )
    salted_df = joins.join_lookup(
        skewed_facts, lookup_df, ["key"], how, nulls_match=nulls_match, small=False
    )
    assert to_multiset(salted_df) == to_multiset(expected_df)


def test_lookup_is_broadcast_only_within_size_threshold(
    spark, skewed_facts, monkeypatch
):
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS text")
    assert (
        count_plan_nodes(
            joins.join_lookup(skewed_facts, lookup_df, ["key"]), "BroadcastHashJoin"
        )
        == 1
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5_000)
    assert (
        count_plan_nodes(
            joins.join_lookup(skewed_facts, lookup_df, ["key"]), "Broadcast"
        )
        == 0
    )


def test_shuffle_join_spreads_hot_keys_across_partitions(
    spark, skewed_facts, set_option
):
    set_option("spark.sql.adaptive.enabled", "false")
    joined_df = joins.join_lookup(
        skewed_facts, spark.range(10).toDF("key"), ["key"], small=False
    )
    rows_per_partition = to_multiset(joined_df.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < 0.25 * rows_per_partition.total()


@pytest.mark.parametrize(
    "room_for_rows, n_months", [(0, 0), (24, 1), (25, 2), (999, 2)]
)
def test_sparsest_months_are_selected_within_broadcast_threshold(
    spark, monkeypatch, room_for_rows, n_months
):
    def make_keys_df(rows_per_month: dict) -> DataFrame:
        keys = [
            (key, *month)
            for month, n_rows in rows_per_month.items()
            for key in range(n_rows)
        ]
        return create_local_df(spark, keys, "key bigint, year int, month int")

    facts_df = make_keys_df(
        dict.fromkeys([(None, None), (2019, 1), (2019, 2), (2019, 3)], 100)
    )
    lookup_df = make_keys_df(
        {(None, None): 5, (2019, 1): 20, (2019, 2): 90, (2019, 4): 1}
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 32 * room_for_rows)
    assert joins.find_sparse_months(facts_df, lookup_df) == set(
        [(None, None), (2019, 1)][:n_months]
    )
