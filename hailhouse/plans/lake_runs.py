"""End-to-end lake plans: full pipeline runs, catalog registration and row count reconciliation."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from hailhouse.frames import union_by_name
from hailhouse.jobs.reconciliation import reconcile
from hailhouse.jobs.refined import build_marts, publish_marts
from hailhouse.jobs.registration import register_marts, register_trusted
from hailhouse.jobs.runs import run_pipeline
from hailhouse.jobs.zones import write_zones
from hailhouse.lake import Lake
from hailhouse.months import files_through
from hailhouse.operators.marts import PASSENGER_MART, SPAN_MART, TOTAL_COLUMNS
from hailhouse.plans import inputs
from hailhouse.schemas import DEFAULT_YEARS, MONTH_COLUMNS
from hailhouse.sources.catalog import TableName

LOAD_DATE = date(2021, 1, 15)


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on an empty lake; return catalog table row counts and mart trip totals."""
    source = inputs.load_full_archive(spark, data_dir)
    return _count_table_rows(
        spark, run_pipeline(Lake.scratch(spark), source, DEFAULT_YEARS, LOAD_DATE)
    )


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per taxi type across the source, trusted tables and marts."""
    lake = inputs.create_trusted_lake(spark, data_dir)
    build_marts(lake)
    return reconcile(lake, inputs.load_trip_archive(spark, data_dir))


def catalog_trusted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trusted catalog table rows per month, including partitions added after registration."""
    lake = Lake.scratch(spark)
    inputs.append_trusted(lake, data_dir, files=files_through(2019))
    write_zones(lake, inputs.zones(spark, data_dir), LOAD_DATE)
    register_trusted(lake)
    inputs.append_trusted(lake, data_dir, files=~files_through(2019))
    combined_df = union_by_name(
        spark.table(str(name)).select(
            lit(name.table).alias("table_name"), *MONTH_COLUMNS
        )
        for name in register_trusted(lake)
    )
    return combined_df.groupBy("table_name", *MONTH_COLUMNS).agg(
        count("*").alias("n_rows")
    )


def catalog_refined_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each time span's share of trips per taxi type from the catalog tables.

    The marts are republished after registration, and the catalog tables read the new versions.
    """
    lake = Lake.scratch(spark)
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    publish_marts(lake, metrics.where(files_through(2019)))
    table_names = {name.table: str(name) for name in register_marts(lake)}
    publish_marts(lake, metrics)
    return (
        spark.table(table_names[SPAN_MART])
        .join(spark.table(table_names[PASSENGER_MART]), "taxi_type")
        .select("taxi_type", "span", "total", "total_passenger")
        .withColumn("share", col("total") / col("total_passenger"))
    )


def _count_table_rows(
    spark: SparkSession, table_names: Iterable[TableName]
) -> DataFrame:
    def count_rows(name: TableName) -> DataFrame:
        total_col = TOTAL_COLUMNS.get(name.table)
        return spark.table(str(name)).selectExpr(
            f"'{'refined' if total_col else 'trusted'}' AS layer",
            f"'{name.table}' AS table_name",
            "count(*) AS n_rows",
            (
                f"coalesce(sum({total_col}), 0) AS total"
                if total_col
                else "BIGINT(NULL) AS total"
            ),
        )

    return union_by_name(map(count_rows, table_names))
