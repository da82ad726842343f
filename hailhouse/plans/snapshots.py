"""Mart versioning: time travel, snapshot diffs and atomic publishing.

Trip metrics are aggregated once by source file, and every version is built from those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hailhouse.frames import run_concurrently, create_local_df, union_by_name
from hailhouse.functions.clock import pickup_in_years
from hailhouse.lake import Lake
from hailhouse.months import collect_file_months, files_through, in_files
from hailhouse.operators import marts
from hailhouse.operators.changes import diff, build_change_log
from hailhouse.operators.conform import combine_trips, to_trusted
from hailhouse.plans import inputs
from hailhouse.schemas import DEFAULT_YEARS, YELLOW
from hailhouse.sources.versioned_table import VersionedTable


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return span mart snapshots as of December 2019, June 2020 and the latest source file."""
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    earlier_metrics = [
        metrics.where(files_through(2019)),
        metrics.where(files_through(2020, 6)),
    ]
    mart = _publish_versions(marts.SPAN_MART, *earlier_metrics, metrics)
    return mart.read_all().withColumn(
        "is_current", col("version") == mart.version().number
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mart rows that change when reissued files replace their originals."""
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    raw_df = inputs.table(spark, data_dir, "yellow_reissues")
    reissued_trips = combine_trips({YELLOW.name: to_trusted(raw_df, YELLOW.name)})
    is_replaced = (col("taxi_type") == YELLOW.taxi_type) & in_files(
        collect_file_months(raw_df)
    )
    reissued_metrics = marts.to_trip_metrics(
        reissued_trips.where(pickup_in_years(DEFAULT_YEARS))
    )
    restated_metrics = union_by_name([metrics.where(~is_replaced), reissued_metrics])
    mart = _publish_versions(marts.PAYMENT_MART, metrics, restated_metrics)
    return diff(mart.read(0), mart.read(1))


def snapshot_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month mart's row-level change log across four half-yearly versions."""
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    earlier_metrics = [
        metrics.where(files_through(*cutoff))
        for cutoff in ((2019, 6), (2019, 12), (2020, 6))
    ]
    mart = _publish_versions(marts.MONTH_MART, *earlier_metrics, metrics)
    return build_change_log(
        mart.read_all(), ["taxi_type", "month"], "count", mart.version().number
    )


def snapshot_manifest_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the republished month mart through its manifest with a plain Parquet reader."""
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    mart = _publish_versions(
        marts.MONTH_MART, metrics.where(files_through(2019)), metrics
    )
    return spark.read.parquet(*mart.manifest()).selectExpr(
        "*", "_metadata.file_path AS data_file"
    )


def snapshot_interrupted_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows visible before a publish, after an uncommitted write, and after a retry."""
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    mart = _publish_versions(marts.PASSENGER_MART, metrics.where(files_through(2019)))
    updated_df = marts.passenger_mart(metrics)

    def read_snapshot(stage: str) -> DataFrame:
        version = mart.version()
        return mart.rows_of(version).selectExpr(
            f"'{stage}' AS stage",
            "taxi_type",
            f"{version.number} AS version",
            "total_passenger",
        )

    before_df = read_snapshot("before")
    mart.write_draft(updated_df)
    interrupted_df = read_snapshot("stopped")
    mart.publish(updated_df)
    return union_by_name([before_df, interrupted_df, read_snapshot("retried")])


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the passenger mart twice, restore the first version, and return all versions."""
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    mart = _publish_versions(
        marts.PASSENGER_MART, metrics.where(files_through(2019)), metrics
    )
    mart.restore(0)
    return union_by_name(
        mart.rows_of(version).select(
            lit(version.number).alias("version"),
            lit(version.notes.get("restored_from")).cast("int").alias("restored_from"),
            "*",
        )
        for version in mart.history()
    )


def snapshot_concurrent_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the span mart from two concurrent runs, one per year, and return all versions.

    Each row of each stored version is returned with the ``run`` that committed it.
    ``run_versions`` counts that run's versions and ``table_versions`` counts all versions; they
    are 1 and 2 when neither commit is lost or duplicated. Commit order is nondeterministic, so
    it is not reported.
    """
    metrics = inputs.aggregate_metrics_by_file(spark, data_dir)
    mart = Lake.scratch(spark).mart(marts.SPAN_MART)

    def publish_year(year: int) -> None:
        mart.publish(
            marts.span_mart(metrics.where(f"year = {year}")), {"run": f"pickups_{year}"}
        )

    run_concurrently(spark, publish_year, DEFAULT_YEARS)
    runs = [version.notes["run"] for version in mart.history()]
    commits = create_local_df(
        spark,
        [
            (version_no, name, runs.count(name), len(runs))
            for version_no, name in enumerate(runs)
        ],
        "version int, run string, run_versions int, table_versions int",
    )
    return commits.join(mart.read_all(), "version").drop("version")


def _publish_versions(mart_name: str, *metrics_dfs: DataFrame) -> VersionedTable:
    """Create a mart with one version per input, written concurrently and committed in order."""
    spark = metrics_dfs[0].sparkSession
    mart = Lake.scratch(spark).mart(mart_name)
    for draft in run_concurrently(
        spark, mart.write_draft, map(marts.MARTS[mart_name], metrics_dfs)
    ):
        mart.commit(draft)
    return mart
