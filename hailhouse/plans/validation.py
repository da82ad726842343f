"""Validate incoming data and schemas against the table definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from hailhouse.frames import union_by_name
from hailhouse.jobs.csv_loads import quarantine_lines
from hailhouse.jobs.registration import register_definitions
from hailhouse.lake import Lake
from hailhouse.months import months_of
from hailhouse.operators import quality, registry
from hailhouse.operators.conform import conversion_losses
from hailhouse.operators.csv_trips import header_drift
from hailhouse.plans import inputs
from hailhouse.schemas import DEFAULT_YEARS

# Maps each raw trip table to its dataset.
_RAW_TABLES = {
    "green_trips": "green",
    "yellow_trips": "yellow",
    "yellow_reissues": "yellow",
}


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined CSV trip lines with their rejection reason and original text."""
    result = quarantine_lines(
        Lake.scratch(spark), inputs.table(spark, data_dir, "trip_csv_lines")
    )
    return result.quarantined.select(
        "file_name", "line_no", "reason", "bad_columns", "line"
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between CSV trip file headers and their table's registered schema."""
    definitions = registry.get_table_definitions(
        inputs.table(spark, data_dir, "schema_versions")
    )
    expected_columns = definitions.selectExpr(
        "table_name", "columns.column_name AS column_names"
    )
    return header_drift(
        inputs.table(spark, data_dir, "trip_csv_lines"), expected_columns
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a report of values lost or altered by casting to the trusted types."""
    losses = union_by_name(
        conversion_losses(inputs.table(spark, data_dir, name), dataset).select(
            lit(name).alias("table_name"), "*"
        )
        for name, dataset in _RAW_TABLES.items()
    )
    report = Lake.scratch(spark).mart("conversion_losses")
    return report.rows_of(report.publish(losses))


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each schema for backward and forward compatibility with earlier accepted versions."""
    return registry.check_compatibility(
        inputs.table(spark, data_dir, "schema_versions")
    )


def catalog_columns_from_registry(
    spark: SparkSession, data_dir: str, version_no: int = registry.PINNED_VERSION
) -> DataFrame:
    """Create a catalog table from the pinned version of each schema and return the columns."""
    versions = inputs.table(spark, data_dir, "schema_versions")
    definitions = registry.get_table_definitions(versions, version_no)
    register_definitions(Lake.scratch(spark), definitions)
    return definitions.select("table_name", inline("columns"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the pickups in each monthly file fall outside the file's month."""
    return quality.late_arrivals(inputs.all_trips(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations by rule for each monthly file and vendor."""
    return quality.count_quality_violations(
        inputs.all_trips(spark, data_dir), inputs.zones(spark, data_dir)
    )


def source_file_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly file volumes for the reporting years, flagging missing files and outliers."""
    expected_months = [month for year in DEFAULT_YEARS for month in months_of(year)]
    return quality.file_volumes(inputs.all_trips(spark, data_dir), expected_months)


def trips_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, reversals and non-refunded trips per month."""
    return quality.aggregate_net_of_reversals(inputs.all_trips(spark, data_dir))
