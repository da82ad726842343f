"""Plan loads from ingest requests and object listings without reading any data files.

A listing has the columns ``object_key``, ``size_bytes`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    format_string,
    isnull,
    lit,
    regexp_extract,
    sequence,
    when,
)

from hailhouse.operators.layout import TARGET_FILE_BYTES
from hailhouse.schemas import DATASETS, TRIP_DATASETS, ZONE_LOOKUP
from hailhouse.sources.monthly_table import NULL_PARTITION
from hailhouse.sources.object_keys import (
    RAW_FOLDER,
    RAW_TRIP_KEYS,
    RAW_ZONE_KEY,
    SOURCE_TRIP_KEYS,
    MonthlyKeyTemplate,
)

# Defaults and accepted formats for the ingest arguments.
DEFAULT_YEAR = "2020"
DEFAULT_INTERVAL = "1-2"
YEAR_PATTERN = "[0-9]{4}"
INTERVAL_PATTERN = "([0-9]{1,2})-([0-9]{1,2})"

SMALL_FILE_BYTES = 1024 * 1024

_PARTITION_VALUE_PATTERN = f"([0-9]{{1,4}}|{NULL_PARTITION})"
_TRUSTED_FILE_PATTERN = rf"\Atrusted/([^/]+)/year={_PARTITION_VALUE_PATTERN}/month={_PARTITION_VALUE_PATTERN}/[^/._][^/]*\.parquet\z"


def expand_requests(requests: DataFrame) -> DataFrame:
    """Expand each request into one row per file, or a single row with ``error`` if it is invalid.

    Requests have the columns ``request_id``, ``dataset``, ``year_data`` and ``month_interval``.
    """
    year = coalesce("year_data", lit(DEFAULT_YEAR))
    interval = coalesce("month_interval", lit(DEFAULT_INTERVAL))
    parsed = requests.select(
        "request_id",
        "dataset",
        _extract_int(year, rf"\A({YEAR_PATTERN})\z", 1).alias("year"),
        _extract_int(interval, rf"\A{INTERVAL_PATTERN}\z", 1).alias("first"),
        _extract_int(interval, rf"\A{INTERVAL_PATTERN}\z", 2).alias("last"),
    )
    is_lookup = col("dataset") == ZONE_LOOKUP
    error = (
        when(is_lookup, None)
        .when(~col("dataset").isin(list(TRIP_DATASETS)), "bad_dataset")
        .when(isnull("year"), "bad_year")
        .when(
            expr("(1 <= first AND first <= last AND last <= 12) IS NOT TRUE"),
            "bad_interval",
        )
    )
    has_months = ~is_lookup & isnull("error")
    months = explode_outer(when(has_months, sequence("first", "last")))

    def format_key(key_template: MonthlyKeyTemplate) -> Column:
        return when(
            has_months,
            format_string(key_template.template, "dataset", "year", "file_month"),
        )

    return (
        parsed.withColumn("error", error)
        .withColumn("file_month", months)
        .select(
            "request_id",
            "dataset",
            when(has_months, col("year")).alias("file_year"),
            "file_month",
            format_key(SOURCE_TRIP_KEYS).alias("source_key"),
            format_key(RAW_TRIP_KEYS).when(is_lookup, RAW_ZONE_KEY).alias("raw_key"),
            "error",
        )
    )


def get_landing_status(objects: DataFrame) -> DataFrame:
    """Classify each monthly file as 'new', 'landed', 'stale' or 'orphan' in the raw zone.

    Only new files have bytes to copy, because a landed file is never refreshed.
    """

    def parse_listing(
        key_template: MonthlyKeyTemplate, column_prefix: str
    ) -> DataFrame:
        key = col("object_key")
        return objects.where(key.rlike(key_template.pattern)).select(
            regexp_extract(key, key_template.pattern, 1).alias("dataset"),
            _extract_int(key, key_template.pattern, 2).alias("file_year"),
            _extract_int(key, key_template.pattern, 3).alias("file_month"),
            col("size_bytes").alias(f"{column_prefix}_bytes"),
            col("modified_at").alias(f"{column_prefix}_time"),
        )

    join_keys = ["dataset", "file_year", "file_month"]
    status = (
        when(isnull("raw_bytes"), "new")
        .when(isnull("source_bytes"), "orphan")
        .when(expr("source_bytes <> raw_bytes OR source_time > raw_time"), "stale")
        .otherwise("landed")
    )
    return (
        parse_listing(SOURCE_TRIP_KEYS, "source")
        .join(parse_listing(RAW_TRIP_KEYS, "raw"), join_keys, "full")
        .select(*join_keys, status.alias("status"), "source_bytes", "raw_bytes")
        .withColumn("bytes_to_copy", expr("if(status = 'new', source_bytes, 0)"))
    )


def estimate_output_file_counts(
    objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Estimate the output file count for a full load of each dataset from its raw folder size.

    The estimate is ``n_bytes // target_bytes + 1``, or two for a non-empty folder under 1 MiB.
    """
    folder_pattern = r"\A" + RAW_FOLDER % f"({'|'.join(DATASETS)})"
    is_small_folder = col("n_bytes").between(1, SMALL_FILE_BYTES - 1)
    return (
        objects.where(col("object_key").rlike(folder_pattern))
        .groupBy(regexp_extract("object_key", folder_pattern, 1).alias("dataset"))
        .agg(count("*").alias("n_objects"), F.sum("size_bytes").alias("n_bytes"))
        .withColumn(
            "n_files",
            when(is_small_folder, 2).otherwise(
                expr(f"n_bytes DIV {target_bytes:d} + 1")
            ),
        )
    )


def build_small_file_report(
    objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Count small and excess data files in each monthly partition of the trusted tables."""
    key = col("object_key")
    target_files = expr(
        f"greatest((n_bytes + {target_bytes - 1:d}) DIV {target_bytes:d}, 1)"
    )
    return (
        objects.where(key.rlike(_TRUSTED_FILE_PATTERN))
        .groupBy(
            regexp_extract(key, _TRUSTED_FILE_PATTERN, 1).alias("table_name"),
            _extract_int(key, _TRUSTED_FILE_PATTERN, 2).alias("year"),
            _extract_int(key, _TRUSTED_FILE_PATTERN, 3).alias("month"),
        )
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            count_if(col("size_bytes") < SMALL_FILE_BYTES).alias("n_small"),
        )
        .withColumn("target_files", target_files)
        .withColumn("excess_files", expr("greatest(n_files - target_files, 0)"))
    )


def _extract_int(text: Column, pattern: str, group: int) -> Column:
    return regexp_extract(text, pattern, group).try_cast("int")
