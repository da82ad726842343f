"""Repartitioning strategies that control output file sizes for tables partitioned by month."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    spark_partition_id,
    xxhash64,
    year,
    zeroifnull,
)

from hailhouse.operators.joins import join_lookup
from hailhouse.schemas import MONTH_COLUMNS, quoted
from hailhouse.settings import get_shuffle_partition_bytes
from hailhouse.sources.scratch import checkpoint

TARGET_FILE_BYTES = 250 * 1024 * 1024

# There are few months regardless of cluster size. This separates most before AQE splits any.
_MONTH_PARTITIONS = 16

# Hash buckets per month for skew detection: a hot key shows up as an oversized bucket.
_BUCKETS = 64


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Repartition by month. Adaptive query execution (AQE) splits large months across tasks."""
    return df.hint("rebalance", _MONTH_PARTITIONS, *MONTH_COLUMNS)


def repartition_by_month_and_key(
    df: DataFrame, time_col: Column, key_cols: Iterable[Column]
) -> tuple[DataFrame, DataFrame]:
    """Repartition into single-month partitions, co-locating rows with the same month and key.

    A first pass counts rows per month. Each month then gets one partition per
    ``get_shuffle_partition_bytes`` of estimated in-memory size. The partition id is added as
    ``_task``, so a grouping that includes this column needs no further shuffle.

    Returns the repartitioned rows and, separately, the unshuffled rows of skewed months, where
    a hot key would produce an oversized partition.
    """
    month = zeroifnull(year(time_col) * 100 + F.month(time_col))
    key_hash = xxhash64(*key_cols)
    rows_per_partition = get_shuffle_partition_bytes(df.sparkSession) / (
        8 * (len(df.columns) + 1)
    )
    bucket_counts = df.groupBy(month.alias("month"), pmod(key_hash, _BUCKETS)).count()
    month_stats = (
        bucket_counts.groupBy("month")
        .agg(F.sum("count").alias("n_rows"), F.max("count"))
        .collect()
    )

    partition_offsets = {}
    partition_counts = {}
    skewed_months = []
    n_partitions = 0
    # Spark map lookups are linear scans, so put the largest months first.
    for month_key, n_rows, max_bucket_rows in sorted(
        month_stats, key=lambda row: -row.n_rows
    ):
        if max_bucket_rows - n_rows / _BUCKETS > rows_per_partition:
            skewed_months.append(month_key)
        else:
            partition_offsets[month_key], partition_counts[month_key] = (
                n_partitions,
                math.ceil(n_rows / rows_per_partition),
            )
            n_partitions += partition_counts[month_key]
    if not n_partitions:
        return df.limit(0), df

    def lookup_by_month(mapping: dict[int, int]) -> Column:
        return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[month]

    partition_id = lookup_by_month(partition_offsets) + pmod(
        key_hash, lookup_by_month(partition_counts)
    ).cast("int")
    unskewed_df = df.where(~month.isin(skewed_months)).withColumn("_task", partition_id)
    return unskewed_df.repartitionById(n_partitions, "_task"), df.where(
        month.isin(skewed_months)
    )


def repartition_by_row_limit(df: DataFrame, max_file_rows: int) -> DataFrame:
    """Split each month into partitions of exactly ``max_file_rows`` rows, plus any remainder.

    Each partition becomes one output file. A first pass reads only the month columns to count
    rows per input partition and month, so ``df`` must come directly from a scan.
    """
    tagged_df = df.withColumn("_task", spark_partition_id())
    row_count = col("count")
    month_window = Window.partitionBy(*MONTH_COLUMNS)
    month_cumsum = F.sum(row_count).over(month_window.orderBy("_task"))
    partition_cumsum = F.sum(row_count).over(
        Window.partitionBy("_task").orderBy(*MONTH_COLUMNS)
    )
    group_stats = checkpoint(
        tagged_df.groupBy("_task", *MONTH_COLUMNS)
        .count()
        .withColumn("shift", month_cumsum - partition_cumsum)
    )
    partition_count_expr = expr(
        f"(sum(count) + {max_file_rows - 1:d}) DIV {max_file_rows:d} AS runs"
    )
    partition_offsets, n_partitions = {}, 0
    for month_key, partition_count in (
        group_stats.groupBy(_month_key()).agg(partition_count_expr).collect()
    ):
        partition_offsets[month_key], n_partitions = (
            n_partitions,
            n_partitions + partition_count,
        )
    if not n_partitions:
        return df
    offset_map = map_from_arrays(
        lit(list(partition_offsets)), lit(list(partition_offsets.values()))
    )
    row_offset = offset_map[_month_key()].cast("bigint") * max_file_rows + col("shift")
    group_offsets = group_stats.select(
        "_task", *MONTH_COLUMNS, row_offset.alias("_start")
    )

    # Sort by every column so only identical rows tie and row indexes are stable across task retries.
    sorted_df = tagged_df.sortWithinPartitions(*MONTH_COLUMNS, *map(quoted, df.columns))
    row_index = monotonically_increasing_id() - shiftleft(
        col("_task").cast("bigint"), 33
    )
    join_keys = ["_task", *MONTH_COLUMNS]
    return (
        join_lookup(
            sorted_df.withColumn("_place", row_index),
            group_offsets,
            join_keys,
            nulls_match=True,
        )
        .repartitionById(
            n_partitions, expr(f"INT((_start + _place) DIV {max_file_rows:d})")
        )
        .drop("_task", "_place", "_start")
    )


def compute_file_stats(table: DataFrame) -> DataFrame:
    """Return the row count, file count and maximum rows per file for each month of a table scan."""
    rows_per_file = table.groupBy(*MONTH_COLUMNS, "_metadata.file_path").count()
    return rows_per_file.groupBy(*MONTH_COLUMNS).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_files"),
        F.max("count").alias("max_file_rows"),
    )


def _month_key() -> Column:
    return concat_ws("/", *MONTH_COLUMNS)
