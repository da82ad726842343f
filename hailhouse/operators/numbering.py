"""Distributed row numbering for groups too large for ``row_number``'s single task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from hailhouse.operators.joins import join_lookup
from hailhouse.sources.scratch import checkpoint, materialize


def add_row_numbers(
    df: DataFrame, group_keys: Sequence[str], block_column: str, output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_column`` and drop ``block_column``.

    Rows with the same group and block must be contiguous within one partition. Their order is
    preserved, and blocks are ordered by value. Each task numbers its own rows, and only
    per-block counts are shuffled to compute the offsets. The rows are materialized first so
    that the offsets are computed from the same rows they are applied to.
    """
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    block_stats = indexed.groupBy(*group_keys, block_column).agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(*group_keys).orderBy(block_column)
    )
    offsets = block_stats.select(
        *group_keys, block_column, (last_row_number - col("last_place")).alias("_shift")
    )
    return (
        join_lookup(
            indexed, checkpoint(offsets), [*group_keys, block_column], nulls_match=True
        )
        .withColumn(output_column, col("_place") + col("_shift"))
        .drop(block_column, "_place", "_shift")
    )
