"""Skew-resistant join and running total that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from hailhouse.sources.scratch import materialize

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 128
MAX_SALTS = 65536


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    *,
    size: str,
    by: Sequence[str],
    how: str = "inner",
    merge: bool = False,
) -> DataFrame:
    """Join ``df`` many-to-one to ``groups``, salting hot keys with a hash of the ``by`` columns.

    ``groups`` is read twice, so it should be materialized. ``size`` names its column of row counts.
    Only the ``MAX_HOT_KEYS`` most frequent keys are broadcast. Any other key holds less than 0.1%
    of the rows, and adaptive query execution can still split it. Set ``merge`` to force a
    sort-merge join even when ``groups`` is small.
    """
    num_salts = least(ceil(col(size) / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = broadcast(
        groups.where(col(size) > ROWS_PER_SALT)
        .select(join_key, size)
        .orderBy(desc(size), join_key)
        .limit(MAX_HOT_KEYS)
        .select(join_key, num_salts.alias("_salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salts_per_key = coalesce("_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*by), salts_per_key))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), salts_per_key - 1)))
    replicated_groups = replicated_groups.hint("merge") if merge else replicated_groups
    return salted_df.join(replicated_groups, [join_key, "_salt"], how).drop("_salt")


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group; ``order_by`` must have no ties.

    Rows are range-partitioned and each partition is summed independently. Only one subtotal per
    partition and group is shuffled to compute the partition offsets.
    """
    part_key = struct(*group_by, spark_partition_id().alias("_range"))
    ranged = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn("_part", part_key)
    )
    group_window = Window.partitionBy(*(col("_part")[column] for column in group_by))
    offset = F.sum("_total").over(group_window.orderBy("_part._range")) - col("_total")
    offsets = (
        ranged.groupBy("_part")
        .agg(F.sum(value).alias("_total"))
        .select("_part", offset.alias("_before"))
    )
    part_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.join(offsets, "_part")
        .withColumn(output_col, col("_before") + F.sum(value).over(part_window))
        .drop("_part", "_before")
    )
