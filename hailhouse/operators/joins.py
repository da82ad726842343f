"""Joins between a large, possibly skewed fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from hailhouse.frames import union_by_name
from hailhouse.months import Month, in_months
from hailhouse.schemas import MONTH_COLUMNS

BROADCAST_BYTES = 64 * 1024 * 1024

_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")
_HOT_KEY_FRACTION = 0.001
_SALT_BUCKETS = 512
_SMALL_SALT_BUCKETS = 16

# Above this ratio of lookup rows to fact rows, broadcasting is not worth the cost.
_SPARSE_MONTH_RATIO = 0.25


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed keys in ``facts``.

    The lookup's size is estimated unless ``small`` holds an earlier ``fits_broadcast`` result.
    A small lookup is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled
    and hot keys are salted to spread them across tasks.
    """
    if fits_broadcast(lookup) if small is None else small:
        return _join(facts, broadcast(lookup), keys, how, nulls_match)
    # A stream cannot be scanned for hot keys up front, so salt every key with fewer buckets.
    should_salt, n_salts = (
        (lit(True), _SMALL_SALT_BUCKETS)
        if facts.isStreaming
        else (_is_hot_key(facts, keys), _SALT_BUCKETS)
    )
    # Salt by input partition id: unlike a random number, it is stable across task retries.
    fact_salt = when(should_salt, spark_partition_id() % n_salts).otherwise(0)
    lookup_salt = explode(sequence(lit(0), when(should_salt, n_salts - 1).otherwise(0)))
    salted_facts = facts.withColumn("_salt", fact_salt)
    salted_lookup = lookup.withColumn("_salt", lookup_salt).hint("merge")
    return _join(salted_facts, salted_lookup, [*keys, "_salt"], how, nulls_match).drop(
        "_salt"
    )


def join_by_month(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a left ``join_lookup``, broadcasting the months chosen by ``find_sparse_months``.

    Both sides must have ``year`` and ``month`` columns that are determined by the join keys.
    """

    def join_months(month_filter: Column, small: bool) -> DataFrame:
        filtered_lookup = lookup.where(month_filter).drop(*MONTH_COLUMNS)
        return join_lookup(
            facts.where(month_filter),
            filtered_lookup,
            keys,
            nulls_match=nulls_match,
            small=small,
        )

    is_sparse = in_months(find_sparse_months(facts, lookup))
    return union_by_name(
        [join_months(is_sparse, small=True), join_months(~is_sparse, small=False)]
    )


def find_sparse_months(facts: DataFrame, lookup: DataFrame) -> set[Month]:
    """Return the months for which broadcasting the lookup is cheaper than shuffling the facts.

    Months are selected greedily by fewest lookup bytes per fact row, up to a total of
    ``BROADCAST_BYTES``. Only per-month aggregates are collected to the driver.
    """
    projections = [
        facts.selectExpr(*MONTH_COLUMNS, "1 AS fact"),
        lookup.select(*MONTH_COLUMNS, _estimate_row_bytes(lookup).alias("bytes")),
    ]
    month_stats = (
        union_by_name(projections)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("fact").alias("n_facts"),
            count("bytes").alias("n_rows"),
            F.sum("bytes").alias("n_bytes"),
        )
        .where(col("n_rows").between(1, _SPARSE_MONTH_RATIO * col("n_facts")))
    )
    months, remaining_bytes = set(), BROADCAST_BYTES
    for row in sorted(month_stats.collect(), key=lambda row: row.n_bytes / row.n_facts):
        if row.n_bytes <= remaining_bytes:
            months.add(Month(row.year, row.month))
            remaining_bytes -= row.n_bytes
    return months


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated in-memory size is at most ``BROADCAST_BYTES``."""
    return (df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(8 * (len(df.columns) + 1))
    for name, data_type in df.dtypes:
        if data_type.startswith(_VARIABLE_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(name).cast("string")))
    return row_bytes


def _is_hot_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching up to 1,000 keys, including all with over 0.1% of the fact rows."""
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    frequent_hashes = (
        facts.select(key_hash.alias("digest"))
        .freqItems(["digest"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    return key_hash.isin(frequent_hashes)


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())
