"""Table diffs, change data capture, upsert helpers and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, expr, isnull, least, lit, when

from hailhouse.frames import union_by_name
from hailhouse.operators.joins import join_lookup
from hailhouse.schemas import FILE_COLUMNS, TRIP_KEY


def diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows that differ, marked 'removed' or 'added' in the ``change`` column.

    The inputs are compared as multisets of whole rows, so no unique key is required.
    """
    diffs = {"removed": old_df.exceptAll(new_df), "added": new_df.exceptAll(old_df)}
    return union_by_name(
        df.select(lit(change_type).alias("change"), "*")
        for change_type, df in diffs.items()
    )


def build_change_log(
    snapshots: DataFrame, keys: Sequence[str], value_col: str, latest: int
) -> DataFrame:
    """Return one row per 'insert', 'update' or 'delete', with the record's old and new value.

    ``snapshots`` holds consecutive table versions up to ``latest``, numbered in the ``version``
    column. Each row is the new state for its own version and the old state for the next.
    """
    old_col = f"old_{value_col}"
    new_col = f"new_{value_col}"
    new_state = snapshots.selectExpr(
        *keys, "version", f"`{value_col}` AS {new_col}", "true AS is_there"
    )
    old_state = snapshots.where(col("version") < latest).selectExpr(
        *keys,
        "version + 1 AS version",
        f"`{value_col}` AS {old_col}",
        "true AS was_there",
    )
    transitions = (
        union_by_name([new_state, old_state])
        .groupBy(*keys, "version")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (old_col, new_col, "was_there", "is_there")
            )
        )
    )
    change_type = (
        when(isnull("was_there"), "insert")
        .when(isnull("is_there"), "delete")
        .when(~equal_null(old_col, new_col), "update")
    )
    return transitions.select(
        *keys, "version", change_type.alias("change"), old_col, new_col
    ).dropna(subset="change")


def exclude_changed_keys(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Return the target rows that an upsert leaves unchanged, using a null-safe anti join.

    ``small`` indicates whether the changed keys can be broadcast, if that is already known.
    """
    changed_keys = changes.select(*keys).distinct()
    return join_lookup(
        target, changed_keys, keys, "anti", nulls_match=True, small=small
    )


def count_version_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count unchanged, corrected, dropped and added trips between versions of each monthly file.

    Identical rows are matched first. Remaining rows with the same trip key are paired as
    corrections. Only counts are compared, which avoids join fan-out on duplicate rows.
    """
    tagged_versions = [
        old_df.selectExpr("*", "1 AS old", "0 AS new"),
        new_df.selectExpr("*", "0 AS old", "1 AS new"),
    ]
    count_exprs = [F.sum("old").alias("old"), F.sum("new").alias("new")]
    n_matched = least("old", "new")
    return (
        union_by_name(tagged_versions)
        .groupBy(*old_df.columns)
        .agg(*count_exprs)
        .groupBy(*FILE_COLUMNS, *TRIP_KEY)
        .agg(*count_exprs, F.sum(n_matched).alias("unchanged"))
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            F.sum("unchanged").alias("unchanged"),
            F.sum(n_matched - col("unchanged")).alias("corrected"),
            F.sum(col("old") - n_matched).alias("dropped"),
            F.sum(col("new") - n_matched).alias("added"),
        )
    )


def deduplicate_records(raw: DataFrame) -> DataFrame:
    """Deduplicate source records, keeping the earliest file and the occurrence count in ``copies``.

    Raw values are compared because type conversion can make distinct records identical.
    """
    data_columns = [name for name in raw.columns if name not in FILE_COLUMNS]
    # Pack the file's year and month into a bigint to keep a hash aggregate; min(struct) would sort.
    file_key = expr("shiftleft(BIGINT(file_year), 32) + file_month + 2147483648")
    return (
        raw.groupBy(*data_columns)
        .agg(F.min(file_key).alias("first_file"), count("*").alias("copies"))
        .withColumn("file_year", expr("INT(shiftright(first_file, 32))"))
        .withColumn("file_month", expr("INT((first_file & 4294967295) - 2147483648)"))
        .drop("first_file")
    )
