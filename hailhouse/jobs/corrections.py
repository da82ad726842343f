"""Correct trusted trips when the source republishes files or sends duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from hailhouse.frames import create_local_df, union_by_name
from hailhouse.jobs.trusted import replace_file_rows
from hailhouse.lake import Lake
from hailhouse.months import collect_file_months, in_months
from hailhouse.operators.changes import (
    deduplicate_records,
    count_version_changes,
    exclude_changed_keys,
)
from hailhouse.operators.conform import (
    missing_columns,
    to_trusted,
    trusted_key,
    trusted_rows,
)
from hailhouse.operators.joins import join_lookup, find_sparse_months
from hailhouse.operators.layout import (
    repartition_by_month,
    repartition_by_month_and_key,
)
from hailhouse.schemas import (
    FILE_COLUMNS,
    MONTH_COLUMNS,
    TRIP_KEY,
    table_name,
    get_trip_dataset,
)
from hailhouse.settings import CONCURRENT_WRITER_SETTINGS, with_settings
from hailhouse.sources.feeds import TripFeed
from hailhouse.sources.monthly_table import MonthlyTable
from hailhouse.sources.scratch import checkpoint, materialize
from hailhouse.sources.staged_trips import staged_trips
from hailhouse.sources.versioned_table import VersionedTable


def compare_file_versions(
    lake: Lake, reissues: TripFeed, dataset: str, originals: TripFeed | None = None
) -> VersionedTable:
    """Publish change counts between republished files and their originals (default: raw zone).

    Use the report to choose a correction strategy: an upsert keeps the ``dropped`` trips and a
    restatement does not. Columns missing from either version are not compared.
    """
    new_raw_dfs = reissues.trip_files(dataset)
    new_df = trusted_rows(lake.spark, new_raw_dfs, dataset)
    old_raw_dfs = (originals or lake.raw).trip_files(
        dataset, collect_file_months(new_df)
    )
    old_df = trusted_rows(lake.spark, old_raw_dfs, dataset)
    excluded_cols = {
        name
        for df in old_raw_dfs + new_raw_dfs
        for name in missing_columns(df, dataset)
    }
    report = lake.mart(f"{table_name(dataset)}_edition_changes")
    report.publish(
        count_version_changes(old_df.drop(*excluded_cols), new_df.drop(*excluded_cols))
    )
    return report


def restate_files(lake: Lake, reissues: TripFeed, dataset: str) -> DataFrame:
    """Replace all previously loaded rows of each republished file, or add the file if it is new.

    Republished files are read once, and the raw zone keeps the original version. Idempotent.
    Returns ``rows_removed`` and ``rows_added`` for each month that changed.
    """
    table = lake.trip_table(dataset)
    trips_df = trusted_rows(lake.spark, reissues.trip_files(dataset), dataset)
    with staged_trips(table, trips_df) as staged:
        table.check_finished(files=staged.reach)
        added_counts_df = checkpoint(staged.rows().groupBy(*MONTH_COLUMNS).count())
        removed_by_month = replace_file_rows(table, staged.reach, staged)
    removed_counts = [(*month, count) for month, count in removed_by_month.items()]
    return (
        union_by_name(
            [
                added_counts_df,
                create_local_df(
                    lake.spark, removed_counts, "year int, month int, lost bigint"
                ),
            ]
        )
        .groupBy(*MONTH_COLUMNS)
        .agg(
            zeroifnull(F.sum("lost")).alias("rows_removed"),
            zeroifnull(F.sum("count")).alias("rows_added"),
        )
    )


def upsert_trips(lake: Lake, reissues: TripFeed, dataset: str) -> DataFrame:
    """Upsert republished trips into the trusted table by natural key, keeping unmatched rows.

    Republished files are read once. The key includes the pickup time, so only affected monthly
    partitions are read and rewritten, and those with few updates are not shuffled. Loading an
    upserted file later replaces its rows. Idempotent. Returns each upserted key with its month
    and its ``action``, 'replaced' or 'inserted'.
    """
    table = lake.trip_table(dataset)
    updates_df = trusted_rows(lake.spark, reissues.trip_files(dataset), dataset)
    with staged_trips(table, updates_df) as staged:
        table.check_finished(files=staged.reach)
        months = set().union(*staged.reach.values())
        target_df = table.read_as_stored(months)
        keys_df = staged.rows().select(*TRIP_KEY, *MONTH_COLUMNS)
        is_sparse = in_months(find_sparse_months(target_df, keys_df))
        actions_df = materialize(_merge_actions(target_df, keys_df, is_sparse))
        retained_df = _get_retained_rows(
            target_df, actions_df.where("action = 'replaced'"), is_sparse
        )
        with table.writing(staged.reach, whole=False):
            staged.commit(months, retained_df)
    return actions_df


def write_distinct_trips(lake: Lake, raw_df: DataFrame, dataset: str) -> MonthlyTable:
    """Write deduplicated source records to a separate table next to the dataset's trusted table.

    ``copies`` counts a record's occurrences, and the file columns identify the first one.
    Duplicates share a trip key, so one shuffle serves both deduplication and file layout. Only
    months with a hot key are shuffled twice, as they must be deduplicated before repartitioning.
    """
    extra_cols = {**FILE_COLUMNS, "copies": "bigint"}
    columns = {**get_trip_dataset(dataset).columns, **extra_cols}
    table = lake.monthly_table(f"trusted/{table_name(dataset)}_distinct", columns)

    def deduplicate_and_conform(df: DataFrame) -> DataFrame:
        return to_trusted(deduplicate_records(df), dataset, keep=extra_cols)

    key_exprs = trusted_key(raw_df, dataset)
    partitioned_df, skewed_df = repartition_by_month_and_key(
        raw_df, key_exprs["pickup_datetime"], key_exprs.values()
    )
    distinct_df = union_by_name(
        [
            deduplicate_and_conform(partitioned_df),
            repartition_by_month(deduplicate_and_conform(skewed_df)),
        ]
    )
    table.replace_months(
        with_settings(distinct_df, CONCURRENT_WRITER_SETTINGS), table.months()
    )
    return table


def _merge_actions(
    target_df: DataFrame, source_df: DataFrame, is_sparse: Column
) -> DataFrame:
    key_cols = (*TRIP_KEY, *MONTH_COLUMNS)
    source_keys_df = source_df.selectExpr(*key_cols, "true AS merged")
    target_keys_df = target_df.selectExpr(*key_cols, "true AS known")
    sparse_keys_df = source_keys_df.where(is_sparse)
    matched_df = join_lookup(
        target_keys_df.where(is_sparse),
        sparse_keys_df,
        TRIP_KEY,
        "semi",
        nulls_match=True,
        small=True,
    )
    return (
        union_by_name([source_keys_df, matched_df, target_keys_df.where(~is_sparse)])
        .groupBy(*key_cols)
        .agg(F.max("merged").alias("merged"), F.max("known").alias("known"))
        .where("merged")
        .selectExpr(*key_cols, "if(known, 'replaced', 'inserted') AS action")
    )


def _get_retained_rows(
    target_df: DataFrame, replaced_df: DataFrame, is_sparse: Column
) -> DataFrame:
    def exclude_replaced(month_filter: Column, broadcast: bool) -> DataFrame:
        return exclude_changed_keys(
            target_df.where(month_filter),
            replaced_df.where(month_filter),
            TRIP_KEY,
            broadcast,
        )

    # A broadcast join preserves the monthly partitioning; a shuffle join needs a repartition.
    return union_by_name(
        [
            exclude_replaced(is_sparse, broadcast=True),
            repartition_by_month(exclude_replaced(~is_sparse, broadcast=False)),
        ]
    )
