"""Streaming deduplication of trip records, regardless of how far apart duplicates arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from hailhouse.frames import cached, union_by_name
from hailhouse.lake import Lake
from hailhouse.months import collect_months
from hailhouse.operators.conform import with_trusted_names
from hailhouse.operators.joins import join_lookup
from hailhouse.operators.layout import repartition_by_month
from hailhouse.schemas import FILE_COLUMNS, table_name, get_trip_dataset
from hailhouse.sources.monthly_table import MonthlyTable
from hailhouse.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_raw_stream,
    start,
)


def get_deduplicated_table(lake: Lake, dataset: str) -> MonthlyTable:
    """Return the table of distinct records, with trusted column names and source types.

    Values are left unconverted so that distinct records stay distinct. Each row stores a
    ``record_hash`` used to look up duplicates.
    """
    spec = get_trip_dataset(dataset)
    columns = {
        spec.renames.get(name, name): dtype
        for name, dtype in spec.source_columns.items()
    }
    columns["record_hash"] = "bigint"
    return lake.monthly_table(f"trusted/{table_name(dataset)}_records", columns)


def start_deduplication(
    lake: Lake, dataset: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends new records to the table returned by ``get_deduplicated_table``.

    The table itself serves as the deduplication state. A state store would have to keep a second
    copy of every record indefinitely, whereas each batch here reads only its own pickup months.
    """
    records = with_trusted_names(
        read_raw_stream(lake, dataset, trigger.max_files), dataset
    )
    table = get_deduplicated_table(lake, dataset)
    table.create()
    writer = records.drop(*FILE_COLUMNS).writeStream.foreachBatch(
        partial(append_unseen, table)
    )
    return start(writer, lake, f"records_{dataset}", trigger)


def append_unseen(table: MonthlyTable, records: DataFrame, _batch_id: int) -> None:
    """Append records not already in the table. Replays are idempotent, even after a partial write.

    The batch's hashes are first matched against the stored hashes. Only the few matching records
    are then compared on all columns, in a single aggregation that also deduplicates the batch.
    """
    with cached(records.withColumn("record_hash", xxhash64("*"))) as batch_df:
        existing_df = table.read_as_stored(collect_months(batch_df))
        batch_hashes = batch_df.select("record_hash").distinct()
        with cached(
            batch_hashes.join(existing_df, "record_hash", "semi")
        ) as matched_hashes:
            matched_df = join_lookup(
                existing_df, matched_hashes, ["record_hash"], "semi"
            ).selectExpr("*", "1 AS seen")
            distinct_df = (
                union_by_name([batch_df, matched_df])
                .groupBy(*table.columns)
                .agg(F.max("seen").alias("seen"))
            )
            table.append(repartition_by_month(distinct_df.where("seen IS NULL")))
