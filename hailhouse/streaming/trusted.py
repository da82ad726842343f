"""Streaming ingestion into the trusted trip tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hailhouse.lake import Lake
from hailhouse.operators.conform import to_trusted
from hailhouse.operators.layout import repartition_by_month
from hailhouse.schemas import FILE_COLUMNS
from hailhouse.sources.staged_trips import StagedTrips
from hailhouse.sources.trip_table import TripTable
from hailhouse.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_replay,
    read_raw_stream,
    start,
)


def start_trusted_load(
    lake: Lake, dataset: str, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends each landed file to the trusted table exactly once.

    Loaded files are tracked in the stream's checkpoint rather than the table's ledger, so a
    table must be populated either by this stream or by batch loads, never both.
    """
    table = lake.trip_table(dataset)
    if table.months() and table.last_batch() is None:
        raise ValueError(
            f"{table.path} is fed by batch loads, whose rows a stream would double"
        )
    table.create()
    trips = to_trusted(
        read_raw_stream(lake, dataset, trigger.max_files), dataset, FILE_COLUMNS
    )
    writer = trips.writeStream.foreachBatch(partial(append_batch, table))
    return start(writer, lake, f"trusted_{dataset}", trigger)


def append_batch(table: TripTable, trips: DataFrame, batch_id: int) -> None:
    """Stage a batch's files, record its batch ID, then move the files into the table.

    A replay restages the files if the ID was not recorded; otherwise it moves any remaining files.
    """
    staged = StagedTrips(table, f"{table.path}/_incoming")
    if not is_replay(table.last_batch(), batch_id):
        staged.write(trips)
        staged.folder.append(repartition_by_month(staged.strays()))
        table.note_batch(batch_id)
    staged.move_files()
