"""Incremental updates to the four core marts from the trip streams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hailhouse.frames import create_local_df, union_by_name
from hailhouse.jobs.refined import publish_marts
from hailhouse.lake import Lake
from hailhouse.operators.marts import CORE_MARTS, aggregate_metrics, to_trip_metrics
from hailhouse.schemas import DEFAULT_YEARS, TRIP_DATASETS, to_ddl
from hailhouse.sources.versioned_table import Version, next_version_number
from hailhouse.streaming.files import (
    AVAILABLE_NOW,
    TriggerConfig,
    is_replay,
    start,
    read_trip_stream,
)

RUNNING_SUMMARY = "streamed_trip_summary"


def start_mart_updates(
    lake: Lake,
    years: Sequence[int] = DEFAULT_YEARS,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that publishes a new version and manifest of every core mart per batch.

    If no raw files have landed yet, unpublished marts are first initialized from an empty input.
    """
    metrics = to_trip_metrics(read_trip_stream(lake, years, trigger.max_files))
    unpublished = [name for name in CORE_MARTS if not lake.mart(name).numbers()]
    if unpublished and not any(map(lake.raw.files, TRIP_DATASETS)):
        publish_marts(
            lake,
            create_local_df(lake.spark, [], to_ddl(dict(metrics.dtypes))),
            unpublished,
        )
    return start(
        metrics.writeStream.foreachBatch(partial(merge_batch, lake)),
        lake,
        "marts",
        trigger,
    )


def merge_batch(lake: Lake, tallies: DataFrame, batch_id: int) -> None:
    """Merge a batch's metrics into the running summary and publish the marts from the result.

    A separate summary table is needed because the payment mart does not retain the codes of its
    unlabelled rows. Each version records its batch ID, so a replayed batch is not counted twice
    and only publishes the marts that are still pending.
    """
    summary = lake.mart(RUNNING_SUMMARY)
    current = summary.latest()
    metadata = {"batch_id": batch_id}
    if not is_published_for_batch(current, batch_id):
        dfs = [tallies, summary.rows_of(current)] if current else [tallies]
        current = summary.publish(
            aggregate_metrics(union_by_name(dfs)),
            metadata,
            next_version_number(current),
        )

    pending_marts = []
    for name in CORE_MARTS:
        if is_published_for_batch(lake.mart(name).latest(), batch_id):
            lake.mart(name).refresh_readers()
        else:
            pending_marts.append(name)
    publish_marts(lake, summary.rows_of(current), pending_marts, metadata)


def is_published_for_batch(version: Version | None, batch_id: int) -> bool:
    """Return whether ``version`` was published by the given batch of its stream."""
    return is_replay(version.notes.get("batch_id") if version else None, batch_id)
