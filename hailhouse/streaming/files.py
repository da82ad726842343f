"""Streaming readers for the raw zone and helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailhouse.functions.clock import pickup_in_years
from hailhouse.lake import Lake
from hailhouse.operators.conform import combine_trips, to_trusted
from hailhouse.schemas import TRIP_DATASETS, to_ddl, get_trip_dataset
from hailhouse.sources.object_keys import RAW_TRIP_KEYS
from hailhouse.sources.raw_zone import CONVERTED_FOLDER, DRIFTED_PREFIX

# By default, Spark ignores a new file whose timestamp is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    ``every`` is a processing-time interval, such as '5 minutes'. If unset, the query processes the
    available files and stops. ``max_files`` limits the Parquet part files per dataset in each batch.
    """

    every: str | None = None
    max_files: int | None = 10_000


AVAILABLE_NOW = TriggerConfig()


def read_raw_stream(lake: Lake, dataset: str, max_files: int | None) -> DataFrame:
    """Stream a dataset's raw rows with the declared schema, plus ``file_year`` and ``file_month``.

    For a source file with drifted column types, only the converted copy is read.
    """
    reader = lake.spark.readStream.schema(
        to_ddl(get_trip_dataset(dataset).source_columns)
    )
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    file_glob = f"{RAW_TRIP_KEYS.prefix % dataset}*_*.parquet"
    raw_df = reader.parquet(
        f"{lake.root}/{{{file_glob},{CONVERTED_FOLDER}/{file_glob}}}"
    )
    conforming_df = raw_df.where(~col("_metadata.file_name").startswith(DRIFTED_PREFIX))
    return conforming_df.withColumns(lake.raw.file_columns(dataset))


def read_trip_stream(
    lake: Lake, years: Sequence[int], max_files: int | None
) -> DataFrame:
    """Stream both datasets' trips for ``years`` in the trusted schema, tagged by ``taxi_type``."""
    streams = {
        name: to_trusted(read_raw_stream(lake, name, max_files), name)
        for name in TRIP_DATASETS
    }
    return combine_trips(streams).where(pickup_in_years(years))


def start(
    writer: DataStreamWriter, lake: Lake, name: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, resuming from the named checkpoint in the lake if it exists."""
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start(
        checkpointLocation=f"{lake.root}/checkpoints/{name}"
    )


def is_replay(last_batch_id: int | None, batch_id: int) -> bool:
    """Return whether this batch is a replay of the stream's last committed batch, if any.

    Only the last batch is ever replayed. An earlier batch ID means the checkpoint was lost and
    raises an error, since continuing would double-count or skip files.
    """
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"batch {batch_id} follows batch {last_batch_id}; the checkpoint was lost"
        )
    return last_batch_id == batch_id
