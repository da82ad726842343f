"""Copy source files into the raw zone. Files already ingested are never overwritten."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from hailhouse.frames import run_concurrently
from hailhouse.lake import Lake
from hailhouse.months import Month, in_files, months_of
from hailhouse.operators.listings import (
    DEFAULT_INTERVAL,
    DEFAULT_YEAR,
    INTERVAL_PATTERN,
    YEAR_PATTERN,
    expand_requests,
)
from hailhouse.schemas import DATASETS, FILE_COLUMNS, ZONE_LOOKUP, get_trip_dataset
from hailhouse.sources.feeds import Feed
from hailhouse.sources.object_keys import RAW_TRIP_KEYS, RAW_ZONE_KEY
from hailhouse.sources.text_files import write_small_file

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """Ingestion outcome for one requested file. Year and month are None for the zone lookup."""

    dataset: str
    file_year: int | None
    file_month: int | None
    raw_key: str
    status: Literal["copied", "skipped", "absent"]


def ingest(
    lake: Lake,
    source: Feed,
    dataset: str,
    year: str = DEFAULT_YEAR,
    interval: str = DEFAULT_INTERVAL,
) -> list[IngestResult]:
    """Ingest a dataset's files for the months 'a-b' of a year; 'zone_lookup' needs no period.

    Arguments are validated before anything is copied.
    """
    if dataset not in DATASETS:
        raise ValueError(
            f"unknown dataset {dataset!r}; expected one of {list(DATASETS)}"
        )
    if dataset == ZONE_LOOKUP:
        return [_ingest_zone_file(lake, source)]
    return ingest_months(lake, source, dataset, parse_months(year, interval))


def parse_months(year: str, interval: str) -> list[Month]:
    """Parse a four-digit year and an interval such as '1-12' into a list of months."""
    if not re.fullmatch(YEAR_PATTERN, year):
        raise ValueError(f"bad year {year!r}; expected four digits")
    bounds = re.fullmatch(INTERVAL_PATTERN, interval)
    first, last = map(int, bounds.groups()) if bounds else (0, 0)
    if not 1 <= first <= last <= 12:
        raise ValueError(
            f"bad interval {interval!r}; expected 'a-b' with 1 <= a <= b <= 12"
        )
    return months_of(int(year), first, last)


def ingest_months(
    lake: Lake, source: Feed, dataset: str, months: Sequence[Month]
) -> list[IngestResult]:
    """Ingest the given months, skipping existing files. A missing source file is not an error."""
    existing = set(lake.raw.files(get_trip_dataset(dataset).name, months))
    if existing:
        keys = ", ".join(RAW_TRIP_KEYS.key(dataset, file) for file in sorted(existing))
        log.warning("already landed and left as they are: %s", keys)
    missing = [file for file in months if file not in existing]
    copied = (
        _copy_to_raw(lake, dataset, source.trip_files(dataset, missing))
        if missing
        else []
    )
    statuses = dict.fromkeys(existing, "skipped") | dict.fromkeys(copied, "copied")
    return [
        IngestResult(
            dataset,
            *file,
            RAW_TRIP_KEYS.key(dataset, file),
            statuses.get(file, "absent"),
        )
        for file in months
    ]


def ingest_available(lake: Lake, source: Feed, dataset: str) -> list[Month]:
    """Ingest all source files not yet in the raw zone and return their months."""
    is_missing = ~in_files(lake.raw.files(get_trip_dataset(dataset).name))
    return _copy_to_raw(
        lake, dataset, [df.where(is_missing) for df in source.trip_files(dataset)]
    )


def ingest_requested(
    lake: Lake, source: Feed, requests_df: DataFrame
) -> list[IngestResult]:
    """Process a table of ingest requests, ingesting each distinct file once.

    Invalid requests are skipped; ``expand_requests`` reports their validation errors.
    """
    valid_df = expand_requests(requests_df).where("error IS NULL")
    months_by_dataset = defaultdict(list)
    for dataset, *file in (
        valid_df.select("dataset", *FILE_COLUMNS).distinct().collect()
    ):
        months_by_dataset[dataset].append(Month(*file))

    def ingest_dataset(dataset: str) -> list[IngestResult]:
        if dataset == ZONE_LOOKUP:
            return ingest(lake, source, dataset)
        return ingest_months(lake, source, dataset, sorted(months_by_dataset[dataset]))

    return [
        result
        for results in run_concurrently(
            lake.spark, ingest_dataset, sorted(months_by_dataset)
        )
        for result in results
    ]


def _copy_to_raw(
    lake: Lake, dataset: str, source_dfs: Iterable[DataFrame]
) -> list[Month]:
    copied = [file for df in source_dfs for file in lake.raw.land(dataset, df)]
    log.info("landed %d %s files", len(copied), dataset)
    return sorted(copied)


def _ingest_zone_file(lake: Lake, source: Feed) -> IngestResult:
    if lake.storage.exists(lake.raw.zone_path):
        log.warning("already landed and left as it is: %s", RAW_ZONE_KEY)
        status = "skipped"
    elif (lines := source.zone_file()) is None:
        status = "absent"
    else:
        write_small_file(lines, lake.raw.zone_path)
        status = "copied"
    return IngestResult(ZONE_LOOKUP, None, None, RAW_ZONE_KEY, status)
