"""Run the pipeline end to end, from source files to marts and catalog tables.

Each stage determines its remaining work from persisted state. To resume a run interrupted at
any point, rerun it with the same arguments.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import functions as F

from hailhouse.frames import run_concurrently
from hailhouse.jobs.ingest import ingest, ingest_months
from hailhouse.jobs.refined import build_marts
from hailhouse.jobs.registration import register_marts, register_trusted
from hailhouse.jobs.trusted import load_trips
from hailhouse.jobs.zones import load_zone_file
from hailhouse.lake import Lake
from hailhouse.months import Month, months_of
from hailhouse.operators.marts import PASSENGER_MART
from hailhouse.schemas import (
    DATASETS,
    DEFAULT_YEARS,
    GREEN,
    TRIP_DATASETS,
    YELLOW,
    ZONE_LOOKUP,
)
from hailhouse.sources.catalog import TableName
from hailhouse.sources.feeds import Feed

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A named pipeline step whose callable returns its output row count."""

    name: str
    run: Callable[[], int]


class StepResult(NamedTuple):
    """A step's status, with its row count on success or error message on failure."""

    step_no: int
    step_name: str
    status: Literal["ok", "failed"]
    n_rows: int | None
    error: str | None


def run_pipeline(
    lake: Lake, source: Feed, years: Sequence[int], load_date: date
) -> list[TableName]:
    """Ingest and load trips for ``years`` and the zone lookup, publish marts, register tables.

    The three datasets are processed concurrently, and any failure aborts the run before the
    marts are built. Returns the names of the seven catalog tables.
    """
    months = [month for year in years for month in months_of(year)]

    def ingest_and_load(dataset: str) -> None:
        if dataset != ZONE_LOOKUP:
            ingest_months(lake, source, dataset, months)
            load_trips(lake, dataset, "incremental")
        elif ingest(lake, source, dataset)[0].status != "absent":
            load_zone_file(lake, load_date)

    run_concurrently(lake.spark, ingest_and_load, DATASETS)
    build_marts(lake, years)
    return register_trusted(lake) + register_marts(lake)


def default_steps(
    lake: Lake, source: Feed, years: Sequence[int] = DEFAULT_YEARS
) -> list[Step]:
    """Return the pipeline steps: one ingest per dataset and year, trusted loads, then marts."""

    def ingest_year(dataset: str, year: int) -> int:
        results = ingest_months(lake, source, dataset, months_of(year))
        copied = [
            Month(year, result.file_month)
            for result in results
            if result.status == "copied"
        ]
        return sum(df.count() for df in lake.raw.trip_files(dataset, copied))

    def load_trusted(dataset: str) -> int:
        load_trips(lake, dataset, "incremental")
        return lake.trip_table(dataset).read().count()

    def build_refined() -> int:
        build_marts(lake, years)
        return lake.mart(PASSENGER_MART).read().agg(F.sum("total_passenger")).first()[0]

    ingest_steps = [
        Step(f"ingest_{dataset}_{year}", partial(ingest_year, dataset, year))
        for dataset in TRIP_DATASETS
        for year in years
    ]
    load_steps = [
        Step(f"trusted_{spec.name}", partial(load_trusted, spec.name))
        for spec in (YELLOW, GREEN)
    ]
    return [*ingest_steps, *load_steps, Step("refined", build_refined)]


def run_steps(steps: Iterable[Step]) -> list[StepResult]:
    """Run steps sequentially, recording failures and continuing with the available data."""
    results = []
    for step_no, step in enumerate(steps, start=1):
        try:
            results.append(StepResult(step_no, step.name, "ok", step.run(), None))
        except Exception as error:
            log.exception("step %d, %s, failed", step_no, step.name)
            results.append(
                StepResult(step_no, step.name, "failed", None, _format_error(error))
            )
    return results


def _format_error(error: Exception) -> str:
    """Format an error on one line, omitting the JVM stack trace, which is logged separately."""
    message = str(error).partition("\n\tat ")[0]
    return " ".join([f"{type(error).__name__}:", *message.split()])
