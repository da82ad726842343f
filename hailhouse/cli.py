"""CLI for ``python -m hailhouse <job> --lake <folder> ...`` and spark-submit."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from hailhouse.jobs import (
    compaction,
    corrections,
    csv_loads,
    ingest,
    reconciliation,
    refined,
    registration,
    reports,
    runs,
    trusted,
    zones,
)
from hailhouse.lake import Lake
from hailhouse.operators.listings import DEFAULT_INTERVAL, DEFAULT_YEAR
from hailhouse.operators.marts import CORE_MARTS, MARTS
from hailhouse.operators.registry import PINNED_VERSION
from hailhouse.schemas import DATASETS, DEFAULT_YEARS, TRIP_DATASETS, ZONE_LOOKUP
from hailhouse.settings import CONCURRENT_WRITER_SETTINGS
from hailhouse.sources.feeds import FolderFeed
from hailhouse.sources.schema_files import read_schema_files
from hailhouse.streaming.files import TriggerConfig
from hailhouse.streaming.hourly_pickups import start_hourly_counts
from hailhouse.streaming.marts import start_mart_updates
from hailhouse.streaming.month_close import MonthClose
from hailhouse.streaming.repeats import start_deduplication
from hailhouse.streaming.trusted import start_trusted_load

Job = Callable[[Lake, Namespace], int | None]

_OPTIONS = {
    "source": {"required": True, "help": "the publisher's folder or bucket"},
    "against": {"help": "a publisher's folder to count instead of the raw zone"},
    "folder": {
        "required": True,
        "help": "a folder of CSV files, each with its own header",
    },
    "registry": {"required": True, "help": "a folder of <table>/<version>.json files"},
    "pinned-version": {
        "type": int,
        "default": PINNED_VERSION,
        "help": "default: %(default)s",
    },
    "year": {"default": DEFAULT_YEAR, "help": "four digits (default: %(default)s)"},
    "interval": {
        "default": DEFAULT_INTERVAL,
        "help": "months as a-b (default: %(default)s)",
    },
    "years": {
        "nargs": "+",
        "type": int,
        "default": DEFAULT_YEARS,
        "help": "default: %(default)s",
    },
    "mode": {
        "choices": trusted.LOAD_MODES,
        "default": "overwrite",
        "help": "default: %(default)s",
    },
    "marts": {"nargs": "+", "choices": list(MARTS), "default": CORE_MARTS},
    "report": {"required": True, "choices": list(reports.REPORTS)},
    "table": {"required": True, "help": "a mart or report of the refined zone"},
    "version": {"type": int, "help": "default: the latest"},
    "to-version": {"required": True, "type": int},
    "load-date": {
        "type": date.fromisoformat,
        "help": "of the zone lookup (default: today)",
    },
    "every": {"help": "such as '5 minutes'; without it the stream catches up and ends"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. The launcher sets the master and cluster config."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hailhouse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"hailhouse {options.name}")
    spark = builder.config(map=CONCURRENT_WRITER_SETTINGS).getOrCreate()
    lake = Lake(spark, options.lake, options.trusted_database, options.refined_database)
    return options.job(lake, options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hailhouse", description="Jobs of a taxi-trip lakehouse."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="job", required=True)

    def add_command(
        name: str, job: Job, *option_names: str, datasets: Sequence[str] = ()
    ) -> None:
        command = subparsers.add_parser(name, help=job.__doc__, allow_abbrev=False)
        command.set_defaults(job=job)
        command.add_argument("--lake", required=True, help="the lake's root folder")
        command.add_argument("--trusted-database", default="trusted")
        command.add_argument("--refined-database", default="refined")
        if datasets:
            command.add_argument("--dataset", required=True, choices=datasets)
        for option in option_names:
            command.add_argument(f"--{option}", **_OPTIONS[option])

    trip_datasets = list(TRIP_DATASETS)
    add_command("run", _run, "source", "years", "load-date")
    add_command("steps", _steps, "source", "years")
    add_command("ingest", _ingest, "source", "year", "interval", datasets=DATASETS)
    add_command("trusted", _trusted, "mode", "load-date", datasets=DATASETS)
    add_command("refined", _refined, "years", "marts")
    add_command("register", _register, "marts")
    add_command("schemas", _schemas, "registry", "pinned-version")
    add_command("refresh", _refresh, "years")
    add_command("report", _report, "report", "years")
    add_command("locate", _locate, "years")
    add_command("reconcile", _reconcile, "years", "against")
    add_command("rebuild", _rebuild, "year", "interval", datasets=trip_datasets)
    add_command("compact", _compact, datasets=trip_datasets)
    add_command("compare", _compare, "source", datasets=trip_datasets)
    add_command("restate", _restate, "source", datasets=trip_datasets)
    add_command("upsert", _upsert, "source", datasets=trip_datasets)
    add_command("load-csv", _load_csv, "folder", datasets=trip_datasets)
    add_command("quarantine", _quarantine, "folder", datasets=trip_datasets)
    add_command("show", _show, "table", "version")
    add_command("history", _history, "table")
    add_command("restore", _restore, "table", "to-version")
    add_command("stream-trusted", _stream_trusted, "every", datasets=trip_datasets)
    add_command("stream-marts", _stream_marts, "years", "every")
    add_command("stream-hourly", _stream_hourly, "years", "every")
    add_command("stream-distinct", _stream_distinct, "every", datasets=trip_datasets)
    add_command("stream-close", _stream_close, "every", datasets=trip_datasets)
    return parser


def _run(lake: Lake, options: Namespace) -> None:
    """ingest, load, publish and register everything"""
    load_date = options.load_date or date.today()
    print(
        *runs.run_pipeline(lake, _source(lake, options), options.years, load_date),
        sep="\n",
    )


def _steps(lake: Lake, options: Namespace) -> int:
    """run the trip jobs step by step, continuing on failure"""
    results = runs.run_steps(
        runs.default_steps(lake, _source(lake, options), options.years)
    )
    for step in results:
        print(
            step.step_no,
            step.step_name,
            step.status,
            step.error or f"{step.n_rows} rows",
        )
    return int(any(step.status == "failed" for step in results))


def _ingest(lake: Lake, options: Namespace) -> None:
    """copy missing source files into the raw zone"""
    source = _source(lake, options)
    for result in ingest.ingest(
        lake, source, options.dataset, options.year, options.interval
    ):
        print(result.raw_key, result.status)


def _trusted(lake: Lake, options: Namespace) -> None:
    """load a raw folder into its trusted table"""
    if options.dataset == ZONE_LOOKUP:
        zones.load_zone_file(lake, options.load_date or date.today(), options.mode)
    else:
        trusted.load_trips(lake, options.dataset, options.mode)


def _refined(lake: Lake, options: Namespace) -> None:
    """publish the marts from the trusted tables"""
    for name, version in sorted(
        refined.build_marts(lake, options.years, options.marts).items()
    ):
        print(name, "version", version.number)


def _register(lake: Lake, options: Namespace) -> None:
    """register tables and new monthly partitions in the catalog"""
    names = registration.register_trusted(lake) + registration.register_marts(
        lake, options.marts
    )
    print(*names, sep="\n")


def _schemas(lake: Lake, options: Namespace) -> int:
    """register catalog tables from the accepted JSON Schemas in a registry"""
    versions = read_schema_files(lake.spark, options.registry)
    try:
        registration.register_schema_version(lake, versions, options.pinned_version)
    except registration.TableRegistrationError as error:
        for table, reason in error.reasons.items():
            print(table, reason)
        return 1
    return 0


def _refresh(lake: Lake, options: Namespace) -> None:
    """incrementally refresh the month mart from newly ingested files"""
    print("version", refined.refresh_month_mart(lake, years=options.years).number)


def _report(lake: Lake, options: Namespace) -> None:
    """publish a report on the lake's trips or files"""
    print("version", reports.publish_report(lake, options.report, options.years).number)


def _locate(lake: Lake, options: Namespace) -> None:
    """write trips enriched with borough and zone names"""
    zones.write_trips_with_zones(
        lake, lake.trips(options.years), zones.read_current_zones(lake)
    )


def _reconcile(lake: Lake, options: Namespace) -> None:
    """reconcile row counts across the raw zone, trusted tables and marts"""
    source = FolderFeed(lake.spark, options.against) if options.against else None
    reconciliation.reconcile(lake, source, options.years).show()


def _rebuild(lake: Lake, options: Namespace) -> None:
    """rebuild pickup-month partitions of a trusted table from the raw zone"""
    months = ingest.parse_months(options.year, options.interval)
    trusted.rebuild_months(lake, options.dataset, months)


def _compact(lake: Lake, options: Namespace) -> None:
    """compact small files in a trusted table"""
    compaction.compact_months(lake, options.dataset)


def _compare(lake: Lake, options: Namespace) -> None:
    """count the changes that republished files would make"""
    corrections.compare_file_versions(
        lake, _source(lake, options), options.dataset
    ).read().show()


def _restate(lake: Lake, options: Namespace) -> None:
    """replace the rows of republished files in a trusted table"""
    corrections.restate_files(lake, _source(lake, options), options.dataset)


def _upsert(lake: Lake, options: Namespace) -> None:
    """upsert republished trips into a trusted table by natural key"""
    corrections.upsert_trips(lake, _source(lake, options), options.dataset)


def _load_csv(lake: Lake, options: Namespace) -> None:
    """load trips from CSV files"""
    csv_loads.load_csv_trips(lake, options.folder, options.dataset)


def _quarantine(lake: Lake, options: Namespace) -> None:
    """quarantine invalid CSV lines"""
    result = csv_loads.quarantine_folder(lake, options.folder, options.dataset)
    result.quarantined.groupBy("reason").count().show()


def _show(lake: Lake, options: Namespace) -> None:
    """print the first rows of a mart or report"""
    lake.mart(options.table).read(options.version).show(50, truncate=False)


def _history(lake: Lake, options: Namespace) -> None:
    """list the versions of a mart or report"""
    for version in lake.mart(options.table).history():
        print(version.number, version.committed_at, dict(version.notes))


def _restore(lake: Lake, options: Namespace) -> None:
    """restore a mart or report to an earlier version"""
    print("version", lake.mart(options.table).restore(options.to_version).number)


def _stream_trusted(lake: Lake, options: Namespace) -> None:
    """stream new raw files into a trusted table"""
    start_trusted_load(
        lake, options.dataset, TriggerConfig(options.every)
    ).awaitTermination()


def _stream_marts(lake: Lake, options: Namespace) -> None:
    """update the core marts as new files arrive"""
    start_mart_updates(
        lake, options.years, TriggerConfig(options.every)
    ).awaitTermination()


def _stream_hourly(lake: Lake, options: Namespace) -> None:
    """update hourly pickup counts by borough as new files arrive"""
    zones_df = zones.read_current_zones(lake)
    start_hourly_counts(
        lake, zones_df, options.years, TriggerConfig(options.every)
    ).awaitTermination()


def _stream_distinct(lake: Lake, options: Namespace) -> None:
    """deduplicate records as new files arrive"""
    start_deduplication(
        lake, options.dataset, TriggerConfig(options.every)
    ).awaitTermination()


def _stream_close(lake: Lake, options: Namespace) -> None:
    """finalize each month's count after a one-month grace period"""
    MonthClose(lake, options.dataset).start(
        TriggerConfig(options.every)
    ).awaitTermination()


def _source(lake: Lake, options: Namespace) -> FolderFeed:
    return FolderFeed(lake.spark, options.source)
