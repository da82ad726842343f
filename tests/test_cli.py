"""Test the CLI end to end, from a source directory to catalog tables."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest

from hailhouse import Lake
from hailhouse.cli import main
from hailhouse.jobs.reports import REPORTS
from hailhouse.operators.marts import CORE_MARTS, PASSENGER_MART
from hailhouse.settings import CONCURRENT_WRITER_SETTINGS
from hailhouse.sources.object_keys import SOURCE_ZONE_KEY
from hailhouse.streaming.hourly_pickups import get_hourly_table
from tests.builders import reissued_trip, corrupt_files, trip, write_source_file
from tests.compare import to_multiset, count_rows_by_month
from tests.odd_rows import definition

FILES = {
    "green_tripdata_2019-01": [trip("2019-01-05")] * 3,
    "green_tripdata_2020-02": [trip("2020-02-05"), trip("2019-01-31")],
    "yellow_tripdata_2019-03": [trip("2019-03-05", route=(2, 1))] * 25,
    "yellow_tripdata_2020-12": [trip("2020-12-05", route=(2, 1), fare_amount=400.0)],
}


def make_lake(spark, base_dir: Path) -> Lake:
    """Create a lake with a space in its path to exercise path escaping and unescaping."""
    suffix = uuid4().hex
    return Lake(
        spark, str(base_dir / "the lake"), f"trusted_{suffix}", f"refined_{suffix}"
    )


def run(lake: Lake, job: str, *args: object) -> int:
    database_args = [f"--trusted-database={lake.trusted_database}"]
    database_args += [f"--refined-database={lake.refined_database}"]
    return main([job, "--lake", lake.root, *database_args, *map(str, args)])


def trips_per_type(lake: Lake) -> dict[str, int]:
    return {row.taxi_type: row[0] for row in lake.mart(PASSENGER_MART).read().collect()}


@pytest.fixture(scope="module", autouse=True)
def usual_settings_afterwards(spark):
    yield
    for name in CONCURRENT_WRITER_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> Path:
    return publish(tmp_path_factory.mktemp("source"))


def publish(source_dir: Path) -> Path:
    for name, rows in FILES.items():
        table = f"{name.partition('_')[0]}_trips"
        write_source_file(source_dir / "trip data" / f"{name}.parquet", table, rows)
    (source_dir / SOURCE_ZONE_KEY).parent.mkdir()
    (source_dir / SOURCE_ZONE_KEY).write_text(
        "id,b,z,s\r\n1,North,A,x\r\n2,South,B,x\r\n2,South,B,x"
    )
    return source_dir


@pytest.fixture(scope="module")
def full_lake(spark, source, tmp_path_factory) -> Lake:
    lake = make_lake(spark, tmp_path_factory.mktemp("full"))
    assert run(lake, "run", "--source", source, "--load-date", "2021-01-15") == 0
    return lake


def test_full_run_is_idempotent(spark, source, full_lake):
    trusted_tables = ("green_taxi", "yellow_taxi", "zone_lookup_taxi")
    table_names = [f"{full_lake.trusted_database}.{table}" for table in trusted_tables]
    table_names += [f"{full_lake.refined_database}.{mart}" for mart in CORE_MARTS]
    before = [to_multiset(spark.table(name)) for name in table_names]
    assert [rows.total() for rows in before] == [5, 26, 3, 1, 2, 2, 4]

    run(full_lake, "run", "--source", source, "--load-date", "2021-01-15")

    assert [to_multiset(spark.table(name)) for name in table_names] == before
    assert (
        run(full_lake, "reconcile")
        == run(full_lake, "reconcile", "--against", source)
        == 0
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_can_be_published(full_lake, name):
    run(full_lake, "report", "--report", name)
    assert not full_lake.mart(name).read().isEmpty()


def test_duplicate_zone_does_not_duplicate_trips(spark, full_lake):
    run(full_lake, "locate")
    enriched_df = spark.read.parquet(f"{full_lake.root}/refined/trips_with_zones")
    assert to_multiset(enriched_df, "pickup_borough", "dropoff_zone") == {
        ("North", "B"): 5,
        ("South", "A"): 26,
    }


def test_jobs_run_individually(spark, source, tmp_path, capsys):
    lake = make_lake(spark, tmp_path)
    for period_args in (["--year", "2019", "--interval", "1-12"], []):
        run(lake, "ingest", "--source", source, "--dataset", "green", *period_args)
        run(lake, "trusted", "--dataset", "green", "--mode", "incremental")
    run(lake, "compact", "--dataset", "green")
    assert len(lake.trip_table("green").read().inputFiles()) == 2
    run(lake, "trusted", "--dataset", "yellow", "--mode", "incremental")
    run(lake, "refined", "--marts", PASSENGER_MART)
    assert trips_per_type(lake) == {"Green": 5, "Yellow": 0}

    reissue_path = tmp_path / "trip data" / "yellow_tripdata_2020-12.parquet"
    write_source_file(
        reissue_path,
        "yellow_reissues",
        [reissued_trip("2020-12-05"), reissued_trip("2020-11-30")],
    )
    for job in ("compare", "restate", "upsert"):
        run(lake, job, "--source", tmp_path, "--dataset", "yellow")
    run(lake, "refined", "--marts", PASSENGER_MART, "--years", "2020")
    assert trips_per_type(lake) == {"Green": 1, "Yellow": 2}

    run(lake, "restore", "--table", PASSENGER_MART, "--to-version", 0)
    assert trips_per_type(lake) == {"Green": 5, "Yellow": 0}
    capsys.readouterr()
    run(lake, "history", "--table", PASSENGER_MART)
    assert [line[0] for line in capsys.readouterr().out.splitlines()] == ["0", "1", "2"]


def test_steps_continue_after_failure_and_exit_nonzero(spark, tmp_path, capsys):
    source = publish(tmp_path)
    lake = make_lake(spark, tmp_path)
    corrupt_files(str(source), "green_tripdata_2020*")

    assert run(lake, "steps", "--source", source) == 1

    steps = [
        line.split()[1:3]
        for line in capsys.readouterr().out.splitlines()
        if line[1:2] == " "
    ]
    assert steps == [
        ["ingest_green_2019", "ok"],
        ["ingest_green_2020", "failed"],
        ["ingest_yellow_2019", "ok"],
        ["ingest_yellow_2020", "ok"],
        ["trusted_yellow", "ok"],
        ["trusted_green", "ok"],
        ["refined", "ok"],
    ]
    assert trips_per_type(lake) == {"Green": 3, "Yellow": 26}


def test_registers_tables_only_for_compatible_schemas(spark, tmp_path, capsys):
    for table, new_type in {"rides": "number", "fares": "string"}.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "1.json").write_text(definition(fare="number"))
        (tmp_path / table / "2.json").write_text(
            definition(fare=new_type, tip="number")
        )
    lake = make_lake(spark, tmp_path)

    assert run(lake, "schemas", "--registry", tmp_path, "--pinned-version", 2) == 1

    assert capsys.readouterr().out == "fares rejected: fare\n"
    assert not spark.catalog.tableExists(f"{lake.trusted_database}.fares")
    assert spark.table(f"{lake.trusted_database}.rides").columns == ["fare", "tip"]


def test_streams_process_available_data_and_terminate(spark, source, tmp_path):
    lake = make_lake(spark, tmp_path)
    for dataset in ("green", "zone_lookup"):
        run(lake, "ingest", "--source", source, "--dataset", dataset)
    run(lake, "trusted", "--dataset", "zone_lookup")

    run(lake, "stream-trusted", "--dataset", "green")
    run(lake, "stream-marts")
    run(lake, "stream-hourly")

    assert count_rows_by_month(lake.trip_table("green")) == {(2019, 1): 1, (2020, 2): 1}
    assert trips_per_type(lake) == {"Green": 2, "Yellow": 0}
    assert to_multiset(get_hourly_table(lake).read(), "borough", "trips") == {
        ("North", 1): 2
    }
