"""Test external catalog tables and the schema registry that can define them."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from hailhouse.jobs.registration import (
    TableRegistrationError,
    register_definitions,
    register_marts,
    register_trusted,
)
from hailhouse.jobs.trusted import load_trips
from hailhouse.operators import registry
from hailhouse.operators.marts import PASSENGER_MART
from hailhouse.plans import inputs, validation
from hailhouse.sources.catalog import sanitize_name
from hailhouse.sources.versioned_table import SchemaMismatchError
from tests.builders import list_data_files, make_df, land, local, trip
from tests.compare import to_multiset
from tests.odd_rows import definition


def test_registered_tables_are_external_and_pick_up_new_partitions(spark, lake):
    land(lake, green=[trip("2019-01-05")])
    load_trips(lake, "green", "incremental")
    green_table = str(register_trusted(lake)[0])
    assert to_multiset(spark.table(green_table), "month") == {1: 1}

    land(
        lake,
        green=[trip(day, file=(2019, 2)) for day in ("2019-01-31", "2019-02-05", None)],
    )
    load_trips(lake, "green", "incremental")
    register_trusted(lake)
    assert to_multiset(spark.table(green_table), "month") == {1: 2, 2: 1, None: 1}

    files_before = list_data_files(lake.root)
    spark.sql(f"DROP DATABASE {lake.trusted_database} CASCADE")
    assert list_data_files(lake.root) == files_before


def test_creates_tables_from_pinned_schema_version(spark, lake):
    versions = [
        ("rides", 1, definition(fare="string")),
        ("rides", 2, definition(month="integer", fare="number", year="integer")),
        (PASSENGER_MART, 2, definition(total_passenger="integer", taxi_type="string")),
        ("../outside", 2, definition(fare="number")),
    ]
    definitions = registry.get_table_definitions(
        make_df(spark, "schema_versions", versions), 2
    )

    register_definitions(lake, definitions)

    assert spark.table(
        f"{lake.trusted_database}.{sanitize_name('../outside')}"
    ).columns == ["fare"]
    assert not (local(lake.root) / "outside").exists()
    columns = spark.catalog.listColumns(f"{lake.trusted_database}.rides")
    assert [
        (column.name, column.dataType, column.isPartition) for column in columns
    ] == [
        ("fare", "double", False),
        ("year", "int", True),
        ("month", "int", True),
    ]
    lake.mart(PASSENGER_MART).publish(
        spark.sql("SELECT 7 total_passenger, 'Green' taxi_type")
    )
    assert to_multiset(spark.table(f"{lake.refined_database}.{PASSENGER_MART}")) == {
        (7, "Green"): 1
    }


def test_pinning_new_version_updates_table_without_rewriting_files(spark, lake):
    land(lake, green=[trip()])
    load_trips(lake, "green")
    files_before = list_data_files(lake.root)
    partition_fields = {"year": "integer", "month": "integer"}
    versions = [
        ("green_taxi", 1, definition(fare_amount="number", **partition_fields)),
        ("green_taxi", 2, definition(tip_amount="number", **partition_fields)),
    ]
    for version, amount in ((1, 10.0), (2, 2.0)):
        definitions = registry.get_table_definitions(
            make_df(spark, "schema_versions", versions), version
        )
        register_definitions(lake, definitions)
        green_table = str(register_trusted(lake)[0])
        assert to_multiset(spark.table(green_table)) == {(amount, 2019, 1): 1}
    assert list_data_files(lake.root) == files_before


def test_registration_error_is_raised_after_other_tables_are_registered(spark, lake):
    versions = [("twins", 1, definition(a="string", A="string"))]
    versions += [
        (name, 1, definition(a="string"))
        for name in ("fhv-taxi", "fhv taxi", "fhv_taxi")
    ]
    definitions = registry.get_table_definitions(
        make_df(spark, "schema_versions", versions)
    )
    with pytest.raises(TableRegistrationError) as exc_info:
        register_definitions(lake, definitions)
    assert list(exc_info.value.reasons) == ["twins"]
    assert (
        spark.sql(f"SHOW TABLES IN {lake.trusted_database} LIKE 'fhv_taxi*'").count()
        == 3
    )


def test_mart_enforces_declared_schema_and_syncs_new_columns_to_catalog(spark, lake):
    mart = lake.mart(PASSENGER_MART)
    for invalid_columns in (
        "7 total_passenger",
        "7L total_passenger, 'Green' taxi_type",
    ):
        with pytest.raises(SchemaMismatchError):
            mart.publish(spark.sql(f"SELECT {invalid_columns}"))
    mart.publish(spark.sql("SELECT 7 total_passenger, 'Green' taxi_type"))
    (table_name,) = register_marts(lake, [PASSENGER_MART])
    mart.publish(spark.sql("SELECT 8 total_passenger, 'Green' taxi_type, 0.5D share"))
    assert to_multiset(spark.table(str(table_name))) == {(8, "Green", 0.5): 1}


def test_compatibility_check_tolerates_undefined_required_fields_and_duplicate_keys(
    spark,
):
    schemas = [
        definition(a="string"),
        definition(["ghost"], a="string"),
        '{"title": "x", "title": "y", "properties": {"a": {"type": "string"}}}',
        definition(a="string", ghost="string"),
        '{"properties": {"a": {"type": "string", "default": NaN}}}',
    ]
    versions_df = make_df(
        spark, "schema_versions", [("s", n, text) for n, text in enumerate(schemas, 1)]
    )
    assert set(
        to_multiset(registry.check_compatibility(versions_df).drop("schema_name"))
    ) == {
        (1, "accepted", None),
        (2, "accepted", None),
        (3, "accepted", None),
        (4, "rejected", "ghost"),
        (5, "invalid", None),
    }


def parse_definition(schema_json: str) -> tuple[dict, set] | None:
    """Return each field's (type, format) and the required names, or None for an invalid schema."""
    try:
        schema = json.loads(schema_json)
    except ValueError:
        return None
    if not isinstance(schema, dict) or not isinstance(schema.get("properties"), dict):
        return None
    types = {
        name: (field.get("type"), field.get("format"))
        for name, field in schema["properties"].items()
    }
    return types, set(schema.get("required", ()))


def check_pairwise_compatibility(versions) -> set:
    """Compute expected results by comparing each version with all previously accepted versions."""
    results, accepted = set(), defaultdict(list)
    for name, version, schema_json in sorted(versions):
        if (parsed := parse_definition(schema_json)) is None:
            results.add((name, version, "invalid", None))
            continue
        types, required = parsed
        conflicts = set()
        for old_types, old_required in accepted[name]:
            conflicts |= {
                f for f in types.keys() & old_types.keys() if types[f] != old_types[f]
            }
            conflicts |= {
                f for f in required ^ old_required if f in types or f in old_types
            }
        if conflicts:
            results.add((name, version, "rejected", ",".join(sorted(conflicts))))
        else:
            results.add((name, version, "accepted", None))
            accepted[name].append(parsed)
    return results


def test_compatibility_check_matches_pairwise_reference(spark, data_dir):
    versions = inputs.table(spark, data_dir, "schema_versions").collect()
    results = to_multiset(validation.schema_compatibility_check(spark, data_dir))
    assert results == dict.fromkeys(check_pairwise_compatibility(versions), 1)


def test_compatibility_check_handles_histories_spanning_arrow_batches(
    spark, set_option
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(5)
    field_specs = ["integer"] * 6 + [
        "string",
        {},
        {"type": "integer", "format": "int64"},
    ]
    # Synthetic malformed schema definitions.
    malformed = [
        '{"properties": {}} x',
        '{"properties": {}},{}',
        "[]",
        "",
        '{"properties": null}',
    ]

    def generate_schema() -> str:
        if rng.random() < 0.1:
            return rng.choice(malformed)
        fields = {name: rng.choice(field_specs) for name in rng.sample("aAbcdé", 3)}
        return definition(["a"] if rng.random() < 0.2 else None, **fields)

    versions = [
        (f"s{schema}", n, generate_schema())
        for schema in range(12)
        for n in range(1, 26)
    ]
    rng.shuffle(versions)
    results = to_multiset(
        registry.check_compatibility(make_df(spark, "schema_versions", versions))
    )
    assert results == dict.fromkeys(check_pairwise_compatibility(versions), 1)
