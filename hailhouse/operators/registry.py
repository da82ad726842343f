"""Schema registry of JSON Schema definitions, keyed by ``schema_name`` and ``version_no``."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, lit, size, struct, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailhouse.schemas import MONTH_COLUMNS

PINNED_VERSION = 1

_DEFINITION_SCHEMA = (
    "schema_name string, version_no int,"
    " fields array<struct<name: string, type: string, format: string>>, required array<string>"
)
_COMPATIBILITY_SCHEMA = (
    "schema_name string, version_no int, status string, conflicts string"
)


def parse_definitions(versions: DataFrame) -> DataFrame:
    """Parse each version into its ``fields`` (name, type, format) and ``required`` field names.

    Fields keep their declared order. ``fields`` is null unless the definition is a single JSON
    object containing a 'properties' object. For duplicate keys, the last value is used.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DEFINITION_SCHEMA))

    def to_string(value: object) -> str | None:
        is_str_or_none = value is None or isinstance(value, str)
        text = value if is_str_or_none else json.dumps(value, sort_keys=True)
        return text and text.encode(errors="replace").decode()

    def parse_definition(definition: str | None) -> dict:
        try:
            # NaN and Infinity are not valid JSON; parse_constant=int makes them raise ValueError.
            document = json.loads(definition or "", parse_constant=int)
        except (ValueError, RecursionError):
            return {}
        if not isinstance(document, dict) or not isinstance(
            document.get("properties"), dict
        ):
            return {}
        fields = []
        for name, raw_spec in document["properties"].items():
            spec = raw_spec if isinstance(raw_spec, dict) else {}
            fields.append(
                (
                    to_string(name),
                    to_string(spec.get("type")),
                    to_string(spec.get("format")),
                )
            )
        required = (
            document["required"] if isinstance(document.get("required"), list) else []
        )
        return {
            "fields": fields,
            "required": [to_string(n) for n in required if isinstance(n, str)],
        }

    def parse_batches(batches):
        for batch in batches:
            rows = [
                row | parse_definition(row["definition"]) for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    definitions = versions.selectExpr(
        "schema_name", "INT(version_no) AS version_no", "definition"
    )
    return definitions.mapInArrow(parse_batches, _DEFINITION_SCHEMA)


def get_table_definitions(
    versions: DataFrame, version_no: int = PINNED_VERSION
) -> DataFrame:
    """Return ``table_name`` and ``columns`` for each parseable schema at the given version."""
    is_partitioned = size(array_except(lit(list(MONTH_COLUMNS)), "fields.name")) == 0

    def to_column_definition(field: Column) -> Column:
        json_type = field["type"]
        json_format = field["format"]
        data_type = (
            when((json_type == "integer") & (json_format == "int64"), "bigint")
            .when(json_type == "integer", "int")
            .when(json_type == "number", "double")
            .when(json_type == "boolean", "boolean")
            .when(
                (json_type == "string") & (json_format == "date-time"), "timestamp_ntz"
            )
            .otherwise("string")
        )
        return struct(
            field["name"].alias("column_name"),
            data_type.alias("data_type"),
            (is_partitioned & field["name"].isin(list(MONTH_COLUMNS))).alias(
                "is_partition"
            ),
        )

    return (
        parse_definitions(versions.where(col("version_no") == version_no))
        .where("fields IS NOT NULL")
        .select(
            col("schema_name").alias("table_name"),
            transform("fields", to_column_definition).alias("columns"),
        )
    )


def check_compatibility(versions: DataFrame) -> DataFrame:
    """Mark each version 'accepted', 'rejected' (with its ``conflicts``) or 'invalid'.

    A version is accepted if it matches every earlier accepted version on the type and format of
    shared fields and on which fields are required: only optional fields may be added or removed.

    When comparing two versions, required names that neither declares as a field are ignored. Each
    status depends on the earlier ones, so a schema's versions are processed in order.
    """

    def check_batches(batches):
        current_schema, known_types, accepted_versions = None, {}, set()
        for batch in batches:
            statuses, reasons = [], []
            for row in batch.to_pylist():
                if row["schema_name"] != current_schema:
                    current_schema, known_types, accepted_versions = (
                        row["schema_name"],
                        {},
                        set(),
                    )
                status, conflicts = "invalid", set()
                if row["fields"] is not None:
                    field_types = {
                        f["name"]: (f["type"], f["format"]) for f in row["fields"]
                    }
                    names = frozenset(field_types)
                    required = frozenset(row["required"])
                    conflicts = {
                        n
                        for n, dtype in field_types.items()
                        if known_types.get(n, dtype) != dtype
                    }
                    for old_names, old_required in accepted_versions:
                        conflicts |= (required ^ old_required) & (names | old_names)
                    status = "rejected" if conflicts else "accepted"
                    if not conflicts:
                        known_types |= field_types
                        accepted_versions.add((names, required))
                statuses.append(status)
                reasons.append(",".join(sorted(conflicts)) if conflicts else None)
            yield (
                batch.select(["schema_name", "version_no"])
                .append_column("status", pa.array(statuses, pa.string()))
                .append_column("conflicts", pa.array(reasons, pa.string()))
            )

    return (
        parse_definitions(versions)
        .repartition("schema_name")
        .sortWithinPartitions("schema_name", "version_no")
        .mapInArrow(check_batches, _COMPATIBILITY_SCHEMA)
    )
