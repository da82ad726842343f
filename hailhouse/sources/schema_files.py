"""A file-based schema registry: ``<registry_dir>/<schema_name>/<version_no>.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

_SCHEMA_KEY_PATTERN = r"/([^/]+)/([0-9]{1,9})\.json\z"


def read_schema_files(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read ``schema_name``, ``version_no`` and the JSON Schema ``definition`` of every version."""
    path = col("_metadata.file_path")
    return (
        spark.read.text(f"{registry_dir}/*/*.json", wholetext=True)
        .where(path.rlike(_SCHEMA_KEY_PATTERN))
        .select(
            regexp_extract(path, _SCHEMA_KEY_PATTERN, 1).alias("schema_name"),
            regexp_extract(path, _SCHEMA_KEY_PATTERN, 2)
            .try_cast("int")
            .alias("version_no"),
            col("value").alias("definition"),
        )
    )
