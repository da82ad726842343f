"""Spark settings for large writes, applied in isolated sessions so other jobs are unaffected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hailhouse.frames import create_local_df

# Each task writes to one or a few month partitions. Keeping a writer open for each lets Spark
# skip sorting the task's rows, which needs ten times the output file's size in memory.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 8}

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 3


def create_sized_session(
    spark: SparkSession, target_bytes: int, merge_files: bool = True
) -> SparkSession:
    """Create an isolated session in which each task handles up to ``target_bytes`` of Parquet.

    With ``merge_files``, a scan below that size runs as one task regardless of its file count.
    Otherwise, each task reads from at most one file.
    """
    size_settings = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 1 if merge_files else target_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_EXPANSION_FACTOR
        * target_bytes,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return create_isolated_session(
        spark, {**CONCURRENT_WRITER_SETTINGS, **size_settings}
    )


def get_shuffle_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def with_settings(df: DataFrame, settings: Mapping[str, int | bool]) -> DataFrame:
    """Rebind a DataFrame to an isolated session so it is computed and written with ``settings``."""
    session = create_isolated_session(df.sparkSession, settings)
    # A union runs in the session of its left-hand DataFrame.
    return create_local_df(session, [], df.schema.toDDL()).union(df)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, int | bool]
) -> SparkSession:
    """Create a session on the same cluster, copying the config and overriding ``settings``.

    Temporarily changing the shared session is unsafe: Spark reads some settings at both
    planning and execution time, and a query fails if the values differ.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
