"""Expose a directory listing as a DataFrame so listing reports can also run on a live lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr


def list_objects(spark: SparkSession, root: str, directory: str) -> DataFrame:
    """List ``object_key``, ``size_bytes`` and ``modified_at`` for data files under a directory.

    Keys are relative to ``root``, which must include its scheme. No files are opened.
    """
    files_df = spark.read.load(
        f"{root}/{directory}", format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        substr("path", lit(len(root) + 2)).alias("object_key"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )
