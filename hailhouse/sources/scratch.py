"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from hailhouse.sources.storage import Storage

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_MASTERS = ("local", "local-cluster")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] not in _LOCAL_MASTERS:
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        parent = tempfile.gettempdir()
        checkpoint_dir = Storage(spark, parent).folder_until_exit(parent, "hailhouse")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    parent = get_checkpoint_dir(spark)
    return Storage(spark, parent).folder_until_exit(parent, f"hailhouse-{label}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage. Best for aggregates and iterative state."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet, which is smaller and supports column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
