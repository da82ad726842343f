"""Helpers for building DataFrames and running independent Spark jobs concurrently."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import zip_longest
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    # Each union re-analyzes its whole subplan, so combine the DataFrames as a balanced tree.
    while len(dfs) > 1:
        pairs = zip_longest(dfs[::2], dfs[1::2])
        dfs = [
            a if b is None else a.unionByName(b, allowMissingColumns=True)
            for a, b in pairs
        ]
    return dfs[0]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of rows.

    Using Arrow produces a local relation, so the planner knows its size and no Python
    worker is started to read it.
    """
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def compute_fingerprint(rows: DataFrame, *args: object) -> str:
    """Return a SHA-256 fingerprint of a job's arguments and input file paths."""
    payload = json.dumps([args, sorted(rows.inputFiles())])
    return hashlib.sha256(payload.encode()).hexdigest()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept to recompute lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so that small jobs share the cluster.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
