"""Find the connected components of a graph, each identified by its minimum node ID."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from hailhouse.llm.batches import coalesce_batches
from hailhouse.llm.skew import salted_join
from hailhouse.sources.scratch import materialize

_EDGE_SCHEMA = "node long, parent long"
_BATCH_BYTES = 1 << 24


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``node`` connected to another, given edges as ID pairs.

    Edges point from the larger node ID to the smaller. Each iteration finds every node's minimum
    parent, hooks its other parents to that one, and applies pointer jumping to all edges. This
    converges in a polylogarithmic number of iterations. Tasks also contract their edges locally,
    so a dense subgraph collapses to a star immediately. Each iteration is materialized, and no
    edges are collected to the driver.
    """
    edges = edge_list.toDF("node", "parent")
    while True:
        edges = materialize(edges.mapInArrow(_contract_edges, _EDGE_SCHEMA))
        endpoints = edges.select(
            explode(array("node", "parent")).alias("node"), "parent"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("least"),
                F.max("parent").alias("most"),
                count("*").alias("degree"),
            )
        )
        if nodes.where(col("least") != col("most")).isEmpty():
            return nodes.select("node", col("least").alias("component_id"))

        parents = nodes.selectExpr("node AS parent", "least AS grandparent", "degree")
        with_min_parent = edges.join(nodes.select("node", "least"), "node")
        src = when(col("parent") == col("least"), col("node")).otherwise(col("least"))
        edges = salted_join(
            with_min_parent, parents, "parent", size="degree", by=["node"]
        ).select(src.alias("node"), col("grandparent").alias("parent"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum ID in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return nodes, nodes[root]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _BATCH_BYTES):
        nodes, roots = local_connected_components(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        is_child = nodes != roots
        yield pa.record_batch({"node": nodes[is_child], "parent": roots[is_child]})
