"""Near-duplicate detection for embeddings using p-stable LSH and exact cosine verification.

1. Deduplicate identical vectors, keeping a count of their copies.
2. Hash each vector to one bucket per hash table. Only ids are shuffled to find collisions.
3. Group vectors that repeatedly collide with the same lower-id vector. Those within half the
   threshold angle of the group's centroid form a clique: by the triangle inequality every pair
   in it meets the threshold, so these pairs are counted without being compared.
4. Compare the remaining pairs of each bucket in tiles, counting each pair only in the first
   table where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hailhouse.llm.batches import (
    flatten_list_array,
    run_slices,
    slice_by_size,
    to_list_array,
    rebatch_by_key,
)
from hailhouse.llm.components import connected_components, local_connected_components
from hailhouse.llm.skew import salted_join
from hailhouse.llm.stable_hashing import PStableHasher
from hailhouse.llm.tiles import assign_tiles, tile_sides
from hailhouse.sources.scratch import materialize

_PROJECTION_BATCH_SIZE = 1 << 20
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, *, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity of at least ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the
    row's own id). Pairs below the threshold are never linked, and a pair exactly at the threshold
    is found with probability ``recall``.

    Rows with a null id are never linked, nor are vectors that are null, empty, all zero or contain
    a null or non-finite value. Vectors of different dimensions are never linked. Fully duplicate
    rows are linked to each other like any other duplicates.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = _with_digest(vectors)
    unique_vectors = materialize(
        rows.where(col("digest").isNotNull())
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn("member", monotonically_increasing_id())
    )
    hasher = PStableHasher(threshold, recall, unique_vectors.count(), seed)
    collisions = materialize(_shared_buckets(unique_vectors, hasher))
    cliques = materialize(_assign_cliques(collisions, unique_vectors, threshold))

    members = materialize(collisions.drop("leader").join(cliques, "member", "left"))
    verified_links = materialize(
        assign_tiles(members, unique_vectors.drop("digest")).mapInArrow(
            lambda batches: _compare_tiles(batches, hasher, threshold),
            "member long, node long, root long, links long",
        )
    )
    clique_links = materialize(_clique_links(cliques, unique_vectors))
    links = verified_links.unionByName(clique_links)
    digest_groups = (
        unique_vectors.drop("vector")
        .join(
            links.groupBy("member").agg(F.sum("links").alias("links")), "member", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
    )

    ids = rows.select(
        "vec_id", coalesce("digest", _digest(col("vec_id"))).alias("digest")
    )
    component_id = coalesce("component_id", "node", "vec_id")
    return salted_join(
        ids,
        materialize(digest_groups),
        "digest",
        size="copies",
        by=["vec_id"],
        how="left",
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Select ids and vectors, adding a digest that is null for rows that cannot be linked."""
    stored_type = vectors.select("embedding").dtypes[0][1]
    vector = col("embedding").cast(
        stored_type if "float" in stored_type else "array<double>"
    )
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        when(is_valid, _digest(size(vector), vector)).alias("digest"),
    )


def _digest(*values: Column) -> Column:
    return struct(
        *(xxhash64(lit(half), *values).alias(half) for half in ("high", "low"))
    )


def _shared_buckets(unique_vectors: DataFrame, hasher: PStableHasher) -> DataFrame:
    """Return the members of each bucket with a collision, with the smallest id as ``leader``."""

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(np.argsort(np.diff(batch["vector"].offsets)))
            values, offsets = flatten_list_array(batch["vector"])
            sizes = np.diff(offsets)
            projection_counts = np.full(len(batch), hasher.projections * hasher.tables)
            for chunk in slice_by_size(projection_counts, _PROJECTION_BATCH_SIZE):
                for run in run_slices(sizes[chunk]):
                    rows = slice(chunk.start + run.start, chunk.start + run.stop)
                    buckets = hasher.buckets(_to_scaled_matrix(values, offsets, rows))
                    cells = to_list_array(
                        buckets.ravel(), np.full(len(buckets), hasher.tables)
                    )
                    columns = {
                        "member": batch["member"][rows],
                        "size": sizes[rows],
                        "cells": cells,
                    }
                    yield pa.record_batch(columns)

    hashed = unique_vectors.select("member", "vector").mapInArrow(
        hash_vectors, "member long, size int, cells array<long>"
    )
    entries = materialize(hashed).select(
        "member", "size", explode("cells").alias("cell")
    )
    shared_cells = (
        entries.groupBy("cell")
        .agg(count("*").alias("members"), F.min("member").alias("leader"))
        .where("members > 1")
    )
    joined = salted_join(
        entries, materialize(shared_cells), "cell", size="members", by=["member"]
    )
    return joined.drop("members")


def _assign_cliques(
    collisions: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Assign a ``clique`` to each ``member`` that is close to its group's centroid."""
    groups = (
        collisions.groupBy("member", "leader")
        .count()
        .where("count > 2")
        .groupBy("member")
        .agg(F.min("leader").alias("clique"))
    )
    unit_vectors = materialize(
        groups.join(vectors, "member")
        .withColumn("vector", col("vector").cast("array<double>"))
        .select("member", "clique", _unit("vector").alias("unit"))
    )
    centroids = (
        unit_vectors.select("clique", posexplode("unit").alias("axis", "value"))
        .groupBy("clique", "axis")
        .agg(F.sum("value").alias("value"), count("*").alias("members"))
        .groupBy("clique", "members")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    return (
        salted_join(
            unit_vectors,
            materialize(centroids),
            "clique",
            size="members",
            by=["member"],
        )
        .where(_dot(_unit("unit"), _unit("centre")).between(cos_half_angle, 2))
        .select("member", "clique")
    )


def _clique_links(cliques: DataFrame, unique_vectors: DataFrame) -> DataFrame:
    members = cliques.join(unique_vectors.select("member", "node", "copies"), "member")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
        count("*").alias("members"),
    )
    joined = salted_join(
        members, materialize(totals), "clique", size="members", by=["member"]
    )
    return joined.select(
        "member", "node", "root", (col("rows") - col("copies")).alias("links")
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _unit(vector_col: str) -> Column:
    norms = array_repeat(sqrt(_dot(vector_col, vector_col)), size(vector_col))
    return zip_with(vector_col, norms, lambda value, norm: try_divide(value, norm))


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], hasher: PStableHasher, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component root of each linked member in each tile."""
    for batch in rebatch_by_key(batches, "tile"):
        values, offsets = flatten_list_array(batch["vector"])
        nodes, copies, cells = (
            batch[name].to_numpy() for name in ("node", "copies", "cell")
        )
        cliques = (
            batch["clique"].fill_null(pa.array(-1 - np.arange(len(batch)))).to_numpy()
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = nodes.copy()
        for left, right in tile_sides(batch):
            vectors = _to_scaled_matrix(values, offsets, slice(left.start, right.stop))
            left_stop = left.stop - left.start
            right_start = right.start - left.start
            a, b = _find_similar_pairs(vectors, left_stop, right_start, threshold)
            if len(a):
                a, b = _filter_first_collisions(
                    cells[left.start], hasher.buckets(vectors), a, b
                )
                a, b = a + left.start, b + left.start
                a, b = (side[cliques[a] != cliques[b]] for side in (a, b))
                np.add.at(
                    link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
                )
                linked_idx, root_idx = local_connected_components(a, b)
                roots[linked_idx] = nodes[root_idx]
        columns = {
            "member": batch["member"],
            "node": nodes,
            "root": roots,
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _to_scaled_matrix(
    values: np.ndarray, offsets: np.ndarray, rows: slice
) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    flat = values[offsets[rows.start] : offsets[rows.stop]].astype(np.float64)
    matrix = flat.reshape(rows.stop - rows.start, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_similar_pairs(
    vectors: np.ndarray, left_stop: int, right_start: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return similar row pairs ``a < b`` where ``a < left_stop`` and ``b >= right_start``."""
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = vectors[:left_stop] @ vectors[right_start:].T
    a, b = np.nonzero(
        dot_products / np.outer(norms[:left_stop], norms[right_start:]) >= threshold
    )
    b += right_start
    return a[a < b], b[a < b]


def _filter_first_collisions(
    cell: int, buckets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that do not collide in any hash table before this cell's table."""
    for earlier_buckets in buckets.T[: np.argmax(buckets[0] == cell)]:
        no_collision = earlier_buckets[a] != earlier_buckets[b]
        a, b = a[no_collision], b[no_collision]
    return a, b
