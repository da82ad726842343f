"""Split pairwise comparisons within candidate cells into tiles of bounded size.

A cell holds rows that an index flags as potentially similar. Its members are hashed into blocks,
and each pair of blocks forms a tile that one task compares as a matrix. This spreads a cell of any
size across tasks without producing a row per pair. Members of a clique are already known to match.
A cell's largest clique gets dedicated blocks that are not paired with each other, and a cell with
only one clique is skipped, which keeps the cost linear for large groups of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from hailhouse.llm.batches import run_slices
from hailhouse.llm.skew import salted_join
from hailhouse.sources.scratch import materialize

BLOCK_MEMBERS = 512
BLOCK_VALUES = 1 << 19


def assign_tiles(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replicate each member's payload to its tiles and sort the rows for ``tile_sides``.

    ``members`` should be materialized. It has ``cell``, ``member``, ``clique`` (null if none) and
    ``size``, the number of values in the payload. ``payloads`` has one row per ``member``.
    """
    load = greatest("size", lit(BLOCK_VALUES // BLOCK_MEMBERS))
    clique_load = when(col("clique").isNotNull(), col("load"))
    max_clique_load = coalesce(F.max(clique_load), lit(0))
    cells = (
        members.groupBy("cell", "clique")
        .agg(F.sum(load).alias("load"), count("*").alias("members"))
        .groupBy("cell")
        .agg(
            F.sum("members").alias("members"),
            max_by("clique", clique_load).alias("settled"),
            ceil(max_clique_load / BLOCK_VALUES).alias("settled_blocks"),
            ceil((F.sum("load") - max_clique_load) / BLOCK_VALUES).alias("open_blocks"),
        )
        .where("members > 1 AND open_blocks > 0")
    )

    in_largest_clique = col("clique") == col("settled")
    member_hash = xxhash64("member")
    other_blocks = col("open_blocks")
    clique_blocks = col("settled_blocks")
    block = when(in_largest_clique, other_blocks + pmod(member_hash, clique_blocks))
    num_partners = other_blocks + when(in_largest_clique, 0).otherwise(clique_blocks)
    assigned = salted_join(
        members, materialize(cells), "cell", size="members", by=["member"]
    ).select(
        "cell",
        "member",
        "clique",
        block.otherwise(pmod(member_hash, other_blocks)).alias("block"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    block_pair = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return (
        assigned.withColumn("tile", xxhash64("cell", block_pair))
        .join(payloads, "member")
        .repartition("tile")
        .sortWithinPartitions("tile", "cell", "block")
    )


def tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the two row slices, possibly identical, of each tile in a batch of complete tiles."""
    block = batch["block"].to_numpy()
    partner = batch["partner"].to_numpy()
    for rows in run_slices(batch["tile"].to_numpy(), batch["cell"].to_numpy()):
        start, stop = rows.start, rows.stop
        if block[start] != block[stop - 1]:
            boundary = start + int(np.searchsorted(block[rows], block[stop - 1]))
            yield slice(start, boundary), slice(boundary, stop)
        elif block[start] == partner[start] and stop - start > 1:
            yield rows, rows
