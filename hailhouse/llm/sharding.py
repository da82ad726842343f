"""Assign documents to shards using a weighted hash tree of regions, racks and shards.

At each level, every child of the current node is scored as ``-ln(u) / weight``, where ``u`` is a
hash of the document id and the child's name, and the lowest score is selected. Each child is thus
selected in proportion to its weight, and its score is independent of its siblings. When weights
change, a document can only move into or out of a subtree whose weight changed. See Weil et al.,
"CRUSH: Controlled, Scalable, Decentralized Placement of Replicated Data" (2006).

Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    desc,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from hailhouse.llm.documents import to_keyed_rows, from_keyed_rows
from hailhouse.llm.skew import MAX_HOT_KEYS, running_total
from hailhouse.sources.scratch import materialize

HOT_KEY_ROWS = 1000

_CHILDREN_TYPE = "array<array<struct<node: int, name: string, weight: double>>>"
_ORDER_BITS = 32


class Shard(NamedTuple):
    """A leaf of the tree. A shard's number is its index in the list of all shards."""

    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Return equally weighted shards, numbered rack by rack."""
    locations = product(range(regions), range(racks_per_region), range(shards_per_rack))
    return [Shard(f"region-{region}", f"rack-{rack}") for region, rack, _ in locations]


def add_shard(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with one more shard, without moving documents between existing shards.

    The new shard gets its own region. Adding it to an existing rack would raise the weights of
    that rack and region, which would also move some documents to the other shards in them.
    """
    return [*shards, Shard(f"region-of-shard-{len(shards)}", "rack-0", weight)]


def shard_for_key(key: Column, shards: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Null is a valid key; a weight of 0 drains a shard."""
    weights = [shard.weight for shard in shards]
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_child(child: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), child["name"], key), 12)
        uniform = (bits + 0.5) / 2.0**52
        score = -log(uniform) / child["weight"]
        return struct(score.alias("draw"), child["node"].alias("node"))

    node = lit(0)
    for level in _build_tree_levels(shards):
        children = from_json(lit(json.dumps(level)), _CHILDREN_TYPE)[node]
        node = array_min(transform(children, score_child))["node"]
    return node


def assign_shards(docs: DataFrame, shards: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based index in the shard.

    Slots are ordered by a hash of the id, so each shard is in pseudorandom order. Each shard is
    split by hash range according to its share of the shuffle partitions, and each partition is
    numbered by its own task, starting at an offset computed by counting ids. Rows with the same
    id, including null, get adjacent slots in one shard, ordered by text. An id with more than
    ``HOT_KEY_ROWS`` rows is a hot key: it stays in its shard but is spread over all its partitions.
    """
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights = [shard.weight for shard in shards]
    shard = shard_for_key(col("doc_id"), shards, seed)
    parts_per_shard = math.ceil(shuffle_partitions * max(weights) / sum(weights))
    part_in_shard = shiftright(col("order") * parts_per_shard, _ORDER_BITS).cast("int")
    assigned = (
        _with_sort_key(to_keyed_rows(docs).drop("text"), seed)
        .select("doc_id", "row", "order", shard.alias("shard"))
        .withColumn("part", col("shard") * parts_per_shard + part_in_shard)
    )

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    offsets = (
        assigned.groupBy("shard", "part").count().select("part", offset.alias("before"))
    )
    row_num = row_number().over(
        Window.partitionBy("part").orderBy("order", "doc_id", "row.text")
    )
    # Safe to broadcast: one offset row per partition, regardless of the number of documents.
    numbered = (
        assigned.join(broadcast(offsets), "part", "left")
        .repartitionById(parts_per_shard * len(shards), "part")
        .withColumn("slot", col("before") + row_num - 1)
    )
    return from_keyed_rows(numbered, shard=col("shard"), slot=col("slot"))


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Write the documents to new ``path/shard=N`` directories and return the written data.

    Each Parquet file holds one sorted range of slots.
    """
    assigned = assign_shards(docs, shards, seed)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _with_sort_key(df: DataFrame, seed: int) -> DataFrame:
    """Add the sort key ``order``: a hash of the id, salted with the row number for hot keys.

    Hot keys are detected by reading only the ids, and only the ``MAX_HOT_KEYS`` largest are
    salted. Any other key holds less than 0.1% of the rows.
    """

    def hash_columns(*columns: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _ORDER_BITS)

    df = df.withColumn("order", hash_columns("doc_id"))
    key_counts = df.groupBy("order").count().where(col("count") > HOT_KEY_ROWS)
    hot_keys = key_counts.orderBy(desc("count"), "order").take(MAX_HOT_KEYS)
    if not hot_keys:
        return df
    is_hot = col("order").isin([hot_key["order"] for hot_key in hot_keys])
    # Duplicate rows differ only in their input partition id, which is stable across task retries.
    hot_df = df.where(is_hot).withColumn("task", spark_partition_id())
    numbered = running_total(
        hot_df, ["order"], ["doc_id", "edition", "task"], lit(1), "number"
    )
    salted = numbered.withColumn("order", hash_columns("doc_id", "number")).drop(
        "task", "number"
    )
    return df.where(~is_hot).unionByName(materialize(salted))


def _build_tree_levels(shards: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the children with nonzero weight, indexed by tree level and parent node."""
    paths = [
        (shard.region, shard.rack, shard_id) for shard_id, shard in enumerate(shards)
    ]
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        weights: Counter = Counter()
        for path, shard in zip(paths, shards):
            weights[path[:depth]] += shard.weight
        nodes = {path: node for node, path in enumerate(weights)}
        children: list[list[dict]] = [[] for _ in parents]
        for path, weight in weights.items():
            if weight:
                child = {
                    "node": nodes[path],
                    "name": json.dumps(path),
                    "weight": weight,
                }
                children[parents[path[:-1]]].append(child)
        levels.append(children)
        parents = nodes
    return levels
