"""Tests for assigning documents to shards with the weighted hash tree."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from hailhouse.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    add_shard,
    shard_for_key,
    write_shards,
)
from hailhouse.sources.scratch import materialize
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    assign_random_ids,
    edge_case_texts,
)

NUM_KEYS = 40_000
TREE = build_uniform_tree(2, 2, 2)


def count_shard_moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> dict[tuple[int, int], int]:
    assignments = spark.range(NUM_KEYS).groupBy(
        shard_for_key(col("id"), old_tree), shard_for_key(col("id"), new_tree)
    )
    return {(old, new): count for old, new, count in assignments.count().collect()}


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard("a", "x", 1),
        Shard("a", "x", 3),
        Shard("a", "y", 2),
        Shard("b", "x", 4),
    ]
    tree.append(Shard("c", "x", 0))
    key_fractions = {
        old: count / NUM_KEYS
        for (old, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert key_fractions == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


@pytest.mark.parametrize(
    "tree",
    [build_uniform_tree(1, 1, 1), TREE, add_shard(TREE), build_uniform_tree(3, 4, 5)],
)
def test_adding_shard_moves_only_its_share_of_keys(spark, tree):
    moved = {
        (a, b): count
        for (a, b), count in count_shard_moves(spark, tree, add_shard(tree)).items()
        if a != b
    }
    assert {new for _, new in moved} == {len(tree)}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(
        1 / (len(tree) + 1), abs=0.01
    )


def test_keys_move_only_into_reweighted_subtrees(spark):
    tree = build_uniform_tree(3, 2, 2)
    rebalanced_tree = [
        tree[0]._replace(weight=1.5),
        tree[1]._replace(weight=0.5),
        *tree[2:],
    ]
    assert {
        move
        for move in count_shard_moves(spark, tree, rebalanced_tree)
        if len({*move}) > 1
    } == {(1, 0)}
    upweighted_tree = [tree[0]._replace(weight=3), *tree[1:]]
    target_regions = {
        tree[new].region
        for old, new in count_shard_moves(spark, tree, upweighted_tree)
        if old != new
    }
    assert target_regions == {tree[0].region}


def test_writes_each_row_once_in_contiguous_slots(spark, tmp_path, set_option):
    rows = assign_random_ids([*edge_case_texts(), *map(str, range(500))])
    rows += [(None, "a"), (None, None), (7, "b")] * 2
    docs_df = documents(spark, rows)
    assignments = to_multiset(
        assign_shards(docs_df, TREE), "doc_id", "text", "shard", "slot"
    )
    set_option("spark.sql.shuffle.partitions", "24")
    written_df = write_shards(docs_df, str(tmp_path / "shards"), TREE)
    assert to_multiset(written_df, "doc_id", "text", "shard", "slot") == assignments
    assert to_multiset(written_df, "doc_id", "text") == Counter(rows)
    shard_sizes = to_multiset(written_df, "shard")
    assert set(to_multiset(written_df, "shard", "slot")) == {
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    }
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert len(slots_per_file) == 24 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )
    assert_columns_preserved(written_df)


def test_skewed_ids_are_spread_across_partitions_within_their_shard(spark, set_option):
    rows = assign_random_ids(map(str, range(3000)))
    rows += [(None, str(n)) for n in range(3000)] + [(-99, "again")] * 3000
    docs_df = documents(spark, rows).repartition(12)
    assignments = to_multiset(
        assign_shards(docs_df.coalesce(1), TREE), "doc_id", "text", "shard", "slot"
    )
    set_option("spark.sql.shuffle.partitions", "64")
    assigned_df = materialize(
        assign_shards(docs_df, TREE).withColumn("task", spark_partition_id())
    )
    assert max(to_multiset(assigned_df, "task").values()) < 1000
    assert to_multiset(assigned_df, "doc_id", "text", "shard", "slot") == assignments
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert assigned_df.where(
        col("shard") != shard_for_key(col("doc_id"), TREE)
    ).isEmpty()
    shard_sizes = Counter(shard for _, _, shard, _ in assignments)
    assert {row[2:] for row in assignments} == {
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    }
    assert_columns_preserved(assigned_df)


def test_handles_empty_input_and_rejects_invalid_weights(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), TREE).isEmpty()
    for tree in ([], [Shard("a", "x", 0)], [Shard("a", "x", -1)]):
        with pytest.raises(ValueError, match="weights"):
            assign_shards(documents(spark, []), tree)
