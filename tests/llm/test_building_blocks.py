"""Tests for word hashing, batching, salted joins, running totals, tiles and connected components."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from hailhouse.frames import create_local_df
from hailhouse.llm import tiles
from hailhouse.llm.batches import rebatch_by_key
from hailhouse.llm.components import connected_components
from hailhouse.llm.segments import shingle_sets
from hailhouse.llm.skew import salted_join, running_total
from hailhouse.llm.words import Words
from tests.compare import to_multiset
from tests.llm.corpus import components, tokenize


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c ", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        rows[start : start + batch_size]
        for start in range(0, len(keys) + 1, batch_size)
    ]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(actual, []) == sorted(keys)
    assert all(actual) and sum(len(set(batch_keys)) for batch_keys in actual) == len(
        set(keys)
    )


def test_pickled_task_functions_run_without_package_installed():
    script = (
        "import pickle, sys, pyarrow; sys.modules['hailhouse'] = None;"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c']), 2)[1])"
    )
    pickled_task = cloudpickle.dumps(shingle_sets)
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled_task)
        == b"[2]\n"
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(30_000).withColumn("key", greatest("id", lit(20_000)))
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", size="count", by=["id"]
    )
    assert to_multiset(joined_df, "count") == {20_001: 20_001, 1: 9_999}
    assert (
        max(to_multiset(joined_df.select(spark_partition_id())).values()) < 30_000 / 4
    )


def test_running_total_accumulates_across_range_partitions(spark, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    rows = [(None if n % 5 else "few", n, n % 7) for n in range(500)]
    df = create_local_df(spark, rows, "name string, n long, value long")
    totals_df = running_total(df, ["name"], ["n"], col("value"), "total")
    expected = Counter()
    for name in (None, "few"):
        group_rows = [row for row in rows if row[0] == name]
        expected.update(
            zip(
                [row[1] for row in group_rows], accumulate(row[2] for row in group_rows)
            )
        )
    assert to_multiset(totals_df, "n", "total") == expected


def test_tiles_cover_each_pair_once_except_within_largest_clique(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 8)
    rows = [(1, n, 7 if n < 40 else 8 if n < 45 else None, 1) for n in range(60)]
    rows += [(2, n, 7, 1) for n in range(40)] + [(3, 50, None, 1)]
    members_df = create_local_df(
        spark, rows, "cell long, member long, clique long, size int"
    )
    assignments = tiles.assign_tiles(
        members_df, members_df.select("member").distinct()
    ).toArrow()
    (batch,) = assignments.combine_chunks().to_batches()
    ids = batch["member"].to_pylist()
    pairs = Counter()
    for left, right in tiles.tile_sides(batch):
        assert len(ids[left]) <= 20 and len(ids[right]) <= 20
        pairs.update(
            {(min(a, b), max(a, b)) for a in ids[left] for b in ids[right] if a != b}
        )
    assert pairs == Counter(
        pair for pair in combinations(range(60), 2) if pair[1] >= 40
    )


def test_connected_components_on_long_paths_and_star_graph(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    path = rng.sample(range(1000, 1600), 600)
    edges = [*zip(path, path[1:]), *((n, n + 1) for n in range(-300, 300))]
    edges += [(9000, n) for n in range(5000, 5500)] * 2
    rng.shuffle(edges)
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(8)
    )
    assert dict(result_df.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )
