"""Tests for exact deduplication with a persistent digest index."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from hailhouse.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    assign_random_ids,
    edge_case_texts,
)


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_keeps_smallest_id_in_each_duplicate_group(spark):
    rows = assign_random_ids([*edge_case_texts(), *["a hot text"] * 400])
    ids_by_text: dict[str, list[int]] = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(normalize_whitespace(text), []).append(doc_id)
    expected = Counter(
        (doc_id, min(ids), len(ids), doc_id == min(ids), sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    docs_df = documents(spark, rows)
    assert (
        to_multiset(find_exact_duplicates(docs_df, DigestIndex.scratch(spark)))
        == expected
    )

    deduped_df = drop_exact_duplicates(docs_df, DigestIndex.scratch(spark))
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        row for row in rows if row[0] == min(ids_by_text[normalize_whitespace(row[1])])
    )
    assert_columns_preserved(deduped_df)


def test_deduplicates_identical_rows_and_orders_null_ids_last(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c"), (None, "c")]
    docs_df = documents(spark, rows)
    expected = Counter([(1, "a"), (1, "b"), (None, "c")])
    flagged_df = find_exact_duplicates(docs_df, DigestIndex.scratch(spark))
    retained_rows = to_multiset(flagged_df.where("kept"), "doc_id", "group_size")
    assert retained_rows == Counter([(1, 3), (1, 1), (None, 2)])
    assert flagged_df.count() == len(rows)
    assert (
        to_multiset(
            drop_exact_duplicates(docs_df, DigestIndex.scratch(spark)), "doc_id", "text"
        )
        == expected
    )


def test_index_persists_after_drop_table_and_reruns_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    find_exact_duplicates(
        documents(spark, [(5, "old"), (6, "older")]), DigestIndex(spark, path, 4)
    )
    for table in spark.sql("SHOW TABLES LIKE 'digest_index_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")

    index = DigestIndex(spark, path)
    next_batch_df = documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        actual = to_multiset(
            find_exact_duplicates(next_batch_df, index), "doc_id", "keep_id", "kept"
        )
        assert actual == Counter([(1, 5, False), (2, 2, True), (3, 2, False)])
        assert index.entries().count() == 3
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, path, 8)


def test_duplicate_index_entries_from_interrupted_append_do_not_duplicate_rows(
    spark, tmp_path
):
    docs_df = documents(spark, [(1, "a"), (2, "a")])
    index = DigestIndex(spark, str(tmp_path), 1)
    find_exact_duplicates(docs_df, index)
    (part_file,) = tmp_path.glob("*.parquet")
    part_file.with_name(f"again-{part_file.name}").write_bytes(part_file.read_bytes())
    assert to_multiset(find_exact_duplicates(docs_df, index), "doc_id", "kept") == {
        (1, True): 1,
        (2, False): 1,
    }
    assert to_multiset(drop_exact_duplicates(docs_df, index), "doc_id") == {1: 1}


def test_index_is_stored_sorted_and_not_shuffled_in_join(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.enabled", "false")
    index = DigestIndex(spark, str(tmp_path), buckets=8)
    flagged_df = find_exact_duplicates(
        documents(spark, assign_random_ids(map(str, range(200)))), index
    )
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 8 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    batch_df = spark.createDataFrame(flagged_df.select("digest").toArrow())
    plan = index.unseen(batch_df)._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_empty_batch(spark):
    docs_df = documents(spark, [])
    index = DigestIndex.scratch(spark)
    assert (
        find_exact_duplicates(docs_df, index).isEmpty()
        and drop_exact_duplicates(docs_df, index).isEmpty()
    )
