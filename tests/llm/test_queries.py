"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from hailhouse.llm import queries
from hailhouse.llm.expected import expected_sql
from hailhouse.plans.inputs import table
from hailhouse.sources.scratch import materialize
from tests.compare import assert_matches_sql, to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_texts,
    shingles,
    tokenize,
)


@pytest.mark.parametrize("name", ["exact_copies", "near_copies", "distinct_passages"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), expected_sql(name), sample_dir
    )


def test_shards_preserve_size_and_checksum_of_every_document(spark, sample_dir):
    rows = table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    shards_df = queries.document_shards(spark, sample_dir)
    assert to_multiset(shards_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    )
    assert set(to_multiset(shards_df, "shard", "grown_shard")) == {
        (n, m) for n in range(8) for m in (n, 8)
    }


def test_held_out_labels_do_not_leak_into_quality_scores(spark, sample_dir, tmp_path):
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_flags = to_multiset(scores_df, "doc_id", "held_out")
    assert all(
        flag == (zlib.crc32(str(n).encode()) % 5 == 0) for n, flag in held_out_flags
    )
    table(spark, sample_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(spark, sample_dir, "labels").join(scores_df, "doc_id")
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores_df
    )


def test_each_pipeline_stage_transforms_its_input(spark, sample_dir):
    sample_rows = (
        table(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    edge_case_rows = [(-n, text, None) for n, text in enumerate(edge_case_texts(), 1)]
    rows = [
        *sample_rows,
        *edge_case_rows,
        sample_rows[0],
        (None, sample_rows[1].text, "other"),
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, source string")
    columns, outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        outputs.append(docs_df.collect())
    assert_columns_preserved(docs_df)
    filtered, exact_deduped, near_deduped, mixed, tokenized = outputs
    id_counts = [Counter(row.doc_id for row in output) for output in outputs]

    labels = table(spark, sample_dir, "labels").collect()
    assert sum(
        (row.doc_id in id_counts[0]) == row.quality for row in labels
    ) >= 0.98 * len(labels)
    assert (
        len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > 0.9 * len(exact_deduped)
    )
    before, after = (
        {tuple(tokenize(row.text)) for row in output}
        for output in (filtered, exact_deduped)
    )
    assert before == after
    shingle_sets = [shingles(row.text, 5) for row in near_deduped]
    assert all(
        9 * len(a & b) < 4 * (len(a) + len(b)) for a, b in combinations(shingle_sets, 2)
    )
    assert set(id_counts[3]) < set(id_counts[2]) and 1 < max(id_counts[3].values()) <= 3
    assert id_counts[4] == id_counts[3] and all(row.round_trip for row in tokenized)


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
