"""Tests for substring deduplication against a brute-force lookup of all word n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hailhouse.llm import substring_dedup
from hailhouse.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    assign_random_ids,
    edge_case_texts,
    random_words,
    tokenize,
)
from tests.test_plans import explain_plan


def reference_substring_dedup(rows: list[tuple], window: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words = tokenize(text)
        ngrams = [
            " ".join(words[pos : pos + window])
            for pos in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        seen.update(ngrams)
    return retained_words


@pytest.mark.parametrize(("window", "bucket_rows"), [(50, 2048), (50, 24), (4, 400)])
def test_removes_exactly_the_words_in_duplicate_spans(
    spark, monkeypatch, window, bucket_rows
):
    monkeypatch.setattr(substring_dedup, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(5)
    passages = [random_words(rng, size) for size in (12, 49, 50, 51, 80, 300)]
    texts = [random_words(rng, rng.randrange(200), vocabulary=2) for _ in range(20)]
    for _ in range(400):
        passage = apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 1]))
        texts.append(
            random_words(rng, rng.randrange(60))
            + passage
            + random_words(rng, rng.randrange(60))
        )
    texts.append(random_words(rng, 70) * 3)
    rows = assign_random_ids(
        [
            *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
            *edge_case_texts(),
        ]
    )

    expected = reference_substring_dedup(rows, window)
    word_counts = {n: len(tokenize(text)) for n, text in rows}
    actual = remove_duplicate_spans(documents(spark, rows), window).collect()
    assert {row.doc_id: tokenize(row.text) for row in actual} == expected
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed) for row in actual
    ) == Counter((n, size, size - len(expected[n])) for n, size in word_counts.items())


def test_preserves_whitespace_and_does_not_deduplicate_within_same_id(
    spark, any_lookup_size
):
    rows = [(1, "a b c"), (1, "a b c"), (1, "z a b c"), (None, "a b c"), (3, None)]
    docs_df = documents(spark, [*rows, *[(2, " x\n\na  b\tc y\na b c\n")] * 2])
    deduped_df = remove_duplicate_spans(docs_df, 3)
    expected = Counter([*rows[:4], (3, ""), *[(2, " x\n\ny\n")] * 2])
    assert to_multiset(deduped_df, "doc_id", "text") == expected
    assert_columns_preserved(deduped_df)


def test_merges_overlapping_and_adjacent_spans(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "d e"), (3, "x a b c d e y b c")])
    assert set(
        to_multiset(find_duplicate_spans(docs_df, 2), "doc_id", "start", "end")
    ) == {(3, 1, 6), (3, 7, 9)}


def test_dedup_round_shuffles_texts_once(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts_df = spark.range(9).selectExpr(
        "id doc_id", "hash(id) edition", "0L offset", "hex(id) text"
    )
    plan_nodes = explain_plan(
        substring_dedup._run_dedup_round(texts_df, 1, 1, 0)
    ).split("\n\n")
    shuffles = [node for node in plan_nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert sum("hashpartitioning(passage" in node for node in shuffles) == 1


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        find_duplicate_spans(documents(spark, []), 0)
