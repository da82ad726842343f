"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailhouse.llm import segment_index, tiles
from hailhouse.llm.jaccard_join import JaccardJoin
from hailhouse.llm.segments import allocate_budget
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    components,
    documents,
    apply_random_edits,
    assign_random_ids,
    edge_case_texts,
    random_words,
    shingles,
)


def near_copies() -> list[str]:
    """Generate near-threshold clusters of varied sizes, a long chain, and small-vocabulary texts."""
    rng, texts = random.Random(3), []
    for size, copies in [
        (130, 220),
        (60, 40),
        (400, 30),
        *((n, 3) for n in range(4, 240, 4)),
    ]:
        base = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 40))
            for _ in range(copies)
        ]
        texts += [base[: size - size // divisor] for divisor in (5, 6, 10, 11)]
    chain_words = random_words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 5)]
    texts += [random_words(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(120)]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("length", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, set_option, length, threshold
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(segment_index, "_CENSUS_BYTES", 2_000)
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 64)
    rows = assign_random_ids([*near_copies(), *edge_case_texts()])
    shingles_by_id = {doc_id: shingles(text, length) for doc_id, text in rows}
    min_id_by_shingles = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingles_by_id.items(), reverse=True)
        if shingle_set
    }
    expected_pairs = {
        (min(a, b), max(a, b)): overlap / union
        for (left, a), (right, b) in combinations(min_id_by_shingles.items(), 2)
        if (overlap := len(left & right))
        and Fraction(overlap, union := len(left) + len(right) - overlap)
        >= Fraction(threshold)
    }
    canonical_ids = {
        doc_id: min_id_by_shingles.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingles_by_id.items()
    }
    roots = components(shingles_by_id, [*expected_pairs, *canonical_ids.items()])

    join = JaccardJoin(documents(spark, rows), length, float(threshold))
    assert to_multiset(join.pairs()) == Counter(
        (*pair, jaccard) for pair, jaccard in expected_pairs.items()
    )
    assert to_multiset(join.components()) == Counter(
        (n, len(shingles_by_id[n]), roots[n], canonical_ids[n]) for n in shingles_by_id
    )


def test_keeps_one_document_per_cluster(spark):
    words = random_words(random.Random(4), 104)
    text = " ".join(words)
    similar_text = " ".join(words[:84])
    dissimilar_text = " ".join(words[21:])
    expected = [
        (1, text),
        (1, text),
        (1, "same id"),
        (None, text),
        (3, dissimilar_text),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(
        spark,
        [*expected, (2, similar_text), (2, similar_text), (4, text.replace("w", "W"))],
    )
    deduped_df = JaccardJoin(docs_df).survivors()
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected)
    assert_columns_preserved(deduped_df)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=5),
    st.data(),
)
def test_allocation_uses_full_budget_within_one_step_of_optimal_cost(costs, data):
    budget = data.draw(st.integers(1, len(costs)))

    def total_cost(levels) -> int:
        return sum(sum(cost[:level]) for cost, level in zip(costs, levels))

    levels = allocate_budget(*np.array(costs, float).T, budget)
    feasible_plans = [
        plan for plan in product(range(3), repeat=len(costs)) if sum(plan) == budget
    ]
    assert tuple(levels) in feasible_plans
    assert total_cost(levels) <= min(map(total_cost, feasible_plans)) + max(
        max(a - b, 0) for a, b in costs
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0)
