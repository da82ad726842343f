"""Tests for mixing sources by systematic sampling."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from hailhouse.llm.mixing import mix_sources, plan_mix
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_texts,
    tokenize,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    doc_counts = {
        "hot": 900,
        "B": 12,
        "a": 200,
        "é": 60,
        "": 3,
        "😀": 30,
        "￮": 90,
        None: 150,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    texts = [("w " * int(rng.paretovariate(1.5) * 40), source) for source in sources]
    texts += [(text, "odd") for text in edge_case_texts()] + [
        (None, "void"),
        (" ", "void"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def compute_expected_targets(
    sizes: dict, weights: dict, share: float, max_copies: int
) -> dict:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its cap."""
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        budget = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: weight and budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in uncapped_weights
            if targets[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize(
    ("weights", "share", "most"),
    [
        ((5, 2, 1), 1.0, 3),
        ({"hot": 1, None: 2, "B": 9, "absent": 4}, 0.4, 2),
        ([1], 9.0, 3),
    ],
)
def test_each_source_is_within_one_document_of_target(
    spark, rows, weights, share, most
):
    sizes: Counter = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    weights_by_source = (
        weights
        if isinstance(weights, dict)
        else dict(zip(sorted_sources, weights * len(sorted_sources)))
    )
    expected = compute_expected_targets(sizes, weights_by_source, share, most)

    plan = plan_mix(
        documents(spark, rows, SCHEMA), weights, share=share, max_copies=most
    ).collect()
    assert {(row.doc_id, row.size) for row in plan} == {
        (n, len(tokenize(t))) for n, t, _ in rows
    }
    for source, size in sizes.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [expected[source]] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {size}
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_words - expected[source]) <= max(
            row.size for row in source_rows
        )
        rate = size and expected[source] / size
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert not any(row.copies for row in source_rows if not row.size)


def test_mix_matches_plan_and_depends_on_seed_but_not_partitioning(
    spark, rows, set_option
):
    rows = [
        *rows,
        rows[0],
        (None, "no id", "a"),
        (None, "no id", "a"),
        (0, "same id", "a"),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    planned_copies = Counter()
    for row in plan_mix(docs_df, (5, 2, 1)).collect():
        planned_copies[row.doc_id, row.text] += row.copies
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mixed_df = mix_sources(docs_df.repartition(5), (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id", "text") == +planned_copies
    assert (
        to_multiset(mix_sources(docs_df, (5, 2, 1), seed=1), "doc_id", "text")
        != +planned_copies
    )
    assert_columns_preserved(mixed_df)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    docs_df = documents(spark, [], SCHEMA)
    assert mix_sources(docs_df, (5, 2, 1)).isEmpty()
    for weights in ((), (1, -1), {"a": math.nan}):
        with pytest.raises(ValueError, match="weights"):
            plan_mix(docs_df, weights)
