"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from hailhouse.llm import tiles
from hailhouse.llm.embedding_dedup import find_near_duplicate_vectors
from hailhouse.llm.stable_hashing import PStableHasher
from tests.compare import to_multiset
from tests.llm.corpus import components, documents

SCHEMA = "vec_id long, embedding array<double>"


def units(rng: np.random.Generator, count: int, dimension: int = 48) -> np.ndarray:
    vectors = rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    orthogonal = units(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("count", [1000, 10**6])
def test_lsh_meets_target_recall_at_threshold(count):
    rng = np.random.default_rng(0)
    hasher = PStableHasher(0.95, 0.99, count, seed=0)
    vectors = units(rng, 1500)
    buckets = hasher.buckets(vectors)
    assert (buckets == hasher.buckets(rotate_vectors(rng, vectors, 0.95))).any(
        axis=1
    ).mean() > 0.975
    assert (buckets == hasher.buckets(units(rng, 1500))).any(axis=1).mean() < 0.01


def test_neighbour_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 32)
    rng = np.random.default_rng(1)
    base_vectors = units(rng, 200)
    centre = units(rng, 1)
    chain = [units(rng, 1)]
    for _ in range(25):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:100], rng.uniform(0.94, 0.96, 100)),
            rotate_vectors(rng, centre.repeat(300, axis=0), 0.995),
            rotate_vectors(
                rng, centre.repeat(80, axis=0), rng.uniform(0.93, 0.985, 80)
            ),
            base_vectors[:1].repeat(150, axis=0),
            centre.repeat(3, axis=0),
            *chain,
        ]
    )
    ids = rng.permutation(len(vectors)) - 20
    adjacency = vectors @ vectors.T >= 0.95
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = Counter(
        (n, k - 1, roots[n], n == roots[n]) for n, k in zip(ids, adjacency.sum(axis=1))
    )

    scaled = vectors * rng.choice([1, 1, 1, 1, 3, 1e-200, 1e200], (len(vectors), 1))
    embeddings_df = documents(spark, zip(ids.tolist(), scaled.tolist()), SCHEMA)
    assert (
        to_multiset(find_near_duplicate_vectors(embeddings_df, 0.95, recall=1 - 1e-7))
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
    ]
    rows += [(21, [2.0, 4.0]), (22, [1.0, 2.0, 0.0]), (23, [-1.0, -2.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 22, 23]]
    expected += [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    assert to_multiset(
        find_near_duplicate_vectors(documents(spark, rows, SCHEMA))
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(documents(spark, [], SCHEMA), 1.5)
