"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailhouse.frames import create_local_df

LONG_TEXT_WORD_COUNT = 60_000
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row edition digest count member cell clique node bucket part order label features probability"
    " prediction lines spans cut encoded draw offset sum _salt _part noted_doc_id a.b"
).split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, length: int) -> frozenset:
    words = tokenize((text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - length + 1, bool(words)))
    return frozenset(" ".join(words[start : start + length]) for start in starts)


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = random_words(rng, num_inserted)
    return words


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short and very long texts, with duplicates and unusual whitespace."""
    long_text = " ".join(random_words(random.Random(0), LONG_TEXT_WORD_COUNT))
    return [
        *(None, "", " ", " \t\r\n\v\f", "\n\n", None, ""),
        *(
            "one",
            "ONE",
            " one\n",
            "a b",
            "a\tb",
            "a b",
            "a\x1cb",
            "É é",
            "é É",
            "\x00 😀",
        ),
        *(
            "x" * 300_000,
            long_text,
            long_text + " more",
            "again " * 3000,
            "again " * 3001,
        ),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_local_df(spark, rows, schema).select("*", *extra_columns).repartition(3)
    )


def assign_random_ids(texts: Iterable[str | None], seed: int = 0) -> list[tuple]:
    """Pair each text with a unique random ID, which may be negative."""
    texts = list(texts)
    return list(
        zip(random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts)), texts)
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that each conflicting column is present and still has its own name as its value."""
    values = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [list(row) for row in values] == [CONFLICTING_COLUMNS]


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
