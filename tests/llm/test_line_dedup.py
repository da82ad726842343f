"""Tests for line deduplication against brute-force pairwise edit distances."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailhouse.llm.line_dedup import remove_duplicate_lines
from hailhouse.llm.neighbourhoods import EditBound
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


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_line_dedup(rows: list[tuple], bound: EditBound) -> Counter:
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            tokens = tuple(
                tokenize(line) if bound.unit == "word" else " ".join(tokenize(line))
            )
            if tokens and tokens in seen:
                n_exact += 1
            elif any(
                edit_distance(tokens, other) <= bound.edits
                for other in seen
                if min(len(tokens), len(other)) >= bound.min_length
                and abs(len(tokens) - len(other)) <= bound.edits
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(tokens)
        results[
            doc_id, "\n".join(retained_lines), text.count("\n") + 1, n_exact, n_near
        ] += 1
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab", min_size=4, max_size=40),
    st.integers(1, 3),
    st.randoms(),
    st.integers(0, 4),
)
def test_lines_share_variant_iff_within_edit_distance(line, max_edits, rng, num_edits):
    bound = EditBound(max_edits, "word", min_length=4)
    left = [char.encode() for char in line[: 40 // max_edits]]
    right = [
        word.encode()
        for word in apply_random_edits(rng, list(line[: 40 // max_edits]), num_edits)
    ]
    is_near_duplicate = edit_distance(left, right) <= max_edits
    variants = [
        np.concatenate(list(bound.variants(tokens))) for tokens in (left, right)
    ]
    assert bool(len(np.intersect1d(*variants))) == is_near_duplicate
    assert bound.holds(b" ".join(left), b" ".join(right)) == is_near_duplicate
    if is_near_duplicate and len(right) >= 4:
        assert bound.pieces(left) & bound.pieces(right)


@pytest.mark.parametrize(
    "bound",
    [EditBound(), EditBound(2, "word", 5), EditBound(1, "character", 8), EditBound(0)],
)
def test_removes_near_duplicates_of_earlier_lines(spark, bound):
    rng = random.Random(6)
    word_limit = 12 if bound.unit == "word" else 4
    base_lines = [
        random_words(rng, rng.randrange(word_limit), vocabulary=6) for _ in range(40)
    ]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(base_lines), rng.randrange(3)))
        for _ in range(300)
    ]
    lines += [
        f"seen by {n} of our readers"
        for n in range(200 if bound.unit == "word" else 20)
    ]
    lines += ["", " \r", " a  footer\r", "a footer"] * 80
    rng.shuffle(lines)
    rows = assign_random_ids(
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    )
    deduped_df = remove_duplicate_lines(documents(spark, rows), bound)
    assert to_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_exact", "n_near"
    ) == reference_line_dedup(rows, bound)


def test_handles_edge_case_rows(spark, any_lookup_size):
    texts = edge_case_texts()
    rows = [*enumerate(texts), (None, "one"), *[(90, "b\none\nb")] * 2]
    replacements = {" one\n": "", "a\tb": "", texts[-3]: "", texts[-1]: ""}
    expected = [(n, replacements.get(text, text or "")) for n, text in rows[:-2]] + [
        (90, "b")
    ] * 2
    deduped_df = remove_duplicate_lines(documents(spark, rows))
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected)
    assert_columns_preserved(deduped_df)


def test_handles_empty_input_and_rejects_invalid_bound(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_length"):
        EditBound(edits=6)
