"""Line tokenization and blocking keys for near-duplicate matching by edit distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from hailhouse.llm.words import GOLDEN_RATIO_64

_WILDCARD_HASH = np.ones(1, np.uint64)


@dataclass(frozen=True)
class EditBound:
    """Near-duplicate threshold: at most ``edits`` insertions, deletions or substitutions.

    ``unit`` is 'word' or 'character'. Lines with fewer than ``min_length`` tokens only match
    exactly, since any two short lines are within a few edits of each other.
    """

    edits: int = 1
    unit: str = "word"
    min_length: int = 6

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.edits < self.min_length
        ):
            raise ValueError(
                "the unit is 'word' or 'character', and 0 <= edits < min_length"
            )

    def units(self, line: bytes) -> list[bytes]:
        """Tokenize a line into words or characters, normalizing whitespace to single spaces."""
        if self.unit == "word":
            return line.split()
        return [
            char.encode() for char in b" ".join(line.split()).decode(errors="replace")
        ]

    def pieces(self, tokens: list[bytes]) -> set[int]:
        """Return segment hashes, at least one of which is shared with any near-duplicate line.

        Out of ``edits + 1`` segments, at least one is unedited. The first and last are anchored
        to the ends of the line, while the middle ones may be shifted. Segment lengths are rounded
        so that lines of similar length use the same ones.
        """
        if not self.edits or len(tokens) < self.min_length:
            return set()
        shortest = max(self.min_length, len(tokens) - self.edits)
        lengths = {
            _round_length(n // (self.edits + 1))
            for n in range(shortest, len(tokens) + 1)
        }
        shifts = range(-self.edits, self.edits + 1)
        keys = set()
        for length in lengths:
            middle = [
                (i, max(0, i * length + shift))
                for i in range(1, self.edits)
                for shift in shifts
            ]
            for segment_idx, start in [
                (0, 0),
                *middle,
                (self.edits, len(tokens) - length),
            ]:
                keys.add(
                    xxh3_64_intdigest(
                        b" ".join(tokens[start : start + length]), segment_idx
                    )
                )
        return keys

    def variants(self, tokens: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the hashed deletion neighbourhood of a line in batches.

        A wildcard either replaces a deleted token or is inserted where the other line has an
        extra token. Two lines therefore share a variant if and only if they are near duplicates,
        so a line only needs comparing with the earliest line that has each variant. There are
        about ``(2 * len(tokens)) ** edits / edits!`` variants.
        """
        hashes = np.array([xxh3_64_intdigest(token) for token in tokens], np.uint64)
        return _wildcard_hashes(hashes, self.edits, 0)

    def holds(self, line: bytes, other: bytes) -> bool:
        """Return whether the edit distance between two lines is within the bound."""
        return _within_edit_distance(self.units(line), self.units(other), self.edits)


def _round_length(length: int) -> int:
    dropped_bits = max(0, length.bit_length() - 3)
    return length >> dropped_bits << dropped_bits


def _wildcard_hashes(
    hashes: np.ndarray, num_wildcards: int, start: int
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of a sequence for every wildcard placement from ``start`` on."""
    if num_wildcards > 1:
        for pos in range(start, len(hashes) + 1):
            for suffix_start in range(pos, min(pos + 1, len(hashes)) + 1):
                variant = np.concatenate(
                    [hashes[:pos], _WILDCARD_HASH, hashes[suffix_start:]]
                )
                yield from _wildcard_hashes(variant, num_wildcards - 1, pos + 1)
        return
    powers = np.cumprod(np.full(len(hashes) + 1, GOLDEN_RATIO_64))
    prefix = np.concatenate([_WILDCARD_HASH - 1, np.cumsum(hashes * powers[:-1])])
    suffix = prefix[-1] - prefix
    with_wildcard = prefix + _WILDCARD_HASH * powers
    replaced = with_wildcard[:-1] + suffix[1:]
    inserted = with_wildcard + suffix * GOLDEN_RATIO_64
    yield np.concatenate([replaced[start:], inserted[start:]])


def _within_edit_distance(
    left: list[bytes], right: list[bytes], max_edits: int
) -> bool:
    mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        _within_edit_distance(
            left[mismatch + i :], right[mismatch + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
