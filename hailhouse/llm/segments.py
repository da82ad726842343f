"""Build shingle sets and partition them into segments for a Jaccard join's pigeonhole filter.

For two sets with similarity ``t``, the symmetric difference is at most ``(1 - t) / t`` times the
size of either. If the shingle hash space is partitioned into more ranges than that, the sets are
identical on at least one of these segments. See Deng, Li, Wen and Feng, "An Efficient Partition
Based Method for Exact Set Similarity Joins" (2015).
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailhouse.llm.batches import expand_counts, run_starts
from hailhouse.llm.words import Words, ngram_hashes, mix

_FIRST_BAND = 8
_BAND_GROWTH = 1.5
_LARGEST_SET = 2**31


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the count per text.

    A shingle is ``length`` consecutive words after ASCII lowercasing. A shorter text produces a
    single shingle, and a text without words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    doc_idx, pos = expand_counts(words.counts)
    padded[offsets[doc_idx] + pos] = words.hashes()

    counts = np.maximum(padded_lengths - length + 1, 0)
    doc_idx, pos = expand_counts(counts)
    shingles = ngram_hashes(padded, length)[offsets[doc_idx] + pos]
    for start, stop in pairwise([0, *np.cumsum(counts).tolist()]):
        shingles[start:stop].sort()
    distinct = run_starts(doc_idx, shingles)
    return shingles[distinct], np.bincount(doc_idx[distinct], minlength=len(texts))


class SizeBands:
    """Ranges of set sizes, each with its own number of segments.

    A pair is matched in the band of its smaller set. Each set therefore has an entry in its
    primary band, and another in the band below if a matching set could be that small.
    """

    def __init__(self, threshold: Fraction) -> None:
        self._above, self._below = threshold.as_integer_ratio()
        upper_bounds = [_FIRST_BAND]
        while upper_bounds[-1] < _LARGEST_SET:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_GROWTH, 1 / threshold)) + 1
            )
        self._tops = np.array(upper_bounds)
        # Add extra segments, since a few will be empty by chance and match trivially.
        max_differences = self._differences(self._tops)
        self.segments = max_differences + max_differences // 20 + 2

    def entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and band of each entry, with each set's primary band first."""
        primary_band = np.searchsorted(self._tops, sizes)
        lowest_band = np.searchsorted(
            self._tops, -(-sizes * self._above // self._below)
        )
        set_idx, band_offset = expand_counts(primary_band - lowest_band + 1)
        return set_idx, primary_band[set_idx] - band_offset

    def budget(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the number of differences needed to rule out a match for each entry."""
        return self._differences(np.minimum(sizes, self._tops[bands])) + 1

    def signatures(
        self, shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment signatures of all entries, and each shingle's index into them.

        A signature is the sum of the segment's shingles and a hash of its index and band, so
        subtracting a shingle gives the signature of the segment without it.
        """
        segment_counts = self.segments[bands]
        entry_idx, segment_idx = expand_counts(segment_counts)
        signatures = mix(segment_idx * len(self._tops) + bands[entry_idx])
        range_idx = (shingles >> 32) * np.repeat(segment_counts, sizes).astype(
            np.uint64
        ) >> 32
        signature_idx = np.repeat(
            np.cumsum(segment_counts) - segment_counts, sizes
        ) + range_idx.astype(np.int64)
        np.add.at(signatures, signature_idx, shingles)
        return signatures, signature_idx

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (self._below - self._above) // self._above


def allocate_budget(
    exact_costs: np.ndarray, near_costs: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate a difference budget across segments at minimum cost and return their probe levels.

    Level 1 probes for exact matches, so any set not found has at least one difference in that
    segment. Level 2 also probes the one-deletion neighbourhood, at the extra cost in
    ``near_costs``, so any set not found has at least two. If the second step is cheaper than the
    first, both use their mean cost.
    """
    mean_costs = (exact_costs + near_costs) / 2
    step_costs = np.column_stack(
        [np.minimum(exact_costs, mean_costs), np.maximum(near_costs, mean_costs)]
    )
    cheapest_steps = np.argsort(step_costs.ravel(), kind="stable")[:budget]
    return np.bincount(cheapest_steps // 2, minlength=len(exact_costs))
