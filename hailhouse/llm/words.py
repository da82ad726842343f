"""Vectorised word splitting and hashing that avoids creating a Python object per word.

A word is a sequence of characters other than ASCII whitespace (space, tab, line and page breaks).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailhouse.llm.batches import expand_counts

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words:
    """The words in a batch of texts, stored as byte offsets ``starts`` and ``ends`` into ``data``.

    Text ``i`` has ``counts[i]`` words, starting at word index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        # Pad with eight spaces to separate the texts and allow reading words in 8-byte chunks.
        padding, empty = pa.array([b" " * 8, b""], pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, padding
        )
        _, offsets, data = padded.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.data = np.frombuffer(data, np.uint8, offsets[-1])
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(self.starts, offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        n_chunks = (self.ends - self.starts + 7) // 8
        word_idx, chunk_idx = expand_counts(n_chunks)
        start = self.starts[word_idx] + 8 * chunk_idx
        bytes_left = (self.ends[word_idx] - start).astype(np.uint64)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = uint64_view[start] << (64 - 8 * np.minimum(bytes_left, 8))
        return np.add.reduceat(
            mix(chunks + GOLDEN_RATIO_64 * bytes_left), np.cumsum(n_chunks) - n_chunks
        )

    def passages(self, first_words: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return the bytes spanning ``counts`` words from each index in ``first_words``."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[first_words].tolist(),
            self.ends[first_words + counts - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in spans], pa.large_binary())


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of every n-gram of ``length`` consecutive values in ``hashes``."""
    ngrams = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for shift in range(length):
        ngrams *= GOLDEN_RATIO_64
        ngrams += hashes[shift : shift + len(ngrams)]
    return mix(ngrams)
