"""A lexicon of toxic word stems: common English insults plus stems learned from labelled data.

A stem is a prefix of a normalized word, with a trailing space marking the end of the word. Its
weight is a lower confidence bound on the fraction of its occurrences that are in toxic documents.
Each word is counted at most once per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from hailhouse.llm.batches import expand_counts, split_batches

Lexicon = dict[str, float]

STEM_LENGTHS = (4, 5, 6, 7, 8, 12)
MIN_WEIGHT = 0.25

# Common English insults and profanity that seed the lexicon, even without labelled data.
_INSULTS = """
    asshole bastard bitch bullshit clown coward creep cretin degenerate disgusting dumb dumbass
    filth fool freak fuck fucking garbage idiot idiotic imbecile jerk liar loser moron moronic
    pathetic scum scumbag shit stupid trash ugly useless vermin worthless
""".split()
# Digits and symbols substituted for letters to evade filters.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»¡¿“”„‘’…"
_WILSON_Z = 3


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts; return each word's text index and vocabulary index, and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = np.asarray(pc.binary_length(words)) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return (
        expand_counts(np.diff(word_lists.offsets))[0][non_empty],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def strip_punctuation(words: pa.Array) -> pa.Array:
    """Strip leading and trailing punctuation from each word."""
    return pc.utf8_rtrim(pc.utf8_ltrim(words, _PUNCTUATION), _PUNCTUATION + "$@")


def extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return one array of stems per stem length, after lowercasing and decoding leetspeak."""
    lower = pc.utf8_lower(strip_punctuation(words))
    validity, offsets, data = lower.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_LEETSPEAK_TABLE))
    normalized = pa.Array.from_buffers(
        lower.type, len(lower), [validity, offsets, translated]
    )
    terminated = pc.binary_join_element_wise(
        normalized, *pa.array(["", " "], normalized.type)
    )
    return [pc.utf8_slice_codeunits(terminated, 0, length) for length in STEM_LENGTHS]


def find_first_occurrences(
    text_idx: np.ndarray, vocab_idx: np.ndarray, longest_stems: pa.Array
) -> np.ndarray:
    """Return the position of each word's first occurrence per text, matching on longest stem."""
    word_ids = longest_stems.dictionary_encode().indices.to_numpy()[vocab_idx]
    return np.unique(text_idx * len(longest_stems) + word_ids, return_index=True)[1]


def learn_lexicons(examples: DataFrame, n_folds: int, max_stems: int) -> list[Lexicon]:
    """Learn one lexicon per held-out ``fold``, followed by one from all examples.

    Stems are counted on the executors, and at most ``max_stems`` are collected to the driver.
    """
    counts = examples.mapInArrow(
        _stem_counts, "stem string, fold int, toxic double, uses long"
    )

    def sum_excluding(fold: int, column: str) -> Column:
        return F.sum(when(col("fold") != fold, col(column)).otherwise(0))

    weights = [
        _wilson_lower_bound(sum_excluding(k, "toxic"), sum_excluding(k, "uses"))
        for k in range(n_folds + 1)
    ]
    top_stems = (
        counts.groupBy("stem")
        .agg(array(*weights).alias("weights"))
        .where(array_max("weights") >= MIN_WEIGHT)
        .orderBy(array_max("weights").desc(), "stem")
        .limit(max_stems)
        .collect()
    )
    seed_lexicon = {
        f"{word}{suffix} "[: STEM_LENGTHS[-1]]: 1.0
        for word in _INSULTS
        for suffix in ("", "s")
    }
    return [
        {stem: by_fold[k] for stem, by_fold in top_stems if by_fold[k] >= MIN_WEIGHT}
        | seed_lexicon
        for k in range(n_folds + 1)
    ]


def _wilson_lower_bound(hits: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    variance = zeroifnull(try_divide(hits * (trials - hits), trials)) + _WILSON_Z**2 / 4
    return (hits + _WILSON_Z**2 / 2 - _WILSON_Z * sqrt(variance)) / (
        trials + _WILSON_Z**2
    )


def _stem_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_idx, vocab_idx, vocab = dictionary_encode_words(batch["text"])
        stems_by_length = extract_stems(vocab)
        first_idx = find_first_occurrences(text_idx, vocab_idx, stems_by_length[-1])
        encoded = pa.concat_arrays(stems_by_length).dictionary_encode()
        stem_ids = encoded.indices.to_numpy().reshape(len(stems_by_length), -1)[
            :, vocab_idx[first_idx]
        ]
        is_longer = np.diff(stem_ids, axis=0, prepend=-1) != 0
        labels = batch.select(["fold", "label"]).take(
            text_idx[first_idx][np.nonzero(is_longer)[1]]
        )
        occurrences = pa.table(labels).append_column("stem", [stem_ids[is_longer]])
        counts = occurrences.group_by(["stem", "fold"], use_threads=False).aggregate(
            [("label", "sum"), ("label", "count")]
        )
        columns = [encoded.dictionary.take(counts["stem"]), *counts.columns[1:]]
        yield from pa.table(columns, ["stem", "fold", "toxic", "uses"]).to_batches()
