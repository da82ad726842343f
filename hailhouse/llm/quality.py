"""Score document quality line by line with a conditional random field (CRF).

Each non-blank line is labelled good or bad from its own features and those of the adjacent lines.
A document's score is the length-weighted mean of its lines' marginal probabilities of being good.
The score depends only on the text.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, regexp_count

from hailhouse.llm.batches import (
    expand_counts,
    flatten_list_array,
    split_batches,
    slice_texts,
    to_list_array,
)
from hailhouse.llm.crf import fit, compute_marginals
from hailhouse.llm.documents import to_keyed_rows, from_keyed_rows
from hailhouse.llm.training import labelled_sample
from hailhouse.llm.words import Words, ngram_hashes

# Character classes whose per-line ratios are used as features.
_CAPITALS = string.ascii_uppercase
_DIGITS = string.digits
_PUNCTUATION, _SYMBOLS = ".,;:?'\"-()", "!#$%&*+/<=>@[\\]^_`{|}~"
_SENTENCE_ENDS = ".?!\"'"

_NUM_FEATURES = 13
_TRAINING_CHAIN_LENGTH = 32
_OWN_PENALTY = 0.02
_NEIGHBOUR_PENALTY = 0.5
_COUPLING_PENALTY = 10.0


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: feature weights for a line and its two neighbours, and label coupling."""

    weights: tuple[float, ...]
    coupling: float

    def label_lines(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, byte length and P(good) of each non-blank line."""
        doc_idx, line_sizes, features = _line_features(texts)
        chain_lengths = np.bincount(doc_idx)
        unary_scores = _with_neighbours(features, doc_idx) @ self.weights
        return (
            doc_idx,
            line_sizes,
            compute_marginals(unary_scores, chain_lengths, self.coupling),
        )

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in slice_texts(batch):
                    doc_idx, line_sizes, good_probs = self.label_lines(batch[rows])
                    num_docs = rows.stop - rows.start
                    doc_sizes = np.bincount(doc_idx, line_sizes, num_docs).clip(1)
                    yield pa.array(
                        np.bincount(doc_idx, line_sizes * good_probs, num_docs)
                        / doc_sizes
                    )

        return quality(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit the CRF to ``labels`` (``doc_id`` and ``quality``, where 1 means good).

    Trains on a sample of at most ``max_documents`` whole documents and ``max_lines`` total lines,
    whose features are collected to the driver. Lines inherit their document's label. Documents
    are concatenated in shuffled order so that the training chains include label transitions.
    With no labelled documents, the model gives every line a probability of 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", max_documents)
    line_count = regexp_count("text", lit("\n")) + 1
    within_limits = (
        sample.select("draw", line_count.alias("lines"))
        .where(col("lines") <= max_lines)
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("lines_so_far", F.sum("lines").over(Window.orderBy("draw")))
        .where(col("lines_so_far") <= max_lines)
    )
    examples = (
        sample.join(broadcast(within_limits), "draw", "left_semi")
        .mapInArrow(_build_examples, "draw long, label double, features array<double>")
        .toArrow()
        .sort_by("draw")
    )
    values, offsets = flatten_list_array(examples["features"].combine_chunks())
    doc_idx = expand_counts(np.diff(offsets) // _NUM_FEATURES)[0]
    features = _with_neighbours(values.reshape(-1, _NUM_FEATURES), doc_idx)
    chain_lengths = np.bincount(np.arange(len(doc_idx)) // _TRAINING_CHAIN_LENGTH)
    penalties = np.repeat(
        [_OWN_PENALTY, _NEIGHBOUR_PENALTY, _COUPLING_PENALTY],
        [_NUM_FEATURES, 2 * _NUM_FEATURES, 1],
    )
    weights, coupling = fit(
        features, examples["label"].to_numpy()[doc_idx], chain_lengths, penalties
    )
    return QualityModel(tuple(weights.tolist()), coupling)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` column without a shuffle."""
    return from_keyed_rows(to_keyed_rows(docs), score=model.score(col("text")))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return from_keyed_rows(
        to_keyed_rows(docs).where(model.score(col("text")) >= threshold)
    )


def _build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_idx, _, features = _line_features(batch["text"])
        feature_lists = to_list_array(
            features.ravel(), np.bincount(doc_idx, minlength=len(batch)) * _NUM_FEATURES
        )
        yield batch.select(["draw", "label"]).append_column("features", feature_lists)


def _line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, byte length and feature vector of each non-blank line."""
    lines = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
    words = Words(lines.flatten())
    non_blank = words.counts > 0
    doc_idx = pc.list_parent_indices(lines).to_numpy()[non_blank]
    first_word_idx = words.firsts[non_blank]
    word_counts = words.counts[non_blank]
    if not len(doc_idx):
        return doc_idx, word_counts, np.zeros((0, _NUM_FEATURES))
    starts = words.starts[first_word_idx]
    ends = words.ends[first_word_idx + word_counts - 1]
    line_idx, word_pos = expand_counts(word_counts)
    word_sizes = words.ends - words.starts
    hashes = words.hashes()
    non_space_bytes = np.bincount(line_idx, word_sizes)

    def is_in_charset(charset: str, codes: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(charset.encode()))[codes]

    def byte_ratio(charset: str) -> np.ndarray:
        cumulative_counts = np.searchsorted(
            np.flatnonzero(is_in_charset(charset, words.data)), ends
        )
        return np.diff(cumulative_counts, prepend=0) / non_space_bytes

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx[: len(mask)], mask, len(word_counts)) / word_counts

    trigrams = ngram_hashes(hashes, 3)
    within_line = (word_pos + 2 < word_counts[line_idx])[: len(trigrams)]
    features = [
        np.ones(len(word_counts)),
        np.log1p(word_counts) / 4,
        np.log(non_space_bytes / word_counts),
        *(
            np.sqrt(byte_ratio(charset))
            for charset in (_CAPITALS, _DIGITS, _PUNCTUATION, _SYMBOLS)
        ),
        is_in_charset(_CAPITALS, words.data[starts]),
        is_in_charset(_SENTENCE_ENDS, words.data[ends - 1]),
        word_ratio(word_sizes <= 3),
        word_ratio((hashes == np.roll(hashes, 1)) & (word_pos > 0)),
        word_ratio(_is_duplicate(hashes, line_idx)),
        word_ratio(
            _is_duplicate(trigrams, doc_idx[line_idx[: len(trigrams)]]) & within_line
        ),
    ]
    return doc_idx, ends - starts, np.column_stack(features)


def _is_duplicate(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag each hash that has already occurred in the same group."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(hashes + group_ids.astype(np.uint64), return_index=True)[1]
    ] = False
    return is_duplicate


def _with_neighbours(features: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, zero-padded at document boundaries."""
    prev_features, next_features = np.zeros((2, *features.shape))
    pair_starts = np.flatnonzero(doc_idx[:-1] == doc_idx[1:])
    prev_features[pair_starts + 1], next_features[pair_starts] = (
        features[pair_starts],
        features[pair_starts + 1],
    )
    return np.hstack([features, prev_features, next_features])
