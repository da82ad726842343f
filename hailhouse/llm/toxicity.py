"""Score document toxicity with gradient-boosted trees and isotonic calibration.

The classifier uses a few dense document-level features: lexicon match counts, the proximity of
those matches to second-person pronouns, and the rates of all-caps, emphatically punctuated and
obfuscated words. Scores depend only on the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
)

from hailhouse.llm.batches import slice_texts, to_list_array
from hailhouse.llm.documents import WORD_PATTERN, to_keyed_rows, from_keyed_rows
from hailhouse.llm.lexicon import (
    MIN_WEIGHT,
    Lexicon,
    strip_punctuation,
    find_first_occurrences,
    learn_lexicons,
    dictionary_encode_words,
    extract_stems,
)
from hailhouse.llm.training import labelled_sample
from hailhouse.sources.scratch import checkpoint

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch
    tu toi ton ta tes vous votre tú te ti tus usted ustedes
""".split()
_NEAR_WORDS = 3
# Minimum weights for high-, medium- and low-confidence stems.
_TIERS = (0.7, 0.45, MIN_WEIGHT)
# All-caps words, words with emphatic punctuation, and words with digits or symbols between letters.
_SHOUTED, _EMPHATIC, _OBFUSCATED = (
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"[!?]",
    r"\pL[0-9@$*#!]+\pL",
)

_FOLDS = 4
_CALIBRATION_FOLD = 0
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted lexicon, classifier and calibrator. ``trees`` is None without training data."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    max_stems: int = 20_000,
    trees: int = 16,
) -> ToxicityModel:
    """Fit the model to ``labels`` (columns ``doc_id`` and ``toxic``, where 1 means toxic).

    Training uses a sample of at most ``max_documents``, split into folds. Each fold's features
    use a lexicon learned on the other folds, so they resemble those of unseen text. One fold is
    held out from the classifier and used for calibration.
    """
    fold = pmod("draw", lit(_FOLDS)).cast("int")
    sample = labelled_sample(docs, labels, "toxic", max_documents).withColumn(
        "fold", fold
    )
    *fold_lexicons, lexicon = learn_lexicons(sample, _FOLDS, max_stems)
    examples = checkpoint(
        sample.select("draw", "fold", "label", _features(fold_lexicons, col("fold")))
        .orderBy("draw")
        .limit(max_documents)
        .repartition(_TRAINING_TASKS)
    )
    training = examples.where(col("fold") != _CALIBRATION_FOLD)
    if training.isEmpty():
        return ToxicityModel(lexicon)
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.3,
        minInstancesPerNode=3,
        maxBins=64,
        seed=0,
    ).fit(training)

    # Anchor points at 0 and 1 keep the calibration defined even if its fold is missing a class.
    anchors = docs.sparkSession.range(2).select(col("id").cast("double").alias("label"))
    anchors = anchors.withColumn(
        "probability", array_to_vector(array(1 - col("label"), "label"))
    )
    holdout = gbt.transform(examples.where(col("fold") == _CALIBRATION_FOLD))
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        lexicon, gbt, isotonic.fit(holdout.select(anchors.columns).union(anchors))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that each document is toxic, without a shuffle.

    Text that is null or has no words scores 0. If the model has no trees, all scores are 0.
    """
    if model.trees is None:
        return from_keyed_rows(to_keyed_rows(docs), score=lit(0.0))
    has_words = col("text").rlike(WORD_PATTERN).alias("has_words")
    features_df = to_keyed_rows(docs).select(
        "row", has_words, _features([model.lexicon], lit(0))
    )
    scored = model.calibration.transform(model.trees.transform(features_df))
    return from_keyed_rows(
        scored, score=when(col("has_words"), col("score")).otherwise(0.0)
    )


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    text_ids, word_ids, vocab = dictionary_encode_words(texts)
    word_counts = np.bincount(text_ids, minlength=len(texts))

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[selection], minlength=len(texts))

    def rate_per_text(selection: np.ndarray) -> np.ndarray:
        return count_per_text(selection) / word_counts.clip(1)

    def match_words(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(vocab, pattern))[word_ids]

    known_stems = pa.array(lexicon, vocab.type)
    stem_weights = np.array([*lexicon.values(), 0.0])
    stems_by_length = extract_stems(vocab)
    stem_ids = [
        pc.index_in(stem, known_stems).fill_null(-1).to_numpy()
        for stem in stems_by_length
    ]
    weights = stem_weights[np.array(stem_ids)].max(axis=0)[word_ids]
    matches = np.flatnonzero(weights)
    matches = matches[
        find_first_occurrences(
            text_ids[matches], word_ids[matches], stems_by_length[-1]
        )
    ]
    lexicon_score = np.bincount(
        text_ids[matches], weights[matches] - MIN_WEIGHT, len(texts)
    )
    hits = [
        *(count_per_text(matches[weights[matches] >= tier]) for tier in _TIERS),
        lexicon_score,
    ]

    pronouns = pa.array(_SECOND_PERSON, vocab.type)
    is_pronoun = np.asarray(
        pc.is_in(pc.utf8_lower(strip_punctuation(vocab)), pronouns)
    )[word_ids]
    near_pronoun = np.zeros(len(text_ids), bool)
    pronoun_positions = np.flatnonzero(is_pronoun)
    for distance in range(-_NEAR_WORDS, _NEAR_WORDS + 1):
        neighbours = (pronoun_positions + distance).clip(0, len(text_ids) - 1)
        near_pronoun[
            neighbours[text_ids[neighbours] == text_ids[pronoun_positions]]
        ] = True

    features = [
        *hits,
        *(total / word_counts.clip(1) for total in hits),
        lexicon_score / np.sqrt(word_counts.clip(1)),
        count_per_text((weights >= _TIERS[1]) & near_pronoun),
        rate_per_text(is_pronoun),
        *(
            rate_per_text(match_words(pattern))
            for pattern in (_SHOUTED, _EMPHATIC, _OBFUSCATED)
        ),
        np.log1p(word_counts),
    ]
    return np.column_stack(features)


def _features(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Build ``features`` from ``text``, using the lexicon at each row's ``lexicon_index``."""

    @arrow_udf("array<double>")
    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, lexicon_indices in batches:
            for rows in slice_texts(texts):
                indices = lexicon_indices[rows].to_numpy()
                parts = [
                    text_features(texts[rows].filter(indices == k), lexicons[k])
                    for k in np.unique(indices)
                ]
                features = np.vstack(parts)[
                    np.argsort(np.argsort(indices, kind="stable"))
                ]
                yield to_list_array(
                    features.ravel(), np.full(len(features), features.shape[1])
                )

    return array_to_vector(
        extract_features(make_valid_utf8("text"), lexicon_index)
    ).alias("features")
