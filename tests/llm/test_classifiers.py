"""Tests for the quality and toxicity classifiers against brute-force results and held-out labels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from hailhouse.frames import create_local_df
from hailhouse.llm import crf
from hailhouse.llm.quality import fit_quality_model, filter_by_quality, score_quality
from hailhouse.llm.toxicity import fit_toxicity_model, score_toxicity, text_features
from hailhouse.llm.training import labelled_sample
from hailhouse.plans.inputs import table
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    assign_random_ids,
    edge_case_texts,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
# Both lines are synthetic test data.
PROSE = "The river rose in the night, and by morning the lower fields were under water."
SPAM = "BUY!! NOW!! CHEAP!! PILLS!! BUY!! NOW!! CHEAP!! PILLS!! BUY!! NOW!! CHEAP!! PILLS!!"


@pytest.fixture(scope="module")
def split(spark, large_sample_dir):
    """Return all documents, the training labels, and the labelled held-out documents."""
    docs_df, labels_df = (
        table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(4)) == 0
    return (
        docs_df,
        labels_df.where(~is_held_out),
        docs_df.join(labels_df.where(is_held_out), "doc_id"),
    )


@pytest.fixture(scope="module")
def quality_model(split):
    return fit_quality_model(*split[:2])


@pytest.fixture(scope="module")
def toxicity_model(split):
    return fit_toxicity_model(*split[:2])


def f1(scored_df, label_col: str, pos_label: int) -> float:
    confusion_matrix = to_multiset(
        scored_df.select(label_col, (col("score") >= 0.3).cast("int"))
    )
    numerator = 2 * confusion_matrix[pos_label, pos_label]
    return numerator / (numerator + confusion_matrix[0, 1] + confusion_matrix[1, 0])


def test_crf_marginals_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    parameters = rng.normal(size=4)
    lengths = np.array([3, 0, 1, 4])
    chain_ids = np.array([0, 0, 0, 2, 3, 3, 3, 3])
    labellings = np.array(list(product([0, 1], repeat=8)))
    agreements = (np.diff(labellings) == 0) @ (np.diff(chain_ids) == 0).astype(float)
    emissions = features @ parameters[:-1]
    probs = np.exp(labellings @ emissions + parameters[-1] * agreements)
    probs /= probs.sum()
    assert crf.compute_marginals(emissions, lengths, parameters[-1]) == pytest.approx(
        probs @ labellings
    )

    loss, gradient = crf.negative_log_likelihood(
        parameters, features, labellings[77], lengths
    )
    assert loss == pytest.approx(-np.log(probs[77]))
    perturbed_params = parameters + np.eye(4) * 1e-6
    perturbed_losses = [
        crf.negative_log_likelihood(point, features, labellings[77], lengths)[0]
        for point in perturbed_params
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_quality_model_is_accurate_on_held_out_documents(split, quality_model):
    assert f1(score_quality(split[2], quality_model), "quality", 0) >= 0.97


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    prose = [
        PROSE,
        "Nobody had seen it so high, not even the miller.",
        "We went down to look.",
    ]
    text = "\n".join([*prose, "", *[SPAM] * 4])
    _, line_lengths, line_scores = quality_model.label_lines(pa.array([text]))
    assert line_scores[0] > 0.9 and line_scores[-3:].max() < 0.1
    docs_df = documents(spark, [(1, text), (2, PROSE), (3, SPAM)])
    scores = dict(
        score_quality(docs_df, quality_model).select("doc_id", "score").collect()
    )
    assert scores[1] == pytest.approx(np.average(line_scores, weights=line_lengths))
    filtered_df = filter_by_quality(docs_df, quality_model, 0.5)
    assert filtered_df.columns == docs_df.columns and set(
        to_multiset(filtered_df, "doc_id")
    ) == {2}


def test_toxicity_model_is_accurate_and_calibrated_on_held_out_documents(
    split, toxicity_model
):
    scored_df = score_toxicity(split[2], toxicity_model)
    assert f1(scored_df, "toxic", 1) >= 0.93
    mean_score, toxic_rate = scored_df.agg(avg("score"), avg("toxic")).first()
    assert mean_score == pytest.approx(toxic_rate, abs=0.02)


def test_toxicity_features_normalize_obfuscated_spelling():
    # The insults are synthetic test data.
    texts = pa.array(["YOU are an 1d10t!", "an idiot", "you", None])
    features = text_features(texts, {"idiot ": 1.0})
    assert features[:, 0].tolist() == [1, 1, 0, 0]
    assert features[0, -6:-1].tolist() == [1, 0.25, 0.25, 0.25, 0.25]
    assert not features[1, -6:-1].any() and not features[3].any()


def test_edge_case_scores_depend_only_on_text(spark, quality_model, toxicity_model):
    texts = [*edge_case_texts(), "line\n" * 5000]
    docs_df = documents(
        spark, [*assign_random_ids(texts), *((None, text) for text in texts)]
    )
    for scored_df in (
        score_quality(docs_df, quality_model),
        score_toxicity(docs_df, toxicity_model),
    ):
        scores = to_multiset(scored_df.select("text", F.round("score", 9)))
        assert scores.total() == 2 * len(texts) and len(scores) == len(set(texts))
        assert all(0 <= score <= bool((text or "").split()) for text, score in scores)
        assert_columns_preserved(scored_df)


@pytest.mark.parametrize("labels", [[], [(n, 1, 0) for n in range(30)], [(8, 0, 1)]])
def test_models_fit_with_few_or_no_labels(spark, labels):
    docs_df = documents(spark, enumerate(edge_case_texts()[:17]))
    labels = create_local_df(spark, labels, LABEL_SCHEMA)
    quality = fit_quality_model(docs_df, labels)
    toxicity = fit_toxicity_model(docs_df, labels, trees=2)
    for input_df, expected_count in ((docs_df, 17), (documents(spark, []), 0)):
        for scored_df in (
            score_quality(input_df, quality),
            score_toxicity(input_df, toxicity),
        ):
            assert scored_df.where(col("score").between(0, 1)).count() == expected_count


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, zip([1, 1, 2, 3, 4, None, 6], ["a", "a", "b", "c", None, "e", "f"])
    )
    rows = [(1, 1), (2, 1), (2, 0), (3, None), (4, 1), (None, 1), (6, 7), (9, 1)]
    labels_df = create_local_df(spark, rows, "doc_id long, quality int")
    sample_df = labelled_sample(docs_df, labels_df, "quality", 10)
    assert to_multiset(sample_df, "text", "label") == {
        ("a", 1): 1,
        ("b", 0): 1,
        ("", 1): 1,
    }
    assert labelled_sample(docs_df, labels_df, "quality", 2).count() == 2
