"""Tests for word-level language identification, against brute-force enumeration and on held-out texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.language_id import (
    fit_languages,
    forward_backward,
    identify_languages,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SYLLABLES, prose, table
from tests.support.results import assert_same_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (lang, f"{prose(rng, 30, lang)} on {prose(rng, 30, lang)}")
        for lang in SYLLABLES
        for _ in range(40)
    ]
    return fit_languages(
        table(
            spark,
            [*rows, rows[0], (None, "kari"), ("xx", None), ("yy", "123")],
            LABELLED_SCHEMA,
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for word_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(word_indices))]
        weights = np.exp(
            [
                scores[word_indices, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[word_indices, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual_marginals, actual_transition_counts = forward_backward(
        scores, transitions, lengths
    )
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_transition_counts, transition_counts
    )


def test_detects_language_switches_and_labels_ambiguous_words_from_context(
    spark, model
):
    rng = random.Random(11)
    segments = [
        (lang, f"{prose(rng, 4, lang)} on {prose(rng, 4, lang)}")
        for lang in ("ul", "ka", "zé", "ul")
    ]
    text = "🙂 " + ", ".join(segment for _, segment in segments) + "."
    (prediction,) = identify_languages(table(spark, [(1, text)]), model).collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "ul" and prediction.score == pytest.approx(
        0.5, abs=0.03
    )
    assert (
        model.languages == list(SYLLABLES)
        and (model.transitions.argmax(axis=1) == [0, 1, 2]).all()
    )


def test_labels_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(12)
    long_text = prose(rng, 20_000, "ka") + " " + prose(rng, 25_000, "zé")
    expected = {
        None: "und",
        "": "und",
        "12 \u0301 ?\0": "und",
        "ÖMESH": "ul",
        long_text: "zé",
    }
    rows = [(None, text) for text in [*expected, "ÖMESH"]]
    actual = (
        identify_languages(table(spark, rows), model)
        .filter("score BETWEEN 0 AND 1")
        .drop("score", "spans")
    )
    assert_same_rows(
        actual, [(*row, *CONFLICTING_COLUMN_NAMES, expected[row[1]]) for row in rows]
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        queries.table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions.filter("held_out").collect()
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
