"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shelfwise.llm import queries
from shelfwise.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from shelfwise.llm.sql import SIMILAR_DOCUMENTS_SQL
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    prose,
    table,
    words,
)
from tests.support.plain_tables import find_connected_components
from tests.support.results import assert_same_rows


def brute_force_jaccard_join(rows, width, threshold):
    def extract_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return set(zip(*[tokens[offset:] for offset in range(min(width, len(tokens)))]))

    shingle_sets = [extract_shingles(text) for _, text in rows]
    pairs = combinations(
        [index for index, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if (n := len(shingle_sets[a] & shingle_sets[b]))
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    components = find_connected_components(edges)
    for index, (doc_id, _) in enumerate(rows):
        members = components.get(index, [index])
        ids = {rows[member][0] for member in members} - {None}
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), len(members)


def make_edge_case_rows():
    rng = random.Random(1)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É b c",
        "é b c",
        "a\xa0b c",
    ]
    texts += ["x " * 500, "x x x"]
    for length in (12, 60, 200):
        base_words = words(rng, length)
        for _ in range(40):
            edit_rate = rng.choice([0, 0.01, 0.02, 0.05])
            edited_words = [
                word if rng.random() >= edit_rate else f"w{rng.randrange(99)}"
                for word in base_words
            ]
            texts.append(" ".join(edited_words[: length - rng.choice([0, 0, 1, 9])]))
    sliding_window_words = [f"s{n}" for n in range(200)]
    texts += [
        " ".join(sliding_window_words[start : start + 60]) for start in range(0, 100, 3)
    ]
    # Boundary cases: similarity exactly at and just below each threshold.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("pppqqq", (12, 11, 9, 14, 12, 9))
    ]
    long_text = prose(rng, 60_000)
    rows = list(enumerate([*texts, long_text, long_text[2000:]], start=-3))
    rng.shuffle(rows)
    return [
        *rows,
        rows[0],
        (None, "one two"),
        (None, "alone in here"),
        (None, None),
        (20, "an id used twice"),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "n_cells"), [(3, "0.9", 1 << 16), (5, "0.8", 1)]
)
def test_clusters_match_brute_force_regardless_of_count_accuracy(
    spark, settings, width, threshold, n_cells
):
    rows = make_edge_case_rows()
    with settings(NO_BROADCAST_SETTINGS if n_cells == 1 else {}):
        actual = cluster_similar_documents(
            table(spark, rows), width, float(threshold), n_cells=n_cells
        )
        assert_same_rows(
            actual, brute_force_jaccard_join(rows, width, Fraction(threshold))
        )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(random.Random(2), 100)
    expected = [(1, text), (5, "twice"), (6, None), (6, None), (7, ""), (None, "no id")]
    rows = [*expected, (1, text), (2, text + " more"), (None, text), (5, "twice")]
    assert_same_rows(
        drop_near_duplicates(table(spark, rows), n_cells=64),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_sample_results_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.similar_documents(spark, sample_dir), SIMILAR_DOCUMENTS_SQL, sample_dir
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_similar_documents(table(spark, []), threshold=0)
