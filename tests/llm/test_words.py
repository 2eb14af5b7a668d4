"""Tests that the vectorized text helpers match pure Python results."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.batches import compute_histogram, map_texts
from shelfwise.llm.words import normalize_text, lookup_sorted, ngram_hashes, word_hashes
from tests.llm.corpus import table
from tests.support.results import assert_same_rows

TEXTS = st.lists(
    st.lists(st.sampled_from([*"ab\0é \n\t\x1c\xa0", "a" * 7, "b" * 63])).map("".join),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    seen = set()
    for text, hashes in zip(
        texts, word_hashes([text.encode() for text in texts]), strict=True
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        ngrams = zip(*[words[shift:] for shift in range(width)])
        seen.update(zip(ngrams, ngram_hashes(hashes, width).tolist(), strict=True))
    assert (
        len(seen)
        == len({ngram for ngram, _ in seen})
        == len({hash_value for _, hash_value in seen})
    )


def test_normalization_lowercases_and_strips_punctuation_but_keeps_newlines():
    assert (
        normalize_text("¿QUÉ?—Sí,\r\n“Ño” 3".encode()).decode() == " qué  sí  \n ño  3"
    )


def test_lookup_sorted_finds_matching_hashes():
    values = np.array([7, 1 << 40, 3, 7 + (1 << 50)], np.uint64)
    assert [
        indices.tolist()
        for indices in lookup_sorted(np.array([7, 1 << 40], np.uint64), values)
    ] == [[0, 1], [0, 1]]
    assert [indices.tolist() for indices in lookup_sorted(values[:0], values)] == [
        [],
        [],
    ]


def test_map_texts_preserves_row_alignment_across_slices(spark):
    rows = [(size, "x" * size) for size in (500, 0, 30, 7000, 1, 30)] + [(0, None)]
    size_col = map_texts(
        lambda texts: [len(text) for text in texts], "bigint", "text", slice_bytes=100
    )
    assert_same_rows(
        table(spark, rows).select("doc_id", size_col),
        [(size, size) for size, _ in rows],
    )


def test_histogram_sums_counts_across_partitions(spark):
    docs_df = table(spark, [(n, "x" * (n % 3)) for n in range(10)]).repartition(4)
    counts = compute_histogram(
        docs_df, lambda texts: np.array([20_000 * len(text) for text in texts]), 40_001
    )
    assert (counts[::20_000].tolist(), counts.sum()) == ([4, 3, 3], 10)
