"""Tests for greedy string tiling against a brute-force reference. The benchmark items are synthetic."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    find_greedy_tiles,
)
from shelfwise.llm.words import mix64
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    NO_BROADCAST_SETTINGS,
    prose,
    table,
    words,
)
from tests.support.results import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return length

    while True:
        matches = (
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
            if item[i] == doc[j]
        )
        i, j, length = max(matches, key=lambda tile: tile[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["used in the item"] * length, [
            "used in the text"
        ] * length
        tiles.append((i, j, length))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, doc, min_match):
    hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert find_greedy_tiles(*hashes, min_match) == reference_greedy_tiling(
        item, doc, min_match
    )


def test_detects_reordered_passages_and_handles_edge_cases(spark):
    first = "which river runs through the old town"
    second = "name its three longest bridges"
    items = [
        (7, f"{first}? {second}."),
        (3, f"{first}? {second}."),
        (1, "too short"),
        (2, None),
        (None, "a b c d"),
    ]
    rows = [
        (1, f"{second.upper()}! Then: {first}"),
        (2, prose(random.Random(0), 100_000) + " " + first),
        (3, second),
        (4, "too short"),
        (5, None),
        (6, ""),
        *[(None, "A, b, c, d")] * 2,
    ]
    actual = find_benchmark_overlaps(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )

    def make_tile(*values):
        return dict(zip(("item_start", "doc_start", "length"), values))

    expected = [
        (1, True, 1, 3, 1.0, [make_tile(0, 6, 7), make_tile(7, 0, 5)]),
        (2, True, 1, 3, 7 / 12, [make_tile(0, 100_000, 7)]),
    ]
    expected += [(doc_id, False, 0, None, None, None) for doc_id in (3, 4, 5, 6)]
    assert_same_rows(
        actual, expected + [(None, True, 1, None, 1.0, [make_tile(0, 0, 4)])] * 2
    )


def test_seed_filters_have_no_false_negatives(spark, settings):
    rng = random.Random(4)
    template = words(rng, 7)
    items = [template + words(rng, rng.choice([3, 9, 20])) for _ in range(24)]
    docs = []
    for _ in range(60):
        item = rng.choice(items)
        passages = [
            item[(start := rng.randrange(len(item))) : start + rng.randint(3, 12)]
            for _ in range(3)
        ]
        docs.append(
            [
                word
                for passage in [*passages, template * rng.randrange(2)]
                for word in passage + words(rng, 2)
            ]
        )

    expected = []
    for doc_id, doc in enumerate(docs):
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item, doc, 4)) / len(item)
            for item in items
        ]
        max_coverage = max(coverages) if max(coverages) >= 0.5 else None
        expected.append(
            (
                doc_id,
                sum(coverage >= 0.5 for coverage in coverages),
                max_coverage and coverages.index(max_coverage),
                max_coverage,
            )
        )
    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (docs, items)
    )
    with settings(NO_BROADCAST_SETTINGS):
        actual = find_benchmark_overlaps(
            table(spark, doc_rows), table(spark, benchmark_rows, ITEMS_SCHEMA)
        )
        assert_same_rows(
            actual.select("doc_id", "n_items", "item_id", "coverage"), expected
        )
    assert 10 < sum(n_items > 0 for _, n_items, _, _ in expected) < 55


def test_drops_exactly_the_contaminated_sample_documents(spark, sample_dir):
    docs, benchmark = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*[tokens[offset:] for offset in range(8)]))

    benchmark_ngrams = set().union(
        *[extract_ngrams(item.text) for item in benchmark.collect()]
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in rows
        if benchmark_ngrams.isdisjoint(extract_ngrams(row[1]))
    ]
    assert_same_rows(drop_contaminated(table(spark, rows), benchmark), clean_rows)
    assert len(clean_rows) < len(rows)
