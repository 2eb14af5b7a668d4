"""Tests for fuzzy line deduplication against a brute-force reference. The typos are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfwise.llm import line_dedup, linking
from shelfwise.llm.edit_distance import is_within_edit_distance
from shelfwise.llm.line_dedup import dedup_lines, drop_repeated_lines
from shelfwise.llm.simhash import compute_fingerprints
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    NO_BROADCAST_SETTINGS,
    prose,
    table,
)
from tests.support.plain_tables import find_connected_components
from tests.support.results import assert_same_rows, collect_rows

RNG = random.Random(3)
FOOTER = prose(RNG, 40)
LONG_LINE = prose(RNG, 50_000, "ul")


def mistyped(line: str, n_errors: int) -> str:
    for _ in range(n_errors):
        position = RNG.randrange(len(line))
        line = line[:position] + RNG.choice(["", "x", "xy"]) + line[position + 1 :]
    return line


PLAIN_ROWS = [
    (1, f"Page 1 of 9\n\n---\n{FOOTER}\nfirst\nFIRST!"),
    (2, f"second\r\n\n---\n page 7, of 8.\n{FOOTER.upper()}s"),
    (3, LONG_LINE),
    (4, f"x{LONG_LINE}y\nkept"),
    (5, None),
    (6, ""),
    (7, "only here\nfirst"),
    (7, "only here\nfirst"),
    (None, "second\nno id"),
]
ROWS = PLAIN_ROWS + [
    (10 + n, f"{prose(RNG, 20)}\n{mistyped(FOOTER, n % 12)}") for n in range(80)
]
ROWS += [
    (100 + n, "la " * n + "\n" + "la " * n + "di " * (40 - n)) for n in range(2, 40, 3)
]
# Many near misses: each line matches only the other line in its document, so no hub node connects them.
STEM, *ENDINGS = (
    "".join(RNG.choices("etaoinshrdlu", k=length)) for length in [200] + [40] * 60
)
ROWS += [
    (200 + n, f"{STEM}{ending}\n{STEM}{mistyped(ending, 10)}")
    for n, ending in enumerate(ENDINGS)
]


@pytest.fixture(scope="module")
def result(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(linking, "_TILE_ROWS", 8)
        return dedup_lines(table(spark, ROWS)).toArrow()


def test_keeps_first_occurrence_and_handles_edge_cases(result):
    expected = [
        (1, f"Page 1 of 9\n\n---\n{FOOTER}\nfirst", 6, 1),
        (2, "second\r\n\n---", 5, 2),
        (3, LONG_LINE, 1, 0),
        (4, "kept", 2, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
        (7, "only here", 2, 1),
        (7, "only here", 2, 1),
        (None, "no id", 2, 1),
    ]
    actual = result.filter(
        [(doc_id or 0) < 10 for doc_id in result["doc_id"].to_pylist()]
    )
    assert_same_rows(
        actual,
        [
            (doc_id, text, *CONFLICTING_COLUMN_NAMES, *counts)
            for doc_id, text, *counts in expected
        ],
    )


def test_removed_lines_match_brute_force(result):
    sorted_rows = sorted(set(ROWS), key=lambda row: (row[0] is None, row[0]))
    normalised = {
        doc_id: line_dedup._normalise_lines((text or "").encode())
        for doc_id, text in sorted_rows
    }
    line_keys = [
        (doc_id, line_number)
        for doc_id, lines in normalised.items()
        for line_number, line in enumerate(lines)
        if line
    ]
    lines = [normalised[doc_id][line_number] for doc_id, line_number in line_keys]
    blocks = compute_fingerprints(lines)

    def is_near_duplicate(a, b):
        hamming_distances = np.bitwise_count(blocks[a] ^ blocks[b])
        if hamming_distances.all() or hamming_distances.sum() > 144:
            return False
        left, right = lines[a].decode(), lines[b].decode()
        return is_within_edit_distance(left, right, max(len(left), len(right)) // 10)

    components = find_connected_components(
        pair for pair in combinations(range(len(lines)), 2) if is_near_duplicate(*pair)
    )
    removed_keys = {
        line_keys[member]
        for member, component in components.items()
        if member != min(component)
    }
    actual = dict(collect_rows(result.select(["doc_id", "text"])))
    for doc_id, text in ROWS:
        expected_text = text and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in removed_keys
        )
        assert actual[doc_id] == expected_text
    assert len(removed_keys) > 25


def test_similar_lines_share_a_fingerprint_block_and_unrelated_lines_do_not():
    lines = ["".join(RNG.choices("etaoinshrdlu  ", k=500)) for _ in range(200)]
    original_blocks = compute_fingerprints([line.encode() for line in lines])
    edited_blocks = compute_fingerprints([mistyped(line, 1).encode() for line in lines])
    assert (original_blocks == edited_blocks).any(axis=1).mean() >= 0.9
    assert not (original_blocks[1:] == original_blocks[:-1]).any()


def test_finds_all_shared_block_postings_across_batches_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_KEYS_PER_RANGE", 500)
    blocks = np.random.default_rng(0).integers(1 << 32, size=(300, 16), dtype=np.uint32)
    blocks[:100, 3] = blocks[299, 3] = 0xFFFFFFFF
    blocks[[0, 150], 15], blocks[[7, 8], 0], blocks[9, 1] = 0xFFFFFFFF, 0, 0
    postings = [
        (n << 32 | int(block), node, node + 1)
        for (node, n), block in np.ndenumerate(blocks)
    ]
    counts = Counter(key for key, _, _ in postings)
    rows = [(node, node + 1, row.tobytes()) for node, row in enumerate(blocks)]
    actual = line_dedup._find_shared_blocks(
        spark.createDataFrame(rows, "node bigint, size int, fingerprint binary")
    )
    assert_same_rows(
        actual, [posting for posting in postings if counts[posting[0]] > 1]
    )


def test_drops_documents_left_blank_by_deduplication(spark):
    rows = [(1, "a\nb"), (2, "b\n\na"), (3, "c\na"), (4, " "), (5, None)]
    expected = [(1, "a\nb"), (3, "c"), (4, " "), (5, None)]
    assert_same_rows(
        drop_repeated_lines(table(spark, rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected],
    )


def test_deduplicates_document_with_many_lines_without_broadcast(spark, settings):
    rows = [
        (1, "again\n" * 200_000 + FOOTER),
        (2, f"{FOOTER}s\nkept\nAgain!"),
        (None, "kept"),
        (3, None),
    ]
    expected = [
        (1, f"again\n{FOOTER}", 199_999),
        (2, "kept", 2),
        (None, "", 1),
        (3, None, 0),
    ]
    with settings(NO_BROADCAST_SETTINGS):
        assert_same_rows(
            dedup_lines(table(spark, rows)).select("doc_id", "text", "n_removed_lines"),
            expected,
        )


def test_removes_short_lines_only_within_edit_distance_threshold(spark):
    lines = ["".join(RNG.choices("etaoinshrdlu", k=60)) for _ in range(100)]
    near_duplicates = [mistyped(line, 1) for line in lines]
    dissimilar_lines = [line[:-8] + "zzzzzzzz" for line in lines]
    docs = table(
        spark,
        [
            (n, "\n".join(doc_lines))
            for n, doc_lines in enumerate([lines, near_duplicates, dissimilar_lines])
        ],
    )
    n_removed = dict(
        collect_rows(dedup_lines(docs).select("doc_id", "n_removed_lines"))
    )
    assert n_removed[0] == n_removed[2] == 0 and n_removed[1] >= 92
