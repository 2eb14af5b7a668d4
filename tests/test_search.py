"""Tests for product search with a single query and with a search log. The random queries are synthetic."""

import random
import re

import pytest

from shelfwise.columns import DESCRIPTION, EAN, POSITION
from shelfwise.operators import search, search_log
from shelfwise.operators.spelling import suggest_spellings
from shelfwise.plans import ranking
from shelfwise.plans.literals import literal_table
from shelfwise.queries import steps
from tests.support.plain_tables import clean_rows
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_feed import make_prices_df

PRODUCTS_SCHEMA = f"{EAN} string, {DESCRIPTION} string"
SEARCHES_SCHEMA = "search_id bigint, texto string, limite int"


def is_match(text: str, description: str) -> bool:
    """Return whether the wildcard query occurs in the description, tracking where each query prefix can end."""
    phrase = text.strip().lower()
    description_lower = description.lower()
    end_offsets = range(len(description_lower) + 1)
    for char in phrase:
        if char == "%":
            end_offsets = (
                range(min(end_offsets), len(description_lower) + 1)
                if end_offsets
                else []
            )
        else:
            end_offsets = [
                end + 1
                for end in end_offsets
                if end < len(description_lower)
                and char in ("_", description_lower[end])
            ]
    return bool(phrase and end_offsets)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[j] + (left_char != right_char),
                    previous_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("text", "limit", "found"),
    [
        (" leche\t", 30, [("A", "LECHE ENTERA 1L"), ("A", "Leche Entera 1L")]),
        ("leche", 5000, [("A", "LECHE ENTERA 1L"), ("A", "Leche Entera 1L")]),
        ("leche", 1, [("A", "LECHE ENTERA 1L")]),
        ("leche", 0, []),
        ("entera leche", 30, []),
        ("azucar", 30, [("B", "AZUCAR 1KG")]),
        ("az_car", 30, [("B", "AZUCAR 1KG"), ("B", "AZÚCAR 1KG")]),
        ("70%", 30, [("C", "CACAO 70% 100G"), ("D", "MANI C\\SAL 70 G")]),
        ("c\\sal", 30, [("D", "MANI C\\SAL 70 G")]),
        ("\N{NO-BREAK SPACE} ", 30, []),
        (None, 30, []),
    ],
)
def test_search_matches_phrase_case_insensitively(spark, text, limit, found):
    result_df = search.search_products(make_prices_df(spark), text, limit)
    assert result_df.columns == [POSITION, EAN, DESCRIPTION]
    assert collect_rows(result_df) == [
        (position, *product) for position, product in enumerate(found, 1)
    ]


def test_negative_limit_raises(spark):
    with pytest.raises(ValueError, match="negative"):
        search.search_products(make_prices_df(spark), "leche", -1)


def test_negative_limit_in_search_log_is_reported(spark, caplog):
    searches_df = literal_table(
        spark, [(7, "cacao", -1), (8, "cacao", None)], SEARCHES_SCHEMA
    )
    assert collect_rows(
        search_log.run_phrase_searches(searches_df, make_prices_df(spark))
    ) == [(8, 1, "C", "CACAO 70% 100G")]
    assert "negative limit: search_id=7" in caplog.text


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    products_df = literal_table(
        spark, [("miss", "a" * 20_000), ("hit", "a" * 20_000 + "b")], PRODUCTS_SCHEMA
    )
    assert [
        row[EAN]
        for row in search.search_products(products_df, "a%" * 15 + "b").collect()
    ] == ["hit"]


def test_oversized_query_does_not_fail_batch(spark):
    searches_df = literal_table(
        spark,
        [(1, "a%" * 30_000, None), (2, "_" * 30_000, None), (3, "c_cao", None)],
        SEARCHES_SCHEMA,
    )
    assert collect_rows(
        search_log.run_phrase_searches(searches_df, make_prices_df(spark))
    ) == [(3, 1, "C", "CACAO 70% 100G")]


@pytest.mark.parametrize("max_broadcast", ["64m", "0"])
def test_search_log_results_match_brute_force(spark, settings, max_broadcast):
    rng = random.Random(4)
    alphabet = "aaabbÑñ .\\\n\N{SHOPPING TROLLEY}"
    products = [
        (str(ean), "".join(rng.choices(alphabet, k=rng.randrange(30))))
        for ean in range(200)
    ]
    queries = [
        "".join(rng.choices(alphabet + "%_", k=rng.randrange(6))) for _ in range(150)
    ]
    queries += [
        description[rng.randrange(9) :].replace("b", rng.choice("b%_"), 1)
        for _, description in products
    ]
    searches = [
        (search_id, text, rng.choice([2, 15, 1500]))
        for search_id, text in enumerate(queries)
    ]

    sorted_products = sorted(products, key=lambda product: product[::-1])
    expected = []
    for search_id, text, limit in searches:
        matches = [product for product in sorted_products if is_match(text, product[1])]
        expected += [
            (search_id, position, *product)
            for position, product in enumerate(matches[:limit], 1)
        ]
    input_dfs = literal_table(spark, searches, SEARCHES_SCHEMA), literal_table(
        spark, products, PRODUCTS_SCHEMA
    )
    with settings({"spark.shelfwise.maxBroadcastBytes": max_broadcast}):
        assert_same_rows(search_log.run_phrase_searches(*input_dfs), expected)


def test_suggestions_minimize_edit_distance_for_any_word_length(spark):
    rng = random.Random(5)
    vocabulary = {
        "".join(rng.choices("abc", k=length))
        for length in range(1, 32)
        for _ in range(2)
    }

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(1, 4)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index] + rng.choice(["", "x"]) + word[index + rng.randrange(2) :]
            )
        return word

    misspellings = sorted(
        {add_typos(word) for word in sorted(vocabulary) for _ in range(4)}
        - vocabulary
        - {""}
    )
    nearest = {
        word: min((edit_distance(word, term), term) for term in vocabulary)
        for word in misspellings
    }
    expected = [
        (word, 1, *((term, distance) if distance <= 2 else (None, None)))
        for word, (distance, term) in nearest.items()
    ]
    searches_df = literal_table(
        spark,
        [(search_id, word, None) for search_id, word in enumerate(misspellings)],
        SEARCHES_SCHEMA,
    )
    products_df = literal_table(
        spark, [("1", word) for word in vocabulary], PRODUCTS_SCHEMA
    )
    assert_same_rows(suggest_spellings(searches_df, products_df), expected)


def test_search_patterns_agree_with_reference_matcher(spark, awkward_dir):
    descriptions = {
        row[DESCRIPTION] or "" for row in clean_rows(awkward_dir, "precios")
    }
    queries = {
        row["search_id"]: (row["texto"] or "").strip().lower()
        for row in clean_rows(awkward_dir, "searches")
    }
    pattern_rows = collect_rows(steps.search_pattern(spark, awkward_dir))
    assert {search_id: phrase for search_id, phrase, _ in pattern_rows} == {
        search_id: text for search_id, text in queries.items() if text
    }
    for phrase, pattern in {row[1:] for row in pattern_rows}:
        for description in descriptions:
            matched = (
                re.search(pattern, description.lower())
                if pattern
                else phrase in description.lower()
            )
            assert bool(matched) == is_match(phrase, description)


def test_large_limit_does_not_disable_top_k_pruning_for_other_queries(
    spark, monkeypatch
):
    ranked_row_counts = []

    def ranking_spy(df, keys, order, original=ranking.numbered):
        ranked_row_counts.append(df.count())
        return original(df, keys, order)

    monkeypatch.setattr(ranking, "numbered", ranking_spy)
    products_df = literal_table(
        spark, [(str(n), f"leche {n:03}") for n in range(500)], PRODUCTS_SCHEMA
    )
    searches_df = literal_table(
        spark, [(1, "leche", 2), (2, "che 49", 1000), (3, "%_", 1)], SEARCHES_SCHEMA
    )
    expected = [(1, "0"), (1, "1"), *[(2, str(n)) for n in range(490, 500)], (3, "0")]
    assert_same_rows(
        search_log.run_phrase_searches(searches_df, products_df).select(
            "search_id", EAN
        ),
        expected,
    )
    assert ranked_row_counts == [10]


def test_wildcard_only_queries_generate_no_join_candidates(spark, monkeypatch):
    def assert_no_candidates(*args, original=search_log.candidates_by_rarest_key):
        candidates_df = original(*args)
        assert candidates_df.isEmpty()
        return candidates_df

    monkeypatch.setattr(search_log, "candidates_by_rarest_key", assert_no_candidates)
    products_df = literal_table(
        spark,
        [("1", ""), ("1", "bbbb"), ("2", "ñ"), ("2", "aaa"), ("3", None)],
        PRODUCTS_SCHEMA,
    )
    searches_df = literal_table(
        spark,
        [(1, "%", 1), (2, "_%_", 5), (3, "____", 5), (4, "_____", 5)],
        SEARCHES_SCHEMA,
    )
    result_df = search_log.run_phrase_searches(searches_df, products_df).select(
        "search_id", POSITION, DESCRIPTION
    )
    assert_same_rows(
        result_df, [(1, 1, ""), (2, 1, "aaa"), (2, 2, "bbbb"), (3, 1, "bbbb")]
    )
    expected_counts = [
        ("%", 1, 4, 2),
        ("_%_", 1, 2, 2),
        ("____", 1, 1, 1),
        ("_____", 1, 0, 0),
    ]
    assert_same_rows(search_log.hit_counts(searches_df, products_df), expected_counts)
