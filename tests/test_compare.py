"""Test basket and product comparisons, including row order, on a feed small enough to verify by hand."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwise.columns import (
    BEST_PRICE,
    CHAIN_NAME,
    PRODUCTS_FOUND,
    POSITION,
    BASKET_TOTAL,
)
from shelfwise.operators import compare
from shelfwise.queries import comparison, defaults
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_feed import make_prices_df, make_retailers_df


@pytest.fixture
def feed(spark):
    return make_prices_df(spark), make_retailers_df(spark)


@pytest.mark.parametrize(
    ("basket", "ranking"),
    [
        (["A", "B"], [("Beta", "135.01"), ("Alfa", "140.75"), (None, "140.75")]),
        (
            ["A"],
            [("Alfa Mini", "80"), ("Alfa", "90.5"), ("Beta", "95"), (None, "100.75")],
        ),
        (["C", "A", "B"], [("Alfa", "170.75")]),
    ],
)
def test_ranks_chains_with_complete_basket(feed, basket, ranking):
    expected = [
        (position, chain, Decimal(total), len(basket))
        for position, (chain, total) in enumerate(ranking, 1)
    ]
    assert collect_rows(compare.compare_basket(*feed, basket)) == expected


@pytest.mark.parametrize(
    "basket", [[], ["A", "A"], ["A", "Z"], ["A", None], ["A.0"], ["D"]]
)
def test_unfulfillable_basket_returns_no_rows(feed, basket):
    ranking_df = compare.compare_basket(*feed, basket)
    assert ranking_df.columns == [POSITION, CHAIN_NAME, BASKET_TOTAL, PRODUCTS_FOUND]
    assert ranking_df.collect() == []


def test_string_basket_raises_type_error(feed):
    with pytest.raises(TypeError):
        compare.compare_basket(*feed, "AB")


@pytest.mark.parametrize(
    ("ean", "offers"),
    [
        (
            "A",
            [
                ("Alfa Mini", "LECHE ENTERA 1L", "80"),
                ("Alfa", "LECHE ENTERA 1L", "90.5"),
                ("Beta", "Leche Entera 1L", "95"),
                ("Beta", "LECHE ENTERA 1L", "97"),
                (None, "LECHE ENTERA 1L", "100.75"),
            ],
        ),
        (
            "B",
            [
                (None, "AZÚCAR 1KG", "40"),
                ("Beta", "AZUCAR 1KG", "40.005"),
                ("Alfa", "AZÚCAR 1KG", "50.25"),
            ],
        ),
        ("D", []),
        (None, []),
    ],
)
def test_product_detail_returns_one_row_per_chain_and_description(feed, ean, offers):
    expected = [
        (position, chain, text, Decimal(price))
        for position, (chain, text, price) in enumerate(offers, 1)
    ]
    assert collect_rows(compare.product_detail(*feed, ean)) == expected


def test_coverage_lists_missing_products_per_chain(feed):
    expected = [
        ("Alfa", 3, Decimal("170.75"), []),
        ("Alfa Mini", 1, Decimal("80.00"), ["B", "C"]),
        ("Beta", 2, Decimal("135.01"), ["C"]),
        (None, 2, Decimal("140.75"), ["C"]),
    ]
    assert_same_rows(compare.basket_coverage(*feed, ["C", "B", "A"]), expected)


def test_all_store_totals_can_exceed_chain_total(feed):
    expected = [
        (1, "4", "1", "1", Decimal("140.75"), Decimal("0.00")),
        (2, "1", "1", "1", Decimal("150.25"), Decimal("9.50")),
        (3, "1", "1", "2", Decimal("150.50"), Decimal("9.75")),
    ]
    assert (
        collect_rows(compare.compare_basket_by_store(feed[0], ["A", "B"])) == expected
    )


def test_shopping_list_is_itemized_per_chain(feed):
    rows = collect_rows(compare.compare_shopping_list(*feed, ["leche", "azúcar"]))
    assert rows[:2] == [
        (1, "Beta", Decimal("135.01"), "azúcar", "B", Decimal("40.005")),
        (1, "Beta", Decimal("135.01"), "leche", "A", Decimal("95")),
    ]
    assert [row[:2] for row in rows[2:]] == [
        (2, "Alfa"),
        (2, "Alfa"),
        (3, None),
        (3, None),
    ]


@pytest.mark.parametrize("phrases", [[], ["leche", "caviar"], ["leche", "entera"]])
def test_shopping_list_requires_distinct_product_per_phrase(feed, phrases):
    assert compare.compare_shopping_list(*feed, phrases).collect() == []


def test_results_are_unaffected_by_duplicates_and_row_order(feed):
    shuffled = [df.union(df).repartition(5) for df in feed]
    assert collect_rows(compare.compare_basket(*shuffled, ["A", "B"])) == collect_rows(
        compare.compare_basket(*feed, ["A", "B"])
    )
    assert collect_rows(compare.product_detail(*shuffled, "A")) == collect_rows(
        compare.product_detail(*feed, "A")
    )


def test_adding_an_item_never_adds_a_chain(spark, sample_dir):
    rankings = [
        comparison.compare_basket(spark, sample_dir, defaults.STAPLE_EANS[:size])
        for size in (1, 3, 6)
    ]
    small, medium, large = [
        {row[CHAIN_NAME] for row in ranking_df.collect()} for ranking_df in rankings
    ]
    assert small >= medium >= large > set()


def test_single_item_basket_total_equals_best_price(spark, sample_dir):
    rows_by_price_desc = reversed(
        comparison.product_detail(spark, sample_dir).collect()
    )
    min_prices = {
        row[CHAIN_NAME]: row[BEST_PRICE].quantize(Decimal("0.01"), ROUND_HALF_UP)
        for row in rows_by_price_desc
    }
    ranking_df = comparison.compare_basket(spark, sample_dir, [defaults.DEFAULT_EAN])
    assert dict(collect_rows(ranking_df.select(CHAIN_NAME, BASKET_TOTAL))) == min_prices
