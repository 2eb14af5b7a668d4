"""Tests for reports on a small synthetic feed, with every expected row calculated by hand.

The lowest prices per chain and product are::

             X         Y         Z
    Alfa     10.005    20        -
    Beta     10        20.0051   8
    (null)   12        15        -
    Gamma    -         -         8
"""

from datetime import UTC, date, datetime
from decimal import Decimal as D

import pytest

from shelfwise.queries.defaults import DEFAULT_BASKET
from tests.support.results import assert_same_rows
from tests.support.tables import to_decimal, write_tables

X, Y, Z = DEFAULT_BASKET
A1 = ("1", "1", "1")
A2 = ("1", "1", "2")
B1 = ("2", "1", "1")


def day(day_of_month: int) -> date:
    """Return the given day of March 2025. The 3rd is a Monday."""
    return date(2025, 3, day_of_month)


def at(day_of_month: int, hour: int = 6) -> datetime:
    return datetime(2025, 3, day_of_month, hour, tzinfo=UTC)


def price(
    store_key,
    ean,
    amount,
    code=None,
    promo_1=None,
    promo_2=None,
    label=None,
    description=None,
) -> tuple:
    return (
        *store_key,
        ean,
        code,
        description,
        None,
        to_decimal(amount),
        to_decimal(label),
        to_decimal(promo_1),
        to_decimal(promo_2),
    )


def sent(day_of_month, store_key, ean, amount, promo=None, received=None) -> tuple:
    return (
        day(day_of_month),
        received or at(day_of_month),
        *store_key,
        ean,
        to_decimal(amount),
        to_decimal(promo),
    )


RETAILERS = [
    ("1", "1", "Alfa"),
    ("1", "1", "Alfa"),
    ("2.0", "1", "Beta"),
    ("3", "1", None),
    ("4", "1", "Gamma"),
]
STORES = [
    (*A1, None, " Hiper"),
    (*A1, None, "mini"),
    ("1", "1", "002"),
    ("1", None, "1"),
]
PRICES = [
    price(A1, X, "10.005", code="x", label="20.01", description="leche 500 ml"),
    price(A1, X, 11, code="x", promo_1=11, label=11, description="leche 500 ml"),
    price(A2, X, "20.01", code="x", label=50, description="leche 1 l"),
    price(A1, Y, 20, code="y", promo_1=15, promo_2=10, label=20),
    price(A2, Y, 20),
    price(A2, Z, 0, code="y"),
    price(A2, "nan", None, code="y"),
    price(B1, X, 10),
    price(B1, Y, "20.0051"),
    price(B1, Z, 8),
    price(B1, None, 5, code="x"),
    price(("3", "1", "1"), X + ".0", 12),
    price(("3", "1", "1"), Y, 15),
    price(("4", "1", None), Z, 8),
    price(("9", "1", "1"), "2000000000016", None),
    price((None, "1", "1"), X, 110),
]
BASKETS = [
    (1, [X, Y]),
    (1, [X, Y]),
    (2, [Z, Y, X]),
    (3, [Z]),
    (4, [X, X]),
    (5, [X, "unknown"]),
]
BASKETS += [(6, [X, None]), (7, None)]
HISTORY = [
    sent(3, A1, X, 10),
    sent(3, A1, Y, 20),
    sent(3, A1, Z, "5.005"),
    # When two rows have the same received timestamp, the higher row ID breaks the tie.
    sent(4, A1, X, 99),
    sent(4, A1, X, 20, promo=12),
    sent(4, A1, Y, 20),
    # A late-arriving correction retracts a price.
    sent(4, A1, Z, 0, received=at(7)),
    sent(4, A1, Z, 5),
    sent(6, A1, X, 10, promo=5, received=at(7, 0)),
    sent(6, A1, Y, 10, received=at(7, 0)),
    sent(6, A1, Z, 6, received=at(7, 0)),
    sent(3, B1, X, 10),
    sent(3, B1, Y, 20),
    sent(3, B1, Z, "5.01"),
    sent(5, B1, X, 10),
    sent(6, B1, X, 40),
    sent(6, ("2", "1", None), X, 1),
    sent(6, (None, "1", "1"), X, 1),
]

EXPECTED = {
    # Basket log reports. Alfa's 30.005 and Beta's 30.0051 both round to 30.01.
    "batch_compare_baskets": [
        (1, 1, None, 27, 2),
        (1, 2, "Alfa", D("30.01"), 2),
        (1, 3, "Beta", D("30.01"), 2),
        (2, 1, "Beta", D("38.01"), 3),
        (3, 1, "Beta", 8, 1),
        (3, 2, "Gamma", 8, 1),
    ],
    "basket_breakdown": [
        (1, 1, X, None, D("12.0000"), D("10.0000")),
        (1, 2, Y, None, 15, 15),
        (2, 1, Z, "Beta", 8, 8),
        (2, 2, Y, "Beta", D("20.0051"), 15),
        (2, 3, X, "Beta", 10, 10),
        (3, 1, Z, "Beta", 8, 8),
    ],
    "baskets_with_promotions": [
        (1, None, 27, "Alfa", D("20.01")),
        (2, "Beta", D("38.01"), "Beta", D("38.01")),
        (3, "Beta", 8, "Beta", 8),
    ],
    "baskets_with_quantities": [
        (1, 2, 3, None, 27),
        (2, 3, 1, "Beta", D("38.01")),
        (3, 1, 2, "Beta", 8),
        (4, 2, 3, "Beta", 20),
        (6, 1, 3, "Beta", 10),
    ],
    "chain_win_share": [
        ("Alfa", 1, 0, 0.0, D("3.01")),
        ("Beta", 3, 2, 2 / 3, D("3.01")),
        ("Gamma", 1, 1, 1 / 3, 0),
        (None, 1, 1, 1 / 3, 0),
    ],
    "lost_basket_products": [
        ("Alfa", Z, 1, 0),
        (None, Z, 1, 0),
        *[(chain, "unknown", 1, 1) for chain in ("Alfa", "Beta", None)],
    ],
    # All baskets were requested at noon on the 4th, before the correction arrived.
    "basket_price_as_of": [
        (1, 2, "Beta", 30),
        (2, 2, "Beta", D("35.01")),
        (3, 2, "Alfa", 5),
    ],
    # Combinations of chains. With Alfa in place of Beta, the first pair would cost 25.005, which rounds to 25.01.
    "best_two_chains": [(1, "Beta", None, 25, 27), (2, "Beta", None, 33, D("38.01"))],
    "basket_chain_cover": [
        (1, 1, None, 2, 27, 0),
        (2, 1, "Beta", 3, D("38.0051"), 0),
        (3, 1, "Beta", 1, 8, 0),
        (4, 1, "Beta", 1, 10, 0),
        (5, 1, "Beta", 1, 10, 1),
        (6, 1, "Beta", 1, 10, 0),
    ],
    "chain_head_to_head": [
        ("Alfa", "Beta", 2, 1, 1, 0, (10.005 / 10 * 20 / 20.0051) ** 0.5),
        ("Alfa", None, 2, 1, 1, 0, (10.005 / 12 * 20 / 15) ** 0.5),
        ("Beta", None, 2, 1, 1, 0, (10 / 12 * 20.0051 / 15) ** 0.5),
        ("Beta", "Gamma", 1, 0, 0, 1, 1.0),
    ],
    # Data quality.
    "id_cleaning_join_gain": [
        ("1", 7, 7, 7, 0, 0),
        ("2", 4, 0, 4, 4, 0),
        ("3", 2, 2, 2, 0, 0),
        ("4", 1, 1, 1, 0, 0),
        ("9", 1, 0, 0, 0, 0),
        (None, 1, 0, 0, 0, 0),
    ],
    "price_row_validation": [
        ("1", "ok", 5),
        ("1", "price_not_positive", 1),
        ("1", "no_ean", 1),
        ("2", "ok", 3),
        ("2", "no_ean", 1),
        ("3", "ok", 2),
        ("4", "ok", 1),
        ("9", "unknown_retailer", 1),
        (None, "no_retailer_key", 1),
    ],
    "store_reconciliation": [
        (*A1, 3, 2, "both", True),
        (*A2, 4, 0, "prices_only", True),
        ("1", "1", "002", 0, 1, "listed_only", True),
        (*B1, 4, 0, "prices_only", True),
        ("3", "1", "1", 2, 0, "prices_only", True),
        ("9", "1", "1", 1, 0, "prices_only", False),
    ],
    "conflicting_prices": [(*A1, X, 2, 2, D("10.005"), 11)],
    "barcode_check": [
        ("1", "valid", 6, 3),
        ("1", "missing", 1, 0),
        ("2", "valid", 3, 3),
        ("2", "missing", 1, 0),
        ("3", "valid", 2, 2),
        ("4", "valid", 1, 1),
        ("9", "bad_check_digit", 1, 1),
        (None, "valid", 1, 1),
    ],
    "recover_missing_barcodes": [("1", "y", 1, Y, 1), ("2", "x", 1, None, 0)],
    "price_outliers": [(None, "1", "1", X, 110, 11, "high")],
    "unit_price_label_check": [
        *[
            ("1", status, 1)
            for status in ("agrees", "too_low", "too_high", "no_size", "no_label")
        ],
        *[
            (retailer, "no_label", n_rows)
            for retailer, n_rows in (("2", 4), ("3", 2), ("4", 1), (None, 1))
        ],
    ],
    # Market reports.
    "product_price_spread": [
        (X, 4, 10, D("10.005"), D("20.01"), 52.015 / 4, 2.001),
        (Y, 4, 15, 20, D("20.0051"), 75.0051 / 4, 20.0051 / 15),
        (Z, 1, 8, 8, 8, 8.0, 1.0),
    ],
    "store_type_price_gap": [
        ("Alfa", "hiper", 1, 2, 2, 1.0),
        ("Alfa", None, 1, 2, 1, 2**0.5),
        ("Beta", None, 1, 3, 3, 1.0),
        (None, None, 1, 2, 2, 1.0),
    ],
    "uniform_pricing": [("Alfa", 2, 1, 0.75)],
    "promotion_depth": [
        ("Alfa", 1, 5, 1, 1, 0.25),
        ("Alfa", 2, 5, 1, 0, 0.5),
        *[
            (chain, promo, n, 0, 0, None)
            for chain, n in (("Beta", 4), (None, 2), ("Gamma", 1))
            for promo in (1, 2)
        ],
    ],
    # Price history.
    "delivery_gaps": [
        ("1", day(3), 3, 0, 1, at(3), "on_time"),
        ("1", day(4), 5, 1, 1, at(4), "on_time"),
        ("1", day(5), 0, 0, 0, None, "missing"),
        ("1", day(6), 3, 3, 1, at(7, 0), "late"),
        ("2", day(3), 3, 0, 1, at(3), "on_time"),
        ("2", day(4), 0, 0, 0, None, "missing"),
        ("2", day(5), 1, 0, 1, at(5), "on_time"),
        ("2", day(6), 2, 0, 1, at(6), "on_time"),
    ],
    "daily_feed_diff": [
        (day(4), "1", 0, 1, 1, 0, 1),
        (day(5), "1", 0, 2, 0, 0, 0),
        (day(6), "1", 3, 0, 0, 0, 0),
        (day(4), "2", 0, 3, 0, 0, 0),
        (day(5), "2", 1, 0, 0, 0, 0),
        (day(6), "2", 0, 0, 1, 0, 0),
    ],
    "daily_basket_cost": [
        (day(3), 1, "Alfa", D("35.01"), None),
        (day(3), 2, "Beta", D("35.01"), None),
        (day(6), 1, "Alfa", 26, D("35.01")),
    ],
    "chained_price_index": [
        ("1", day(3), 0, 1.0, 100.0),
        ("1", day(4), 2, 2**0.5, 100 * 2**0.5),
        ("1", day(6), 2, 0.5, 50 * 2**0.5),
        ("2", day(3), 0, 1.0, 100.0),
        ("2", day(5), 1, 1.0, 100.0),
        ("2", day(6), 1, 4.0, 400.0),
    ],
    "inflated_promotions": [(*A1, X, day(4), 10, 20, 12, -2)],
    "promotion_spells": [(*A1, X, day(4), day(6), 2, 0.5)],
    "repricing_weekdays": [
        ("1", "martes", 2, 1, 0, 0.5),
        ("2", "jueves", 1, 1, 0, 1.0),
    ],
    "stockout_spells": [
        (*A1, Z, day(4), 1, D("5.005"), day(6), 6),
        (*B1, Y, day(5), 2, 20, None, None),
        (*B1, Z, day(5), 2, D("5.01"), None, None),
    ],
    "price_leadership": [("1", "2", "up", 1, 1, 2.0), ("2", "1", "up", 1, 0, None)],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        comercios=RETAILERS,
        sucursales=STORES,
        precios=PRICES,
        baskets=[(basket_id, at(4, 12), eans) for basket_id, eans in BASKETS],
        price_history=[(row_id, *row) for row_id, row in enumerate(HISTORY)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(runs_over, tiny_dir, selected_names, name):
    assert_same_rows(
        runs_over(tiny_dir).including(selected_names)[name], EXPECTED[name]
    )


def test_chain_pairs_tie_after_rounding_and_must_cost_less_than_single_chain(
    runs_over, tmp_path
):
    offers = {
        "B": {X: "1.004", Z: 5},
        "a": {X: 1},
        None: {Y: 2, Z: "4.999"},
        "É": {Y: 2},
    }
    data_dir = write_tables(
        tmp_path,
        comercios=[(str(i), "1", chain) for i, chain in enumerate(offers)],
        precios=[
            price((str(i), "1", "1"), *offer)
            for i, prices in enumerate(offers.values())
            for offer in prices.items()
        ],
        baskets=[(1, at(3), [X, Y]), (2, at(3), [X, Z])],
    )
    assert_same_rows(
        runs_over(data_dir).including(["best_two_chains"])["best_two_chains"],
        [(1, "B", "É", 3, None)],
    )
