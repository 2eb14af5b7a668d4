"""Tests for price zone assignment, checked against brute force and synthetic data with known zones."""

import random
from collections import Counter
from itertools import product

from shelfwise.columns import EAN, LIST_PRICE, STORE_KEY
from shelfwise.models import price_zones
from shelfwise.models.price_zones import assign_price_zones
from shelfwise.plans import scratch
from shelfwise.plans.literals import literal_table
from tests.support.plain_tables import group_by_key, most_common, min_prices_by_store
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import to_decimal

JOBS = ["price_zones"]
LISTINGS_SCHEMA = (
    f"{' string, '.join([*STORE_KEY, EAN])} string, {LIST_PRICE} decimal(18,4)"
)


def count_zone_price_mismatches(prices, zone_by_store):
    grouped_prices = group_by_key(
        ((key[:2], zone_by_store[key[:3]], key[3]), price)
        for key, price in prices.items()
    )
    modal_prices = {
        group: most_common(values) for group, values in grouped_prices.items()
    }
    return Counter(
        key[:3]
        for key, price in prices.items()
        if price != modal_prices[key[:2], zone_by_store[key[:3]], key[3]]
    )


def run_zone_stores(spark, prices, **options):
    prices_df = literal_table(
        spark,
        [(*key, to_decimal(price)) for key, price in prices.items()],
        LISTINGS_SCHEMA,
    )
    return collect_rows(assign_price_zones(prices_df, **options))


def test_every_store_has_zone_and_correct_counts(results, data_dir):
    prices = {
        (*store, ean): price
        for (store, ean), price in min_prices_by_store(data_dir).items()
    }
    zone_by_store = {row[:3]: row[3] for row in collect_rows(results["price_zones"])}
    n_mismatches = count_zone_price_mismatches(prices, zone_by_store)
    n_products = Counter(key[:3] for key in prices)
    assert_same_rows(
        results["price_zones"],
        [
            (*key, zone_by_store[key], n, n_mismatches[key])
            for key, n in n_products.items()
        ],
    )
    assert set(zone_by_store.values()) <= {0, 1, 2, 3}


def test_small_banner_matches_brute_force_optimum(spark):
    rng = random.Random(0)
    stores = [("1", "1", str(store_id)) for store_id in range(7)]
    prices = {
        (*store, str(ean)): rng.randint(1, 3)
        for store in stores
        for ean in rng.sample(range(12), 8)
    }
    assignments = product([0], *[range(3)] * 6)
    min_mismatches = min(
        count_zone_price_mismatches(prices, dict(zip(stores, zones))).total()
        for zones in assignments
    )
    assert (
        sum(row[-1] for row in run_zone_stores(spark, prices, n_zones=3))
        == min_mismatches
    )


def test_non_core_stores_are_assigned_to_matching_zone(spark):
    rng = random.Random(1)
    prices = {
        ("1", "1", str(n), str(ean)): 10 * ean + n % 4 + 1
        for n in range(80)
        for ean in rng.sample(range(30), 15)
    }
    rows = run_zone_stores(spark, prices, core_stores=24)
    assert len({(int(row[2]) % 4, row[3]) for row in rows}) == 4 and not any(
        row[-1] for row in rows
    )


def make_uniform_prices(stores, n_products, price):
    return {
        ("1", "1", str(store), str(ean)): price
        for store in stores
        for ean in range(n_products)
    }


def test_price_lists_unique_to_small_assortment_stores_get_own_zones(spark):
    prices = (
        make_uniform_prices(range(96), 12, 1)
        | make_uniform_prices(range(96, 296), 6, 2)
        | make_uniform_prices(range(296, 330), 4, 3)
    )
    rows = run_zone_stores(spark, prices)
    assert sorted(Counter(row[3] for row in rows).values()) == [
        34,
        96,
        200,
    ] and not any(row[-1] for row in rows)


def test_shared_small_assortment_price_list_displaces_large_assortment_outlier(spark):
    prices = make_uniform_prices(range(6), 20, 1) | make_uniform_prices(
        range(20, 25), 10, 2
    )
    for store in range(10, 15):
        prices |= make_uniform_prices([store], 20, store)
    # Ten products have seven distinct prices and ten have six; four zones can match only four per product.
    assert (
        sum(row[-1] for row in run_zone_stores(spark, prices, core_stores=11))
        == 10 * 3 + 10 * 2
    )


def test_iterations_read_banner_in_blocks_without_dropping_prices(
    spark, settings, monkeypatch
):
    block_counts = []

    def tallies_spy(blocks_df, *args, original=price_zones._tallies):
        block_counts.append(blocks_df.count())
        return original(blocks_df, *args)

    monkeypatch.setattr(price_zones, "_tallies", tallies_spy)
    with settings({"spark.shelfwise.taskRows": 100}):
        rows = run_zone_stores(
            spark,
            make_uniform_prices(range(7), 30, 1)
            | make_uniform_prices(range(7, 10), 30, 2),
            n_zones=1,
        )
    assert set(block_counts) == {3}
    assert sorted(rows) == [
        ("1", "1", str(store), 0, 30, 30 * (store >= 7)) for store in range(10)
    ]


def test_writes_at_most_one_table_per_iteration_when_banners_converge_separately(
    spark, monkeypatch
):
    writes_per_iteration = []

    def tallies_spy(*args, original=price_zones._tallies):
        writes_per_iteration.append(0)
        return original(*args)

    def write_spy(*args, original=scratch._written):
        if writes_per_iteration:
            writes_per_iteration[-1] += 1
        return original(*args)

    monkeypatch.setattr(price_zones, "_tallies", tallies_spy)
    monkeypatch.setattr(scratch, "_written", write_spy)
    single_zone_prices = {
        ("2", *key[1:]): price
        for key, price in make_uniform_prices(range(5), 3, 1).items()
    }
    multi_zone_prices = (
        make_uniform_prices(range(4), 6, 1)
        | make_uniform_prices(range(4, 7), 4, 2)
        | make_uniform_prices(range(7, 9), 2, 3)
    )
    rows = run_zone_stores(spark, single_zone_prices | multi_zone_prices, core_stores=4)
    assert sorted(Counter((row[0], row[3]) for row in rows).values()) == [2, 3, 4, 5]
    assert not any(row[-1] for row in rows) and max(writes_per_iteration) == 1
