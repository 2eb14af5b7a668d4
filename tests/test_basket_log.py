"""Test basket jobs that have no SQL reference query against brute-force results and held-out baskets."""

import random
from collections import Counter
from decimal import Decimal
from itertools import permutations

import pytest

from shelfwise.columns import (
    BANNER_KEY,
    BRAND,
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
)
from shelfwise.models.recommendations import fit, recommend
from shelfwise.models.substitutes import propose_substitutes
from shelfwise.operators.demand import frequent_itemsets, popular_products
from shelfwise.queries import defaults
from tests.support.plain_tables import (
    read_basket_eans,
    min_prices_by_chain,
    clean_rows,
    group_by_key,
)
from tests.support.results import assert_same_rows, collect_rows

JOBS = [
    "basket_chain_cover",
    "frequent_product_sets",
    "basket_recommendations",
    "cheaper_substitutes",
]

BASKETS_SCHEMA = "basket_id bigint, eans array<string>"


def test_chain_cover_matches_greedy_set_cover(results, data_dir):
    min_prices = min_prices_by_chain(data_dir)
    expected = []
    for basket_id, eans in read_basket_eans(data_dir).items():
        uncovered = set(eans)
        for stop_no in range(1, len(min_prices) + 1):
            offers = {
                chain: [prices[ean] for ean in uncovered if ean in prices]
                for chain, prices in min_prices.items()
            }
            chain = min(
                offers,
                key=lambda name: (
                    -len(offers[name]),
                    sum(offers[name]),
                    name is None,
                    name,
                ),
            )
            if not offers[chain]:
                break
            uncovered -= min_prices[chain].keys()
            expected.append(
                (
                    basket_id,
                    stop_no,
                    chain,
                    len(offers[chain]),
                    sum(offers[chain]),
                    len(uncovered),
                )
            )
    assert_same_rows(results["basket_chain_cover"], expected)


def test_frequent_itemsets(results, data_dir):
    baskets = {
        basket_id: eans
        for basket_id, eans in read_basket_eans(data_dir).items()
        if eans
    }
    basket_ids_by_ean = group_by_key(
        (ean, basket_id) for basket_id, eans in baskets.items() for ean in eans
    )

    def extend_itemset(items, basket_ids):
        for ean in basket_ids_by_ean:
            shared_ids = basket_ids.intersection(basket_ids_by_ean[ean])
            if (
                (not items or ean > items[-1])
                and len(shared_ids) >= 5
                and len(shared_ids) * 100 >= len(baskets)
            ):
                yield [*items, ean], len(items) + 1, len(shared_ids), len(
                    shared_ids
                ) / len(baskets)
                yield from extend_itemset([*items, ean], shared_ids)

    expected = [row for row in extend_itemset([], set(baskets)) if row[1] > 1]
    assert_same_rows(results["frequent_product_sets"], expected)


def test_min_share_threshold_is_inclusive(spark):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    baskets_df = spark.createDataFrame(
        [(n, ["a", "b"] if n < 7 else [f"x{n}"]) for n in range(100)], BASKETS_SCHEMA
    )
    assert collect_rows(frequent_itemsets(baskets_df, min_share=0.07)) == [
        (["a", "b"], 2, 7, 0.07)
    ]
    assert_same_rows(
        popular_products(baskets_df, min_share=0.07), [("a", 7, 100), ("b", 7, 100)]
    )


def split_baskets(data_dir):
    baskets = read_basket_eans(data_dir)
    train_ids = {
        row["basket_id"]
        for row in clean_rows(data_dir, "baskets")
        if row["created_at"] < defaults.LOG_CUTOFF
    }
    popularity = Counter(ean for basket_id in train_ids for ean in baskets[basket_id])
    return popularity, {
        basket_id: eans
        for basket_id, eans in baskets.items()
        if basket_id not in train_ids and len(eans) > 1
    }


def test_recommends_five_training_products_not_in_input_basket(results, data_dir):
    popularity, test_baskets = split_baskets(data_dir)
    rows = collect_rows(results["basket_recommendations"])
    assert sorted(row[0] for row in rows) == sorted(test_baskets)
    for basket_id, held_out_ean, recommended, hit in rows:
        candidates = popularity.keys() - set(test_baskets[basket_id][:-1])
        assert held_out_ean == test_baskets[basket_id][-1] and hit == (
            held_out_ean in recommended
        )
        assert (
            len(set(recommended) & candidates)
            == len(recommended)
            == min(5, len(candidates))
        )


def test_recommendations_beat_popularity_baseline(sample_results, sample_dir):
    popularity, test_baskets = split_baskets(sample_dir)
    ranked = sorted(popularity, key=lambda ean: (-popularity[ean], ean))
    baseline_hits = sum(
        eans[-1] in [ean for ean in ranked if ean not in eans[:-1]][:5]
        for eans in test_baskets.values()
    )
    assert (
        sample_results["basket_recommendations"].filter("hit").count() > baseline_hits
    )


def test_learns_cooccurrence_regardless_of_item_distance(spark):
    rng = random.Random(0)
    random_baskets = [
        [str(ean) for ean in rng.sample(range(120), 50)] for _ in range(300)
    ]
    baskets = [
        ["mate", *eans, "bombilla"] if i < 50 else eans
        for i, eans in enumerate(random_baskets)
    ]
    model = fit(spark.createDataFrame(list(enumerate(baskets)), BASKETS_SCHEMA))
    result = recommend(
        spark.createDataFrame([(1, ["mate"])], BASKETS_SCHEMA), model, count=1
    )
    assert collect_rows(result.select("recommended")) == [(["bombilla"],)]


def test_recommends_cooccurring_staple_for_rare_product(spark):
    rare_eans = [f"filter {i}" for i in range(10)]
    baskets = (
        [[ean, "coffee"] for ean in rare_eans] * 10
        + [["coffee"]] * 5000
        + [["bread"]] * 6000
    )
    model = fit(spark.createDataFrame(list(enumerate(baskets)), BASKETS_SCHEMA))
    result = recommend(
        spark.createDataFrame(
            [(n, [ean]) for n, ean in enumerate(rare_eans)], BASKETS_SCHEMA
        ),
        model,
        count=1,
    )
    assert collect_rows(result.select("recommended")) == [(["coffee"],)] * len(
        rare_eans
    )


def test_association_rules_match_brute_force_pair_counts(spark, settings):
    rng = random.Random(1)
    baskets = [
        {str(int(rng.paretovariate(0.5)) % 300) for _ in range(4)} for _ in range(600)
    ]
    baskets += [{str(ean) for ean in range(length)} for length in (150, 150, 400)]
    item_counts = Counter(ean for eans in baskets for ean in eans)
    expected = {}
    for (antecedent, consequent), pair_count in Counter(
        pair for eans in baskets for pair in permutations(eans, 2)
    ).items():
        support = item_counts[consequent] / len(baskets)
        excess_count = pair_count - item_counts[antecedent] * support
        boost = (excess_count - 1) / (item_counts[antecedent] + 5)
        if (
            excess_count
            > 2 * (item_counts[antecedent] * support * (1 - support)) ** 0.5
            and round(boost, 6) >= 0.01
        ):
            expected[antecedent, consequent] = boost
    with settings({"spark.shelfwise.maxBroadcastBytes": "0"}):
        rules = collect_rows(
            fit(
                spark.createDataFrame(
                    list(enumerate(map(sorted, baskets))), BASKETS_SCHEMA
                )
            ).rules
        )
    assert len(rules) == len({rule[:2] for rule in rules}) == len(expected)
    assert [float(boost) for *_, boost in rules] == pytest.approx(
        [expected[rule[:2]] for rule in rules], abs=1e-6
    )


def test_substitutes_fill_missing_items_and_reduce_basket_cost(spark):
    offers = [
        ("1", "milk", "leche Sol 1 l", "Sol", 100),
        ("1", "small milk", "leche Luna 500 ml", "Luna", 40),
        ("1", "vat of milk", "leche Luna 5 l", "Luna", 60),
        ("1", "mistyped milk", "leche Mar 1 l", "Mar", 1),
        ("1", "tea", "yerba Sol 1 kg", "Sol", 300),
        ("1", "like tea", "yerba Luna 1 kg", "Luna", 295),
        ("2", "other milk", "leche Mar 1000 cc", "Mar", 110),
        ("2", "tea", "yerba Sol 1 kg", "Sol", 310),
        ("3", "other milk", "leche Mar 1000 cc", "Mar", 120),
    ]
    prices_df = spark.createDataFrame(
        offers, ["id_comercio", EAN, DESCRIPTION, BRAND, "price"]
    ).selectExpr(
        "*", "'1' AS id_bandera", f"cast(price AS decimal(18,4)) AS {LIST_PRICE}"
    )
    retailers_df = spark.createDataFrame(
        [("1", "1", "Alfa"), ("2", "1", None), ("3", "1", "Gamma")],
        [*BANNER_KEY, CHAIN_NAME],
    )
    baskets_df = spark.createDataFrame(
        [(1, ["milk", "tea", None, "tea"])] * 2 + [(2, None), (3, ["unknown"])],
        BASKETS_SCHEMA,
    )
    expected = [
        (
            1,
            "Alfa",
            "milk",
            "cheaper",
            Decimal("100.0000"),
            "small milk",
            2,
            Decimal("80.0000"),
            Decimal("380.00"),
        ),
        (
            1,
            None,
            "milk",
            "missing",
            None,
            "other milk",
            1,
            Decimal("110.0000"),
            Decimal("420.00"),
        ),
        (
            1,
            "Gamma",
            "milk",
            "missing",
            None,
            "other milk",
            1,
            Decimal("120.0000"),
            None,
        ),
    ]
    assert_same_rows(propose_substitutes(baskets_df, prices_df, retailers_df), expected)


def test_substitutes_match_chain_offers(results, data_dir):
    min_prices = min_prices_by_chain(data_dir)
    baskets = read_basket_eans(data_dir)
    rows = collect_rows(results["cheaper_substitutes"])
    assert len({row[:3] for row in rows}) == len(rows)
    for (
        basket_id,
        chain,
        ean,
        reason,
        original_price,
        substitute,
        n_packs,
        cost,
        _,
    ) in rows:
        assert ean in baskets[basket_id] and substitute != ean
        assert (
            original_price == min_prices[chain].get(ean)
            and cost == n_packs * min_prices[chain][substitute]
        )
        assert (
            reason == "missing"
            if original_price is None
            else reason == "cheaper" and cost < original_price
        )
