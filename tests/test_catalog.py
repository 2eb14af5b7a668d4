"""Test catalog jobs against brute-force results and held-out labels."""

import random
import re
import string
import unicodedata
from collections import Counter
from itertools import product

import pytest

from shelfwise.columns import BRAND, DESCRIPTION, EAN, PRODUCT_CODE, RETAILER_ID
from shelfwise.models.brands import infer_brands_from_descriptions
from shelfwise.models.categories import categorize
from shelfwise.operators import near_duplicates as matching
from shelfwise.operators.catalog import cluster_duplicate_barcodes
from shelfwise.operators.near_duplicates import near_duplicates
from tests.support.plain_tables import (
    clean_rows,
    find_connected_components,
    group_by_key,
    most_common,
)
from tests.support.results import assert_same_rows, collect_rows

JOBS = [
    "product_identity_clusters",
    "near_duplicate_products",
    "brand_from_description",
    "product_categories",
]

PRODUCTS_SCHEMA = f"{EAN} string, {DESCRIPTION} string, {BRAND} string"


def expected_clusters(rows):
    rows = [row for row in rows if row[EAN] not in (None, "0")]
    match_keys = [(("self", row[EAN]), row[EAN]) for row in rows]
    code_keys = [
        (("code", row[RETAILER_ID], row[PRODUCT_CODE]), row[EAN]) for row in rows
    ]
    match_keys += [(key, ean) for key, ean in code_keys if None not in key]
    match_keys += [
        (("text", row[DESCRIPTION]), row[EAN])
        for row in rows
        if (row[DESCRIPTION] or "").strip(" ")
    ]
    return [
        (ean, min(cluster), len(cluster))
        for ean, cluster in find_connected_components(
            group_by_key(match_keys).values()
        ).items()
    ]


def test_identity_clusters(results, data_dir):
    expected = expected_clusters(clean_rows(data_dir, "precios"))
    assert_same_rows(results["product_identity_clusters"], expected)


def test_clustering_is_transitive_and_ignores_blanks_and_placeholders(spark):
    linked_rows = [
        (f"e{n:03d}", "1", f"code{n // 2}", f"text{(n + 1) // 2}") for n in range(120)
    ]
    isolated_rows = [
        ("x", "2", "code0", " "),
        ("y", None, "code0", " "),
        ("0", "1", "code0", "solo"),
        ("z", "3", None, "solo"),
    ]
    prices_df = spark.createDataFrame(
        linked_rows + isolated_rows, [EAN, RETAILER_ID, PRODUCT_CODE, DESCRIPTION]
    )
    expected = [(row[0], "e000", 120) for row in linked_rows] + [
        (ean, ean, 1) for ean in "xyz"
    ]
    assert_same_rows(cluster_duplicate_barcodes(prices_df), expected)


def trigrams(description):
    text = "".join(
        char
        for char in unicodedata.normalize("NFD", description).lower()
        if char.isalnum()
    )
    return {text[i : i + 3] for i in range(len(text) - 2)}


def assert_match_quality(result, descriptions):
    trigram_sets = {
        ean: grams
        for ean, text in descriptions.items()
        if text is not None and (grams := trigrams(text))
    }

    def jaccard(a, b):
        return len(trigram_sets[a] & trigram_sets[b]) / len(
            trigram_sets[a] | trigram_sets[b]
        )

    scores = {}
    for ean, similar_ean, score in collect_rows(result):
        assert ean != similar_ean and ean not in scores
        assert score == jaccard(ean, similar_ean) >= 0.8
        scores[ean] = score
    best_scores = {
        ean: max(
            (jaccard(ean, other) for other in trigram_sets if other != ean), default=0
        )
        for ean in trigram_sets
    }
    within_tolerance = [
        scores.get(ean, 0) >= best_score - 0.05
        for ean, best_score in best_scores.items()
        if best_score >= 0.8
    ]
    assert within_tolerance and sum(within_tolerance) >= 0.97 * len(within_tolerance)


def test_near_duplicates(results, data_dir):
    descriptions = group_by_key(
        (row[EAN], row[DESCRIPTION])
        for row in clean_rows(data_dir, "precios")
        if row[EAN] is not None
    )
    most_common_descriptions = {
        ean: most_common(texts) for ean, texts in descriptions.items()
    }
    assert_match_quality(results["near_duplicate_products"], most_common_descriptions)


def test_finds_best_match_among_many_near_duplicates(spark):
    rng = random.Random(2)
    prefix = "".join(rng.choices(string.ascii_lowercase, k=90))
    suffixes = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)]
    texts = {
        f"{n}{variant}": prefix + suffix + variant
        for n, suffix in enumerate(suffixes)
        for variant in ("", "x")
    }
    assert_match_quality(
        near_duplicates(spark.createDataFrame(list(texts.items()), [EAN, DESCRIPTION])),
        texts,
    )


def test_finds_best_match_without_rare_trigrams(spark):
    # Synthetic variants. Codes with a valid check digit differ in at least two digits; a mistyped code is one digit from five of them.
    prefix = "galletitas dulces rellenas sabor vainilla con chips de chocolate en paquete familiar"
    codes = list(product(range(7), repeat=5))
    mistyped_codes = random.Random(0).sample(
        [code for code in codes if sum(code) % 7], 60
    )
    catalog_codes = [code for code in codes if sum(code) % 7 == 0] + mistyped_codes
    texts = {
        str(code): "{} aa{} bb{} cc{} dd{} ee{} gr".format(prefix, *code)
        for code in catalog_codes
    }
    result = near_duplicates(
        spark.createDataFrame(list(texts.items()), [EAN, DESCRIPTION])
    )
    scores = dict(collect_rows(result.drop("similar_ean")))
    trigram_sets = {ean: trigrams(text) for ean, text in texts.items()}
    for ean, other in product(texts, map(str, mistyped_codes)):
        assert (
            ean == other
            or scores[ean]
            >= len(trigram_sets[ean] & trigram_sets[other])
            / len(trigram_sets[ean] | trigram_sets[other])
            - 0.05
        )


def test_candidate_pair_count_scales_near_linearly(spark, monkeypatch):
    pair_counts = []

    def score_spy(pairs, texts, original=matching._scored):
        pair_counts[-1] += pairs.distinct().count()
        return original(pairs, texts)

    monkeypatch.setattr(matching, "_scored", score_spy)
    for size in (4000, 16_000):
        lot_numbers = random.Random(size).sample(range(10**6), size)
        rows = [
            (str(lot), f"galletitas dulces rellenas sabor vainilla 300 g lote {lot:06}")
            for lot in lot_numbers
        ]
        pair_counts.append(0)
        scores = dict(
            collect_rows(
                near_duplicates(spark.createDataFrame(rows, [EAN, DESCRIPTION])).drop(
                    "similar_ean"
                )
            )
        )
    assert pair_counts[1] < 4.6 * pair_counts[0]

    trigram_sets = {ean: trigrams(text) for ean, text in rows}
    sample = list(trigram_sets.items())[:60]
    best_scores = {
        ean: sorted(
            len(grams & other) / len(grams | other) for other in trigram_sets.values()
        )[-2]
        for ean, grams in sample
    }
    assert sum(
        scores[ean] >= best_score - 0.05 for ean, best_score in best_scores.items()
    ) >= 0.9 * len(best_scores)


def test_known_brands_and_holdout_split(results, data_dir):
    brands_by_ean = group_by_key(
        (row[EAN], (row[BRAND] or "").strip(" ").upper())
        for row in clean_rows(data_dir, "precios")
    )
    expected = [
        (
            ean,
            most_common(brand for brand in brands if brand not in ("", "S/D")),
            ean.endswith(("0", "5")),
        )
        for ean, brands in brands_by_ean.items()
        if ean is not None
    ]
    assert_same_rows(
        results["brand_from_description"].drop("predicted_brand"), expected
    )


def test_held_out_brands_are_predicted(sample_results):
    rows = sample_results["brand_from_description"].collect()
    train_brands = {row.known_brand for row in rows if not row.held_out} - {None}
    assert {row.predicted_brand for row in rows} <= train_brands | {None}
    correct = [
        row.predicted_brand == row.known_brand
        for row in rows
        if row.held_out and row.known_brand in train_brands
    ]
    assert sum(correct) >= 0.95 * len(correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        ("1", "leche Sol 1 l", "Sol"),
        ("2", "yerba LUNA", "LUNA"),
        ("3", None, None),
    ]
    rows += [
        ("10", "queso sól", "LUNA"),
        ("15", "sol", "LUNA"),
        ("20", "vino Río", "RÍO"),
    ]
    predictions_df = infer_brands_from_descriptions(
        spark.createDataFrame(rows, PRODUCTS_SCHEMA)
    ).select(EAN, "predicted_brand")
    assert dict(collect_rows(predictions_df)) == {
        "1": "SOL",
        "2": "LUNA",
        "3": None,
        "10": "SOL",
        "15": "SOL",
        "20": None,
    }


def test_categorize_handles_word_order_abbreviations_and_missing_brands(spark):
    abbreviations = {
        "leche entera": "leche ent",
        "leche entera en polvo": "leche ent en pol",
        "azucar": "azuc",
    }
    rows = [("blank", " % ", None), ("none", None, None)]
    expected = {"blank": None, "none": None}
    for category, abbreviation in abbreviations.items():
        for n in range(24):
            brand, variant = (
                f"marca{string.ascii_lowercase[n % 6]}",
                ["light", "clasico", "sin sal", "extra"][n % 4],
            )
            styles = [
                f"{category} {brand} {variant}",
                f"{brand} {category} {variant}",
                f"{abbreviation} {brand}",
            ]
            descriptions = (
                styles + [f"{category.upper()} {brand} 1 KG"]
                if n < 21
                else [styles[n - 21]]
            )
            rows += [
                (f"{category}{n}", text, brand if n % 5 else None)
                for text in descriptions
            ]
            expected[f"{category}{n}"] = category
    categories_df = categorize(spark.createDataFrame(rows, PRODUCTS_SCHEMA))
    assert_same_rows(
        categories_df,
        [(ean, category, category and 24) for ean, category in expected.items()],
    )


def test_category_is_detected_regardless_of_position_or_length(spark):
    long_category = "polvo para preparar postre de dulce de leche"
    categories = "yerba mate", long_category
    rows = [
        (f"{category}{n}", f"{category} marca{n % 3}", f"marca{n % 3}")
        for category in categories
        for n in range(12)
    ]
    rows.append(
        ("late", "solo por hoy llevando dos paga uno en yerba mate marca1", "marca1")
    )
    expected = [
        (ean, long_category, 12) if ean.startswith("polvo") else (ean, "yerba mate", 13)
        for ean, _, _ in rows
    ]
    assert_same_rows(categorize(spark.createDataFrame(rows, PRODUCTS_SCHEMA)), expected)


@pytest.mark.parametrize(
    "kind", ["yerba mate", "dulce de leche", "leche descremada", "detergente"]
)
def test_sample_feed_categories(sample_categories, sample_dir, kind):
    rows = clean_rows(sample_dir, "precios")
    category_eans = {
        row[EAN] for row in rows if kind in (row[DESCRIPTION] or "").lower()
    } - {None, "0"}
    assert (
        Counter(sample_categories[ean] for ean in category_eans)[kind]
        >= 0.9 * len(category_eans)
        > 0
    )


@pytest.fixture
def sample_categories(sample_results):
    return dict(
        collect_rows(sample_results["product_categories"].select(EAN, "category"))
    )


def test_every_barcode_gets_one_category_row(results, data_dir):
    eans = {row[EAN] for row in clean_rows(data_dir, "precios")} - {None}
    assert_same_rows(
        results["product_categories"].select(EAN), [(ean,) for ean in eans]
    )


def test_texts_are_staged_without_trigrams(spark, monkeypatch):
    staged_columns = set()

    def stage_spy(df, original=matching.stage):
        staged_columns.update(df.columns)
        return original(df)

    monkeypatch.setattr(matching, "stage", stage_spy)
    result = near_duplicates(
        spark.createDataFrame(
            [("1", "abcdefghijk"), ("2", "abcdefghijkl")], [EAN, DESCRIPTION]
        )
    )
    assert "text" in staged_columns and "trigrams" not in staged_columns
    assert_same_rows(result, [("1", "2", 0.9), ("2", "1", 0.9)])


def test_small_block_is_compared_once_without_shuffling_trigrams(spark, monkeypatch):
    entry_counts, plans = {}, []

    def candidate_pairs_spy(
        entries, best_matches, within, original=matching._possibly_better
    ):
        entry_counts[within] = entries.count()
        return original(entries, best_matches, within)

    def rare_trigrams_spy(texts, original=matching._rare_trigrams):
        rare_trigrams_df = original(texts)
        plans.append(rare_trigrams_df._jdf.queryExecution().executedPlan().toString())
        return rare_trigrams_df

    monkeypatch.setattr(matching, "_possibly_better", candidate_pairs_spy)
    monkeypatch.setattr(matching, "_rare_trigrams", rare_trigrams_spy)
    texts = {str(n): string.ascii_lowercase + string.digits[: 7 + n] for n in range(4)}
    assert_match_quality(
        near_duplicates(spark.createDataFrame(list(texts.items()), [EAN, DESCRIPTION])),
        texts,
    )
    assert entry_counts["cell"] > 0 and entry_counts["key"] == 0
    assert re.findall(r"Generate|Exchange hashpartitioning", plans[0]) == [
        "Generate",
        "Exchange hashpartitioning",
    ]
