"""Price comparisons for a single basket or product across chains and stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import (
    BEST_PRICE,
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    PRODUCTS_FOUND,
    LIST_PRICE,
    POSITION,
    STORE_KEY,
    BASKET_TOTAL,
)
from shelfwise.functions.money import round_money
from shelfwise.functions.text import matches_search
from shelfwise.operators.offers import (
    best_prices,
    with_best_prices,
    filter_by_eans,
    store_prices,
)
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.ranking import most_frequent, numbered, numbered_small
from shelfwise.plans.scratch import stage


def basket_totals(chain_prices: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate best prices per chain into a total (``total_carrito``) and a product count (``productos_encontrados``)."""
    return chain_prices.groupBy(*within, CHAIN_NAME).agg(
        round_money(F.sum(BEST_PRICE)).alias(BASKET_TOTAL),
        F.count("*").alias(PRODUCTS_FOUND),
    )


def filter_full_coverage(totals: DataFrame, n_items: int) -> DataFrame:
    """Keep the totals of chains that have a price for all ``n_items`` in the basket."""
    return totals.filter(F.col(PRODUCTS_FOUND) == n_items)


def rank_by_total(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank chains by total, then by name. Each ranking has at most one row per chain."""
    ranked = numbered_small(totals, within, [BASKET_TOTAL, CHAIN_NAME])
    return ranked.select(
        *within, POSITION, *[name for name in totals.columns if name not in within]
    )


def rank_chains(
    chain_prices: DataFrame, n_items: int, within: Sequence[str] = ()
) -> DataFrame:
    """Rank the chains that stock a whole basket, given the best prices for its products."""
    return rank_by_total(
        filter_full_coverage(basket_totals(chain_prices, within), n_items), within
    )


def compare_basket(
    prices: DataFrame, retailers: DataFrame, eans: Sequence[str]
) -> DataFrame:
    """Rank the chains that stock a whole basket, cheapest first.

    Each product uses the chain's lowest list price across its stores. A chain's distinct product
    count must equal the length of ``eans``, so an empty list, an unknown barcode or a duplicate
    barcode returns no rows.
    """
    return rank_chains(
        best_prices(filter_by_eans(prices, eans), retailers), len(eans)
    ).orderBy(POSITION)


def basket_coverage(
    prices: DataFrame, retailers: DataFrame, eans: Sequence[str]
) -> DataFrame:
    """Return the product count, total and missing barcodes for each chain that stocks any item in the basket."""
    requested_eans = F.array_sort(F.lit(list(eans)).cast("array<string>"))
    return (
        best_prices(filter_by_eans(prices, eans), retailers)
        .groupBy(CHAIN_NAME)
        .agg(
            F.count("*").alias(PRODUCTS_FOUND),
            round_money(F.sum(BEST_PRICE)).alias(BASKET_TOTAL),
            F.array_except(requested_eans, F.collect_list(EAN)).alias("missing_eans"),
        )
    )


def compare_basket_by_store(prices: DataFrame, eans: Sequence[str]) -> DataFrame:
    """Rank individual stores that stock a whole basket; chain totals, by contrast, may mix prices from many stores."""
    totals = (
        store_prices(filter_by_eans(prices, eans))
        .groupBy(*STORE_KEY)
        .agg(
            round_money(F.sum(LIST_PRICE)).alias(BASKET_TOTAL),
            F.count("*").alias(PRODUCTS_FOUND),
        )
    )
    ranked = numbered(
        filter_full_coverage(totals, len(eans)).drop(PRODUCTS_FOUND),
        [],
        [BASKET_TOTAL, *STORE_KEY],
    )
    min_total = ranked.agg(F.min(BASKET_TOTAL)).scalar()
    above_cheapest = round_money(F.col(BASKET_TOTAL) - min_total).alias(
        "above_cheapest"
    )
    return ranked.select(POSITION, *STORE_KEY, BASKET_TOTAL, above_cheapest).orderBy(
        POSITION
    )


def product_detail(prices: DataFrame, retailers: DataFrame, ean: str) -> DataFrame:
    """Return one product's best price per chain and description, cheapest first."""
    chain_prices = best_prices(
        filter_by_eans(prices, [ean]), retailers, by=[DESCRIPTION]
    )
    ranked = numbered_small(chain_prices, [], [BEST_PRICE, CHAIN_NAME, DESCRIPTION])
    return ranked.select(POSITION, CHAIN_NAME, DESCRIPTION, BEST_PRICE).orderBy(
        POSITION
    )


def all_product_details(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compute ``product_detail`` for every barcode, including heavily skewed placeholders with many descriptions."""
    ranked = numbered(
        best_prices(prices, retailers, by=[EAN, DESCRIPTION]),
        [EAN],
        [BEST_PRICE, CHAIN_NAME, DESCRIPTION],
    )
    return ranked.select(
        EAN, F.col(POSITION).cast("int"), CHAIN_NAME, DESCRIPTION, BEST_PRICE
    )


def compare_shopping_list(
    prices: DataFrame, retailers: DataFrame, phrases: Sequence[str]
) -> DataFrame:
    """Resolve search phrases to products, rank the chains that stock them all, and itemise each total.

    Each phrase resolves to the matching product priced by the most chains. The result is empty if
    a phrase has no match or two phrases resolve to the same product.
    """
    matched_phrases = F.array(
        *[
            F.when(matches_search(F.col(DESCRIPTION), phrase), phrase)
            for phrase in phrases
        ]
    )
    matches = prices.select(
        F.explode(matched_phrases.cast("array<string>")).alias("phrase"), EAN
    )
    candidates = stage(where_not_null(matches, "phrase", EAN).distinct())

    offers = stage(with_best_prices(candidates, prices, retailers)).rows
    chain_counts = offers.groupBy("phrase", EAN).agg(F.count("*").alias("n_chains"))
    selected_products = chain_counts.groupBy("phrase").agg(
        most_frequent(F.col(EAN), F.col("n_chains")).alias(EAN)
    )

    chain_window = Window.partitionBy(CHAIN_NAME)
    line_items = offers.join(selected_products, ["phrase", EAN]).withColumns(
        {
            BASKET_TOTAL: round_money(F.sum(BEST_PRICE).over(chain_window)),
            PRODUCTS_FOUND: F.size(F.collect_set(EAN).over(chain_window)),
        }
    )
    position = F.dense_rank().over(
        Window.orderBy(BASKET_TOTAL, F.asc_nulls_last(CHAIN_NAME))
    )
    ranked = filter_full_coverage(line_items, len(phrases)).select(
        position.alias(POSITION), CHAIN_NAME, BASKET_TOTAL, "phrase", EAN, BEST_PRICE
    )
    return ranked.orderBy(POSITION, "phrase")
