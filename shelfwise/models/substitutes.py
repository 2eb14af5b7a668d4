"""Propose equivalent products of another brand or size to complete a basket or reduce its cost.

Two products are equivalent if they share an inferred category and a unit of measure, and neither pack
is more than twice the size of the other. A substitute's quantity is rounded up to whole packs so that
it covers the requested amount.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import (
    BEST_PRICE,
    BRAND,
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    BASKET_TOTAL,
)
from shelfwise.functions.money import MONEY_SUM_TYPE
from shelfwise.models.categories import CATEGORY, categorize
from shelfwise.operators.baskets import BASKET, to_item_sets, stage_baskets, with_offers
from shelfwise.operators.catalog import PLACEHOLDER_EAN, with_pack_size
from shelfwise.operators.offer_lists import (
    CHAIN_NO,
    collect_prices,
    list_offers,
    number_chains,
    totals_by_chain,
)
from shelfwise.operators.offers import best_prices
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import first_by, most_frequent
from shelfwise.plans.scratch import stage_lookup_table, stage

_KIND = [CATEGORY, "measure"]
_PACK = [*_KIND, "quantity"]
_SUPPLY = [BEST_PRICE, "substitute_ean", "n_packs", "cost"]

# Unit prices this many times below the median for their category and measure are dropped as decimal point errors.
_IMPLAUSIBLE_FACTOR = 10


def propose_substitutes(
    baskets: DataFrame,
    prices: DataFrame,
    retailers: DataFrame,
    min_saving: float = 0.1,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Return one row per basket, chain and item where a substitute fills a missing item or saves over ``min_saving``.

    ``reason`` is ``missing`` or ``cheaper``. ``total_carrito`` is the basket total at the chain with all
    substitutions applied, or null if an item is still missing. ``categories`` is a precomputed result
    of ``categorize``; if omitted, categories are inferred from ``prices``.
    """
    item_sets = stage_baskets(to_item_sets(baskets))
    chains = number_chains(retailers)
    requested_eans = stage(
        item_sets.rows.select(F.explode("eans").alias(EAN)).distinct()
    )
    products = stage(_product_attributes(prices, categories)).rows
    candidates = spread(
        _build_supply_candidates(
            requested_eans.rows, best_prices(prices, retailers), products
        ),
        EAN,
        n_rows=requested_eans.n_rows * chains.n_rows,
    )
    options = list_offers(_choose_supply_options(candidates, min_saving), chains)

    # Compute totals while each basket is still one row, to avoid shuffling or sorting its many proposals.
    item = F.struct(EAN, CHAIN_NO, *_SUPPLY)
    priced_items = (
        with_offers(item_sets, options)
        .groupBy(BASKET, "n_items")
        .agg(F.collect_list(item).alias("items"), collect_prices("cost").alias("costs"))
        .withColumn(
            "totals",
            F.when(F.size("costs") == F.col("n_items"), totals_by_chain("costs")),
        )
        .select(BASKET, "totals", F.inline("items"))
    )
    reason = F.when(F.isnull(BEST_PRICE), "missing").otherwise("cheaper")
    substituted_items = where_not_null(
        options.per_chain(priced_items, *_SUPPLY), "substitute_ean"
    )
    proposals = substituted_items.withColumns(
        {"reason": reason, BASKET_TOTAL: F.col("totals")[F.col(CHAIN_NO)]}
    )
    return proposals.select(
        BASKET,
        CHAIN_NAME,
        EAN,
        "reason",
        BEST_PRICE,
        "substitute_ean",
        "n_packs",
        "cost",
        BASKET_TOTAL,
    )


def _product_attributes(prices: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Return the category and most frequent pack size of each non-placeholder EAN."""
    valid_prices = prices.filter(F.col(EAN) != PLACEHOLDER_EAN)
    # Labels repeat across many stores, so aggregate them once and reuse the result for pack sizes and categories.
    label_cols = [EAN, DESCRIPTION, BRAND] if categories is None else [EAN, DESCRIPTION]
    label_counts = stage(
        valid_prices.groupBy(*label_cols).agg(F.count("*").alias("n"))
    ).rows
    parsed_labels = where_not_null(with_pack_size(label_counts), "measure")
    pack_counts = parsed_labels.groupBy(
        EAN, F.struct("measure", "quantity").alias("pack")
    ).agg(F.sum("n").alias("n"))
    packs = (
        pack_counts.groupBy(EAN)
        .agg(most_frequent(F.col("pack"), F.col("n")).alias("pack"))
        .select(EAN, "pack.*")
    )
    product_categories = categorize(label_counts) if categories is None else categories
    return packs.join(
        where_not_null(product_categories.select(EAN, CATEGORY), CATEGORY), EAN
    ).select(EAN, *_PACK)


def _build_supply_candidates(
    requested_eans: DataFrame, offers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return up to two rows per requested EAN and chain: its own best price and its cheapest equivalent (``swap``)."""
    best_offers = stage(offers).rows
    requested_products = products.join(requested_eans, EAN, "left_semi")
    substitutes = requested_products.join(
        stage_lookup_table(
            _find_cheapest_equivalents(
                requested_products, best_offers.join(products, EAN)
            )
        ),
        _PACK,
    )

    # Use a union because a join would not match rows with a null chain name.
    return substitutes.select(EAN, CHAIN_NAME, "swap").unionByName(
        best_offers.join(requested_eans, EAN, "left_semi"), allowMissingColumns=True
    )


def _choose_supply_options(candidates: DataFrame, min_saving: float) -> DataFrame:
    """Choose between the original product and a substitute for each requested EAN and chain."""
    options = candidates.groupBy(EAN, CHAIN_NAME).agg(
        F.max("swap").alias("swap"), F.max(BEST_PRICE).alias(BEST_PRICE)
    )
    exceeds_min_saving = (F.col("swap.offer") != F.col(EAN)) & (
        F.col("swap.cost") < F.col(BEST_PRICE) * (1 - min_saving)
    )
    is_substituted = F.col("swapped")
    return options.withColumn(
        "swapped", F.isnull(BEST_PRICE) | exceeds_min_saving
    ).select(
        EAN,
        CHAIN_NAME,
        BEST_PRICE,
        F.when(is_substituted, F.col("swap.offer")).alias("substitute_ean"),
        F.when(is_substituted, F.col("swap.n_packs")).alias("n_packs"),
        F.when(is_substituted, F.col("swap.cost"))
        .otherwise(F.col(BEST_PRICE))
        .cast(MONEY_SUM_TYPE)
        .alias("cost"),
    )


def _log2_bucket(quantity_col: str) -> Column:
    return F.floor(F.log2(quantity_col))


def _find_cheapest_equivalents(
    requested_products: DataFrame, offers: DataFrame
) -> DataFrame:
    """Find each chain's cheapest offer (``swap``) covering each requested category, measure and quantity.

    Both sides are reduced to distinct pack sizes first, to avoid a product-to-product join.
    """
    offers = offers.withColumn(
        "unit_price", F.try_divide(F.col(BEST_PRICE).cast("double"), "quantity")
    )
    median_prices = stage_lookup_table(
        offers.groupBy(*_KIND).agg(
            F.percentile_approx("unit_price", 0.5).alias("usual")
        )
    )
    cheapest_by_pack = (
        offers.join(median_prices, _KIND)
        .filter(F.col("unit_price") * _IMPLAUSIBLE_FACTOR > F.col("usual"))
        .groupBy(CHAIN_NAME, *_KIND, F.col("quantity").alias("pack"))
        .agg(first_by(BEST_PRICE, EAN).alias("cheapest"))
        .withColumn("octave", _log2_bucket("pack"))
    )
    nearby_buckets = F.explode(
        F.sequence(_log2_bucket("quantity") - 1, _log2_bucket("quantity") + 1)
    )
    requested_packs = (
        requested_products.select(*_PACK)
        .distinct()
        .withColumn("octave", nearby_buckets)
    )
    packs_needed = F.round(F.col("quantity") / F.col("pack"), 6)
    equivalents = requested_packs.join(cheapest_by_pack, [*_KIND, "octave"]).filter(
        packs_needed.between(0.5, 2)
    )
    n_packs = F.ceil(packs_needed).cast("int")
    substitute = F.struct(
        (F.col(f"cheapest.{BEST_PRICE}") * n_packs).alias("cost"),
        n_packs.alias("n_packs"),
        F.col(f"cheapest.{EAN}").alias("offer"),
    )
    return equivalents.groupBy(*_PACK, CHAIN_NAME).agg(F.min(substitute).alias("swap"))
