"""Product search for a single query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import BEST_PRICE, CHAIN_NAME, DESCRIPTION, EAN, POSITION
from shelfwise.functions.text import matches_search
from shelfwise.operators.offers import with_best_prices
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.ranking import first_by, top_n_per_group
from shelfwise.plans.scratch import stage

DEFAULT_LIMIT = 30


def filter_by_description(prices: DataFrame, query: str | None) -> DataFrame:
    """Filter to rows whose description contains the query as a case-insensitive phrase.

    Accents and inner whitespace are significant. ``%`` matches any sequence of characters and ``_`` matches one.
    """
    return prices.filter(matches_search(F.col(DESCRIPTION), query))


def distinct_products(prices: DataFrame) -> DataFrame:
    """Return the distinct barcode and description pairs, excluding null barcodes."""
    return where_not_null(prices, EAN).select(EAN, DESCRIPTION).distinct()


def first_by_description(products: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the first ``limit`` products ordered by description and then barcode, numbered from 1."""
    if limit < 0:
        raise ValueError(f"The limit must not be negative, but is {limit}.")
    return (
        top_n_per_group(products, [], [DESCRIPTION, EAN], limit)
        .select(POSITION, EAN, DESCRIPTION)
        .orderBy(POSITION)
    )


def search_products(
    prices: DataFrame, query: str | None, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the products matching a query, whether or not they have a price. A blank query returns no rows."""
    return first_by_description(
        distinct_products(filter_by_description(prices, query)), limit
    )


def search_with_best_price(
    prices: DataFrame, retailers: DataFrame, query: str | None
) -> DataFrame:
    """Return every matching product with its lowest price across all descriptions and the chain that offers it."""
    matched_products = stage(
        where_not_null(filter_by_description(prices, query), EAN)
        .groupBy(EAN)
        .agg(F.min(DESCRIPTION).alias(DESCRIPTION))
    )
    offers = with_best_prices(matched_products, prices, retailers)
    best_offers = offers.groupBy(EAN).agg(
        F.count("*").alias("n_chains"), first_by(BEST_PRICE, CHAIN_NAME).alias("best")
    )
    return matched_products.rows.join(best_offers, EAN, "left").select(
        EAN,
        DESCRIPTION,
        F.coalesce("n_chains", F.lit(0)).alias("n_chains"),
        f"best.{BEST_PRICE}",
        f"best.{CHAIN_NAME}",
    )
