"""Aggregate price rows into store-level and chain-level prices, the input to every comparison.

Chains are identified by name rather than by key: banners that share a name are aggregated together,
a banner with two names belongs to both chains, and all banners with a null name form one chain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import (
    BANNER_KEY,
    BEST_PRICE,
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
    LISTING_KEY,
    STORE_KEY,
    STORE_ID,
    STORE_NAME,
    STORE_TYPE,
)
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.ranking import first_by
from shelfwise.plans.scratch import Staged, stage_lookup_table


def with_valid_price(prices: DataFrame) -> DataFrame:
    """Filter to rows with a positive list price."""
    return prices.filter(F.col(LIST_PRICE) > 0)


def usable_prices(prices: DataFrame) -> DataFrame:
    """Filter to rows with a non-null barcode and a positive list price."""
    return where_not_null(with_valid_price(prices), EAN)


def filter_by_eans(prices: DataFrame, eans: Sequence[str]) -> DataFrame:
    """Filter to rows whose barcode exactly matches one of the strings in ``eans``."""
    if isinstance(eans, str):
        raise TypeError("eans must be a list of barcodes, not a single text")
    return prices.filter(F.col(EAN).isin(list(eans)))


def with_chains(
    df: DataFrame, retailers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every chain that owns its banner, dropping unmatched rows.

    ``within`` lists additional join keys, such as the feed date. No join hint is set: Spark
    broadcasts the banner table if it is small enough, and shuffles otherwise.
    """
    join_keys = [*within, *BANNER_KEY]
    return df.join(retailers.select(*join_keys, CHAIN_NAME).distinct(), join_keys)


def best_prices(
    prices: DataFrame,
    retailers: DataFrame,
    by: Sequence[str] = (EAN,),
    within: Sequence[str] = (),
    **others: Column,
) -> DataFrame:
    """Return each chain's minimum list price, ``precio_minimo``, grouped by the ``by`` columns.

    ``others`` maps output names to additional amounts to take the minimum of. Each task
    pre-aggregates its rows, so the only shuffle carries partial aggregates rather than raw price rows.
    """
    min_aggs = [
        F.min(amount).alias(name)
        for name, amount in ({BEST_PRICE: F.col(LIST_PRICE)} | others).items()
    ]
    return (
        with_chains(usable_prices(prices), retailers, within)
        .groupBy(*within, CHAIN_NAME, *by)
        .agg(*min_aggs)
    )


def with_best_prices(
    products: Staged, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Join each row of ``products`` to the best price of every chain that prices its barcode.

    A small product table filters the price rows as they are read. A large one is joined only after
    aggregation, to avoid the skew of shuffling all rows of a widely sold product to one task.
    """
    if products.is_small:
        prices = prices.join(products.for_join(), EAN, "left_semi")
    return best_prices(prices, retailers).join(products.for_join(), EAN)


def store_prices(prices: DataFrame) -> DataFrame:
    """Return the minimum valid list price per listing, excluding rows with a null key column."""
    return (
        where_not_null(with_valid_price(prices), *LISTING_KEY)
        .groupBy(*LISTING_KEY)
        .agg(F.min(LIST_PRICE).alias(LIST_PRICE))
    )


def best_prices_with_reach(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Return each chain's best price per barcode, with its store counts overall and at that price."""
    per_store = (
        usable_prices(prices)
        .groupBy(*LISTING_KEY)
        .agg(F.min(LIST_PRICE).alias(LIST_PRICE))
    )
    per_price = (
        with_chains(per_store, retailers)
        .groupBy(CHAIN_NAME, EAN, LIST_PRICE)
        .agg(F.count(STORE_ID).alias("n"))
    )
    return per_price.groupBy(CHAIN_NAME, EAN).agg(
        F.min(LIST_PRICE).alias(BEST_PRICE),
        F.sum("n").alias("n_stores"),
        F.min_by("n", LIST_PRICE).alias("n_stores_at_minimum"),
    )


def priced_offers(
    prices: DataFrame, retailers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich usable price rows with their chain and, for stores found in ``stores``, the store name and type."""
    store_lookup = stores.groupBy(*STORE_KEY).agg(
        first_by(STORE_NAME, STORE_TYPE).alias("first")
    )
    store_lookup = store_lookup.select(
        *STORE_KEY, f"first.{STORE_NAME}", f"first.{STORE_TYPE}"
    )
    offers = with_chains(usable_prices(prices), retailers).join(
        stage_lookup_table(store_lookup), STORE_KEY, "left"
    )
    return offers.select(
        CHAIN_NAME, *STORE_KEY, STORE_NAME, STORE_TYPE, EAN, DESCRIPTION, LIST_PRICE
    )
