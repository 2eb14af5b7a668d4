"""Basket and product price comparisons, and their supporting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.columns import EAN
from shelfwise.operators import compare, offers, quality
from shelfwise.queries import defaults
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse


def compare_basket(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.DEFAULT_BASKET
) -> DataFrame:
    """Rank the chains that stock a whole basket by its total, cheapest first."""
    tables = TableReader(spark, data_dir)
    return compare.compare_basket(tables.prices(eans), tables.retailers(), eans)


def compare_basket_without_outliers(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.DEFAULT_BASKET
) -> DataFrame:
    """Rank the chains for a basket, excluding price outliers that suggest a misplaced decimal point."""
    tables = TableReader(spark, data_dir)
    return compare.compare_basket(
        quality.remove_outliers(tables.prices(eans)), tables.retailers(), eans
    )


def product_detail(
    spark: SparkSession, data_dir: str, ean: str = defaults.DEFAULT_EAN
) -> DataFrame:
    """Return each chain's best price for one product, cheapest first."""
    tables = TableReader(spark, data_dir)
    return compare.product_detail(tables.prices([ean]), tables.retailers(), ean)


def chain_basket_coverage(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.STAPLE_EANS
) -> DataFrame:
    """Report each chain's basket coverage, subtotal for stocked items and missing items."""
    tables = TableReader(spark, data_dir)
    return compare.basket_coverage(tables.prices(eans), tables.retailers(), eans)


def compare_basket_by_store(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.DEFAULT_BASKET
) -> DataFrame:
    """Rank the individual stores that stock a whole basket."""
    return compare.compare_basket_by_store(
        TableReader(spark, data_dir).prices(eans), eans
    )


def search_to_basket(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = defaults.DEFAULT_SHOPPING_LIST,
) -> DataFrame:
    """Match a free-text shopping list to products, rank the chains and itemise each total."""
    tables = TableReader(spark, data_dir)
    return compare.compare_shopping_list(tables.prices(), tables.retailers(), phrases)


def get_all_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-chain prices for all products in one batch."""
    tables = TableReader(spark, data_dir)
    return compare.all_product_details(tables.prices(), tables.retailers())


def publish_best_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``best_prices``: the best price per chain and product, clustered by barcode for fast lookups."""
    tables = TableReader(spark, data_dir)
    best_prices = offers.best_prices_with_reach(tables.prices(), tables.retailers())
    return Warehouse(spark, output).replace("best_prices", best_prices, cluster_by=EAN)


def publish_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``offers``: all valid prices enriched with chain and store details."""
    tables = TableReader(spark, data_dir)
    enriched_offers = offers.priced_offers(
        tables.prices(), tables.retailers(), tables.stores()
    )
    return Warehouse(spark, output).replace("offers", enriched_offers)
