"""Batch queries over the basket log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models import recommendations, substitutes
from shelfwise.operators import baskets, chain_mixes, demand
from shelfwise.queries import defaults
from shelfwise.sources.tables import TableReader


def batch_compare_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each basket, rank the chains that stock all of its items."""
    return baskets.compare_baskets(*_load_baskets_and_feed(spark, data_dir))


def basket_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemise each basket at its cheapest chain, including each item's lowest price across all chains."""
    return baskets.itemize_baskets(*_load_baskets_and_feed(spark, data_dir))


def baskets_with_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether promotional prices change each basket's cheapest chain and total."""
    return baskets.price_with_promotions(*_load_baskets_and_feed(spark, data_dir))


def baskets_with_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basket's cheapest chain, counting repeated barcodes as additional units."""
    return baskets.price_with_quantities(*_load_baskets_and_feed(spark, data_dir))


def chain_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each chain stocks a full basket, how often it is cheapest and its price gap otherwise."""
    return baskets.win_shares(*_load_baskets_and_feed(spark, data_dir))


def lost_basket_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that exclude a chain from a basket's ranking by being its only missing item."""
    return baskets.count_near_misses(*_load_baskets_and_feed(spark, data_dir))


def best_two_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the baskets that are cheaper when split between two chains, and the best pair for each."""
    return chain_mixes.best_two_chains(*_load_baskets_and_feed(spark, data_dir))


def basket_chain_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each basket, find a short sequence of chains that covers all of its available items."""
    return chain_mixes.plan_chain_routes(*_load_baskets_and_feed(spark, data_dir))


def cheaper_substitutes(
    spark: SparkSession,
    data_dir: str,
    min_saving: float = 0.1,
    categories: str | None = None,
) -> DataFrame:
    """Suggest substitutes for missing or expensive items, per basket and chain.

    ``categories`` is the path to saved ``product_categories`` output; pass it to avoid retraining the model.
    """
    categories_df = spark.read.parquet(categories) if categories else None
    return substitutes.propose_substitutes(
        *_load_baskets_and_feed(spark, data_dir), min_saving, categories_df
    )


def basket_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basket's cheapest chain using the prices known as of its request time."""
    tables = TableReader(spark, data_dir)
    return baskets.price_as_of(tables.baskets(), tables.history(), tables.retailers())


def approx_popular_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the products that appear most frequently in baskets."""
    return demand.popular_products(TableReader(spark, data_dir).baskets(), min_share)


def unknown_basket_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List basket barcodes that no retailer carries, with corrections for malformed ones."""
    tables = TableReader(spark, data_dir)
    return demand.unknown_barcodes(tables.baskets(), tables.prices())


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets: products that often appear in the same basket."""
    return demand.frequent_itemsets(
        TableReader(spark, data_dir).baskets(), min_share, min_baskets
    )


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = defaults.LOG_CUTOFF,
    count: int = 5,
) -> DataFrame:
    """Train on earlier baskets, recommend products for later ones and report hits on the held-out item."""
    return recommendations.evaluate_recommendations(
        TableReader(spark, data_dir).baskets(), train_before, count
    )


def _load_baskets_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = TableReader(spark, data_dir)
    return tables.baskets(), tables.prices(), tables.retailers()
