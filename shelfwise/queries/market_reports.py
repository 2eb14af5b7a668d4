"""Reports on one day's prices across products, stores and chains."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models import missing_prices, store_levels
from shelfwise.models.price_zones import assign_price_zones
from shelfwise.models.store_segments import segment_stores
from shelfwise.operators import chain_mixes, market
from shelfwise.sources.tables import TableReader


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price spread across stores."""
    return market.price_spread(TableReader(spark, data_dir).prices())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper price quantiles per product."""
    return market.price_quantiles(TableReader(spark, data_dir).prices())


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and store counts per banner, per retailer and for the whole feed."""
    return market.assortment_counts(TableReader(spark, data_dir).prices())


def chain_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of chains on the products that both sell."""
    tables = TableReader(spark, data_dir)
    return chain_mixes.compare_chain_pairs(tables.prices(), tables.retailers())


def store_type_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each store type's premium over its chain's best price."""
    tables = TableReader(spark, data_dir)
    return market.store_type_gaps(tables.prices(), tables.retailers(), tables.stores())


def uniform_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price uniformity across each chain's stores, indicating how representative a chain-level price is."""
    tables = TableReader(spark, data_dir)
    return market.price_uniformity(tables.prices(), tables.retailers())


def promotion_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chain's promotion frequency, discount depth and number of promotions with no discount."""
    tables = TableReader(spark, data_dir)
    return market.promotion_depth(tables.prices(), tables.retailers())


def store_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's price level, controlling for differences in assortment."""
    return store_levels.store_price_levels(TableReader(spark, data_dir).prices())


def store_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 4
) -> DataFrame:
    """Cluster stores by assortment size, price level and use of promotions."""
    return segment_stores(TableReader(spark, data_dir).prices(), n_segments)


def missing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every product's price at every retailer, including retailers that do not list it."""
    return missing_prices.estimate_prices(TableReader(spark, data_dir).prices())


def price_zones(spark: SparkSession, data_dir: str, n_zones: int = 4) -> DataFrame:
    """Cluster each banner's stores into zones that share a price list."""
    return assign_price_zones(TableReader(spark, data_dir).prices(), n_zones)
