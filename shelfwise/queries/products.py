"""Build a product catalogue from retailers' product descriptions."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.columns import EAN
from shelfwise.models import brands, categories
from shelfwise.operators import catalog, near_duplicates
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse


def canonical_product_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``catalog``: one row per barcode, with its most common description and brand."""
    catalog_df = catalog.canonical_catalog(TableReader(spark, data_dir).prices())
    return Warehouse(spark, output).replace("catalog", catalog_df, cluster_by=EAN)


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pack sizes from descriptions to compute comparable prices per kilogram, litre or piece."""
    return catalog.unit_prices(TableReader(spark, data_dir).prices())


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster barcodes that identify the same product, using shared product codes and descriptions."""
    return catalog.cluster_duplicate_barcodes(TableReader(spark, data_dir).prices())


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each barcode to another barcode with a near-duplicate description."""
    return near_duplicates.near_duplicates(TableReader(spark, data_dir).prices())


def brand_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each barcode's brand from its descriptions, and return it with the retailer-reported brand."""
    return brands.infer_brands_from_descriptions(TableReader(spark, data_dir).prices())


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer product categories from descriptions, and assign each barcode to a category."""
    return categories.categorize(TableReader(spark, data_dir).prices())
