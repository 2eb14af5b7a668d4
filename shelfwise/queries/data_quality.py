"""Data quality checks for feed rows that are dropped from price comparisons or would distort them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import ID_COLUMNS
from shelfwise.functions.ids import clean_ids
from shelfwise.operators import quality
from shelfwise.operators.shaping import stack
from shelfwise.sources.schemas import FEED_TABLES, PRICES, RETAILERS
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse


def clean_id_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ID columns for every row of the three feed tables."""
    tables = TableReader(spark, data_dir)
    cleaned = stack(
        clean_ids(tables.raw(name)).withColumn("source_table", F.lit(name))
        for name in FEED_TABLES
    )
    return cleaned.select("source_table", *ID_COLUMNS)


def id_cleaning_join_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per retailer, the price rows that would fail to join to a chain without ID cleaning."""
    tables = TableReader(spark, data_dir)
    return quality.id_cleaning_gain(tables.raw(PRICES), tables.raw(RETAILERS))


def price_row_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid price rows, quarantine invalid ones and count the validation results per retailer."""
    tables = TableReader(spark, data_dir)
    published = quality.quarantine_invalid_prices(
        tables.prices(), tables.retailers(), Warehouse(spark, output)
    )
    return quality.count_verdicts(published)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores that have prices but no store record, and store records without prices."""
    tables = TableReader(spark, data_dir)
    return quality.reconcile_stores(
        tables.prices(), tables.stores(), tables.retailers()
    )


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting prices in the same store."""
    return quality.conflicting_prices(TableReader(spark, data_dir).prices())


def barcode_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed, mistyped and valid barcodes per retailer."""
    return quality.check_barcodes(TableReader(spark, data_dir).prices())


def recover_missing_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for missing barcodes using the retailer's internal product code."""
    return quality.recover_barcodes(TableReader(spark, data_dir).prices())


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    factor: int = quality.OUTLIER_FACTOR,
    min_prices: int = quality.MIN_PRICES,
) -> DataFrame:
    """Flag list prices that are outliers relative to the product's median price."""
    return quality.price_outliers(
        TableReader(spark, data_dir).prices(), factor, min_prices
    )


def unit_price_label_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Validate each retailer's stated unit prices (per kilogram, litre or piece) against pack sizes."""
    return quality.check_unit_price_labels(
        TableReader(spark, data_dir).prices(), tolerance
    )
