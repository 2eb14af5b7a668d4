"""Extract records from archives and standalone files. Rejected and missing inputs are logged."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.columns import MONEY_COLUMNS
from shelfwise.functions.names import PRICES_ROLE, RETAILER_ROLE, ROLES, STORES_ROLE
from shelfwise.operators import extract, uploads
from shelfwise.operators.screening import screen
from shelfwise.sources import pipe_text
from shelfwise.sources.archives import ROLE_FILE_KEY, unpack
from shelfwise.sources.landing import read_landing_files
from shelfwise.sources.schemas import PRODUCT_FILE_TEXT_COLUMNS, RETAILERS
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse


def nested_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record in the accepted archives as raw values with the source file's column names."""
    return pipe_text.parse_value_arrays(
        _read_valid_blocks(spark, data_dir, *ROLES), ROLE_FILE_KEY
    )


def extract_retailers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``comercios`` with the merged schema of all retailer files, and return it with a fixed schema."""
    retailers = extract.retailers(_read_valid_blocks(spark, data_dir, RETAILER_ROLE))
    return extract.fold_extra_columns(
        Warehouse(spark, output).replace(RETAILERS, retailers)
    )


def extract_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all store files into one table with cleaned IDs."""
    return extract.stores(_read_valid_blocks(spark, data_dir, STORES_ROLE))


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price files into one typed table with cleaned IDs."""
    return extract.prices(_read_valid_blocks(spark, data_dir, PRICES_ROLE))


def extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract barcode, description, brand and product code from all price files."""
    return extract.catalog(_read_valid_blocks(spark, data_dir, PRICES_ROLE))


def pipe_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the uploaded price files by column name, reading all values as strings."""
    return _scan_price_files(TableReader(spark, data_dir).uploads())


def folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price files under a folder in the same way as ``pipe_csv_scan``."""
    return _scan_price_files(read_landing_files(spark, folder))


def _read_valid_blocks(spark: SparkSession, data_dir: str, *roles: str) -> DataFrame:
    return screen(unpack(TableReader(spark, data_dir).archives(), text_of=roles)).blocks


def _scan_price_files(files: DataFrame) -> DataFrame:
    return uploads.read_uploads(
        files, PRICES_ROLE, PRODUCT_FILE_TEXT_COLUMNS + MONEY_COLUMNS
    ).drop("landed_at")
