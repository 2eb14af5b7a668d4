"""Individual load, search and comparison steps, each applied to a full table.

Use these to debug which step drops a product or chain from a query result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import (
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    ID_COLUMNS,
    LIST_PRICE,
    LISTING_KEY,
    STORE_KEY,
    BASKET_TOTAL,
)
from shelfwise.functions import ids, money, names
from shelfwise.functions.text import wildcard_pattern
from shelfwise.operators import compare, offers, search, search_log, shaping, uploads
from shelfwise.queries import defaults
from shelfwise.sources.schemas import STORED_PRICES_SCHEMA
from shelfwise.sources.tables import TableReader

_OUTPUT_COLUMNS = [*LISTING_KEY, DESCRIPTION, LIST_PRICE]


def name_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the roles that each uploaded file matches by file name."""
    role_flags = [
        names.has_role(F.col("file_path"), role).alias(f"is_{role}")
        for role in names.ROLES
    ]
    return (
        TableReader(spark, data_dir)
        .uploads()
        .select("file_id", "file_path", *role_flags)
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header in the uploaded files with its normalised column name and file count."""
    first_blocks = uploads.upload_blocks(TableReader(spark, data_dir).uploads()).filter(
        "first_row = 1"
    )
    header_pairs = F.inline(F.arrays_zip("header", "columns")).alias(
        "header", "column_name"
    )
    header_mappings = first_blocks.select("file_id", header_pairs)
    return header_mappings.groupBy("header", "column_name").agg(
        F.count_distinct("file_id").alias("n_files")
    )


def project_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the price history to the nine-column price schema, filling missing columns with nulls."""
    return shaping.conform(TableReader(spark, data_dir).history(), STORED_PRICES_SCHEMA)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current prices and the price history by column name."""
    tables = TableReader(spark, data_dir)
    return shaping.stack([tables.prices(), tables.history()])


def strip_float_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs in the price table that have a trailing ``.0`` stripped."""
    return _count_changed_ids(spark, data_dir, ids.strip_float_suffix)


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs in the price table that are converted from the string ``nan`` to null."""
    return _count_changed_ids(spark, data_dir, ids.nan_to_null)


def search_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's phrase and, if it contains wildcards, its regex pattern."""
    searches = search_log.with_search_text(TableReader(spark, data_dir).searches())
    phrase = F.col(search_log.SEARCH_TEXT)
    return searches.select(
        "search_id", phrase, wildcard_pattern(phrase).alias("pattern")
    )


def description_match(
    spark: SparkSession, data_dir: str, text: str | None = defaults.DEFAULT_SEARCH_TEXT
) -> DataFrame:
    """Filter to price rows whose description contains the search text."""
    return search.filter_by_description(
        TableReader(spark, data_dir).prices(), text
    ).select(_OUTPUT_COLUMNS)


def ean_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to price rows with a non-null barcode."""
    return shaping.where_not_null(TableReader(spark, data_dir).prices(), EAN).select(
        _OUTPUT_COLUMNS
    )


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (barcode, description) pairs."""
    return search.distinct_products(TableReader(spark, data_dir).prices())


def top_k_by_description(
    spark: SparkSession, data_dir: str, limit: int = search.DEFAULT_LIMIT
) -> DataFrame:
    """Return the first ``limit`` catalogue products in search result order."""
    return search.first_by_description(distinct_products(spark, data_dir), limit)


def ean_in_basket(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.DEFAULT_BASKET
) -> DataFrame:
    """Filter to price rows for the products in a basket."""
    return offers.filter_by_eans(
        TableReader(spark, data_dir).prices(eans), eans
    ).select(_OUTPUT_COLUMNS)


def ean_equals(
    spark: SparkSession, data_dir: str, ean: str = defaults.DEFAULT_EAN
) -> DataFrame:
    """Filter to price rows for one product."""
    return ean_in_basket(spark, data_dir, [ean])


def valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to price rows with a positive list price."""
    return offers.with_valid_price(TableReader(spark, data_dir).prices()).select(
        _OUTPUT_COLUMNS
    )


def join_prices_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to retailers, returning each price row once per chain that owns its banner."""
    tables = TableReader(spark, data_dir)
    return offers.with_chains(tables.prices(), tables.retailers()).select(
        CHAIN_NAME, *_OUTPUT_COLUMNS
    )


def min_price_per_chain_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum price per chain, barcode and description."""
    tables = TableReader(spark, data_dir)
    return offers.best_prices(
        tables.prices(), tables.retailers(), by=[EAN, DESCRIPTION]
    )


def chain_basket_total(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.STAPLE_EANS
) -> DataFrame:
    """Sum each chain's best prices for the basket items it stocks."""
    tables = TableReader(spark, data_dir)
    return compare.basket_totals(
        offers.best_prices(
            offers.filter_by_eans(tables.prices(eans), eans), tables.retailers()
        )
    )


def full_coverage_filter(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.STAPLE_EANS
) -> DataFrame:
    """Filter basket totals to the chains that stock every item."""
    return compare.filter_full_coverage(
        chain_basket_total(spark, data_dir, eans), len(eans)
    )


def sort_cheapest_first(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.STAPLE_EANS
) -> DataFrame:
    """Rank the chains with full basket coverage by total, cheapest first."""
    return compare.rank_by_total(full_coverage_filter(spark, data_dir, eans))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum one unit of every product per store, returning the exact total and the total with basket rounding."""
    exact_total = F.sum(LIST_PRICE)
    prices_by_store = offers.store_prices(
        TableReader(spark, data_dir).prices()
    ).groupBy(*STORE_KEY)
    return prices_by_store.agg(
        exact_total.alias("exact_total"),
        money.round_money(exact_total).alias(BASKET_TOTAL),
    )


def _count_changed_ids(
    spark: SparkSession, data_dir: str, clean_id: Callable[[str], Column]
) -> DataFrame:
    raw_ids = (
        TableReader(spark, data_dir)
        .raw("precios")
        .unpivot([], ID_COLUMNS, "column_name", "raw_id")
    )
    changed_ids = raw_ids.withColumn("repaired_id", clean_id("raw_id")).filter(
        "raw_id IS DISTINCT FROM repaired_id"
    )
    return changed_ids.groupBy(changed_ids.columns).agg(F.count("*").alias("n_rows"))
