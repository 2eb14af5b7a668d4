"""Data quality checks on a loaded feed: find rows that are excluded from comparisons or would distort them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import (
    BANNER_KEY,
    BEST_PRICE,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
    LISTING_KEY,
    REFERENCE_PRICE,
    PRODUCT_CODE,
    RETAILER_ID,
    STORE_KEY,
)
from shelfwise.functions.ids import (
    classify_barcode,
    clean_ids,
    number_to_text,
    strip_float_suffix,
)
from shelfwise.functions.money import ratio
from shelfwise.operators.catalog import with_pack_size
from shelfwise.operators.offers import usable_prices, with_valid_price
from shelfwise.operators.shaping import stack, where_not_null
from shelfwise.plans.medians import price_summaries
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import most_frequent
from shelfwise.plans.scratch import stage_lookup_table
from shelfwise.sources.schemas import PRICES
from shelfwise.sources.warehouse import Version, Warehouse

OK = "ok"
QUARANTINE = "quarantine"

OUTLIER_FACTOR = 10
MIN_PRICES = 5


def with_verdicts(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Add ``verdict``: the first failed validation rule that excludes the row from comparisons, or ``ok``."""
    verdict = (
        F.when(F.isnull(BANNER_KEY[0]) | F.isnull(BANNER_KEY[1]), "no_retailer_key")
        .when(~F.col("_known"), "unknown_retailer")
        .when(F.isnull(EAN), "no_ean")
        .when(F.isnull(LIST_PRICE), "no_price")
        .when(F.col(LIST_PRICE) <= 0, "price_not_positive")
        .otherwise(OK)
    )
    return _mark_known_banners(prices, retailers, "_known").select(
        *prices.columns, verdict.alias("verdict")
    )


def quarantine_invalid_prices(
    prices: DataFrame, retailers: DataFrame, warehouse: Warehouse
) -> Version:
    """Publish the ``ok`` rows as ``precios`` and all others as ``quarantine``, each with its ``verdict``."""
    validated = with_verdicts(prices, retailers)
    txn = warehouse.draft()
    txn.replace(PRICES, validated.filter(F.col("verdict") == OK))
    txn.replace(QUARANTINE, validated.filter(F.col("verdict") != OK))
    return txn.publish()


def count_verdicts(version: Version) -> DataFrame:
    """Count the rows written by ``quarantine_invalid_prices`` per retailer and ``verdict``."""
    validated = version.read(PRICES).unionByName(version.read(QUARANTINE))
    return validated.groupBy(RETAILER_ID, "verdict").agg(F.count("*").alias("n_rows"))


def reconcile_stores(
    prices: DataFrame, stores: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Report whether each store appears in ``prices``, ``stores`` or both, and whether its banner is known."""
    store_keys = stack(
        df.select(*STORE_KEY, F.lit(is_price).alias("is_price"))
        for df, is_price in ((prices, True), (stores, False))
    )
    store_counts = (
        where_not_null(store_keys, *STORE_KEY)
        .groupBy(*STORE_KEY)
        .agg(
            F.count_if("is_price").alias("n_price_rows"),
            F.count_if(~F.col("is_price")).alias("n_store_rows"),
        )
    )
    status = F.when(F.col("n_store_rows") == 0, "prices_only").when(
        F.col("n_price_rows") == 0, "listed_only"
    )
    return _mark_known_banners(store_counts, retailers, "has_retailer").select(
        *store_counts.columns, status.otherwise("both").alias("status"), "has_retailer"
    )


def id_cleaning_gain(raw_prices: DataFrame, raw_retailers: DataFrame) -> DataFrame:
    """Count each retailer's price rows that match a banner before and after ID cleaning. Expects raw tables."""
    banner_counts = raw_prices.groupBy(*BANNER_KEY).agg(F.count("*").alias("n"))
    before_cleaning = _mark_known_banners(banner_counts, raw_retailers, "raw")
    after_cleaning = _mark_known_banners(
        clean_ids(before_cleaning), clean_ids(raw_retailers), "clean"
    )
    conditions = {
        "n_rows": "true",
        "n_matched_raw": "raw",
        "n_matched_clean": "clean",
        "n_gained": "clean AND NOT raw",
        "n_lost": "raw AND NOT clean",
    }
    count_aggs = [
        F.expr(f"sum(if({condition}, n, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    return after_cleaning.groupBy(RETAILER_ID).agg(*count_aggs)


def restore_numeric_barcodes(df: DataFrame) -> DataFrame:
    """Convert barcodes parsed as numbers back to strings and compare them with the source value, ``raw_ean``."""
    barcode_counts = df.groupBy("raw_ean", EAN).agg(F.count("*").alias("n_rows"))
    restored = barcode_counts.select(
        "raw_ean", number_to_text(F.col(EAN)).alias("ean_text"), "n_rows"
    )
    zeros_lost = F.col("ean_text") != strip_float_suffix("raw_ean")
    return restored.withColumn("zeros_lost", F.coalesce(zeros_lost, F.lit(False)))


def conflicting_prices(prices: DataFrame) -> DataFrame:
    """Find listings with more than one distinct list price in a single feed."""
    valid_prices = where_not_null(with_valid_price(prices), *LISTING_KEY)
    # Listing keys are nearly unique, so map-side aggregation would fill memory without reducing the shuffle.
    repartitioned = spread(
        valid_prices.select(*LISTING_KEY, LIST_PRICE),
        *LISTING_KEY,
        n_rows=prices.count(),
    )
    price_counts = repartitioned.groupBy(*LISTING_KEY, LIST_PRICE).agg(
        F.count("*").alias("n")
    )
    return (
        price_counts.groupBy(*LISTING_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_prices"),
            F.min(LIST_PRICE).alias(BEST_PRICE),
            F.max(LIST_PRICE).alias("precio_maximo"),
        )
        .filter("n_prices > 1")
    )


def check_barcodes(prices: DataFrame) -> DataFrame:
    """Count rows and distinct barcodes per retailer and ``classify_barcode`` result, classifying after deduplication."""
    barcode_counts = prices.groupBy(RETAILER_ID, EAN).agg(F.count("*").alias("n"))
    return barcode_counts.groupBy(
        RETAILER_ID, classify_barcode(F.col(EAN)).alias("verdict")
    ).agg(F.sum("n").alias("n_rows"), F.count(EAN).alias("n_eans"))


def recover_barcodes(prices: DataFrame) -> DataFrame:
    """Return the most frequent barcode for each retailer and product code that has rows with a null barcode."""
    keyed_prices = where_not_null(prices, RETAILER_ID, PRODUCT_CODE)
    barcode_counts = keyed_prices.groupBy(RETAILER_ID, PRODUCT_CODE, EAN).agg(
        F.count("*").alias("n")
    )
    return (
        barcode_counts.groupBy(RETAILER_ID, PRODUCT_CODE)
        .agg(
            F.sum(F.when(F.isnull(EAN), F.col("n"))).alias("n_missing"),
            most_frequent(F.col(EAN), F.col("n")).alias("recovered_ean"),
            F.max(F.when(F.isnotnull(EAN), F.col("n")).otherwise(0)).alias("n_votes"),
        )
        .filter("n_missing > 0")
    )


def check_unit_price_labels(prices: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Validate reported unit prices against pack sizes, and count priced rows per retailer and ``verdict``.

    The verdict is ``no_label`` if the unit price is null, ``no_size`` if the description has no pack size,
    ``too_low`` or ``too_high`` outside the relative ``tolerance``, and ``agrees`` otherwise.
    """
    group_cols = [RETAILER_ID, DESCRIPTION, LIST_PRICE, REFERENCE_PRICE]
    labels = with_pack_size(
        with_valid_price(prices).groupBy(*group_cols).agg(F.count("*").alias("n"))
    )
    reported_to_expected = ratio(REFERENCE_PRICE, LIST_PRICE) * F.col("quantity")
    verdict = (
        F.when(F.isnull(REFERENCE_PRICE), "no_label")
        .when(F.isnull("quantity"), "no_size")
        .when(reported_to_expected < 1 - tolerance, "too_low")
        .when(reported_to_expected > 1 + tolerance, "too_high")
        .otherwise("agrees")
    )
    return labels.groupBy(RETAILER_ID, verdict.alias("verdict")).agg(
        F.sum("n").alias("n_rows")
    )


def price_outliers(
    prices: DataFrame, factor: int = OUTLIER_FACTOR, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Find prices at least ``factor`` times above or below the product median, e.g. from a misplaced decimal point.

    Products with fewer than ``min_prices`` rows are skipped because their median is unreliable.
    """
    outliers = where_not_null(_mark_outliers(prices, factor, min_prices), "direction")
    return outliers.select(*LISTING_KEY, LIST_PRICE, "median_price", "direction")


def remove_outliers(
    prices: DataFrame, factor: int = OUTLIER_FACTOR, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Return the usable price rows, excluding ``price_outliers``."""
    return (
        _mark_outliers(prices, factor, min_prices)
        .filter(F.isnull("direction"))
        .select(prices.columns)
    )


def _mark_outliers(prices: DataFrame, factor: int, min_prices: int) -> DataFrame:
    median = F.col("median_price")

    def classify_outlier(max_col: str, min_col: str) -> Column:
        return F.when(F.col(max_col) >= median * factor, "high").when(
            F.col(min_col) * factor <= median, "low"
        )

    valid_prices = usable_prices(prices)
    # The lookup table only needs the few products that have at least one outlier.
    products_with_outliers = price_summaries(valid_prices, [EAN], LIST_PRICE).filter(
        (F.col("n_prices") >= min_prices)
        & classify_outlier("highest", "lowest").isNotNull()
    )
    prices_with_median = valid_prices.join(
        stage_lookup_table(products_with_outliers.select(EAN, median)), EAN, "left"
    )
    return prices_with_median.withColumn(
        "direction", classify_outlier(LIST_PRICE, LIST_PRICE)
    )


def _mark_known_banners(
    df: DataFrame, retailers: DataFrame, flag_col: str
) -> DataFrame:
    known_banners = (
        retailers.select(*BANNER_KEY).distinct().withColumn(flag_col, F.lit(True))
    )
    return df.join(stage_lookup_table(known_banners), BANNER_KEY, "left").fillna(
        False, flag_col
    )
