"""Build the canonical product catalogue, with one row per barcode, from inconsistent retailer listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import (
    BEST_PRICE,
    BRAND,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
    PRODUCT_CODE,
    RETAILER_ID,
)
from shelfwise.functions.pack_sizes import extract_last_size, parse_size
from shelfwise.functions.text import is_not_blank
from shelfwise.operators.offers import usable_prices
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.components import connected_components, build_star_edges
from shelfwise.plans.ranking import most_frequent
from shelfwise.plans.scratch import stage_lookup_table, stage

# Sentinel values that retailers use for a missing brand and an unknown barcode.
NO_BRAND = "S/D"
PLACEHOLDER_EAN = "0"


def canonical_catalog(prices: DataFrame) -> DataFrame:
    """Return each barcode's most frequent description and brand, with its spelling, retailer and row counts."""
    brand = F.col(BRAND)
    cleaned = where_not_null(prices, EAN).select(
        EAN,
        RETAILER_ID,
        F.when(is_not_blank(F.col(DESCRIPTION)), F.col(DESCRIPTION)).alias(DESCRIPTION),
        F.when(is_not_blank(brand) & (brand != NO_BRAND), brand).alias(BRAND),
    )
    unpivoted = cleaned.unpivot(
        EAN, [DESCRIPTION, BRAND, RETAILER_ID], "field", "value"
    )
    value_counts = unpivoted.groupBy(EAN, "field", "value").agg(F.count("*").alias("n"))
    values = {
        field: F.when(F.col("field") == field, F.col("value"))
        for field in (DESCRIPTION, BRAND, RETAILER_ID)
    }
    return value_counts.groupBy(EAN).agg(
        most_frequent(values[DESCRIPTION], F.col("n")).alias(DESCRIPTION),
        most_frequent(values[BRAND], F.col("n")).alias(BRAND),
        F.count(values[DESCRIPTION]).alias("n_spellings"),
        F.count(values[RETAILER_ID]).alias("n_retailers"),
        F.sum(F.when(F.col("field") == RETAILER_ID, F.col("n"))).alias("n_rows"),
    )


def with_pack_size(products: DataFrame) -> DataFrame:
    """Add ``measure`` (kg, l or un) and ``quantity``, parsed from the last pack size in the description."""
    with_size = products.withColumn("_size", extract_last_size(F.col(DESCRIPTION)))
    # The generator blocks predicate pushdown, which would make a later filter parse every price row.
    return with_size.select(
        *products.columns, F.inline_outer(F.array(parse_size(F.col("_size"))))
    )


def unit_prices(prices: DataFrame) -> DataFrame:
    """Return the lowest price per barcode and description, with its unit price per kilogram, litre or piece."""
    valid_prices = where_not_null(usable_prices(prices), DESCRIPTION)
    min_prices = valid_prices.groupBy(EAN, DESCRIPTION).agg(
        F.min(LIST_PRICE).alias(BEST_PRICE)
    )
    unit_price = F.try_divide(F.col(BEST_PRICE).cast("double"), "quantity")
    return with_pack_size(min_prices).withColumn("unit_price", unit_price)


def cluster_duplicate_barcodes(prices: DataFrame) -> DataFrame:
    """Cluster barcodes that refer to the same product, such as variants with dropped zeros or typos.

    Two barcodes share an edge if they have the same product code at one retailer or an identical
    description. Each cluster is a connected component, labelled with its smallest barcode.
    """
    # A match key is either a product code scoped to its retailer or a description scoped to the whole feed.
    code_key = F.when(F.isnotnull(RETAILER_ID), F.col(PRODUCT_CODE)), F.concat(
        F.lit("retailer "), RETAILER_ID
    )
    description_key = F.when(
        is_not_blank(F.col(DESCRIPTION)), F.col(DESCRIPTION)
    ), F.lit("feed")
    stacked_keys = F.stack(F.lit(2), *code_key, *description_key).alias("clue", "scope")
    match_keys = stage(
        prices.filter(F.col(EAN) != PLACEHOLDER_EAN)
        .select(EAN, stacked_keys)
        .distinct()
    ).rows

    edges = build_star_edges(where_not_null(match_keys, "clue"), EAN, ["clue", "scope"])
    components = stage(connected_components(edges).toDF(EAN, "component")).rows
    clusters = components.groupBy("component").agg(
        F.min(EAN).alias("cluster_ean"), F.count("*").alias("cluster_size")
    )
    labelled = (
        match_keys.select(EAN)
        .distinct()
        .join(components.join(stage_lookup_table(clusters), "component"), EAN, "left")
    )
    return labelled.select(
        EAN,
        F.coalesce("cluster_ean", EAN).alias("cluster_ean"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
