"""Demand analysis of basket requests: popular products, frequent itemsets and unknown barcodes."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import EAN
from shelfwise.functions.ids import strip_float_suffix
from shelfwise.functions.text import fold
from shelfwise.operators.baskets import to_item_sets
from shelfwise.plans.partitions import default_partition_count
from shelfwise.plans.ranking import most_frequent
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage


def count_baskets_per_product(item_sets: DataFrame) -> tuple[Staged, int]:
    """Return ``n_baskets`` per product and the total basket count, given the result of ``baskets.to_item_sets``."""
    items = item_sets.select(F.posexplode("eans").alias("index", EAN))
    # Every basket has exactly one item at index 0, so the same pass also counts the baskets.
    counts = items.groupBy(EAN).agg(
        F.count("*").alias("n_baskets"),
        F.count_if(F.col("index") == 0).alias("n_first"),
    )
    staged = stage(counts, total=F.sum("n_first"))
    return staged, staged.figures["total"] or 0


def popular_products(baskets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the products that appear in at least ``min_share`` of the non-empty baskets.

    The counts are exact: once retries are deduplicated, counting is a map-side sum that costs no more
    than an approximate sketch would.
    """
    counts, total = count_baskets_per_product(to_item_sets(baskets))
    return counts.rows.filter(
        F.col("n_baskets") >= _min_support_count(min_share, total)
    ).select(
        EAN,
        F.col("n_baskets").alias("approx_baskets"),
        F.lit(total).cast("bigint").alias("total_baskets"),
    )


def frequent_itemsets(
    baskets: DataFrame, min_share: float = 0.01, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more products that meet both the ``min_share`` and ``min_baskets`` support thresholds.

    Uses parallel FP-growth to avoid enumerating the pairs or subsets of each basket.
    """
    item_sets = stage(to_item_sets(baskets).select("eans"))
    min_count = max(min_baskets, _min_support_count(min_share, item_sets.n_rows))
    if min_count > item_sets.n_rows:
        frequent_sets = item_sets.rows.select(
            F.col("eans").alias("items"), F.lit(0).cast("bigint").alias("freq")
        ).limit(0)
    else:
        # FPGrowth takes a fraction and rounds the count up; subtracting 0.5 makes it round to exactly min_count.
        fp_growth = FPGrowth(
            itemsCol="eans", minSupport=(min_count - 0.5) / item_sets.n_rows
        )
        frequent_sets = (
            fp_growth.setNumPartitions(default_partition_count(baskets.sparkSession))
            .fit(item_sets.rows)
            .freqItemsets
        )
    return frequent_sets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("eans"),
        F.size("items").alias("n_items"),
        F.col("freq").alias("n_baskets"),
        (F.col("freq") / item_sets.n_rows).alias("support"),
    )


def unknown_barcodes(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Find requested barcodes that have no price row. A single one prevents its whole basket from being quoted.

    ``intended_ean`` is the most frequently listed barcode that differs only in surrounding whitespace,
    case, a trailing ``.0`` or leading zeros, or null if there is none.
    """
    requested = (
        to_item_sets(baskets)
        .select(F.explode("eans").alias(EAN))
        .groupBy(EAN)
        .agg(F.count("*").alias("n_baskets"))
    )
    known = stage(prices.groupBy(EAN).agg(F.count("*").alias("n_rows"))).rows
    most_frequent_ean = most_frequent(F.col(EAN), F.col("n_rows")).alias("intended_ean")
    suggestions = _with_normalized_barcode(known).groupBy("bare").agg(most_frequent_ean)
    unknown = _with_normalized_barcode(requested.join(known, EAN, "left_anti"))
    return unknown.join(stage_lookup_table(suggestions), "bare", "left").select(
        EAN, "n_baskets", "intended_ean"
    )


def _with_normalized_barcode(barcodes: DataFrame) -> DataFrame:
    unpadded = F.nullif(F.ltrim(strip_float_suffix("bare"), F.lit("0")), F.lit(""))
    return barcodes.withColumn("bare", fold(F.col(EAN))).withColumn("bare", unpadded)


def _min_support_count(share: float, total: int) -> int:
    """Return the smallest count that is at least ``share`` of ``total``, avoiding floating-point error."""
    return math.ceil(Fraction(str(share)) * total)
