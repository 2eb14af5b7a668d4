"""Estimate what a retailer would charge for a product that it does not list.

Log price is modelled as a product level plus a retailer markup. The price matrix has at most one cell
per product and retailer, so per-product groups stay small regardless of the number of stores.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import EAN, LIST_PRICE, POSITION, RETAILER_ID
from shelfwise.operators.offers import usable_prices
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.medians import price_summaries
from shelfwise.plans.ranking import numbered
from shelfwise.plans.scratch import stage_lookup_table, stage

_ALS_ITERATIONS = 3

# Cells this far from the product median are treated as data errors and excluded when fitting levels and markups.
_MAX_LOG_DEVIATION = math.log(2)


def estimate_prices(prices: DataFrame) -> DataFrame:
    """Return ``predicted_price`` and the actual price, if any, for every priced barcode at every retailer with prices.

    The level of a product with no training data falls back to the geometric mean of all training cells.
    """
    log_price = F.when(~F.col("held_out"), F.log("actual_price"))
    cells = stage(
        price_cells(prices).withColumn("log_price", log_price),
        typical=F.round(F.avg("log_price"), 6),
    )

    markups = fit_markups(where_not_null(cells.rows, "log_price"))
    all_markups = (
        cells.rows.select(RETAILER_ID)
        .distinct()
        .join(markups, RETAILER_ID, "left")
        .fillna(0.0, "markup")
    )
    retailers = stage(numbered(all_markups, [], [RETAILER_ID]))
    levels = fit_levels(cells.rows.join(retailers.for_join(), RETAILER_ID)).fillna(
        cells.figures["typical"] or 0, "level"
    )

    # Build the full product-by-retailer grid by exploding the retailer row numbers for each product.
    grid = levels.withColumn(
        POSITION,
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(retailers.n_rows))),
    )
    joined_grid = grid.join(retailers.for_join(), POSITION).join(
        cells.for_join(), [RETAILER_ID, EAN], "left"
    )
    return joined_grid.fillna(False, "held_out").select(
        RETAILER_ID,
        EAN,
        "actual_price",
        "held_out",
        F.exp(F.col("level") + F.col("markup")).alias("predicted_price"),
    )


def price_cells(prices: DataFrame) -> DataFrame:
    """Return the median price per retailer and barcode, with a deterministic 20% ``held_out`` for evaluation."""
    medians = price_summaries(
        where_not_null(usable_prices(prices), RETAILER_ID),
        [EAN, RETAILER_ID],
        LIST_PRICE,
    )
    is_held_out = F.crc32(F.concat_ws("|", RETAILER_ID, EAN)) % 5 == 0
    return medians.select(
        RETAILER_ID,
        EAN,
        F.col("median_price").alias("actual_price"),
        is_held_out.alias("held_out"),
    )


def fit_markups(training_cells: DataFrame) -> DataFrame:
    """Fit each retailer's log ``markup`` by alternating least squares on products sold by multiple retailers."""
    product_window = Window.partitionBy(EAN)
    centred = training_cells.select(
        RETAILER_ID,
        EAN,
        (F.col("log_price") - F.median("log_price").over(product_window)).alias(
            "excess"
        ),
    )
    inliers = centred.filter(_is_plausible(F.col("excess")))
    multi_retailer_cells = stage(
        inliers.withColumn("n", F.count("*").over(product_window)).filter("n > 1")
    ).rows

    markups = multi_retailer_cells.groupBy(RETAILER_ID).agg(
        F.avg("excess").alias("markup")
    )
    for _ in range(_ALS_ITERATIONS - 1):
        level = F.avg(F.col("excess") - F.col("markup")).over(product_window)
        residuals = multi_retailer_cells.join(
            stage_lookup_table(markups), RETAILER_ID
        ).withColumn("excess", F.col("excess") - level)
        markups = residuals.groupBy(RETAILER_ID).agg(F.avg("excess").alias("markup"))
    return markups


def fit_levels(cells_with_markups: DataFrame) -> DataFrame:
    """Fit each product's ``level`` as the mean of its inlier log prices net of markups, falling back to the median."""
    net_log_price = F.col("log_price") - F.col("markup")
    with_median = cells_with_markups.withColumn(
        "median", F.median(net_log_price).over(Window.partitionBy(EAN))
    )
    trimmed_mean = F.avg(
        F.when(_is_plausible(net_log_price - F.col("median")), net_log_price)
    )
    return with_median.groupBy(EAN).agg(
        F.coalesce(trimmed_mean, F.max("median")).alias("level")
    )


def _is_plausible(log_deviation: Column) -> Column:
    return F.abs(log_deviation) < _MAX_LOG_DEVIATION
