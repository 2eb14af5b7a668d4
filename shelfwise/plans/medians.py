"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.scratch import stage

# Each log-scale band is about 0.4% wide, so roughly 10,000 bands cover the decimal(18,4) range.
_BANDS_PER_LOG_UNIT = 256


def price_summaries(df: DataFrame, keys: Sequence[str], price_col: str) -> DataFrame:
    """Compute ``n_prices``, ``lowest``, ``highest``, ``total`` and ``median_price`` per group of positive prices.

    The median is exact; for an even count it is the lower middle value. Prices are pre-aggregated
    into a histogram, counts per narrow price band locate the band containing the median, and only
    that band's distinct prices are sorted. Keys must not be null.
    """
    price_counts = df.groupBy(*keys, price_col).agg(F.count("*").alias("_n"))
    histogram = stage(
        price_counts.withColumn(
            "_band", F.floor(F.log(price_col) * _BANDS_PER_LOG_UNIT)
        )
    ).rows

    cumulative_count = F.sum("_n").over(
        Window.partitionBy(*keys, "_band").orderBy(price_col)
    )
    return (
        histogram.join(_find_median_bands(histogram, keys, price_col), [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .filter(
            F.col("_rank").between(
                F.col("_reached") - F.col("_n") + 1, F.col("_reached")
            )
        )
        .select(
            *keys,
            "n_prices",
            "lowest",
            "highest",
            "total",
            F.col(price_col).alias("median_price"),
        )
    )


def _find_median_bands(
    histogram: DataFrame, keys: Sequence[str], price_col: str
) -> DataFrame:
    """Return each group's aggregates, the band containing its median, and the median's ``_rank`` in that band."""
    bands = histogram.groupBy(*keys, "_band").agg(
        F.sum("_n").alias("_n"),
        F.min(price_col).alias("lowest"),
        F.max(price_col).alias("highest"),
        F.sum(F.col(price_col) * F.col("_n")).alias("total"),
    )
    window = Window.partitionBy(*keys)
    preceding_count = F.sum("_n").over(window.orderBy("_band")) - F.col("_n")
    median_rank = F.shiftright(F.sum("_n").over(window) + 1, 1)
    ranked = bands.select(
        *keys,
        "_band",
        "_n",
        F.sum("_n").over(window).alias("n_prices"),
        F.min("lowest").over(window).alias("lowest"),
        F.max("highest").over(window).alias("highest"),
        F.sum("total").over(window).alias("total"),
        (median_rank - preceding_count).alias("_rank"),
    )
    return ranked.filter(F.col("_rank").between(1, F.col("_n"))).drop("_n")
