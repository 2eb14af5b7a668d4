"""Daily market reports on price variation across stores, store types and promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import (
    BANNER_KEY,
    BANNER_ID,
    BEST_PRICE,
    CHAIN_NAME,
    EAN,
    LIST_PRICE,
    LISTING_KEY,
    PROMO_1,
    PROMO_2,
    RETAILER_ID,
    STORE_KEY,
    STORE_ID,
    STORE_TYPE,
)
from shelfwise.functions.money import from_units, is_discount, ratio, to_units
from shelfwise.operators.offers import (
    store_prices,
    usable_prices,
    with_chains,
    with_valid_price,
)
from shelfwise.operators.shaping import stack, where_not_null
from shelfwise.plans.medians import price_summaries
from shelfwise.plans.scratch import stage_lookup_table

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A KLL sketch is exact up to this many prices; above that, the rank error is about 0.1%.
_KLL_SIZE = 1000


def price_spread(prices: DataFrame) -> DataFrame:
    """Compute price statistics per barcode, using one price per store. ``spread`` is the max/min ratio."""
    return price_summaries(store_prices(prices), [EAN], LIST_PRICE).select(
        EAN,
        F.col("n_prices").alias("n_stores"),
        F.col("lowest").alias(BEST_PRICE),
        "median_price",
        F.col("highest").alias("precio_maximo"),
        ratio("total", "n_prices").alias("mean_price"),
        ratio("highest", "lowest").alias("spread"),
    )


def price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the ``p10``, ``p50`` and ``p90`` prices per barcode with a mergeable KLL sketch.

    The sketch stores integers, so each estimate is an observed price with no precision loss, however large.
    """
    sketch = F.kll_sketch_agg_bigint(to_units(F.col(LIST_PRICE)), _KLL_SIZE)
    sketches = (
        usable_prices(prices)
        .groupBy(EAN)
        .agg(F.count("*").alias("n_prices"), sketch.alias("sketch"))
    )
    quantiles = [
        from_units(
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        ).alias(f"p{percentile}")
        for percentile in (10, 50, 90)
    ]
    return sketches.select(EAN, "n_prices", *quantiles)


def assortment_counts(prices: DataFrame) -> DataFrame:
    """Estimate distinct product and store counts per banner, per retailer and for the whole feed.

    HyperLogLog sketches are built once per banner and merged for the higher rollup levels.
    """
    distinct_keys = {"approx_products": [EAN], "approx_stores": STORE_KEY}
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), _HLL_LOG_REGISTERS).alias(name)
        for name, key in distinct_keys.items()
    ]
    per_banner = (
        where_not_null(prices, *LISTING_KEY)
        .groupBy(*BANNER_KEY)
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    rolled_up = per_banner.rollup(*BANNER_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ],
    )
    grain = (
        F.when(F.isnull(RETAILER_ID), "feed")
        .when(F.isnull(BANNER_ID), "retailer")
        .otherwise("banner")
    )
    return rolled_up.filter("n_rows > 0").select(
        grain.alias("grain"), *rolled_up.columns
    )


def store_type_gaps(
    prices: DataFrame, retailers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Measure how far shelf prices exceed the chain's best price, per chain and store type.

    ``gap`` is the geometric mean ratio of shelf price to best price, and ``n_at_best`` counts the shelf
    prices equal to the best price. Rows without a store id only contribute to the best price.
    """
    store_type = F.min(F.nullif(F.lower(F.trim(STORE_TYPE)), F.lit("")))
    store_types = stage_lookup_table(
        stores.groupBy(*STORE_KEY).agg(store_type.alias("store_type"))
    )

    def with_chain_and_store_type(df: DataFrame) -> DataFrame:
        return with_chains(df, retailers).join(store_types, STORE_KEY, "left")

    valid_prices = usable_prices(prices)
    shelf_prices = with_chain_and_store_type(
        valid_prices.groupBy(*LISTING_KEY).agg(F.min(LIST_PRICE).alias("price"))
    )
    priced_stores = with_chain_and_store_type(
        where_not_null(valid_prices, STORE_ID).select(*STORE_KEY).distinct()
    )
    return (
        stack([_gaps_per_product(shelf_prices), priced_stores])
        .groupBy(CHAIN_NAME, "store_type")
        .agg(
            F.count(STORE_ID).alias("n_stores"),
            F.sum("n").alias("n_prices"),
            F.sum("n_at_best").alias("n_at_best"),
            F.exp(F.sum("log_gaps") / F.sum("n")).alias("gap"),
        )
    )


def price_uniformity(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Measure price uniformity per chain, over products sold in more than one of its stores.

    ``n_uniform`` counts the products with a single price, and ``modal_share`` is the share of store
    prices that equal the product's modal price.
    """
    per_price = (
        with_chains(store_prices(prices), retailers)
        .groupBy(CHAIN_NAME, EAN, LIST_PRICE)
        .count()
    )
    products = per_price.groupBy(CHAIN_NAME, EAN).agg(
        F.sum("count").alias("n_stores"), F.max("count").alias("n_at_mode")
    )
    return (
        products.filter("n_stores > 1")
        .groupBy(CHAIN_NAME)
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(F.col("n_at_mode") == F.col("n_stores")).alias("n_uniform"),
            (F.sum("n_at_mode") / F.sum("n_stores")).alias("modal_share"),
        )
    )


def promotion_depth(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Count promo prices that are and are not discounts, and average the discount, per chain and promotion column."""
    promo_prices = with_valid_price(prices).selectExpr(
        *BANNER_KEY,
        LIST_PRICE,
        f"stack(2, 1, {PROMO_1}, 2, {PROMO_2}) AS (promo, ticket)",
    )
    is_discounted = is_discount(F.col("ticket"), F.col(LIST_PRICE))
    per_banner = promo_prices.groupBy(*BANNER_KEY, "promo").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_discounted).alias("n_discounted"),
        F.count_if(F.isnotnull("ticket") & ~is_discounted).alias("n_not_discounts"),
        F.sum(F.when(is_discounted, 1 - ratio("ticket", LIST_PRICE))).alias(
            "discounts"
        ),
    )
    return (
        with_chains(per_banner, retailers)
        .groupBy(CHAIN_NAME, "promo")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_discounted", "n_not_discounts")
            ],
            F.try_divide(F.sum("discounts"), F.sum("n_discounted")).alias(
                "mean_discount"
            ),
        )
    )


def _gaps_per_product(shelf_prices: DataFrame) -> DataFrame:
    """Compute log gaps to the best price, pre-aggregating by store type to avoid a window over every store."""
    group_cols = [CHAIN_NAME, EAN, "store_type", "in_store"]
    per_price = (
        shelf_prices.withColumn("in_store", F.isnotnull(STORE_ID))
        .groupBy(*group_cols, "price")
        .count()
    )
    per_type = per_price.groupBy(*group_cols).agg(
        F.sum("count").alias("n"),
        F.sum(F.log("price") * F.col("count")).alias("log_sum"),
        F.min("price").alias("lowest"),
        F.min_by("count", "price").alias("n_lowest"),
    )
    with_best = per_type.withColumn(
        "best", F.min("lowest").over(Window.partitionBy(EAN, CHAIN_NAME))
    ).filter("in_store")
    return with_best.selectExpr(
        CHAIN_NAME,
        "store_type",
        "n",
        "if(lowest = best, n_lowest, 0) AS n_at_best",
        "log_sum - n * ln(best) AS log_gaps",
    )
