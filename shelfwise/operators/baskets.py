"""Batch pricing of basket requests.

``baskets`` has ``basket_id``, ``created_at`` and ``eans``; retried requests are identical rows and
are deduplicated. Barcodes are not normalized. Items are joined to each chain's best price rather than
to raw price rows, so the work per item is bounded by the number of chains. Those prices are carried
as one array per item and exploded to basket-chain rows only in the task that holds the whole basket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import (
    BEST_PRICE,
    CHAIN_NAME,
    EAN,
    FEED_DATE,
    PRODUCTS_FOUND,
    LIST_PRICE,
    PROMO_1,
    PROMO_2,
    BASKET_TOTAL,
)
from shelfwise.functions.dates import utc_epoch_day
from shelfwise.functions.money import round_money
from shelfwise.operators.compare import rank_by_total
from shelfwise.operators.offer_lists import (
    CHAIN_NO,
    OfferLists,
    collect_prices,
    list_offers,
    number_chains,
    totals_by_chain,
)
from shelfwise.operators.offers import best_prices, usable_prices, with_chains
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import first_by, filter_running_minima
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

BASKET = "basket_id"

# Approximate number of offers in an array that take up as much space as one row.
_OFFERS_PER_ROW = 4


def distinct_eans() -> Column:
    """Return a basket's distinct non-null barcodes, in order of first appearance."""
    return F.array_distinct(F.array_compact("eans"))


def is_comparable() -> Column:
    """Check that a basket is non-empty and has no null or duplicate barcodes."""
    return (F.size("eans") > 0) & (F.size(distinct_eans()) == F.size("eans"))


def select_comparable_baskets(
    baskets: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate comparable baskets and repartition them before their items fan out by chain."""
    return spread(_distinct_comparable_baskets(baskets, keep), BASKET)


def to_item_sets(baskets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove null and duplicate barcodes from ``eans``, then drop empty and duplicate baskets."""
    return (
        baskets.select(BASKET, *keep, distinct_eans().alias("eans"))
        .filter(F.size("eans") > 0)
        .distinct()
    )


def explode_items(baskets: DataFrame) -> DataFrame:
    """Explode baskets to one row per item, with the basket size ``n_items`` and the item's zero-based ``index``."""
    with_size = baskets.withColumn("n_items", F.size("eans"))
    return with_size.select(
        *[name for name in with_size.columns if name != "eans"],
        F.posexplode("eans").alias("index", EAN),
    )


def stage_baskets(baskets: DataFrame) -> Staged:
    """Stage deduplicated baskets for ``with_offers`` and record their total item count."""
    return stage(baskets, n_items=F.zeroifnull(F.sum(F.array_size("eans"))))


def with_offers(staged_baskets: Staged, offers: OfferLists) -> DataFrame:
    """Inner-join items to their offer lists and repartition by basket into partitions of bounded size."""
    # Force a sort-merge join: baskets compress so well that Spark would otherwise broadcast all their items.
    items = (
        explode_items(staged_baskets.rows)
        .hint("merge")
        .join(offers.products.for_join(), EAN)
    )
    return spread(
        items,
        BASKET,
        n_rows=staged_baskets.figures["n_items"]
        * offers.chains.n_rows
        // _OFFERS_PER_ROW,
    )


def best_offers(
    prices: DataFrame, retailers: DataFrame, **extra_prices: Column
) -> OfferLists:
    """Group the result of ``offers.best_prices`` into one offer list per barcode."""
    return list_offers(
        best_prices(prices, retailers, **extra_prices), number_chains(retailers)
    )


def compare_baskets(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Rank the chains that stock every item of each basket, cheapest first."""
    return rank_by_total(
        _compute_chain_totals(
            _distinct_comparable_baskets(baskets), best_offers(prices, retailers)
        ),
        [BASKET],
    )


def quote_baskets(
    requests: DataFrame, chain_prices: DataFrame | OfferLists
) -> DataFrame:
    """Add a ``status`` to each request and, if it is ``quoted``, the cheapest chain.

    ``requests`` has one row per basket, and ``chain_prices`` is the result of ``offers.best_prices``.
    When quoting many batches, pass the result of ``best_offers`` instead so offers are grouped only once.
    """
    offers = (
        chain_prices
        if isinstance(chain_prices, OfferLists)
        else list_offers(chain_prices, number_chains(chain_prices))
    )
    status = (
        F.when(F.isnull("eans") | (F.size("eans") == 0), "empty")
        .when(~is_comparable(), "invalid")
        .when(F.isnull("n_chains"), "uncovered")
        .otherwise("quoted")
    )
    quotes = requests.join(
        _select_cheapest_chains(
            _compute_chain_totals(_distinct_comparable_baskets(requests), offers)
        ),
        BASKET,
        "left",
    )
    return quotes.withColumn("status", status).fillna(0, "n_chains")


def price_with_quantities(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Find each covered basket's cheapest chain, counting repeated barcodes as extra packs and ignoring nulls."""
    cleaned_baskets = baskets.select(
        BASKET, F.array_compact("eans").alias("eans")
    ).distinct()
    return _select_cheapest_chains(
        _compute_chain_totals(cleaned_baskets, best_offers(prices, retailers)),
        keep=[PRODUCTS_FOUND],
    ).withColumnRenamed(PRODUCTS_FOUND, "n_packs")


def itemize_baskets(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Return each covered basket's line items at its cheapest chain, with each item's lowest price across chains."""
    min_price = F.min(BEST_PRICE).over(Window.partitionBy(EAN))
    chain_prices = stage(
        best_prices(prices, retailers).withColumn("lowest_anywhere", min_price)
    )
    offers = list_offers(
        chain_prices.rows.drop("lowest_anywhere"), number_chains(retailers)
    )
    cheapest_chains = _select_cheapest_chains(
        _compute_chain_totals(_distinct_comparable_baskets(baskets), offers)
    ).select(BASKET, F.col(CHAIN_NAME).alias("winner"))
    items = explode_items(
        select_comparable_baskets(baskets).join(cheapest_chains, BASKET)
    ).withColumnRenamed(EAN, "item")
    priced_items = items.join(
        chain_prices.for_join(),
        (F.col("item") == F.col(EAN)) & F.col("winner").eqNullSafe(F.col(CHAIN_NAME)),
    )
    return priced_items.select(
        BASKET,
        (F.col("index") + 1).alias("item_pos"),
        EAN,
        CHAIN_NAME,
        BEST_PRICE,
        "lowest_anywhere",
    )


def price_with_promotions(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Find each covered basket's cheapest chain and total, both at list prices and including promotions."""
    effective_price = F.least(
        LIST_PRICE,
        *[F.when(F.col(promo) > 0, F.col(promo)) for promo in (PROMO_1, PROMO_2)],
    )
    offers = best_offers(prices, retailers, promo_price=effective_price)
    totals = _compute_chain_totals(
        _distinct_comparable_baskets(baskets), offers, promo_total="promo_price"
    )
    cheapest_chains = totals.groupBy(BASKET).agg(
        first_by(BASKET_TOTAL, CHAIN_NAME).alias("listed"),
        first_by("promo_total", CHAIN_NAME).alias("promoted"),
    )
    return cheapest_chains.select(
        BASKET,
        f"listed.{CHAIN_NAME}",
        f"listed.{BASKET_TOTAL}",
        f"promoted.{CHAIN_NAME}",
        "promoted.promo_total",
    ).toDF(BASKET, "list_chain", "list_total", "promo_chain", "promo_total")


def win_shares(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Compute each chain's covered baskets, wins (including ties), win share and total excess over the cheapest chain."""
    ranked = compare_baskets(baskets, prices, retailers)
    excess = F.col(BASKET_TOTAL) - F.min(BASKET_TOTAL).over(Window.partitionBy(BASKET))
    chain_stats = (
        ranked.withColumn("excess", excess)
        .groupBy(CHAIN_NAME)
        .agg(
            F.count("*").alias("n_covered"),
            F.count_if(F.col("excess") == 0).alias("n_won"),
            F.count_if(F.col("position") == 1).alias("n_first"),
            round_money(F.sum("excess")).alias("total_excess"),
        )
    )
    # Every covered basket has exactly one chain ranked first, so n_first sums to the number of covered baskets.
    win_share = F.col("n_won") / F.sum("n_first").over(Window.partitionBy())
    return chain_stats.select(
        CHAIN_NAME, "n_covered", "n_won", win_share.alias("win_share"), "total_excess"
    )


def count_near_misses(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Count, per chain and barcode, the multi-item baskets in which that product is the only one the chain lacks."""
    staged_baskets = stage_baskets(
        _distinct_comparable_baskets(baskets.filter(F.size("eans") > 1))
    )
    offers = list_offers(
        best_prices(prices, retailers).drop(BEST_PRICE), number_chains(retailers)
    )
    coverage = (
        with_offers(staged_baskets, offers)
        .withColumn(CHAIN_NO, F.explode(CHAIN_NO))
        .groupBy(BASKET, "n_items", CHAIN_NO)
        .agg(
            (F.col("n_items") - F.count("*")).alias("n_missing"),
            F.sum("index").alias("index_sum"),
        )
        .filter("n_missing <= 1")
        .withColumn("unserved", F.min("n_missing").over(Window.partitionBy(BASKET)) > 0)
    )
    # The missing item's index is 0 + 1 + ... + (n - 1) minus the sum of the stocked items' indices.
    near_misses = coverage.filter("n_missing = 1").selectExpr(
        BASKET,
        CHAIN_NO,
        "unserved",
        "int(bigint(n_items) * (n_items - 1) div 2 - index_sum) AS index",
    )
    return (
        near_misses.join(staged_baskets.rows.hint("merge"), BASKET)
        .join(offers.chains.for_join(), CHAIN_NO)
        .groupBy(CHAIN_NAME, F.get("eans", "index").alias(EAN))
        .agg(
            F.count("*").alias("n_baskets"), F.count_if("unserved").alias("n_unserved")
        )
    )


def build_known_price_periods(history: DataFrame, retailers: DataFrame) -> DataFrame:
    """Build validity periods ``[known_from, known_until)`` for the known price of each chain and barcode.

    The known price at any time is the lowest price received so far for the latest feed date received so far.
    """
    first_seen = (
        with_chains(usable_prices(history), retailers)
        .groupBy(CHAIN_NAME, EAN, FEED_DATE, LIST_PRICE)
        .agg(F.min("received_at").alias("at"))
    )
    # An observation updates the known price if it has a newer feed date, or a lower price for the same date.
    rank = F.struct((-F.unix_date(F.col(FEED_DATE))).alias("age"), LIST_PRICE)
    observations = first_seen.select(CHAIN_NAME, EAN, "at", rank.alias("rank"))
    return filter_running_minima(
        observations, [CHAIN_NAME, EAN], ["at"], "rank"
    ).select(
        CHAIN_NAME,
        EAN,
        F.col(f"rank.{LIST_PRICE}").alias(BEST_PRICE),
        F.col("at").alias("known_from"),
        F.lead("at")
        .over(Window.partitionBy(CHAIN_NAME, EAN).orderBy("at"))
        .alias("known_until"),
    )


def price_as_of(
    baskets: DataFrame, history: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Find each basket's cheapest chain using the prices known as of its ``created_at``.

    The as-of join runs as an equi-join on barcode and day: each period from ``build_known_price_periods``
    is exploded into the days it overlaps, so an item is joined only to the periods for its own day.
    """
    request_day = utc_epoch_day(F.col("created_at"))
    first_day, last_day = baskets.select(
        F.min(request_day),
        F.least(
            F.max(request_day),
            history.select(utc_epoch_day(F.max("received_at"))).scalar(),
        ),
    ).first()

    def to_clamped_day(timestamp_col: str) -> Column:
        """Return the timestamp's epoch day clamped to ``[first_day, last_day]``. Null maps to the end of the range."""
        return F.greatest(
            F.least(utc_epoch_day(F.col(timestamp_col)), F.lit(last_day)),
            F.lit(first_day),
        )

    days = F.sequence(to_clamped_day("known_from"), to_clamped_day("known_until"))
    periods = build_known_price_periods(history, retailers).withColumn(
        "day", F.explode(days)
    )
    items = explode_items(
        select_comparable_baskets(baskets, ["created_at"])
    ).withColumn("day", to_clamped_day("created_at"))
    offers = items.join(stage_lookup_table(periods), [EAN, "day"]).filter(
        "known_from <= created_at AND (known_until IS NULL OR created_at < known_until)"
    )
    return _select_cheapest_chains(_sum_covering_offers(offers))


def _distinct_comparable_baskets(
    baskets: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return baskets.filter(is_comparable()).select(BASKET, *keep, "eans").distinct()


def _sum_covering_offers(offers: DataFrame) -> DataFrame:
    """Sum offers per basket and chain, keeping only the chains that stock every item."""
    total = round_money(F.sum(BEST_PRICE)).alias(BASKET_TOTAL)
    totals = offers.groupBy(BASKET, "n_items", CHAIN_NAME).agg(
        total, F.count("*").alias(PRODUCTS_FOUND)
    )
    return totals.filter(F.col(PRODUCTS_FOUND) == F.col("n_items")).drop("n_items")


def _compute_chain_totals(
    baskets: DataFrame, offers: OfferLists, **extra_totals: str
) -> DataFrame:
    """Total deduplicated baskets at each chain that stocks every item. ``extra_totals`` maps output names to extra price columns."""
    price_columns = {BASKET_TOTAL: BEST_PRICE} | extra_totals
    total_maps = (
        with_offers(stage_baskets(baskets), offers)
        .groupBy(BASKET, "n_items")
        .agg(
            F.count("*").alias(PRODUCTS_FOUND),
            *[collect_prices(price).alias(price) for price in price_columns.values()],
        )
        .filter(F.col(PRODUCTS_FOUND) == F.col("n_items"))
        .select(
            BASKET,
            PRODUCTS_FOUND,
            *[
                totals_by_chain(price).alias(name)
                for name, price in price_columns.items()
            ],
        )
    )
    total_arrays = total_maps.withColumns(
        {CHAIN_NO: F.map_keys(BASKET_TOTAL)}
        | {name: F.map_values(name) for name in price_columns}
    )
    return (
        offers.per_chain(total_arrays, *price_columns)
        .filter(F.isnotnull(BASKET_TOTAL))
        .select(BASKET, CHAIN_NAME, *price_columns, PRODUCTS_FOUND)
    )


def _select_cheapest_chains(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each basket's cheapest chain and the number of chains that cover it."""
    cheapest_chains = totals.groupBy(BASKET, *keep).agg(
        F.count("*").alias("n_chains"), first_by(BASKET_TOTAL, CHAIN_NAME).alias("won")
    )
    return cheapest_chains.select(
        BASKET, *keep, "n_chains", f"won.{CHAIN_NAME}", f"won.{BASKET_TOTAL}"
    )
