"""What changes on the shelves besides a price: products that run out, packs that shrink, and who moves first.

All of it starts from ``history.counted_days``, so a listing's window holds at most one row per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import (
    DESCRIPTION,
    EAN,
    FEED_DATE,
    LIST_PRICE,
    LISTING_KEY,
    RETAILER_ID,
    STORE_KEY,
)
from shelfwise.functions.pack_sizes import (
    quantity_sort_key,
    extract_last_size,
    parse_size,
)
from shelfwise.operators.history import (
    valid_daily_prices,
    listing_window,
    previous_day_price,
)
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.scratch import stage_lookup_table, stage


def stockout_spells(history: DataFrame) -> DataFrame:
    """Each run of a store's reporting dates on which a listing that it had before has no price.

    Dates on which the store sent nothing neither count nor end a run. ``back_on`` and ``price_after``
    are null while the listing has not returned.
    """
    window = listing_window()
    following = {
        "back_on": F.lead(FEED_DATE).over(window),
        "price_after": F.lead(LIST_PRICE).over(window),
    }
    days = stage(
        valid_daily_prices(history)
        .withColumns(following)
        .select(*LISTING_KEY, FEED_DATE, LIST_PRICE, *following)
    ).rows
    calendars = days.groupBy(*STORE_KEY).agg(F.collect_set(FEED_DATE).alias("reported"))

    before_gap = days.filter(~F.col("back_on").eqNullSafe(F.date_add(FEED_DATE, 1)))
    missed = F.expr(
        f"filter(reported, day -> day > {FEED_DATE} AND (back_on IS NULL OR day < back_on))"
    )
    spells = (
        before_gap.join(stage_lookup_table(calendars), STORE_KEY)
        .withColumn("missed", missed)
        .filter(F.size("missed") > 0)
    )
    return spells.select(
        *LISTING_KEY,
        F.array_min("missed").alias("out_from"),
        F.size("missed").cast("bigint").alias("n_days"),
        F.col(LIST_PRICE).alias("price_before"),
        *following,
    )


def shrinking_packs(history: DataFrame) -> DataFrame:
    """The days on which a listing's pack is smaller than on its previous day with a pack size, at the same price."""
    # As a generator's output the size is searched for once, and not again by each expression that uses it.
    size = F.explode(F.array_compact(F.array(extract_last_size(F.col(DESCRIPTION)))))
    sized = (
        valid_daily_prices(history, [DESCRIPTION])
        .withColumn("size", size)
        .withColumn("pack", parse_size(F.col("size")))
    )
    day = F.struct(
        FEED_DATE,
        LIST_PRICE,
        "pack.measure",
        "pack.quantity",
        quantity_sort_key(F.col("size")).alias("exact"),
    )
    packs = (
        where_not_null(sized, "pack")
        .withColumn("now", day)
        .withColumn("was", F.lag("now").over(listing_window()))
    )
    shrunk = packs.filter(
        f"now.{LIST_PRICE} = was.{LIST_PRICE} AND now.measure = was.measure AND now.exact < was.exact"
    )
    return shrunk.selectExpr(
        *LISTING_KEY,
        FEED_DATE,
        f"was.{FEED_DATE} AS previous_date",
        "now.measure",
        "was.quantity AS previous_quantity",
        "now.quantity",
        LIST_PRICE,
        "was.quantity / now.quantity - 1 AS unit_price_rise",
    )


def price_leadership(history: DataFrame, max_lag: int = 3) -> DataFrame:
    """Per leader, follower and direction: the leader's moves on shared products, and how many were followed.

    A retailer moves a product when over half of its listings that count on that day and the day before
    go one way. A move is followed if the other retailer makes it one to ``max_lag`` days later. Stores
    are reduced to retailers first, so a product brings only a few rows to the join.
    """
    days = valid_daily_prices(history).withColumn(
        "change", F.signum(F.col(LIST_PRICE) - previous_day_price())
    )
    n_compared = F.count("change")
    direction = F.when(2 * F.count_if(days.change > 0) > n_compared, "up")
    direction = direction.when(2 * F.count_if(days.change < 0) > n_compared, "down")
    daily = days.groupBy(RETAILER_ID, EAN, FEED_DATE).agg(direction.alias("direction"))
    move = F.when(F.isnotnull("direction"), F.struct(FEED_DATE, "direction"))
    sellers = stage(
        daily.groupBy(RETAILER_ID, EAN).agg(F.collect_list(move).alias("moves"))
    )

    leads = sellers.rows.select(
        F.col(RETAILER_ID).alias("leader"), EAN, F.inline("moves")
    )
    met = leads.join(
        sellers.for_join().withColumnRenamed(RETAILER_ID, "follower"), EAN
    ).filter("leader != follower")
    alike = F.filter("moves", lambda move: move["direction"] == F.col("direction"))
    lags = F.transform(alike, lambda move: F.datediff(move[FEED_DATE], FEED_DATE))
    answered = met.withColumn(
        "lag", F.array_min(F.filter(lags, lambda lag: lag.between(1, max_lag)))
    )
    return answered.groupBy("leader", "follower", "direction").agg(
        F.count("*").alias("n_moves"),
        F.count("lag").alias("n_followed"),
        F.avg("lag").alias("mean_lag"),
    )
