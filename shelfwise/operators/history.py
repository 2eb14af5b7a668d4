"""Price history built from raw daily rows, including late-arriving, resent and corrected records.

Rows are first deduplicated by listing and day, so a listing's window holds at most one row per day
regardless of how many duplicates were sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwise.columns import (
    BANNER_ID,
    CHAIN_NAME,
    EAN,
    FEED_DATE,
    PRODUCTS_FOUND,
    LIST_PRICE,
    LISTING_KEY,
    PROMO_1,
    RETAILER_ID,
    STORE_KEY,
    STORE_ID,
    BASKET_TOTAL,
)
from shelfwise.functions.dates import utc_date, weekday_name
from shelfwise.functions.money import MONEY_TYPE, is_discount, ratio
from shelfwise.operators.compare import rank_chains
from shelfwise.operators.offers import best_prices, filter_by_eans, with_valid_price
from shelfwise.operators.shaping import where_not_null

ARRIVAL = "arrival"

# Sorting by a hash first resolves almost every comparison without reading four long strings.
_LISTING_HASH = "listing_hash"


def listing_rows(history: DataFrame) -> DataFrame:
    """Keep rows with a complete listing key and add ``arrival``, a numeric sort key of receipt time, then row id.

    Ordering by a number rather than a struct lets Spark use hash aggregation and avoid a sort.
    """
    arrival = F.expr(
        f"cast(unix_micros(received_at) AS decimal(18, 0)) * {2**64} + row_id"
    )
    return where_not_null(history, *LISTING_KEY).withColumn(ARRIVAL, arrival)


def latest_per_day(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate ``listing_rows`` by listing and feed date, keeping the latest list price and ``extra_cols``."""
    latest_values = [
        F.max_by(name, ARRIVAL).alias(name) for name in (LIST_PRICE, *extra_cols)
    ]
    return df.groupBy(*LISTING_KEY, FEED_DATE).agg(
        F.max(ARRIVAL).alias(ARRIVAL), *latest_values
    )


def valid_daily_prices(history: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per listing and feed date, provided its list price is positive."""
    return with_listing_hash(
        with_valid_price(latest_per_day(listing_rows(history), extra_cols)).drop(
            ARRIVAL
        )
    )


def with_listing_hash(df: DataFrame) -> DataFrame:
    """Add the listing key hash required by ``listing_window``."""
    return df.withColumn(_LISTING_HASH, F.xxhash64(*LISTING_KEY))


def listing_window() -> WindowSpec:
    """Return a window over ``valid_daily_prices``, partitioned by listing and ordered by feed date."""
    return Window.partitionBy(_LISTING_HASH, *LISTING_KEY).orderBy(FEED_DATE)


def previous_day_price() -> Column:
    """Return the listing's price on the previous calendar day in ``valid_daily_prices``, or null if it has none."""
    window = listing_window()
    return F.when(
        F.lag(FEED_DATE).over(window) == F.date_sub(FEED_DATE, 1),
        F.lag(LIST_PRICE).over(window),
    )


def date_range(history: DataFrame) -> Column:
    """Return the table's minimum and maximum feed dates as a ``struct<first, last>`` scalar subquery."""
    return history.select(
        F.struct(F.min(FEED_DATE).alias("first"), F.max(FEED_DATE).alias("last"))
    ).scalar()


def delivery_gaps(history: DataFrame) -> DataFrame:
    """Report delivery status per retailer and calendar day: ``on_time``, ``late`` (all rows late) or ``missing``."""
    per_store = (
        where_not_null(history, RETAILER_ID)
        .groupBy(*STORE_KEY, FEED_DATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(utc_date(F.col("received_at")) > F.col(FEED_DATE)).alias(
                "n_late_rows"
            ),
            F.min("received_at").alias("received_at"),
        )
    )
    deliveries = per_store.groupBy(
        RETAILER_ID, F.col(FEED_DATE).alias("delivered_on")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late_rows").alias("n_late_rows"),
        F.count_if(F.isnotnull(BANNER_ID) & F.isnotnull(STORE_ID)).alias("n_stores"),
        F.min("received_at").alias("first_received_at"),
    )

    # Fill date gaps: each delivery spans the missing days after it, and the first also spans those before it.
    retailer_window = Window.partitionBy(RETAILER_ID).orderBy("delivered_on")
    spans = deliveries.withColumn("range", date_range(history)).withColumns(
        {
            "since": F.when(
                F.row_number().over(retailer_window) == 1, F.col("range.first")
            ).otherwise(F.col("delivered_on")),
            "until": F.coalesce(
                F.date_sub(F.lead("delivered_on").over(retailer_window), 1),
                "range.last",
            ),
        }
    )
    has_delivery = F.col(FEED_DATE) == F.col("delivered_on")
    status = (
        F.when(~has_delivery, "missing")
        .when(F.col("n_late_rows") == F.col("n_rows"), "late")
        .otherwise("on_time")
    )
    return spans.withColumn(FEED_DATE, F.explode(F.sequence("since", "until"))).select(
        RETAILER_ID,
        FEED_DATE,
        *[
            F.when(has_delivery, F.col(name)).otherwise(0).alias(name)
            for name in ("n_rows", "n_late_rows", "n_stores")
        ],
        F.when(has_delivery, F.col("first_received_at")).alias("first_received_at"),
        status.alias("status"),
    )


def daily_changes(history: DataFrame) -> DataFrame:
    """Count listings added, dropped, raised, lowered and unchanged since the previous day, per retailer and day."""
    current_day = F.col(FEED_DATE)
    next_day = F.date_add(FEED_DATE, 1)
    previous_price = previous_day_price()
    change = (
        F.when(previous_price.isNull(), "added")
        .when(F.col(LIST_PRICE) > previous_price, "raised")
        .when(F.col(LIST_PRICE) < previous_price, "lowered")
        .otherwise("same")
    )
    has_next_day = F.lead(current_day).over(listing_window()).eqNullSafe(next_day)
    changes = valid_daily_prices(history).select(
        RETAILER_ID, FEED_DATE, change.alias("change"), has_next_day.alias("stays")
    )
    events = changes.select(
        RETAILER_ID,
        F.stack(
            F.lit(2),
            current_day,
            "change",
            next_day,
            F.when(~F.col("stays"), "dropped"),
        ).alias(FEED_DATE, "change"),
    )
    change_types = ["added", "dropped", "raised", "lowered", "same"]
    counts = (
        where_not_null(events, "change")
        .groupBy(FEED_DATE, RETAILER_ID)
        .agg(
            *[
                F.count_if(F.col("change") == change_type).alias(f"n_{change_type}")
                for change_type in change_types
            ]
        )
    )
    date_bounds = date_range(history)
    return counts.filter(
        (current_day > date_bounds["first"]) & (current_day <= date_bounds["last"])
    )


def daily_basket_cost(
    history: DataFrame, retailers: DataFrame, eans: Sequence[str]
) -> DataFrame:
    """Rank chains by basket cost per feed date, including each chain's previous total for the complete basket."""
    best_offers = best_prices(
        valid_daily_prices(filter_by_eans(history, eans)),
        retailers,
        by=[FEED_DATE, EAN],
    )
    ranked = rank_chains(best_offers, len(eans), within=[FEED_DATE]).drop(
        PRODUCTS_FOUND
    )
    return ranked.withColumn(
        "previous_total",
        F.lag(BASKET_TOTAL).over(Window.partitionBy(CHAIN_NAME).orderBy(FEED_DATE)),
    )


def chained_price_index(history: DataFrame) -> DataFrame:
    """Compute each retailer's inflation as a chained Jevons index over listings matched on consecutive delivery days."""
    window = listing_window()
    lagged_prices = valid_daily_prices(history).withColumns(
        {
            "seen_on": F.lag(FEED_DATE).over(window),
            "seen_at": F.lag(LIST_PRICE).over(window),
        }
    )
    # Pre-aggregate by date pair so that only a few rows per retailer and day remain.
    per_date_pair = lagged_prices.groupBy(RETAILER_ID, FEED_DATE, "seen_on").agg(
        F.count("*").alias("n"),
        F.avg(F.log(ratio(LIST_PRICE, "seen_at"))).alias("log_link"),
    )
    retailer_window = Window.partitionBy(RETAILER_ID).orderBy(
        F.unix_date(F.col(FEED_DATE))
    )
    previous_delivery = F.max(FEED_DATE).over(
        retailer_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    links = (
        per_date_pair.withColumn("matched", F.col("seen_on") == previous_delivery)
        .groupBy(RETAILER_ID, FEED_DATE)
        .agg(
            F.expr("sum(if(matched, n, 0)) AS n_matched"),
            F.expr("sum(if(matched, log_link, 0)) AS log_link"),
        )
    )
    index = 100 * F.exp(F.sum("log_link").over(retailer_window))
    return links.select(
        RETAILER_ID,
        FEED_DATE,
        "n_matched",
        F.exp("log_link").alias("link"),
        index.alias("price_index"),
    )


def inflated_promotions(history: DataFrame) -> DataFrame:
    """Find promotions that start on the day of a list price increase, with the saving against the previous price."""
    window = listing_window()
    is_promoted = is_discount(F.col(PROMO_1), F.col(LIST_PRICE))
    prices = valid_daily_prices(history, [PROMO_1]).withColumns(
        {
            "previous_price": F.lag(LIST_PRICE).over(window),
            "was_promoted": F.lag(is_promoted).over(window),
        }
    )
    return prices.filter(
        is_promoted
        & ~F.col("was_promoted")
        & (F.col(LIST_PRICE) > F.col("previous_price"))
    ).select(
        *LISTING_KEY,
        FEED_DATE,
        "previous_price",
        LIST_PRICE,
        F.col(PROMO_1).alias("promo_price"),
        (F.col("previous_price") - F.col(PROMO_1))
        .cast(MONEY_TYPE)
        .alias("real_saving"),
    )


def promotion_spells(history: DataFrame) -> DataFrame:
    """Return one row per run of promoted days in a listing's valid prices, with its dates and maximum discount."""
    is_promoted = is_discount(F.col(PROMO_1), F.col(LIST_PRICE))
    # Gaps and islands: days in the same run share a running count of non-promoted days.
    prices = valid_daily_prices(history, [PROMO_1]).withColumn(
        "spell", F.count_if(~is_promoted).over(listing_window())
    )
    return (
        prices.filter(is_promoted)
        .groupBy(_LISTING_HASH, *LISTING_KEY, "spell")
        .agg(
            F.min(FEED_DATE).alias("first_date"),
            F.max(FEED_DATE).alias("last_date"),
            F.count("*").alias("n_days"),
            F.max(1 - ratio(PROMO_1, LIST_PRICE)).alias("deepest_discount"),
        )
        .drop(_LISTING_HASH, "spell")
    )


def repricing_weekdays(history: DataFrame) -> DataFrame:
    """Count price increases and decreases per retailer and weekday, among listings also priced the previous day."""
    price = F.col(LIST_PRICE)
    previous_price = F.col("price_before")
    prices = where_not_null(
        valid_daily_prices(history).withColumn("price_before", previous_day_price()),
        "price_before",
    )
    return prices.groupBy(
        RETAILER_ID, weekday_name(F.col(FEED_DATE)).alias("weekday")
    ).agg(
        F.count("*").alias("n_compared"),
        F.count_if(price > previous_price).alias("n_raised"),
        F.count_if(price < previous_price).alias("n_lowered"),
        F.avg((price != previous_price).cast("int")).alias("change_share"),
    )
