"""SCD Type 2 price history: one row for each period in which a listing's price was unchanged.

A period runs from ``valid_from`` until ``valid_to``, the start of the next period, which is null for
the current one. Days without a valid price do not close a period and are excluded from ``n_days``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE, LIST_PRICE, LISTING_KEY, STORE_KEY
from shelfwise.functions.money import MONEY_TYPE
from shelfwise.operators.history import (
    latest_per_day,
    listing_window,
    listing_rows,
    with_listing_hash,
)
from shelfwise.operators.offers import with_valid_price
from shelfwise.operators.shaping import stack, where_not_null
from shelfwise.plans.scratch import stage_lookup_table
from shelfwise.sources.warehouse import Transaction, StoredTable, Version, Warehouse

LISTING_DAYS = "listing_days"
PRICE_PERIODS = "price_periods"

_PERIOD = [*LISTING_KEY, "valid_from"]
_DETAILS = ["valid_to", LIST_PRICE, "previous_price", "n_days"]


def price_periods(history: DataFrame) -> DataFrame:
    """Build all price periods from the full history."""
    return _runs(_to_daily_segments(listing_rows(history)))


def stale_shares(periods: DataFrame, min_days: int) -> DataFrame:
    """Return each store's count and share of listings reported at their current price on at least ``min_days`` days.

    When other prices are rising, a high share suggests that the store is resending an old price list.
    """
    is_stale = F.col("n_days") >= min_days
    return (
        periods.filter(F.isnull("valid_to"))
        .groupBy(*STORE_KEY)
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(is_stale).alias("n_stale"),
            F.avg(is_stale.cast("int")).alias("stale_share"),
        )
    )


def merge_price_periods(new_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally merge a batch into the warehouse's ``price_periods`` and return the ``stored_periods``.

    A late-arriving or corrected row can split, merge or reopen periods, and the daily rows cannot be
    recovered from the periods alone, so the warehouse also stores each batch's latest row per listing
    and day. A merge rebuilds only the listings in its batch, from the batch's earliest feed date on,
    and writes only the changed periods. A deleted period is written as a tombstone with null details.
    """
    txn = warehouse.draft()
    existing_days = txn.tables.get(LISTING_DAYS)
    appended_days = txn.append(
        LISTING_DAYS, latest_per_day(listing_rows(new_rows)), partition_by=FEED_DATE
    )
    changes = (
        _compute_period_changes(txn, existing_days, appended_days)
        if existing_days
        else _runs(_to_daily_segments(warehouse.read(appended_days)))
    )
    txn.accumulate(
        PRICE_PERIODS,
        changes.withColumn("merge_no", F.lit(txn.number)),
        _latest_periods,
    )
    return stored_periods(txn.publish())


def stored_periods(version: Version) -> DataFrame:
    """Read the price periods of a warehouse version, excluding superseded and deleted records."""
    return _active_periods(version.read(PRICE_PERIODS))


def _latest_periods(rows: DataFrame) -> DataFrame:
    latest_values = [F.max_by(name, "merge_no").alias(name) for name in _DETAILS]
    return rows.groupBy(*_PERIOD).agg(
        *latest_values, F.max("merge_no").alias("merge_no")
    )


def _active_periods(rows: DataFrame) -> DataFrame:
    return where_not_null(_latest_periods(rows), "n_days").drop("merge_no")


def _compute_period_changes(
    txn: Transaction, existing_days: StoredTable, appended_days: StoredTable
) -> DataFrame:
    """Return the periods to insert, update or delete as a result of the appended days."""
    start_date = min(
        map(date.fromisoformat, appended_days.partitions()), default=date.max
    )
    affected_partitions = [
        day
        for day in existing_days.partitions()
        if date.fromisoformat(day) >= start_date
    ]
    new_days = txn.warehouse.read(appended_days)
    affected_listings = stage_lookup_table(new_days.select(*LISTING_KEY).distinct())
    old_days = txn.warehouse.read(existing_days.only(affected_partitions)).join(
        affected_listings, LISTING_KEY, "left_semi"
    )
    old_periods = _active_periods(
        txn.read(PRICE_PERIODS).join(affected_listings, LISTING_KEY, "left_semi")
    )
    affected_periods = old_periods.filter(
        F.isnull("valid_to") | (F.col("valid_to") >= start_date)
    )

    segments = [
        _to_daily_segments(stack([old_days, new_days])),
        _leading_segments(affected_periods, _to_daily_segments(old_days), start_date),
    ]
    rebuilt_periods = _runs(stack(segments)).select(
        *_PERIOD, F.struct(*_DETAILS).alias("new")
    )
    joined = rebuilt_periods.join(
        affected_periods.select(*_PERIOD, F.struct(*_DETAILS).alias("old")),
        _PERIOD,
        "full",
    )
    return joined.filter("new IS DISTINCT FROM old").select(*_PERIOD, "new.*")


def _to_daily_segments(rows: DataFrame) -> DataFrame:
    """Convert each valid daily price to a one-day segment with a start date, price and day count."""
    return with_valid_price(latest_per_day(rows)).selectExpr(
        *LISTING_KEY,
        FEED_DATE,
        LIST_PRICE,
        f"cast(NULL AS {MONEY_TYPE}) AS previous_price",
        "1L AS n_days",
    )


def _leading_segments(
    affected_periods: DataFrame, recent_segments: DataFrame, start_date: date
) -> DataFrame:
    """Return, per listing, the segment before ``start_date`` of the one affected period that began earlier.

    The affected periods cover that segment's days plus all valid days from ``start_date`` on, so
    subtracting the latter gives its length.
    """
    began_earlier = F.col("valid_from") < start_date
    negated_counts = recent_segments.select(
        *LISTING_KEY, (-F.col("n_days")).alias("n_days")
    )
    column_aliases = {
        "valid_from": FEED_DATE,
        LIST_PRICE: LIST_PRICE,
        "previous_price": "previous_price",
    }
    leading_period_aggs = [
        F.max(F.when(began_earlier, F.col(name))).alias(alias)
        for name, alias in column_aliases.items()
    ]
    segments = (
        stack([affected_periods, negated_counts])
        .groupBy(*LISTING_KEY)
        .agg(*leading_period_aggs, F.sum("n_days").alias("n_days"))
    )
    return where_not_null(segments, FEED_DATE)


def _runs(segments: DataFrame) -> DataFrame:
    """Collapse each listing's consecutive segments with the same price into periods (gaps and islands)."""
    window = listing_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = with_listing_hash(segments).withColumns(
        {
            "price_before": F.coalesce(
                F.lag(LIST_PRICE).over(window), "previous_price"
            ),
            "days_before": F.sum("n_days").over(window) - F.col("n_days"),
            "days_in_all": F.sum("n_days").over(unbounded_window),
        }
    )
    period_starts = windowed.filter(
        ~F.col("price_before").eqNullSafe(F.col(LIST_PRICE))
    )
    days_before_next = F.coalesce(F.lead("days_before").over(window), "days_in_all")
    return period_starts.select(
        *LISTING_KEY,
        F.col(FEED_DATE).alias("valid_from"),
        F.lead(FEED_DATE).over(window).alias("valid_to"),
        LIST_PRICE,
        F.col("price_before").alias("previous_price"),
        (days_before_next - F.col("days_before")).alias("n_days"),
    )
