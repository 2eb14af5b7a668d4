"""Data quality gate that quarantines truncated or incorrectly scaled deliveries before they are served.

A delivery is a retailer's valid listings for one feed date, and is compared with that retailer's last
published delivery. It is marked ``shrunk`` if it has fewer than half as many listings, and ``price_jump``
if more than half of the shared listings have at least doubled or halved in price. A persistent change is
treated as real, so the checks are skipped once the last published delivery is more than three weeks old.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE, LIST_PRICE, LISTING_KEY, RETAILER_ID
from shelfwise.functions.money import MONEY_SUM_TYPE
from shelfwise.operators.history import (
    valid_daily_prices,
    listing_window,
    with_listing_hash,
)
from shelfwise.plans.scratch import stage_lookup_table, scratch_scope, stage
from shelfwise.sources.warehouse import Version, Warehouse

DELIVERIES = "deliveries"
PUBLISHED_PRICES = "published_prices"
QUARANTINE = "quarantine"

PUBLISHED = "published"
MAX_DAYS_HELD = 21

_PRICE_ROW = [*LISTING_KEY, FEED_DATE, LIST_PRICE]
_VERDICT_SCHEMA = f"struct<{FEED_DATE} date, n_listings bigint, verdict string, served_date date, served_listings bigint>"


def apply_deliveries(history: DataFrame, warehouse: Warehouse) -> Version:
    """Validate the feed dates after the warehouse's high-water mark. A date is never re-evaluated.

    Appends each retailer's verdict per date to ``deliveries``, the rows that passed to
    ``published_prices`` and the rows that failed to ``quarantine``.
    """
    draft = warehouse.draft()
    high_water_mark = draft.notes.get("judged_through")
    is_new = (
        F.col(FEED_DATE) > date.fromisoformat(high_water_mark)
        if high_water_mark
        else F.lit(True)
    )
    dates = sorted(
        day for (day,) in history.filter(is_new).select(FEED_DATE).distinct().collect()
    )
    if draft.tables and not dates:
        return warehouse.current()

    with scratch_scope(warehouse.spark):
        new_prices = stage(
            valid_daily_prices(history.filter(is_new)).select(_PRICE_ROW)
        ).rows
        prices_to_compare = (
            new_prices.unionByName(served_prices(draft)) if draft.tables else new_prices
        )
        appended = draft.append(
            DELIVERIES, _compute_verdicts(prices_to_compare, dates).filter(is_new)
        )
        verdicts = stage_lookup_table(
            warehouse.read(appended).select(RETAILER_ID, FEED_DATE, "verdict")
        )
        evaluated = new_prices.join(verdicts, [RETAILER_ID, FEED_DATE])
        passed = F.col("verdict") == PUBLISHED
        draft.append(
            PUBLISHED_PRICES,
            evaluated.filter(passed).select(_PRICE_ROW),
            partition_by=FEED_DATE,
        )
        draft.append(
            QUARANTINE,
            evaluated.filter(~passed).select(*_PRICE_ROW, "verdict"),
            partition_by=FEED_DATE,
        )
    return draft.publish(judged_through=dates[-1].isoformat() if dates else None)


def served_prices(version: Version) -> DataFrame:
    """Return each retailer's last published delivery, reading only the date partitions being served."""
    latest = (
        version.read(DELIVERIES)
        .groupBy(RETAILER_ID)
        .agg(F.max("served_date").alias(FEED_DATE))
    )
    dates = [day for (day,) in latest.select(FEED_DATE).distinct().collect()]
    return (
        version.read(PUBLISHED_PRICES, dates)
        .join(latest, [RETAILER_ID, FEED_DATE], "left_semi")
        .select(_PRICE_ROW)
    )


def summarize_deliveries(version: Version) -> DataFrame:
    """Return every verdict with the date, row count and sum of the stored prices served after it."""
    by_delivery = version.read(PUBLISHED_PRICES).groupBy(
        RETAILER_ID, F.col(FEED_DATE).alias("served_date")
    )
    totals = by_delivery.agg(
        F.count("*").alias("served_rows"),
        F.sum(LIST_PRICE).cast(MONEY_SUM_TYPE).alias("served_sum"),
    )
    verdicts = version.read(DELIVERIES)
    return verdicts.join(totals, [RETAILER_ID, "served_date"]).select(
        *verdicts.columns, "served_rows", "served_sum"
    )


def _compute_verdicts(prices: DataFrame, dates: list[date]) -> DataFrame:
    """Compute verdicts in date order. Each depends on the previous one, so all possible baselines are compared first."""
    listing_counts = prices.groupBy(RETAILER_ID, FEED_DATE).agg(
        F.count("*").alias("n_listings")
    )
    metrics = listing_counts.join(
        _detect_price_jumps(prices), [RETAILER_ID, FEED_DATE], "left"
    )
    entry = F.struct(FEED_DATE, F.struct("n_listings", "jumps_from"))
    retailers = metrics.groupBy(RETAILER_ID).agg(
        F.map_from_entries(F.collect_list(entry)).alias("sent")
    )

    first_date = F.array_min(F.map_keys("sent"))
    feed_dates = F.array_prepend(
        F.filter(F.lit(dates).cast("array<date>"), lambda day: day > first_date),
        first_date,
    )
    verdicts = F.aggregate(
        feed_dates, F.array().cast(f"array<{_VERDICT_SCHEMA}>"), _append_next_verdict
    )
    return retailers.select(RETAILER_ID, F.inline(verdicts)).drop("served_listings")


def _append_next_verdict(so_far: Column, day: Column) -> Column:
    previous = F.try_element_at(so_far, F.lit(-1))
    delivery = F.col("sent")[day]
    n_listings = F.zeroifnull(delivery["n_listings"])
    verdict = (
        F.when(n_listings == 0, "missing")
        .when(
            previous.isNull()
            | (F.datediff(day, previous["served_date"]) > MAX_DAYS_HELD),
            PUBLISHED,
        )
        .when(2 * n_listings < previous["served_listings"], "shrunk")
        .when(
            F.array_contains(delivery["jumps_from"], previous["served_date"]),
            "price_jump",
        )
        .otherwise(PUBLISHED)
    )
    updates = {"served_date": day, "served_listings": n_listings}
    served_fields = [
        F.when(verdict == PUBLISHED, value).otherwise(previous[name])
        for name, value in updates.items()
    ]
    return F.array_append(
        so_far, F.struct(day, n_listings, verdict, *served_fields).cast(_VERDICT_SCHEMA)
    )


def _detect_price_jumps(prices: DataFrame) -> DataFrame:
    """Compute ``jumps_from`` per delivery: the recent delivery dates relative to which it is a price jump."""
    lookback_window = (
        listing_window()
        .orderBy(F.unix_date(FEED_DATE))
        .rangeBetween(-MAX_DAYS_HELD, -1)
    )
    prior_prices = F.collect_list(F.struct(FEED_DATE, LIST_PRICE)).over(lookback_window)
    with_prior_prices = with_listing_hash(prices).withColumn("earlier", prior_prices)
    pairs = with_prior_prices.select(
        RETAILER_ID, FEED_DATE, LIST_PRICE, F.inline("earlier").alias("since", "was")
    )
    is_jump = F.expr(f"{LIST_PRICE} >= 2 * was OR 2 * {LIST_PRICE} <= was")
    flagged = pairs.groupBy(RETAILER_ID, FEED_DATE, "since").agg(
        (2 * F.count_if(is_jump) > F.count("*")).alias("is_jump")
    )
    return (
        flagged.filter("is_jump")
        .groupBy(RETAILER_ID, FEED_DATE)
        .agg(F.collect_list("since").alias("jumps_from"))
    )
