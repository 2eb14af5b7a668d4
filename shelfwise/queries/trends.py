"""Trend analysis over the daily price history."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE
from shelfwise.models import price_changes
from shelfwise.operators import gate, history, price_periods, shelf_changes
from shelfwise.queries import defaults
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each retailer's daily price delivery was on time, late or missing."""
    return history.delivery_gaps(TableReader(spark, data_dir).history())


def daily_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, dropped and unchanged listings, and price increases and decreases, per retailer and day."""
    return history.daily_changes(TableReader(spark, data_dir).history())


def daily_basket_cost(
    spark: SparkSession, data_dir: str, eans: Sequence[str] = defaults.DEFAULT_BASKET
) -> DataFrame:
    """Compute daily totals and chain rankings for one basket."""
    tables = TableReader(spark, data_dir)
    return history.daily_basket_cost(tables.history(eans), tables.retailers(), eans)


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each retailer's inflation with a daily chained index that starts at 100."""
    return history.chained_price_index(TableReader(spark, data_dir).history())


def inflated_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions whose start coincides with a list price increase."""
    return history.inflated_promotions(TableReader(spark, data_dir).history())


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each listing's promotion periods with their duration and discount depth."""
    return history.promotion_spells(TableReader(spark, data_dir).history())


def repricing_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each retailer's price changes by weekday, indicating when a snapshot goes stale fastest."""
    return history.repricing_weekdays(TableReader(spark, data_dir).history())


def stale_price_lists(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Find stores with stale prices, which make them look cheaper than they are."""
    return price_periods.stale_shares(
        price_periods.price_periods(TableReader(spark, data_dir).history()), min_days
    )


def price_validity_intervals(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = defaults.LOG_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Build the price periods table from rows received before ``first_run_at``, then merge in the remaining rows."""
    price_history = TableReader(spark, data_dir).history()
    warehouse = Warehouse(spark, output)
    before_cutoff = F.col("received_at") < first_run_at
    price_periods.merge_price_periods(price_history.filter(before_cutoff), warehouse)
    return price_periods.merge_price_periods(
        price_history.filter(~before_cutoff), warehouse
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stockout periods, when a store kept reporting but had no price for a product it previously sold."""
    return shelf_changes.stockout_spells(TableReader(spark, data_dir).history())


def price_leadership(spark: SparkSession, data_dir: str, max_lag: int = 3) -> DataFrame:
    """For each pair of retailers, report how often and with what lag one follows the other's price changes."""
    return shelf_changes.price_leadership(
        TableReader(spark, data_dir).history(), max_lag
    )


def shrinking_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shrinkflation: pack sizes that decreased without a price reduction."""
    return shelf_changes.shrinking_packs(TableReader(spark, data_dir).listing_history())


def delivery_gate(
    spark: SparkSession,
    data_dir: str,
    first_run_before: date = defaults.LISTING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Publish each retailer's deliveries unless they appear truncated or mis-scaled; summarise the served data."""
    listing_history = TableReader(spark, data_dir).listing_history()
    warehouse = Warehouse(spark, output)
    gate.apply_deliveries(
        listing_history.filter(F.col(FEED_DATE) < first_run_before), warehouse
    )
    return gate.summarize_deliveries(gate.apply_deliveries(listing_history, warehouse))


def price_change_forecast(
    spark: SparkSession, data_dir: str, test_days: int = 7
) -> DataFrame:
    """Predict each listing's price change probability for the last ``test_days`` days, training on earlier days."""
    return price_changes.forecast_changes(
        TableReader(spark, data_dir).history(), test_days
    )
