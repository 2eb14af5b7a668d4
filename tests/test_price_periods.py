"""Tests for merging late-arriving and corrected rows into the stored price periods."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE, LISTING_KEY
from shelfwise.operators.price_periods import (
    PRICE_PERIODS,
    merge_price_periods,
    price_periods,
)
from shelfwise.plans.literals import literal_table
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, count_stored_rows, collect_rows
from tests.support.tables import to_decimal


def merge_daily_prices(warehouse: Warehouse, prices: dict[int, int]) -> list[tuple]:
    """Merge one listing's prices, keyed by day in March, and return its periods with dates as days of the month."""
    received_at = datetime(2025, 4, 1, warehouse.current().number, tzinfo=UTC)
    rows = [
        (day, date(2025, 3, day), received_at, "1", "1", "1", "A", to_decimal(price))
        for day, price in prices.items()
    ]
    merged_df = merge_price_periods(
        literal_table(warehouse.spark, rows, SCHEMAS["price_history"]), warehouse
    )
    return sorted(
        (start.day, end and end.day, *rest)
        for start, end, *rest in collect_rows(merged_df.drop(*LISTING_KEY))
    )


def test_corrections_split_merge_and_reopen_periods(spark):
    warehouse = Warehouse(spark)
    assert merge_daily_prices(warehouse, {1: 10, 2: 10, 4: 10, 5: 12}) == [
        (1, 5, 10, None, 3),
        (5, None, 12, 10, 1),
    ]
    split_periods = [
        (1, 3, 10, None, 2),
        (3, 4, 11, 10, 1),
        (4, 5, 10, 11, 1),
        (5, None, 12, 10, 1),
    ]
    assert merge_daily_prices(warehouse, {3: 11}) == split_periods
    assert merge_daily_prices(warehouse, {}) == split_periods
    assert merge_daily_prices(warehouse, {3: 10}) == [
        (1, 5, 10, None, 4),
        (5, None, 12, 10, 1),
    ]
    assert merge_daily_prices(warehouse, {5: 0}) == [(1, None, 10, None, 4)]


def test_periods_closed_before_batch_are_not_rewritten(spark):
    warehouse = Warehouse(spark)
    merge_daily_prices(warehouse, {1: 10, 2: 11, 3: 11})
    n_rows_before = count_stored_rows(warehouse, PRICE_PERIODS)
    assert merge_daily_prices(warehouse, {4: 11, 5: 9}) == [
        (1, 2, 10, None, 1),
        (2, 5, 11, 10, 3),
        (5, None, 9, 11, 1),
    ]
    assert count_stored_rows(warehouse, PRICE_PERIODS) - n_rows_before == 2


def test_backfilling_earliest_date_does_not_rewrite_other_listings(spark, awkward_dir):
    warehouse = Warehouse(spark)
    merge_price_periods(TableReader(spark, awkward_dir).history(), warehouse)
    n_rows_before = count_stored_rows(warehouse, PRICE_PERIODS)
    row = (
        0,
        date(2025, 3, 1),
        datetime(2025, 4, 1, tzinfo=UTC),
        "1",
        "1",
        "1",
        "A",
        to_decimal(10),
    )
    assert (
        merge_price_periods(
            literal_table(spark, [row], SCHEMAS["price_history"]), warehouse
        ).count()
        == n_rows_before + 1
    )
    assert count_stored_rows(warehouse, PRICE_PERIODS) == n_rows_before + 1


def test_out_of_order_merges_match_full_rebuild(spark, awkward_dir):
    history_df = TableReader(spark, awkward_dir).history()
    warehouse = Warehouse(spark)
    is_late = F.col("row_id") % 3 == 0
    is_recent = F.col(FEED_DATE) > date(2025, 3, 20)
    for batch_filter in (
        ~is_late,
        is_late & ~is_recent,
        is_late & is_recent,
        F.col(FEED_DATE) == date(2025, 3, 23),
    ):
        merged_df = merge_price_periods(history_df.filter(batch_filter), warehouse)
    assert_same_rows(merged_df, collect_rows(price_periods(history_df)))
