"""Streaming jobs over incoming price rows. Input rows are raw; ``retailers`` is a cleaned, static table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.columns import (
    BEST_PRICE,
    CHAIN_NAME,
    EAN,
    FEED_DATE,
    LIST_PRICE,
    LISTING_KEY,
    PROMO_1,
    RETAILER_ID,
    STORE_KEY,
)
from shelfwise.functions.ids import clean_ids
from shelfwise.operators.compare import compare_basket
from shelfwise.operators.offers import (
    filter_by_eans,
    usable_prices,
    with_chains,
    with_valid_price,
)
from shelfwise.operators.shaping import stack, where_not_null
from shelfwise.plans.ranking import filter_running_minima
from shelfwise.plans.scratch import stage
from shelfwise.sources.warehouse import Transaction, Version
from shelfwise.streaming.sink import build_stream_writer

LATEST_ROWS = "latest_rows"
CHAIN_MINIMUMS = "chain_minimums"
RANKING = "ranking"
LOWEST_PRICES = "lows"
ALERTS = "alerts"

_ARRIVAL_ORDER = ["received_at", "row_id"]
_RETAILER_PRODUCT_KEY = [RETAILER_ID, EAN]


def track_current_prices(rows: DataFrame, output: str) -> DataStreamWriter:
    """Upsert the latest row per listing, by feed date and then arrival order. Query with ``read_current_prices``.

    Withdrawals are stored as tombstones, so an older, late-arriving row cannot restore a listing.
    """
    return build_stream_writer(clean_ids(rows), output, _upsert_latest_rows)


def read_current_prices(version: Version) -> DataFrame:
    """Return the current prices of all listings that have not been withdrawn."""
    latest_rows = _get_latest_rows(version.read(LATEST_ROWS))
    return with_valid_price(latest_rows).select(
        *LISTING_KEY, FEED_DATE, "row_id", LIST_PRICE, PROMO_1
    )


def track_basket_ranking(
    rows: DataFrame, output: str, retailers: DataFrame, eans: Sequence[str]
) -> DataStreamWriter:
    """Rank chains by the current price of one basket, overwriting the ``ranking`` table after every batch."""

    def update_ranking(batch: DataFrame, draft: Transaction) -> None:
        _upsert_latest_rows(batch, draft)
        draft.replace(
            RANKING, compare_basket(read_current_prices(draft), retailers, eans)
        )

    return build_stream_writer(
        filter_by_eans(clean_ids(rows), eans), output, update_ranking
    )


def track_chain_minimums(
    rows: DataFrame, output: str, retailers: DataFrame
) -> DataStreamWriter:
    """Maintain the ``chain_minimums`` table: the lowest price and row count per feed date, chain and barcode."""
    partial_aggregates = with_chains(usable_prices(clean_ids(rows)), retailers).select(
        FEED_DATE,
        CHAIN_NAME,
        EAN,
        F.col(LIST_PRICE).alias(BEST_PRICE),
        F.lit(1).alias("n_rows"),
    )
    return build_stream_writer(
        partial_aggregates,
        output,
        lambda batch, draft: draft.merge(
            CHAIN_MINIMUMS, batch, FEED_DATE, _aggregate_chain_minimums
        ),
    )


def alert_on_new_lows(rows: DataFrame, output: str) -> DataStreamWriter:
    """Append to the ``alerts`` table each row priced below all earlier rows for the same retailer and product.

    Batches must be delivered in arrival order; rows within a batch may be in any order.
    """
    valid_prices = where_not_null(usable_prices(clean_ids(rows)), RETAILER_ID)
    return build_stream_writer(
        valid_prices.select(*_ARRIVAL_ORDER, *_RETAILER_PRODUCT_KEY, LIST_PRICE),
        output,
        _update_price_alerts,
    )


def _upsert_latest_rows(batch: DataFrame, draft: Transaction) -> None:
    draft.accumulate(LATEST_ROWS, where_not_null(batch, *LISTING_KEY), _get_latest_rows)


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct(FEED_DATE, *_ARRIVAL_ORDER, LIST_PRICE, PROMO_1))
    return (
        rows.groupBy(EAN, *STORE_KEY)
        .agg(latest.alias("latest"))
        .select(*LISTING_KEY, "latest.*")
    )


def _aggregate_chain_minimums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(FEED_DATE, CHAIN_NAME, EAN).agg(
        F.min(BEST_PRICE).alias(BEST_PRICE), F.sum("n_rows").alias("n_rows")
    )


def _update_price_alerts(batch: DataFrame, draft: Transaction) -> None:
    # Deduplicate across stores: only the earliest row at a given price can set a new low.
    first_arrivals = batch.groupBy(LIST_PRICE, *_RETAILER_PRODUCT_KEY).agg(
        F.min(F.struct(*_ARRIVAL_ORDER)).alias("first")
    )
    candidates = stage(
        first_arrivals.select(*_RETAILER_PRODUCT_KEY, LIST_PRICE, "first.*")
    )

    # Stored lows have a null arrival time, so they sort before every row in the batch.
    stored_lows = []
    if LOWEST_PRICES in draft.tables:
        stored_lows.append(
            _aggregate_lowest_prices(
                draft.read(LOWEST_PRICES).join(
                    candidates.for_join(), _RETAILER_PRODUCT_KEY, "left_semi"
                )
            )
        )
    running_minima = filter_running_minima(
        stack([candidates.rows, *stored_lows]),
        _RETAILER_PRODUCT_KEY,
        _ARRIVAL_ORDER,
        LIST_PRICE,
    )
    new_lows = stage(where_not_null(running_minima, "row_id")).rows

    alerts = where_not_null(new_lows, "previous_low")
    draft.accumulate(
        ALERTS,
        alerts.select(
            "row_id", "received_at", *_RETAILER_PRODUCT_KEY, LIST_PRICE, "previous_low"
        ),
    )
    draft.accumulate(LOWEST_PRICES, new_lows, _aggregate_lowest_prices)


def _aggregate_lowest_prices(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RETAILER_PRODUCT_KEY).agg(F.min(LIST_PRICE).alias(LIST_PRICE))
