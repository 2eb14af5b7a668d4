"""Streaming jobs that replay the stored logs. Each is stopped midway and restarted from its checkpoint."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwise.columns import FEED_DATE, PRODUCTS_FOUND
from shelfwise.operators import loads
from shelfwise.queries import defaults
from shelfwise.sources.tables import TableReader
from shelfwise.streaming import archives, prices, shoppers
from shelfwise.streaming.replay import replay


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest archives as they land, and return the stored row counts per archive."""
    published = replay(
        TableReader(spark, data_dir).archives(),
        "landed_at",
        archives.ingest_archives,
        output,
    )
    ledger = published.read(loads.LEDGER).select("archive_id", FEED_DATE, "accepted")
    return loads.with_stored_counts(ledger, published, ["archive_id"])


def stream_current_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each listing's current price, handling late-arriving rows and corrections."""
    price_history = TableReader(spark, data_dir).raw("price_history")
    return prices.read_current_prices(
        replay(price_history, "received_at", prices.track_current_prices, output)
    )


def stream_daily_chain_minimum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the minimum price per chain, product and feed date as rows arrive."""
    tables = TableReader(spark, data_dir)
    job = partial(prices.track_chain_minimums, retailers=tables.retailers())
    return replay(tables.raw("price_history"), "received_at", job, output).read(
        prices.CHAIN_MINIMUMS
    )


def stream_basket_ranking(
    spark: SparkSession,
    data_dir: str,
    eans: Sequence[str] = defaults.DEFAULT_BASKET,
    output: str | None = None,
) -> DataFrame:
    """Maintain the chain ranking for one basket as prices change or are withdrawn."""
    tables = TableReader(spark, data_dir)
    job = partial(prices.track_basket_ranking, retailers=tables.retailers(), eans=eans)
    return (
        replay(tables.raw("price_history"), "received_at", job, output)
        .read(prices.RANKING)
        .drop(PRODUCTS_FOUND)
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a retailer reports its lowest price to date for a product."""
    price_history = TableReader(spark, data_dir).raw("price_history")
    return replay(price_history, "received_at", prices.alert_on_new_lows, output).read(
        prices.ALERTS
    )


def stream_basket_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one quote per basket request, with its cheapest chain or the reason no chain qualifies."""
    tables = TableReader(spark, data_dir)
    job = partial(
        shoppers.quote_requests, prices=tables.prices(), retailers=tables.retailers()
    )
    return (
        replay(tables.baskets(), "created_at", job, output)
        .read(shoppers.QUOTES)
        .drop(shoppers.REQUEST_DATE)
    )


def stream_top_searches(
    spark: SparkSession, data_dir: str, count: int = 10, output: str | None = None
) -> DataFrame:
    """Maintain each day's most frequent search phrases as searches are logged."""
    job = partial(shoppers.track_top_searches, count=count)
    return replay(
        TableReader(spark, data_dir).searches(), "search_id", job, output
    ).read(shoppers.TOP_SEARCHES)
