"""Streaming jobs over shopper activity: basket requests and searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.columns import CHAIN_NAME, POSITION, BASKET_TOTAL
from shelfwise.functions.dates import utc_date
from shelfwise.operators.baskets import BASKET, best_offers, quote_baskets
from shelfwise.operators.search_log import SEARCH_TEXT, with_search_text
from shelfwise.plans.ranking import top_n_per_group
from shelfwise.plans.scratch import stage
from shelfwise.sources.warehouse import Transaction
from shelfwise.streaming.sink import build_stream_writer

QUOTES = "quotes"
SEARCH_COUNTS = "search_counts"
TOP_SEARCHES = "top_searches"

REQUEST_DATE = "request_date"
SEARCH_DATE = "search_date"


def quote_requests(
    requests: DataFrame, output: str, prices: DataFrame, retailers: DataFrame
) -> DataStreamWriter:
    """Append one quote per basket to the ``quotes`` table. Each chain's best prices are precomputed once.

    A retry has the same ``created_at`` as the original request, so deduplication reads only that date's partition.
    """
    best_prices = best_offers(prices, retailers)

    def append_quotes(batch: DataFrame, draft: Transaction) -> None:
        staged_requests = stage(batch.distinct(), dates=F.collect_set(REQUEST_DATE))
        new_requests = staged_requests.rows
        if QUOTES in draft.tables:
            new_requests = new_requests.join(
                draft.read(QUOTES, staged_requests.figures["dates"]),
                BASKET,
                "left_anti",
            )
        quotes = quote_baskets(new_requests, best_prices).select(
            BASKET, "status", "n_chains", CHAIN_NAME, BASKET_TOTAL, REQUEST_DATE
        )
        draft.append(QUOTES, quotes, partition_by=REQUEST_DATE)

    requests_with_date = requests.select(
        BASKET, utc_date(F.col("created_at")).alias(REQUEST_DATE), "eans"
    )
    return build_stream_writer(requests_with_date, output, append_quotes)


def track_top_searches(
    searches: DataFrame, output: str, count: int = 10
) -> DataStreamWriter:
    """Maintain the ``top_searches`` table: the most frequent searches per UTC date, updated as late data arrives."""

    def update_top_searches(batch: DataFrame, draft: Transaction) -> None:
        affected_dates = draft.merge(
            SEARCH_COUNTS, batch, SEARCH_DATE, _sum_search_counts
        )
        top_searches = top_n_per_group(
            draft.read(SEARCH_COUNTS, affected_dates),
            [SEARCH_DATE],
            [F.desc("n_searches"), SEARCH_TEXT],
            count,
        )
        ranking = top_searches.select(SEARCH_DATE, POSITION, SEARCH_TEXT, "n_searches")
        draft.append(
            TOP_SEARCHES, ranking, partition_by=SEARCH_DATE, replacing=affected_dates
        )

    partial_counts = with_search_text(searches).select(
        utc_date(F.col("searched_at")).alias(SEARCH_DATE),
        SEARCH_TEXT,
        F.lit(1).alias("n_searches"),
    )
    return build_stream_writer(partial_counts, output, update_top_searches)


def _sum_search_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(SEARCH_DATE, SEARCH_TEXT).agg(
        F.sum("n_searches").alias("n_searches")
    )
