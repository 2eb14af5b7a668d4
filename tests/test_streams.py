"""Tests for streaming jobs restarted after each input batch: late data, retries and crashes between batches."""

from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.columns import BEST_PRICE, CHAIN_NAME, EAN, LIST_PRICE, BASKET_TOTAL
from shelfwise.operators.loads import LEDGER
from shelfwise.operators.screening import FINDINGS
from shelfwise.plans.literals import literal_table
from shelfwise.queries.sql import load_statement
from shelfwise.sources.landing import stream_landing_archives
from shelfwise.sources.schemas import PRICES, SCHEMAS
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming import archives, prices, shoppers
from shelfwise.streaming.replay import replay
from tests.support.results import (
    assert_matches_sql,
    assert_same_rows,
    count_stored_rows,
    collect_rows,
)
from tests.support.small_feed import (
    MONDAY,
    archive,
    bundle,
    write_landing_files,
    make_prices_df,
    make_retailers_df,
)


def noon(day: int) -> datetime:
    return datetime(2025, 3, day, 12, tzinfo=UTC)


def make_price_row(
    row_id: int, day: int, price: int, ean: str = "A", retailer: str = "1"
) -> tuple:
    return (
        row_id,
        date(2025, 3, day),
        noon(10),
        retailer,
        "1",
        "1",
        ean,
        Decimal(price),
        None,
    )


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a helper that appends source rows, runs a job on all available data and returns the published version."""
    landing_dir = str(tmp_path / "landing")

    def run(table, job, *rows):
        literal_table(spark, rows, SCHEMAS[table]).write.mode("append").parquet(
            landing_dir
        )
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(landing_dir)
        job(stream_df, output).trigger(availableNow=True).start().awaitTermination()
        return Warehouse(spark, output).current()

    return run


def test_late_row_does_not_overwrite_newer_price_or_restore_deleted_listing(deliver):
    run_batch = partial(deliver, "price_history", prices.track_current_prices)
    run_batch(
        make_price_row(1, day=5, price=10), make_price_row(2, day=5, price=0, ean="B")
    )
    version = run_batch(
        make_price_row(3, day=4, price=8), make_price_row(4, day=4, price=7, ean="B")
    )
    assert collect_rows(
        prices.read_current_prices(version).select(EAN, LIST_PRICE)
    ) == [("A", 10)]


def test_ranking_is_published_after_every_batch(spark, deliver):
    job = partial(
        prices.track_basket_ranking, retailers=make_retailers_df(spark), eans=["A"]
    )

    def run_ranking_batch(*rows):
        return collect_rows(
            deliver("price_history", job, *rows)
            .read(prices.RANKING)
            .select(CHAIN_NAME, BASKET_TOTAL)
        )

    assert run_ranking_batch(
        make_price_row(1, 1, 10), make_price_row(2, 1, 12, retailer="2")
    ) == [("Alfa", 10), ("Beta", 12)]
    assert run_ranking_batch(make_price_row(3, 2, 15)) == [("Beta", 12), ("Alfa", 15)]
    assert run_ranking_batch(make_price_row(4, 2, -1, retailer="2")) == [("Alfa", 15)]


def test_lowest_price_state_persists_across_restarts(deliver):
    run_batch = partial(deliver, "price_history", prices.alert_on_new_lows)
    run_batch(make_price_row(1, 1, 10), make_price_row(2, 1, 8))
    version = run_batch(
        make_price_row(3, 2, 9),
        make_price_row(4, 2, 8),
        make_price_row(5, 2, 7),
        make_price_row(6, 2, 1, retailer="2"),
    )
    assert sorted(
        collect_rows(version.read(prices.ALERTS).select("row_id", "previous_low"))
    ) == [(2, 10), (5, 8)]


@pytest.mark.parametrize("dies_after_publishing", [False, True])
def test_retried_batch_is_counted_exactly_once(
    spark, deliver, monkeypatch, dies_after_publishing
):
    run_batch = partial(
        deliver,
        "price_history",
        partial(prices.track_chain_minimums, retailers=make_retailers_df(spark)),
    )
    original_write_marker = Warehouse.write_marker

    def simulate_crash(warehouse, version):
        if dies_after_publishing:
            original_write_marker(warehouse, version)
        raise OSError("the machine is gone")

    run_batch(make_price_row(1, 1, 10))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(Warehouse, "write_marker", simulate_crash)
        run_batch(make_price_row(2, 1, 8))
    version = run_batch(make_price_row(3, 1, 9))
    assert collect_rows(
        version.read(prices.CHAIN_MINIMUMS).select(BEST_PRICE, "n_rows")
    ) == [(8, 3)]


def test_retried_requests_are_deduplicated(spark, deliver):
    job = partial(
        shoppers.quote_requests,
        prices=make_prices_df(spark),
        retailers=make_retailers_df(spark),
    )
    request = (1, noon(1), ["A", "B"])
    deliver("baskets", job, request, request, (2, noon(2), None))
    version = deliver(
        "baskets", job, request, (3, noon(1), ["A", "A"]), (4, noon(3), ["D"])
    )
    expected = [
        (1, "quoted", "Beta"),
        (2, "empty", None),
        (3, "invalid", None),
        (4, "uncovered", None),
    ]
    assert_same_rows(
        version.read(shoppers.QUOTES).select("basket_id", "status", CHAIN_NAME),
        expected,
    )


def test_late_searches_update_ranking_for_their_event_date(deliver):
    run_batch = partial(
        deliver, "searches", partial(shoppers.track_top_searches, count=1)
    )
    run_batch((1, noon(1), "café"), (2, noon(1), "yerba"), (3, noon(2), "pan"))
    top_searches_df = run_batch((4, noon(1), " YERBA ")).read(shoppers.TOP_SEARCHES)
    assert_same_rows(
        top_searches_df,
        [(date(2025, 3, 1), 1, "yerba", 2), (date(2025, 3, 2), 1, "pan", 1)],
    )


def test_rejected_archive_is_recorded_and_stream_continues(deliver):
    # The corruption in the first archive is synthetic.
    run_batch = partial(deliver, "feed_archives", archives.ingest_archives)
    run_batch((1, "a.zip", MONDAY, noon(1), archive(bundle(productos="a\n1|2"))))
    version = run_batch((2, "b.zip", MONDAY, noon(2), archive(bundle())))
    assert dict(
        collect_rows(version.read(LEDGER).select("archive_id", "accepted"))
    ) == {1: False, 2: True}
    assert collect_rows(
        version.read(FINDINGS).select("archive_id", "member", "fault")
    ) == [(1, "productos.csv", "record")]
    assert_same_rows(
        version.read(PRICES).select("archive_id", EAN), [(2, "0012"), (2, "34")]
    )


@pytest.mark.parametrize("by_uri", [False, True])
def test_archives_are_ingested_from_landing_directory(spark, tmp_path, output, by_uri):
    stream_df = stream_landing_archives(
        spark,
        write_landing_files(
            tmp_path / "landed", {"precios_lunes.zip": archive(bundle())}
        ),
        by_uri,
    )
    archives.ingest_archives(stream_df, output).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert_same_rows(
        Warehouse(spark, output).current().read(PRICES).select(EAN),
        [("0012",), ("34",)],
    )


def test_alerts_are_independent_of_batch_boundaries(spark, awkward_dir):
    history_df = TableReader(spark, awkward_dir).raw("price_history")
    alerts_df = replay(
        history_df, "received_at", prices.alert_on_new_lows, sessions=5
    ).read(prices.ALERTS)
    assert_matches_sql(alerts_df, load_statement("stream_price_alerts"), awkward_dir)


def test_replay_rejects_existing_output(spark, awkward_dir, output):
    Warehouse(spark, output).draft().publish()
    with pytest.raises(FileExistsError):
        replay(
            TableReader(spark, awkward_dir).searches(),
            "search_id",
            shoppers.track_top_searches,
            output,
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (prices.track_current_prices, prices.LATEST_ROWS),
        (prices.alert_on_new_lows, prices.LOWEST_PRICES),
    ],
)
def test_small_batch_writes_only_upserted_rows(deliver, job, table):
    deliver(
        "price_history",
        job,
        *[make_price_row(n, 1, 10, ean=str(n)) for n in range(500)]
    )
    version = deliver("price_history", job, make_price_row(500, 2, 9, ean="7"))
    assert count_stored_rows(version.warehouse, table) == 501
