"""Test the delivery quality gate against a pure-Python reference that processes one feed date at a time."""

from collections import defaultdict

from shelfwise.columns import FEED_DATE, LIST_PRICE, LISTING_KEY, RETAILER_ID
from shelfwise.operators import gate
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse
from tests.support.plain_tables import clean_rows
from tests.support.results import assert_same_rows

JOBS = ["delivery_gate"]


def expected_verdicts(data_dir):
    rows = sorted(
        clean_rows(data_dir, "listing_history"),
        key=lambda row: (row["received_at"], row["row_id"]),
    )
    latest_prices = {
        (row[FEED_DATE], *[row[name] for name in LISTING_KEY]): row[LIST_PRICE]
        for row in rows
    }
    deliveries = defaultdict(lambda: defaultdict(dict))
    for (day, *listing_key), price in latest_prices.items():
        if None not in listing_key and (price or 0) > 0:
            deliveries[listing_key[0]][day][tuple(listing_key)] = price

    for retailer_id, prices_by_day in deliveries.items():
        served_date = min(prices_by_day)
        for day in sorted(
            {row[FEED_DATE] for row in rows if row[FEED_DATE] >= served_date}
        ):
            new, old = prices_by_day[day], prices_by_day[served_date]
            price_jumps = [
                not old[key] / 2 < new[key] < old[key] * 2
                for key in new.keys() & old.keys()
            ]
            verdicts = {
                "missing": not new,
                "published": (day - served_date).days > 21,
                "shrunk": 2 * len(new) < len(old),
                "price_jump": 2 * sum(price_jumps) > len(price_jumps),
            }
            verdict = next(
                (name for name, applies in verdicts.items() if applies), "published"
            )
            served_date = day if verdict == "published" else served_date
            yield retailer_id, day, len(new), verdict, served_date, len(
                prices_by_day[served_date]
            ), sum(prices_by_day[served_date].values())


def test_verdicts_and_served_metrics_match_reference(results, data_dir):
    assert_same_rows(results["delivery_gate"], expected_verdicts(data_dir))


def test_rejected_rows_are_quarantined_and_rerun_is_idempotent(spark, awkward_dir):
    history_df = TableReader(spark, awkward_dir).listing_history()
    warehouse = Warehouse(spark)
    snapshot = gate.apply_deliveries(history_df, warehouse)
    expected = list(expected_verdicts(awkward_dir))
    assert {row[3] for row in expected} == {
        "missing",
        "published",
        "shrunk",
        "price_jump",
    }

    quarantine_counts_df = (
        snapshot.read(gate.QUARANTINE)
        .groupBy(RETAILER_ID, FEED_DATE, "verdict")
        .count()
    )
    assert_same_rows(
        quarantine_counts_df,
        [
            (*row[:2], row[3], row[2])
            for row in expected
            if row[3] in ("shrunk", "price_jump")
        ],
    )
    expected_served = {
        retailer_id: (retailer_id, served_date, n_rows)
        for retailer_id, *_, served_date, n_rows, _ in expected
    }
    assert_same_rows(
        gate.served_prices(snapshot).groupBy(RETAILER_ID, FEED_DATE).count(),
        expected_served.values(),
    )
    assert gate.apply_deliveries(history_df, warehouse).number == snapshot.number
