"""Tests for date-partitioned loads and quarantine handling. All archives and corruption are synthetic."""

import pytest

from shelfwise.columns import FEED_DATE, PRICE_COLUMNS
from shelfwise.operators import loads
from shelfwise.sources.schemas import FEED_TABLES, PRICES, RETAILERS
from shelfwise.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_feed import MONDAY, TUESDAY, archive, bundle, make_downloads_df

VALID_ARCHIVE = archive(bundle())


def count_rows_per_archive(version):
    return sorted(
        collect_rows(version.read(PRICES).groupBy("archive_id", FEED_DATE).count())
    )


def test_late_archive_is_appended_only_to_its_date_partition(spark):
    warehouse = Warehouse(spark)
    first_version = loads.backfill_prices(
        make_downloads_df(
            spark, {1: (MONDAY, VALID_ARCHIVE), 2: (TUESDAY, VALID_ARCHIVE)}
        ),
        warehouse,
    )
    late_df = make_downloads_df(
        spark,
        {
            2: (TUESDAY, VALID_ARCHIVE),
            3: (MONDAY, VALID_ARCHIVE),
            4: (TUESDAY, b"cut off"),
        },
    )
    second_version = loads.backfill_prices(late_df, warehouse)

    assert second_version.read(PRICES).columns == [
        FEED_DATE,
        "archive_id",
        *PRICE_COLUMNS,
    ]
    assert count_rows_per_archive(second_version) == [
        (1, MONDAY, 2),
        (2, TUESDAY, 2),
        (3, MONDAY, 2),
    ]
    assert second_version.tables[PRICES].only([TUESDAY]) == first_version.tables[
        PRICES
    ].only([TUESDAY])
    assert loads.backfill_prices(late_df, warehouse).number == second_version.number


def test_backfill_retry_after_failed_publish_adds_no_duplicates(spark, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is gone")

    warehouse = Warehouse(spark)
    archives_df = make_downloads_df(spark, {1: (MONDAY, VALID_ARCHIVE)})
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(Warehouse, "write_marker", raise_storage_error)
        loads.backfill_prices(archives_df, warehouse)
    assert count_rows_per_archive(loads.backfill_prices(archives_df, warehouse)) == [
        (1, MONDAY, 2)
    ]


def test_new_retailer_column_is_null_for_earlier_rows(spark):
    draft = Warehouse(spark).draft()
    evolved_archive = archive(
        bundle(comercio="id_comercio|web|feed_date\n2|beta.example|ayer")
    )
    loads.append_archives(
        make_downloads_df(spark, {1: (MONDAY, VALID_ARCHIVE)}), draft, [RETAILERS]
    )
    loads.append_archives(
        make_downloads_df(spark, {2: (TUESDAY, evolved_archive)}), draft, [RETAILERS]
    )
    retailers_df = (
        draft.publish()
        .read(RETAILERS)
        .select(FEED_DATE, "comercio_cuit", "web", "source_feed_date")
    )
    assert_same_rows(
        retailers_df,
        [(MONDAY, "30-1", None, None), (TUESDAY, None, "beta.example", "ayer")],
    )


def test_corrupt_bundles_are_quarantined_with_raw_bytes_and_not_loaded(spark):
    corrupt_bundle = bundle(productos="a\n1|2")
    archives_df = make_downloads_df(
        spark,
        {
            1: (MONDAY, archive(corrupt_bundle, bundle(), b"junk")),
            2: (MONDAY, b"cut off"),
        },
    )
    version = loads.load_with_quarantine(archives_df, Warehouse(spark))

    quarantine_df = version.read(loads.QUARANTINE).select(
        "archive_id", "bundle_pos", "fault", "content"
    )
    assert_same_rows(
        quarantine_df,
        [
            (1, 1, "record", corrupt_bundle),
            (1, 3, "zip", b"junk"),
            (2, 0, "archive", b"cut off"),
        ],
    )
    for name in FEED_TABLES:
        assert set(
            collect_rows(
                version.read(name).select("archive_id", "bundle_pos", "id_comercio")
            )
        ) == {(1, 2, "1")}
