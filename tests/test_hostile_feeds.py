"""Tests that feed size and unusual headers do not affect results. All archives and corruption are synthetic."""

import zipfile
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE, RETAILER_COLUMNS
from shelfwise.functions.names import STORES_ROLE
from shelfwise.operators import extract, inspection, loads
from shelfwise.operators.screening import screen
from shelfwise.operators.snapshots import load_days, open_snapshot, refresh_snapshot
from shelfwise.queries import loading
from shelfwise.queries.downloads import folder_audit
from shelfwise.sources import unzip
from shelfwise.sources.archives import unpack
from shelfwise.sources.landing import read_landing_archives
from shelfwise.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_feed import (
    MONDAY,
    PRICES_FILE,
    PRICES_HEADER,
    TUESDAY,
    archive,
    bundle,
    make_downloads_df,
    write_landing_files,
)
from tests.support.tables import write_tables, make_zip

VALID_ARCHIVE = archive(bundle())
LANDED_AT = datetime(2025, 4, 9, tzinfo=UTC)


def test_load_tolerates_unusual_retailer_headers(runs_over, tmp_path):
    headers = [
        "${system:user.name}",
        "ıd_comercio",
        "row_no",
        "source_row_no",
        *[f"c{n}" for n in range(1997)],
    ]
    wide_archive = archive(
        bundle(
            comercio="|".join(["id_comercio", *headers]) + "\n2" + "|v" * len(headers)
        )
    )
    rows = [
        (1, "a.zip", MONDAY, LANDED_AT, VALID_ARCHIVE),
        (2, "b.zip", MONDAY, LANDED_AT, wide_archive),
    ]
    data_dir = write_tables(tmp_path, feed_archives=rows)
    jobs = [
        "extract_retailers",
        "refresh_snapshot",
        "bundle_quarantine",
        "stream_archive_ingest",
    ]
    results = runs_over(data_dir).including(jobs)

    expected = [
        ("1", ["comercio_cuit=30-1"]),
        ("2", sorted(f"{name}=v" for name in headers)),
    ]
    assert_same_rows(
        results["extract_retailers"].select("id_comercio", "other_values"), expected
    )
    assert collect_rows(
        results["refresh_snapshot"]
        .filter("table_name = 'comercios'")
        .select("n_retailers")
    ) == [(2,)]
    for name in jobs[2:]:
        assert collect_rows(results[name].select("n_retailer_rows")) == [(1,), (1,)]


def test_retailer_schema_is_derived_per_feed_date(spark):
    archives_df = make_downloads_df(
        spark,
        {
            1: (MONDAY, VALID_ARCHIVE),
            2: (TUESDAY, archive(bundle(comercio="id_comercio|web\n2|b"))),
        },
    )
    snapshots = load_days(screen(unpack(archives_df)), Warehouse(spark))
    assert snapshots[MONDAY].retailers.columns == [*RETAILER_COLUMNS, "comercio_cuit"]
    assert snapshots[TUESDAY].retailers.columns == [*RETAILER_COLUMNS, "web"]


def test_earlier_dates_are_published_when_later_date_fails(spark, output, monkeypatch):
    def fail_on_tuesday(blocks, keep, extract_stores=extract.stores):
        error_expr = F.when(
            F.col(FEED_DATE) == TUESDAY, F.raise_error("disk full").cast("string")
        )
        return extract_stores(blocks, keep).withColumn("sucursales_tipo", error_expr)

    monkeypatch.setattr(extract, "stores", fail_on_tuesday)
    validated = screen(
        unpack(
            make_downloads_df(
                spark, {1: (MONDAY, VALID_ARCHIVE), 2: (TUESDAY, VALID_ARCHIVE)}
            )
        )
    )
    with pytest.raises(Exception, match="disk full"):
        load_days(validated, Warehouse(spark, output))
    assert open_snapshot(spark, output).feed_date == MONDAY


@pytest.mark.parametrize("max_whole_bytes", [10, 1 << 20])
def test_quarantine_and_duplicate_detection_are_independent_of_read_mode(
    spark, tmp_path, monkeypatch, max_whole_bytes
):
    monkeypatch.setattr(unzip, "PART_BYTES", 60)
    landing_dir = write_landing_files(
        tmp_path,
        {
            "a.zip": VALID_ARCHIVE,
            "b.zip": VALID_ARCHIVE,
            "cut.zip": VALID_ARCHIVE[:100],
            "empty.zip": b"",
        },
    )
    archives_df = read_landing_archives(spark, landing_dir, MONDAY, max_whole_bytes)
    quarantine_df = loads.load_with_quarantine(archives_df, Warehouse(spark)).read(
        loads.QUARANTINE
    )
    assert_same_rows(
        quarantine_df.select("part", "content"),
        [(1, VALID_ARCHIVE[:60]), (2, VALID_ARCHIVE[60:100]), (1, b"")],
    )
    duplicates_df = inspection.find_duplicate_archives(archives_df).select(
        "is_repeat", "n_copies"
    )
    assert_same_rows(duplicates_df, [(False, 2), (True, 2), (False, 1), (False, 1)])


def test_preview_is_affected_only_by_corruption_in_previewed_records(spark):
    def make_corrupt_archive(n_extra_rows: int, compression: int) -> bytes:
        text = PRICES_FILE + "".join(f"1|1|1|{n}|5|x\n" for n in range(n_extra_rows))
        zip_bytes = bytearray(make_zip([("productos.csv", text)], compression))
        zip_bytes[zip_bytes.rindex(b"PK\x01\x02") - 3] ^= 0x15
        return archive(bytes(zip_bytes))

    cases = [
        (n_extra_rows, codec)
        for n_extra_rows in (0, 5, 40_000)
        for codec in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
    ]
    archives_df = make_downloads_df(
        spark,
        {i: (MONDAY, make_corrupt_archive(*case)) for i, case in enumerate(cases)},
    )
    preview_df = (
        inspection.preview(archives_df)
        .filter("column_pos = 6")
        .select("archive_id", "field_value")
    )
    assert_same_rows(
        preview_df,
        [
            (archive_id, value)
            for archive_id in range(2, 6)
            for value in ("leche", "yerba")
        ],
    )


def test_hidden_files_are_logged(spark, tmp_path, caplog):
    hidden_files = ["_late.zip", "deep/er/.partial.zip", "_held/a.zip"]
    assert (
        folder_audit(
            spark,
            write_landing_files(
                tmp_path, dict.fromkeys(["a.zip", *hidden_files], VALID_ARCHIVE)
            ),
        ).count()
        == 1
    )
    assert all(
        f"{tmp_path}/{name.removesuffix('/a.zip')}" in caplog.text
        for name in hidden_files
    )


def test_unrequested_text_is_validated_but_not_staged(spark):
    archives_df = make_downloads_df(
        spark,
        {1: (MONDAY, VALID_ARCHIVE), 2: (MONDAY, archive(bundle(productos="a\n1|2")))},
    )
    blocks_df = unpack(archives_df, text_of=[STORES_ROLE])
    assert set(collect_rows(blocks_df.filter("body IS NOT NULL").select("role"))) == {
        (STORES_ROLE,)
    }
    assert collect_rows(
        extract.stores(screen(blocks_df).blocks).select("archive_id")
    ) == [(1,)]


def test_append_load_counts_unparseable_prices_without_staging(
    spark, monkeypatch, caplog
):
    monkeypatch.delattr(extract, "stage")
    archives_df = make_downloads_df(
        spark, {1: (MONDAY, archive(bundle(productos=PRICES_FILE + "1|1|1|A|12,5")))}
    )
    assert (
        loads.backfill_prices(archives_df, Warehouse(spark)).read("precios").count()
        == 3
    )
    assert "Unreadable prices: productos_precio_lista=1," in caplog.text


def test_refresh_snapshot_reads_only_matching_weekday_archive(
    spark, tmp_path, output, caplog
):
    landing_dir = write_landing_files(
        tmp_path / "week",
        {
            "p_lunes.zip": VALID_ARCHIVE,
            "p_domingo.zip": VALID_ARCHIVE,
            "P_MARTES.zip": VALID_ARCHIVE,
        },
    )
    assert (
        refresh_snapshot(
            spark, landing_dir, MONDAY, output, name_prefix="p_"
        ).prices.count()
        == 2
    )
    assert (
        refresh_snapshot(
            spark, landing_dir, TUESDAY, output, name_prefix="p_"
        ).feed_date
        == MONDAY
    )
    assert f"No archive of {TUESDAY} was found" in caplog.text


def test_each_run_loads_past_week_downloads_matching_its_archive_name(spark, tmp_path):
    sunday = MONDAY - timedelta(1)
    next_monday = MONDAY + timedelta(7)
    downloads = [
        ("lunes", sunday, VALID_ARCHIVE),
        ("lunes", MONDAY, VALID_ARCHIVE),
        ("martes", TUESDAY, b"cut off"),
        ("lunes", TUESDAY, archive(bundle(productos=PRICES_HEADER))),
        ("jueves", next_monday, VALID_ARCHIVE),
    ]
    rows = [
        (i, f"precios_{name}.zip", day, LANDED_AT, content)
        for i, (name, day, content) in enumerate(downloads)
    ]
    expected = [
        (sunday, 0, 1, 0, 0, None, None, None),
        (MONDAY, 2, 0, 2, 1, MONDAY, 4, Decimal(61)),
        (TUESDAY, 1, 3, 0, 0, MONDAY, 4, Decimal(61)),
        (next_monday, 1, 2, 1, 1, next_monday, 0, None),
    ]
    assert_same_rows(
        loading.weekday_feed_load(spark, write_tables(tmp_path, feed_archives=rows)),
        expected,
    )
