"""Tests for the daily load, from landing files to a published snapshot. The archives and their corruption are synthetic."""

from decimal import Decimal

import pytest
from pyspark import TaskContext

from shelfwise.columns import DESCRIPTION, EAN, LIST_PRICE, PRICE_COLUMNS, STORE_COLUMNS
from shelfwise.operators import extract, inspection
from shelfwise.operators.restart_drill import simulate_restart
from shelfwise.operators.screening import screen
from shelfwise.operators.snapshots import (
    summarize_snapshots,
    open_snapshot,
    refresh_snapshot,
)
from shelfwise.queries.downloads import folder_audit
from shelfwise.sources import unzip
from shelfwise.sources.archives import role_file_blocks, unpack
from shelfwise.sources.landing import read_landing_archives
from shelfwise.sources.text_blocks import ReadOptions
from shelfwise.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_feed import (
    MONDAY,
    PRICES_FILE,
    PRICES_HEADER,
    RETAILER_FILE,
    STORES_FILE,
    TUESDAY,
    archive,
    bundle,
    make_downloads_df,
    read_files_recursively,
    write_landing_files,
)
from tests.support.tables import make_zip

MIXED_DOWNLOADS = {
    "día 1/precios+lunes.zip": archive(
        bundle(), b"not a bundle", bundle(sucursales=None)
    ),
    "cut.zip": archive(bundle())[:100],
    "empty.zip": b"",
    "bare.zip": make_zip([]),
}


def test_refresh_builds_snapshot_from_landing_directory(
    spark, tmp_path, output, caplog
):
    landing_dir = write_landing_files(
        tmp_path / "landed",
        {"a.zip": archive(bundle(), bundle(sucursales=None)), "b.zip": b"<html>"},
    )
    files_before = read_files_recursively(landing_dir)
    snapshot = refresh_snapshot(spark, landing_dir, MONDAY, output)

    assert snapshot.feed_date == MONDAY
    assert (snapshot.stores.columns, snapshot.prices.columns) == (
        STORE_COLUMNS,
        PRICE_COLUMNS,
    )
    assert collect_rows(snapshot.retailers) == [("1", "1", "Alfa", "30-1")] * 2
    assert collect_rows(snapshot.stores) == [
        ("1", "1", "007", None, None, None, "450.0")
    ]
    assert (
        sorted(collect_rows(snapshot.prices.select(EAN, LIST_PRICE)))
        == [("0012", 10.5)] * 2 + [("34", 20)] * 2
    )
    expected_findings = [
        ("a.zip", 2, "stores", "missing_role", False),
        ("b.zip", 0, None, "archive", True),
    ]
    assert_same_rows(
        snapshot.findings.select("file_name", "bundle_pos", "role", "fault", "rejects"),
        expected_findings,
    )
    assert "bundle=comercio-2.zip, role=stores, fault=missing_role" in caplog.text
    assert read_files_recursively(landing_dir) == files_before


def test_rejections_identify_failing_member_or_role(spark):
    cases = [
        (make_zip([("COMERCIO-1.ZIP", bundle())]), (None, None, "archive")),
        (archive(bundle(), b""), (None, None, "zip")),
        (
            archive(bundle(productos=PRICES_FILE.encode() + b"caf\xe9")),
            ("prices", "productos.csv", "encoding"),
        ),
        (archive(bundle(sucursales="\n\n")), ("stores", "sucursales.csv", "empty")),
        (
            archive(bundle(comercio="ID_COMERCIO|id_comercio\n1|1")),
            ("retailer", "comercio.csv", "header"),
        ),
        (
            archive(bundle(productos="a|b\n1|2|3")),
            ("prices", "productos.csv", "record"),
        ),
        (archive(bundle(productos='a|b\n1|"2')), ("prices", "productos.csv", "record")),
        (
            archive(bundle(productos=None), bundle(productos=None)),
            ("prices", None, "missing_role"),
        ),
    ]
    validation = screen(
        unpack(
            make_downloads_df(
                spark, {n: (MONDAY, content) for n, (content, _) in enumerate(cases)}
            )
        )
    )
    rejections_df = validation.findings.filter("rejects").select(
        "archive_id", "role", "member", "fault"
    )
    assert_same_rows(
        rejections_df,
        [(archive_id, *reason) for archive_id, (_, reason) in enumerate(cases)],
    )
    assert validation.usable_days == {MONDAY: False}
    assert validation.blocks.isEmpty()


def test_checksum_mismatch_flags_member_as_corrupt(spark):
    members = [
        ("comercio.csv", RETAILER_FILE),
        ("sucursales.csv", STORES_FILE),
        ("productos.csv", PRICES_FILE),
    ]
    corrupt_zip = make_zip(members, compression=0).replace(b"yerba", b"yerva")
    findings_df = screen(
        unpack(make_downloads_df(spark, {1: (MONDAY, archive(corrupt_zip))}))
    ).findings
    assert collect_rows(findings_df.select("member", "fault")) == [
        ("productos.csv", "encoding")
    ]


def test_unparseable_prices_become_null_and_are_counted(spark, caplog):
    csv_text = PRICES_HEADER + "1|1|1|A|12,5\n1|1|1|B|abc\n1|1|1|C|NA\n1|1|1|D|3\n"
    prices_df = extract.prices(
        unpack(
            make_downloads_df(spark, {1: (MONDAY, archive(bundle(productos=csv_text)))})
        )
    )
    assert dict(collect_rows(prices_df.select(EAN, LIST_PRICE))) == {
        "A": None,
        "B": None,
        "C": None,
        "D": Decimal(3),
    }
    assert f"Unreadable prices: {LIST_PRICE}=2" in caplog.text


def test_encoding_is_configurable(spark):
    content = archive(
        bundle(productos=(PRICES_HEADER + "1|1|1|A|5|café 1€").encode("cp1252"))
    )
    blocks_df = unpack(
        make_downloads_df(spark, {1: (MONDAY, content)}), ReadOptions(encoding="cp1252")
    )
    assert collect_rows(extract.catalog(blocks_df).select(DESCRIPTION)) == [
        ("café 1€",)
    ]


def test_readers_see_previous_snapshot_until_load_succeeds(spark, output):
    def fail_on_prices(table_name):
        if table_name == "precios":
            raise OSError("disk full")

    valid_downloads_df = make_downloads_df(
        spark,
        {
            1: (MONDAY, archive(bundle())),
            2: (TUESDAY, archive(bundle(productos=PRICES_HEADER))),
        },
    )
    assert open_snapshot(spark, output) is None
    old_snapshot = refresh_snapshot(spark, valid_downloads_df, MONDAY, output)

    assert (
        refresh_snapshot(
            spark,
            make_downloads_df(spark, {3: (TUESDAY, make_zip([]))}),
            TUESDAY,
            output,
        ).feed_date
        == MONDAY
    )
    with pytest.raises(OSError, match="disk full"):
        refresh_snapshot(
            spark, valid_downloads_df, TUESDAY, output, on_written=fail_on_prices
        )
    assert open_snapshot(spark, output).version.tables == old_snapshot.version.tables

    new_snapshot = refresh_snapshot(spark, valid_downloads_df, TUESDAY, output)
    files_before = read_files_recursively(output)
    counts_df = summarize_snapshots(
        Warehouse(spark, output), [old_snapshot, new_snapshot]
    ).filter("table_name = 'precios'")
    assert dict(collect_rows(counts_df.select("snapshot_date", "n_rows"))) == {
        MONDAY: 2,
        TUESDAY: 0,
    }
    assert read_files_recursively(output) == files_before


def test_task_retries_do_not_double_count(spark, caplog):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    content = archive(*[bundle(productos=PRICES_FILE + "1|1|1|A|12,5")] * 5)
    blocks_df = unpack(make_downloads_df(spark, {1: (MONDAY, content)}))
    prices_df = extract.prices(
        blocks_df.mapInArrow(fail_at_end_of_first_attempt, blocks_df.schema)
    )
    assert prices_df.count() == 15
    assert f"Unreadable prices: {LIST_PRICE}=5," in caplog.text


def test_interrupted_initial_load_publishes_no_tables(spark, caplog):
    report_df = simulate_restart(
        make_downloads_df(spark, {1: (MONDAY, archive(bundle()))}), Warehouse(spark)
    )
    expected = [("stopped", None, 0), ("restarted", MONDAY, 2), ("repeated", MONDAY, 2)]
    assert_same_rows(
        report_df.filter("table_name = 'precios'").drop("table_name"), expected
    )
    assert f"The load of {MONDAY} failed" in caplog.text


def test_restart_simulation_rejects_existing_output(spark, output):
    Warehouse(spark, output).draft().publish()
    with pytest.raises(FileExistsError):
        simulate_restart(
            make_downloads_df(spark, {1: (MONDAY, archive(bundle()))}),
            Warehouse(spark, output),
        )


def test_folder_audit_reports_corrupt_and_empty_downloads(spark, tmp_path):
    audit_df = folder_audit(
        spark, write_landing_files(tmp_path / "landed", MIXED_DOWNLOADS)
    )
    entry_counts = {
        "precios+lunes.zip": 3,
        "cut.zip": None,
        "empty.zip": None,
        "bare.zip": 0,
    }
    expected = zip(
        entry_counts, map(len, MIXED_DOWNLOADS.values()), entry_counts.values()
    )
    assert_same_rows(audit_df.select("file_name", "n_bytes", "n_entries"), expected)


@pytest.mark.parametrize(
    "read", [inspection.audit, inspection.manifest, role_file_blocks]
)
def test_reading_large_archives_by_uri_matches_in_memory_read(spark, tmp_path, read):
    landing_dir = write_landing_files(tmp_path / "landed", MIXED_DOWNLOADS)
    archive_uris_df = read_landing_archives(
        spark, landing_dir, MONDAY, max_whole_bytes=10
    )
    assert "content" not in archive_uris_df.columns
    assert_same_rows(
        read(archive_uris_df),
        collect_rows(read(read_landing_archives(spark, landing_dir, MONDAY))),
    )


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path):
    with pytest.raises(FileNotFoundError):
        list(unzip.archive_directory((tmp_path / "gone.zip").as_uri()))
