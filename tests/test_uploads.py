"""Tests for reading and merging uploaded files. All files, including the malformed ones, are synthetic."""

import io
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfwise.columns import DESCRIPTION, EAN, LIST_PRICE
from shelfwise.operators import uploads
from shelfwise.plans.literals import literal_table
from shelfwise.queries import extraction
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import TableReader
from shelfwise.sources.text_blocks import ReadOptions, cut
from shelfwise.sources.warehouse import Warehouse
from tests.support.plain_feed import read_file
from tests.support.results import assert_same_rows, count_stored_rows, collect_rows
from tests.support.small_feed import (
    PRICES_FILE,
    PRICES_HEADER,
    write_landing_files,
    make_prices_df,
)

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    "|",
    "|",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "x",
    "ñ",
    "%41",
    "+",
    "\\",
    " ",
    "NA",
]


def make_uploads_df(spark, contents: list[str]):
    landed_at = datetime(2025, 4, 1, tzinfo=UTC)
    rows = [
        (file_id, f"{file_id}/productos.csv", landed_at, content)
        for file_id, content in enumerate(contents)
    ]
    return literal_table(spark, rows, SCHEMAS["feed_files"])


@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40), st.integers(1, 12))
def test_block_size_does_not_affect_records(fragments, block_bytes):
    def read(options: ReadOptions):
        blocks = list(cut(io.BytesIO("".join(fragments).encode()), options))
        records_by_block = [
            enumerate(block["body"].split("\n"), block["first_row"])
            for block in blocks
            if block.get("body")
        ]
        records = [
            record for block_records in records_by_block for record in block_records
        ]
        return (
            {block.get("header") for block in blocks},
            {block["fault"] for block in blocks} - {None},
            records,
        )

    assert read(ReadOptions(block_bytes=block_bytes)) == read(ReadOptions())


def test_large_file_is_split_into_blocks_of_bounded_size():
    blocks = list(
        cut(
            io.BytesIO(b"a|b\n" + b'1|"two\nlines"\n' * 5000),
            ReadOptions(block_bytes=1000),
        )
    )
    assert sum(block["n_records"] for block in blocks) == 5000
    assert max(len(block["body"]) for block in blocks) < 1300


@pytest.mark.parametrize("block_bytes", [5, 100_000])
def test_read_uploads_matches_reference_reader_on_random_input(spark, block_bytes):
    rng, columns = random.Random(6), list("abcd")
    contents = [
        'a|"B"| c |d\n' + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(1500)
    ]
    parsed_files = [read_file(content.encode()) for content in contents]
    expected = [
        (file_id, row_no, *row)
        for file_id, file in enumerate(parsed_files)
        for row_no, row in enumerate([] if file.fault else file.rows, 1)
    ]
    records_df = uploads.read_uploads(
        make_uploads_df(spark, contents),
        "prices",
        columns,
        ReadOptions(block_bytes=block_bytes),
    )
    assert_same_rows(records_df.drop("landed_at"), expected)


def test_folder_scan_resolves_columns_by_name_and_logs_malformed_files(
    spark, tmp_path, caplog
):
    files = {
        "a/productos.csv": PRICES_FILE.encode(),
        "b/PRODUCTOS.txt": f"\N{BYTE ORDER MARK}{LIST_PRICE}| {EAN.upper()}\r\n12,5|56\r\n\r\nfin".encode(),
        "b/sucursales.csv": b"id_sucursal\n1\n",
        "c d+e/productos.csv": b"",
        "f/productos.csv": b"a\ncaf\xe9",
        "g/productos.csv": b"a\n1|2",
    }
    scanned_df = extraction.folder_scan(
        spark, write_landing_files(tmp_path / "files", files)
    ).select(EAN, LIST_PRICE, DESCRIPTION)
    expected = [
        ("0012.0", "10.5", "leche"),
        ("34", "20", "yerba"),
        ("56", "12,5", None),
        (None, "fin", None),
    ]
    assert_same_rows(scanned_df, expected)
    for folder, fault in {"c d+e": "empty", "f": "encoding", "g": "record"}.items():
        assert f"/{folder}/productos.csv, fault={fault}" in caplog.text


@pytest.mark.parametrize(
    ("start", "merge", "table"),
    [
        (uploads.start_prices, uploads.merge_prices, TableReader.prices),
        (uploads.start_stores, uploads.merge_stores, TableReader.stores),
    ],
)
def test_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, start, merge, table
):
    reader = TableReader(spark, awkward_dir)
    uploads_df = reader.uploads()
    batch_warehouse = Warehouse(spark)
    incremental_warehouse = Warehouse(spark)
    start(table(reader), batch_warehouse)
    expected = collect_rows(merge(uploads_df, batch_warehouse))
    assert_same_rows(merge(uploads_df, batch_warehouse), expected)

    start(table(reader), incremental_warehouse)
    merge(uploads_df.filter("file_id >= 20"), incremental_warehouse)
    assert_same_rows(
        merge(uploads_df.filter("file_id < 20"), incremental_warehouse), expected
    )


def test_merge_writes_only_uploaded_listings(spark):
    warehouse = Warehouse(spark)
    uploads.start_prices(make_prices_df(spark), warehouse)
    initial_count = count_stored_rows(warehouse, uploads.LISTING_PRICES)

    upload = (
        PRICES_HEADER
        + "1|1|1|A|99\n1|1|1|A|98\n1|1|1|B|50.25\n1|1|1|C|0\n1.0|1|1|E|5\n"
    )
    merged_df = uploads.merge_prices(make_uploads_df(spark, [upload]), warehouse)
    changes = sorted(
        collect_rows(
            merged_df.filter("action != 'kept'").select(EAN, LIST_PRICE, "action")
        )
    )
    assert changes == [
        ("A", 98, "updated"),
        ("B", Decimal("50.25"), "confirmed"),
        ("E", 5, "inserted"),
    ]
    assert (
        count_stored_rows(warehouse, uploads.LISTING_PRICES) - initial_count
        == 3
        < initial_count
    )


def test_merge_requires_initialized_target_table(spark):
    with pytest.raises(LookupError, match="starting table"):
        uploads.merge_prices(make_uploads_df(spark, [PRICES_FILE]), Warehouse(spark))
