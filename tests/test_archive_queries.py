"""Test the archive queries against a pure-Python reference reader on the same input."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest

from shelfwise.columns import (
    BANNER_KEY,
    CATALOG_COLUMNS,
    CHAIN_NAME,
    EAN,
    LIST_PRICE,
    PRICE_COLUMNS,
    RETAILER_ID,
    RETAILER_COLUMNS,
    STORE_COLUMNS,
)
from shelfwise.queries import defaults
from tests.support.plain_feed import (
    ROLES,
    TABLE_ROLES,
    count_distinct,
    read_archives,
    read_bundles,
    read_file,
    get_file_roles,
    total,
)
from tests.support.results import assert_same_rows, collect_rows

JOBS = [
    "archive_audit",
    "archive_manifest",
    "member_routing",
    "preview_rows",
    "feed_schema_profile",
    "feed_schema_drift",
    "nested_archive_scan",
    "extract_retailers",
    "refresh_snapshot",
    "refresh_snapshot_restart",
    "feed_to_basket_ranking",
    "bundle_quarantine",
    "backfill_dated_prices",
    "stream_archive_ingest",
    "extract_prices",
    "extract_catalog",
    "extract_stores",
]


def records(data_dir, role, feed_date=None):
    archives = [
        archive
        for archive in read_archives(data_dir)
        if feed_date in (None, archive.feed_date)
    ]
    return [record for archive in archives for record in archive.records(role)]


def usable_days(data_dir):
    return sorted(
        {archive.feed_date for archive in read_archives(data_dir) if archive.accepted}
    )


def test_edge_case_archives_cover_every_error_type(awkward_dir):
    error_types = {bundle.fault for _, bundle in read_bundles(awkward_dir)}
    assert error_types == {None, "zip", "encoding", "empty", "header", "record"}


def test_archive_audit(results, data_dir):
    audit_df = results["archive_audit"].selectExpr(
        "archive_id", "ok", "n_entries", "error != ''"
    )
    statuses = [
        (archive, archive.n_entries is not None) for archive in read_archives(data_dir)
    ]
    assert_same_rows(
        audit_df,
        [
            (archive.id, ok, archive.n_entries, None if ok else True)
            for archive, ok in statuses
        ],
    )


def test_archive_manifest(results, data_dir):
    expected = [
        (
            archive.id,
            bundle.position,
            bundle.name,
            position,
            member.filename,
            member.file_size,
        )
        for archive, bundle in read_bundles(data_dir)
        for position, member in enumerate(bundle.members or [], 1)
    ]
    assert_same_rows(results["archive_manifest"], expected)


def test_member_routing(results, data_dir):
    expected = []
    for archive, bundle in read_bundles(data_dir):
        for role in ROLES if bundle.members is not None else []:
            matches = [
                member.filename
                for member in bundle.members
                if role in get_file_roles(member.filename)
            ]
            expected.append(
                (
                    archive.id,
                    bundle.position,
                    role,
                    matches[0] if matches else None,
                    len(matches),
                )
            )
    assert_same_rows(results["member_routing"], expected)


def test_preview_rows(results, data_dir):
    expected = []
    for archive, bundle in read_bundles(data_dir):
        file = read_file(bundle.contents.get("prices"), max_records=2)
        for row_no, row in enumerate([] if file.fault else file.rows, 1):
            cells = enumerate(zip(file.header, row), 1)
            expected += [
                (archive.id, bundle.position, row_no, column_pos, *cell)
                for column_pos, cell in cells
            ]
    assert_same_rows(results["preview_rows"], expected)


def test_schema_profile(results, data_dir):
    patterns = {
        "empty": "(?!)",
        "integer": "[+-]?[0-9]+",
        "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
        "text": "(?s).*",
    }
    expected = []
    for archive, bundle in read_bundles(data_dir):
        for role, file in bundle.files.items():
            for i, names in enumerate(
                [] if file.fault else zip(file.header, file.names)
            ):
                values = [row[i] for row in file.rows if row[i] is not None]
                dtype = next(
                    dtype
                    for dtype, pattern in patterns.items()
                    if all(re.fullmatch(pattern, v) for v in values)
                )
                expected.append(
                    (
                        archive.id,
                        bundle.position,
                        role,
                        i + 1,
                        *names,
                        len(file.rows),
                        len(values),
                        dtype,
                    )
                )
    assert_same_rows(results["feed_schema_profile"], expected)


def test_schema_drift(results, data_dir):
    schemas = defaultdict(lambda: defaultdict(set))
    for archive, bundle in read_bundles(data_dir):
        for role, file in bundle.files.items():
            if not file.fault and (
                retailer_match := re.search(r"comercio-([0-9]+)\.zip$", bundle.name)
            ):
                schemas[retailer_match[1], role][archive.feed_date] |= set(file.names)
    expected = [
        (
            *source,
            day,
            column,
            previous_day,
            "added" if column in columns_by_day[day] else "removed",
        )
        for source, columns_by_day in schemas.items()
        for previous_day, day in pairwise(sorted(columns_by_day))
        for column in columns_by_day[previous_day] ^ columns_by_day[day]
    ]
    assert_same_rows(results["feed_schema_drift"], expected)


def test_nested_archive_scan(results, data_dir):
    expected = {
        (archive.id, bundle.position, role, row_no): (file.names, row)
        for archive, bundle in read_bundles(data_dir)
        if archive.accepted
        for role, file in bundle.files.items()
        for row_no, row in enumerate(file.rows, 1)
    }
    scanned = collect_rows(results["nested_archive_scan"])
    padded = {
        tuple(key): (names, values + [None] * (len(names) - len(values)))
        for *key, names, values in scanned
    }
    assert padded == expected and len(scanned) == len(expected)


@pytest.mark.parametrize(
    ("query", "role", "columns"),
    [
        ("extract_prices", "prices", PRICE_COLUMNS),
        ("extract_catalog", "prices", CATALOG_COLUMNS),
        ("extract_stores", "stores", STORE_COLUMNS),
    ],
)
def test_extracts(results, data_dir, query, role, columns):
    expected = [
        (*record_key, *map(values.get, columns))
        for record_key, values in records(data_dir, role)
    ]
    assert_same_rows(results[query], expected)


def test_retailer_extract_preserves_extra_columns(results, data_dir):
    expected = []
    for record_key, values in records(data_dir, "retailer"):
        extra_fields = [
            f"{name}={values[name]}"
            for name in values.keys() - RETAILER_COLUMNS
            if values[name] is not None
        ]
        expected.append(
            (*record_key, *map(values.get, RETAILER_COLUMNS), sorted(extra_fields))
        )
    assert_same_rows(results["extract_retailers"], expected)


def test_daily_snapshot_refresh(results, data_dir):
    expected = []
    for day in {archive.feed_date for archive in read_archives(data_dir)}:
        if snapshot_date := max(
            (usable_day for usable_day in usable_days(data_dir) if usable_day <= day),
            default=None,
        ):
            for table, role in TABLE_ROLES.items():
                rows = [values for _, values in records(data_dir, role, snapshot_date)]
                price_sum = (
                    total(row.get(LIST_PRICE) for row in rows)
                    if role == "prices"
                    else None
                )
                n_retailers = count_distinct(row.get(RETAILER_ID) for row in rows)
                expected.append(
                    (day, table, snapshot_date, len(rows), n_retailers, price_sum)
                )
    assert_same_rows(results["refresh_snapshot"], expected)


def test_snapshot_refresh_restart(results, data_dir):
    *_, previous_day, latest_day = usable_days(data_dir)
    expected = [
        (phase, table, day, len(records(data_dir, role, day)))
        for phase, day in {
            "stopped": previous_day,
            "restarted": latest_day,
            "repeated": latest_day,
        }.items()
        for table, role in TABLE_ROLES.items()
    ]
    assert_same_rows(results["refresh_snapshot_restart"], expected)


def test_basket_ranking_from_archives(results, data_dir):
    expected = []
    for day in usable_days(data_dir):
        chains_by_banner, offers = defaultdict(set), defaultdict(
            lambda: defaultdict(list)
        )
        for _, row in records(data_dir, "retailer", day):
            chains_by_banner[tuple(map(row.get, BANNER_KEY))].add(row.get(CHAIN_NAME))
        for _, row in records(data_dir, "prices", day):
            banner_key = tuple(map(row.get, BANNER_KEY))
            if (
                None not in banner_key
                and row.get(EAN) in defaults.DEFAULT_BASKET
                and (row.get(LIST_PRICE) or 0) > 0
            ):
                for chain in chains_by_banner[banner_key]:
                    offers[chain][row[EAN]].append(row[LIST_PRICE])
        totals = [
            (
                sum(map(min, prices.values())).quantize(Decimal("0.01"), ROUND_HALF_UP),
                chain is None,
                chain,
            )
            for chain, prices in offers.items()
            if len(prices) == len(defaults.DEFAULT_BASKET)
        ]
        expected += [
            (day, position, chain, amount)
            for position, (amount, _, chain) in enumerate(sorted(totals), 1)
        ]
    assert expected
    assert_same_rows(results["feed_to_basket_ranking"], expected)


def test_bundle_quarantine(results, data_dir):
    expected = [
        (archive.id, 0, "archive", 0, 0, 0)
        for archive in read_archives(data_dir)
        if not archive.bundles
    ]
    for archive, bundle in read_bundles(data_dir):
        counts = [
            (
                len(bundle.files[role].rows)
                if role in bundle.files and not bundle.fault
                else 0
            )
            for role in ROLES
        ]
        expected.append((archive.id, bundle.position, bundle.fault, *counts))
    assert_same_rows(results["bundle_quarantine"], expected)


def test_backfill_matches_full_load(results, data_dir):
    groups = defaultdict(list)
    for archive in read_archives(data_dir):
        for _, row in archive.records("prices"):
            groups[archive.feed_date, row.get(RETAILER_ID)].append(
                (archive.id, row.get(EAN), row.get(LIST_PRICE))
            )
    expected = []
    for key, rows in groups.items():
        archive_ids, eans, prices = zip(*rows)
        expected.append(
            (
                *key,
                len(rows),
                count_distinct(archive_ids),
                count_distinct(eans),
                total(prices),
            )
        )
    assert_same_rows(results["backfill_dated_prices"], expected)


def test_stream_archive_ingest(results, data_dir):
    expected = [
        (
            archive.id,
            archive.feed_date,
            archive.accepted,
            *[len(list(archive.records(role))) for role in ROLES],
            total(row.get(LIST_PRICE) for _, row in archive.records("prices")),
        )
        for archive in read_archives(data_dir)
    ]
    assert_same_rows(results["stream_archive_ingest"], expected)
