"""Load input tables as plain Python rows for brute-force reference implementations of the jobs."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import Decimal
from functools import cache

import pyarrow.parquet as pq

from shelfwise.columns import (
    BANNER_KEY,
    CHAIN_NAME,
    EAN,
    ID_COLUMNS,
    LIST_PRICE,
    STORE_KEY,
)
from tests.support.plain_feed import clean_id


@cache
def clean_rows(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return [
        {
            name: clean_id(value) if name in ID_COLUMNS else value
            for name, value in row.items()
        }
        for row in rows
    ]


def key(row: dict, columns: list[str]) -> tuple:
    return tuple(row[column] for column in columns)


def read_valid_price_rows(folder: str) -> list[dict]:
    return [
        row
        for row in clean_rows(folder, "precios")
        if row[EAN] is not None and (row[LIST_PRICE] or 0) > 0
    ]


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for group_key, value in pairs:
        groups[group_key].append(value)
    return dict(groups)


def most_common(values: Iterable):
    """Return the most frequent non-null value (the smallest on a tie), or ``None`` if there is none."""
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def min_prices_by_store(folder: str) -> dict[tuple, Decimal]:
    """Return the minimum price for each ``(store, barcode)``."""
    rows = [
        row for row in read_valid_price_rows(folder) if None not in key(row, STORE_KEY)
    ]
    listings = group_by_key(
        ((key(row, STORE_KEY), row[EAN]), row[LIST_PRICE]) for row in rows
    )
    return {listing: min(prices) for listing, prices in listings.items()}


def min_prices_by_chain(folder: str) -> dict[str | None, dict[str, Decimal]]:
    """Return each chain's minimum price for each barcode."""
    chains_by_banner = group_by_key(
        (key(row, BANNER_KEY), row[CHAIN_NAME])
        for row in clean_rows(folder, "comercios")
    )
    min_prices = defaultdict(dict)
    for row in read_valid_price_rows(folder):
        for chain in (
            chains_by_banner.get(key(row, BANNER_KEY), [])
            if None not in key(row, BANNER_KEY)
            else []
        ):
            min_prices[chain][row[EAN]] = min(
                row[LIST_PRICE], min_prices[chain].get(row[EAN], row[LIST_PRICE])
            )
    return dict(min_prices)


def read_basket_eans(folder: str) -> dict[int, list[str]]:
    """Return each basket's distinct non-null barcodes, in order of first appearance."""
    rows = clean_rows(folder, "baskets")
    return {
        row["basket_id"]: [
            ean for ean in dict.fromkeys(row["eans"] or []) if ean is not None
        ]
        for row in rows
    }


def find_connected_components(groups: Iterable[Iterable]) -> dict:
    """Map each node to its connected component, treating nodes in the same group as connected."""
    components = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in set(group)))
        components.update(dict.fromkeys(merged, merged))
    return components
