"""Explicit schemas for the input tables. They avoid a schema inference job per read and catch type changes."""

from shelfwise.columns import (
    BRAND,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
    LISTING_KEY,
    MONEY_COLUMNS,
    PRICE_COLUMNS,
    PRODUCT_CODE,
    PROMO_1,
    RETAILER_COLUMNS,
    STORE_KEY,
    STORE_COLUMNS,
)
from shelfwise.functions.money import MONEY_TYPE

# The three tables in the daily feed.
RETAILERS = "comercios"
STORES = "sucursales"
PRICES = "precios"
FEED_TABLES = [RETAILERS, STORES, PRICES]

PRODUCT_FILE_TEXT_COLUMNS = [*STORE_KEY, EAN, PRODUCT_CODE, DESCRIPTION, BRAND]


def _columns_to_ddl(names: list[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "feed_archives": "archive_id bigint, file_name string, feed_date date, landed_at timestamp, content binary",
    "feed_files": "file_id bigint, file_path string, landed_at timestamp, content string",
    RETAILERS: _columns_to_ddl(
        [*RETAILER_COLUMNS, "comercio_razon_social", "comercio_ultima_actualizacion"],
        "string",
    ),
    STORES: _columns_to_ddl(STORE_COLUMNS, "string"),
    PRICES: f"{_columns_to_ddl(PRODUCT_FILE_TEXT_COLUMNS, 'string')}, {_columns_to_ddl(MONEY_COLUMNS, MONEY_TYPE)}",
    "price_history": (
        "row_id bigint, feed_date date, received_at timestamp, "
        f"{_columns_to_ddl(LISTING_KEY, 'string')}, {_columns_to_ddl([LIST_PRICE, PROMO_1], MONEY_TYPE)}"
    ),
    "listing_history": (
        "row_id bigint, feed_date date, received_at timestamp, "
        f"{_columns_to_ddl([*LISTING_KEY, DESCRIPTION], 'string')}, {LIST_PRICE} {MONEY_TYPE}"
    ),
    "baskets": "basket_id bigint, created_at timestamp, eans array<string>",
    "searches": "search_id bigint, searched_at timestamp, texto string, limite int",
}

# Schema of the price table in a snapshot.
STORED_PRICES_SCHEMA = ", ".join(
    f"{name} {MONEY_TYPE if name in MONEY_COLUMNS else 'string'}"
    for name in PRICE_COLUMNS
)
