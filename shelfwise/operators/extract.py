"""Extract the retailer, store, price and catalogue tables from unpacked archives.

``blocks`` is always the result of ``sources.archives.unpack``, or a subset of it. No records are
dropped: footers, duplicates and invalid prices are kept, and filtering is left to downstream queries.
"""

from collections.abc import Iterator, Sequence, Set
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfwise.columns import (
    CATALOG_COLUMNS,
    FEED_DATE,
    MONEY_COLUMNS,
    PRICE_COLUMNS,
    RETAILER_COLUMNS,
    STORE_COLUMNS,
)
from shelfwise.functions.ids import clean_ids
from shelfwise.functions.money import parse_price
from shelfwise.functions.names import PRICES_ROLE, RETAILER_ROLE, STORES_ROLE, quoted
from shelfwise.plans.reporting import log
from shelfwise.plans.scratch import stage
from shelfwise.sources import pipe_text
from shelfwise.sources.archives import ARCHIVE_COLUMNS, BUNDLE_KEY
from shelfwise.sources.schemas import FEED_TABLES, PRICES, RETAILERS, STORES
from shelfwise.sources.warehouse import LOAD, Transaction

_SOURCE_NAME = "source_name"
# Column names reserved by the stored tables or by Spark's Parquet reader.
_RESERVED_NAMES = [
    "",
    "row_no",
    LOAD,
    *ARCHIVE_COLUMNS,
    *BUNDLE_KEY,
    *RETAILER_COLUMNS,
    "_tmp_metadata_row_index",
]

TABLE_ROLES = {RETAILERS: RETAILER_ROLE, STORES: STORES_ROLE, PRICES: PRICES_ROLE}


def retailer_columns(blocks: DataFrame) -> dict[date, frozenset[str]]:
    """Return the column names found in the retailer files for each feed date."""
    names = _filter_by_role(blocks, RETAILER_ROLE).select(
        FEED_DATE, F.explode("columns").alias("name")
    )
    return {
        feed_date: frozenset(columns)
        for feed_date, columns in names.groupBy(FEED_DATE)
        .agg(F.collect_set("name"))
        .collect()
    }


def retailers(
    blocks: DataFrame, keep: Sequence[str] = BUNDLE_KEY, columns: Set[str] | None = None
) -> DataFrame:
    """Extract the retailer records, using the union of all retailer files' columns as the schema.

    Reserved names such as ``row_no``, and names that collide case-insensitively, are prefixed with
    ``source_``. Pass the files' ``columns``, if already known, to avoid an extra scan.
    """
    source_columns = (
        set().union(*retailer_columns(blocks).values()) if columns is None else columns
    )
    values = F.col("values")
    extra_columns = [
        values[column].alias(
            name, metadata={} if name == column else {_SOURCE_NAME: column}
        )
        for column, name in _resolve_column_names(
            source_columns - set(RETAILER_COLUMNS), keep
        ).items()
    ]
    fixed_columns = [
        *keep,
        "row_no",
        *[values[name].alias(name) for name in RETAILER_COLUMNS],
    ]
    return clean_ids(
        pipe_text.parse_value_maps(_filter_by_role(blocks, RETAILER_ROLE), keep).select(
            *fixed_columns, *extra_columns
        )
    )


def fold_extra_columns(
    retailer_table: DataFrame, keep: Sequence[str] = BUNDLE_KEY
) -> DataFrame:
    """Give ``retailers`` a fixed schema by collapsing extra columns into ``other_values``, a sorted array of ``name=value`` strings."""
    fixed_columns = [*keep, "row_no", *RETAILER_COLUMNS]
    pairs = [
        F.concat(
            F.lit(field.metadata.get(_SOURCE_NAME, field.name) + "="),
            F.col(quoted(field.name)),
        )
        for field in retailer_table.schema
        if field.name not in fixed_columns
    ]
    other_values = F.sort_array(F.array_compact(F.array(*pairs).cast("array<string>")))
    return retailer_table.select(*fixed_columns, other_values.alias("other_values"))


def stores(blocks: DataFrame, keep: Sequence[str] = BUNDLE_KEY) -> DataFrame:
    """Extract the store records with the seven ``STORE_COLUMNS``."""
    return _parse_role_records(blocks, STORES_ROLE, keep, STORE_COLUMNS)


def catalog(blocks: DataFrame, keep: Sequence[str] = BUNDLE_KEY) -> DataFrame:
    """Extract the barcode, description, brand and product code from every price record."""
    return _parse_role_records(blocks, PRICES_ROLE, keep, CATALOG_COLUMNS)


def prices(blocks: DataFrame, keep: Sequence[str] = BUNDLE_KEY) -> DataFrame:
    """Extract typed price records with the nine ``PRICE_COLUMNS``. Unparseable prices become null and their count is logged.

    The text is parsed once into a staged table, and parse failures are counted in the same pass.
    """
    parsed = stage(_parse_prices(blocks, keep), **_unreadable_counts())
    _log_unreadable_prices(parsed.figures)
    return parsed.rows.select(*keep, "row_no", *PRICE_COLUMNS)


def append_prices(
    blocks: DataFrame, keep: Sequence[str], transaction: Transaction
) -> None:
    """Append ``prices`` to a table partitioned by feed date. Parsing, counting failures and writing share one pass."""
    observation = Observation()
    metrics = [count.alias(column) for column, count in _unreadable_counts().items()]
    parsed = (
        _parse_prices(blocks, keep)
        .observe(observation, *metrics)
        .select(*keep, *PRICE_COLUMNS)
    )
    # Spark drops the observation from a plan that turns out to be empty.
    if transaction.append(PRICES, parsed, partition_by=FEED_DATE).folders:
        _log_unreadable_prices(observation.get)


def feed_tables(
    blocks: DataFrame, keep: Sequence[str], table_names: Sequence[str] = FEED_TABLES
) -> Iterator[tuple[str, DataFrame]]:
    """Lazily yield ``(name, DataFrame)`` for each table to store, with the ``keep`` columns first."""
    extractors = {RETAILERS: retailers, STORES: stores, PRICES: prices}
    return (
        (name, extractors[name](blocks, keep).drop("row_no")) for name in table_names
    )


def _parse_prices(blocks: DataFrame, keep: Sequence[str]) -> DataFrame:
    presence_flags = {f"_had_{name}": F.isnotnull(name) for name in MONEY_COLUMNS}
    raw_prices = _parse_role_records(blocks, PRICES_ROLE, keep, PRICE_COLUMNS)
    return raw_prices.withColumns(
        presence_flags | {name: parse_price(name) for name in MONEY_COLUMNS}
    )


def _unreadable_counts() -> dict[str, Column]:
    return {
        name: F.expr(f"count_if(_had_{name} AND {name} IS NULL)")
        for name in MONEY_COLUMNS
    }


def _log_unreadable_prices(failure_counts: dict[str, int]) -> None:
    log_fn = log.warning if any(failure_counts.values()) else log.info
    log_fn(
        "Unreadable prices: %s",
        ", ".join(f"{name}={count}" for name, count in failure_counts.items()),
    )


def _filter_by_role(blocks: DataFrame, role: str) -> DataFrame:
    return blocks.filter(F.col("role") == role)


def _parse_role_records(
    blocks: DataFrame, role: str, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return clean_ids(pipe_text.records(_filter_by_role(blocks, role), keep, columns))


def _resolve_column_names(columns: Set[str], keep: Sequence[str]) -> dict[str, str]:
    """Map each source column, in sorted order, to a unique output name. Spark treats names with the same uppercase form as equal."""
    used_names = {name.upper() for name in (*_RESERVED_NAMES, *keep)}
    resolved_names = {}
    for column in sorted(columns):
        name = column
        while name.upper() in used_names or (name != column and name in columns):
            name = f"source_{name}"
        used_names.add(name.upper())
        resolved_names[column] = name
    return resolved_names
