"""Daily snapshot load: atomically replace the retailer, store and price tables from one day's archives."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import EAN, FEED_DATE, LIST_PRICE, RETAILER_ID
from shelfwise.functions.dates import WEEKDAYS, archive_name
from shelfwise.functions.ids import clean_ids
from shelfwise.functions.money import MONEY_SUM_TYPE
from shelfwise.operators import extract
from shelfwise.operators.screening import FINDINGS, ScreeningResult, screen
from shelfwise.operators.shaping import (
    conform,
    normalize_headers,
    stack,
    where_not_null,
)
from shelfwise.plans.literals import literal_table
from shelfwise.plans.reporting import log
from shelfwise.plans.scratch import scratch_scope
from shelfwise.sources.archives import unpack
from shelfwise.sources.landing import read_landing_archives
from shelfwise.sources.schemas import (
    FEED_TABLES,
    PRICES,
    RETAILERS,
    SCHEMAS,
    STORED_PRICES_SCHEMA,
    STORES,
)
from shelfwise.sources.text_blocks import DEFAULT_OPTIONS, ReadOptions
from shelfwise.sources.warehouse import StoredTable, Version, Warehouse

# Lookup column per table, used as its clustering key.
LOOKUP_COLUMNS = {PRICES: EAN}


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one day's tables that stays readable after later snapshots are published."""

    version: Version

    @property
    def feed_date(self) -> date:
        """The date of the feed that the tables were loaded from."""
        return date.fromisoformat(self.version.notes[FEED_DATE])

    @property
    def retailers(self) -> DataFrame:
        """Retailer banners with their chain names and all other source columns."""
        return self._table(RETAILERS)

    @property
    def stores(self) -> DataFrame:
        """Stores with their names, types and addresses."""
        return self._table(STORES)

    @property
    def prices(self) -> DataFrame:
        """Prices, clustered by barcode so that barcode filters can skip most of the data."""
        return self._table(PRICES)

    @property
    def findings(self) -> DataFrame:
        """Validation findings, available only if the snapshot was loaded from archives."""
        return self._table(FINDINGS)

    def _table(self, name: str) -> DataFrame:
        return self.version.read(name).drop(FEED_DATE)


def open_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the current snapshot at ``path``, or ``None`` if none has been published. Read-only."""
    version = Warehouse(spark, path).current()
    return Snapshot(version) if FEED_DATE in version.notes else None


def refresh_snapshot(
    spark: SparkSession,
    archives: DataFrame | str,
    feed_date: date,
    output_path: str,
    options: ReadOptions = DEFAULT_OPTIONS,
    on_written: Callable[[str], None] | None = None,
    name_prefix: str | None = None,
) -> Snapshot | None:
    """Load one feed date and return the current snapshot after the load.

    ``archives`` is either a DataFrame of downloads, filtered to ``feed_date``, or a directory of
    that day's ZIP files. It is never modified. Rejected archives and bundles with a missing role
    are logged and stored as the snapshot's ``findings``. The previous snapshot stays current if no
    archive is accepted or if the load fails, in which case the error is propagated.
    ``on_written`` is called with each table's name after the table is written.

    Set ``name_prefix`` when the input holds a whole week of downloads. The day's archives are then
    chosen by ``select_by_weekday``, and a warning is logged if there are none.
    """
    if not isinstance(archives, DataFrame):
        archives = read_landing_archives(spark, archives, feed_date)
    if name_prefix is not None:
        archives = select_by_weekday(archives, name_prefix)
    with scratch_scope(spark):
        screened = screen(
            unpack(archives.filter(F.col(FEED_DATE) == feed_date), options)
        )
        load_days(screened, Warehouse(spark, output_path), [feed_date], on_written)
    return open_snapshot(spark, output_path)


def select_by_weekday(archives: DataFrame, name_prefix: str) -> DataFrame:
    """Select archives named after a weekday and set ``feed_date`` to the date of the run that loads them.

    A run considers downloads from its own date and the previous six days, and loads those named after its
    weekday, so each archive maps to exactly one run. ``fetched_for`` preserves the original download date.
    """
    week = [F.date_add(FEED_DATE, offset) for offset in range(len(WEEKDAYS))]
    run_date = F.coalesce(
        *[
            F.when(F.col("file_name") == archive_name(day, name_prefix), day)
            for day in week
        ]
    )
    return where_not_null(
        archives.withColumns({"fetched_for": F.col(FEED_DATE), FEED_DATE: run_date}),
        FEED_DATE,
    )


def load_days(
    screened: ScreeningResult,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    on_written: Callable[[str], None] | None = None,
) -> dict[date, Snapshot | None]:
    """Load the given feed dates (default: all screened) in order and return the current snapshot after each.

    The tables and outcome for each day are the same as if it were loaded alone. To speed up backfills,
    all days are first written in a single batch. If that fails, they are loaded one at a time, so that
    the days before the failure are still published.
    """
    days = sorted(screened.usable_days if days is None else days)
    usable_days = [day for day in days if screened.usable_days.get(day)]
    written = {}
    if len(usable_days) > 1:
        try:
            written = _write_days(screened, warehouse, usable_days, on_written)
        except (Py4JJavaError, PySparkException, OSError) as error:
            log.error(
                "Writing %d days at once failed, so they are loaded one by one: %s",
                len(usable_days),
                error,
            )

    current = open_snapshot(warehouse.spark, warehouse.path)
    snapshots_by_day = {}
    for day in days:
        if day in usable_days:
            current = _publish(
                warehouse,
                (written or _write_days(screened, warehouse, [day], on_written))[day],
                day,
            )
        else:
            outcome = "accepted" if day in screened.usable_days else "found"
            log.warning(
                "No archive of %s was %s; the previous snapshot stays current.",
                day,
                outcome,
            )
        snapshots_by_day[day] = current
    return snapshots_by_day


def replace_snapshot(
    warehouse: Warehouse,
    retailers: DataFrame,
    stores: DataFrame,
    prices: DataFrame,
    feed_date: date,
) -> Snapshot:
    """Clean externally parsed tables and publish them as the snapshot for ``feed_date``."""
    normalized = {
        RETAILERS: normalize_headers(retailers),
        STORES: conform(normalize_headers(stores), SCHEMAS[STORES]),
        PRICES: conform(normalize_headers(prices), STORED_PRICES_SCHEMA),
    }
    cleaned = {
        name: clean_ids(df).withColumn(FEED_DATE, F.lit(feed_date))
        for name, df in normalized.items()
    }
    return _publish(
        warehouse,
        [_write(warehouse, name, df) for name, df in cleaned.items()],
        feed_date,
    )


def summarize_snapshots(
    warehouse: Warehouse, snapshots: Iterable[Snapshot]
) -> DataFrame:
    """Compute statistics per ``table_name`` and ``snapshot_date`` for snapshots of distinct dates.

    Returns ``n_rows``, ``n_retailers`` and, for the price table, ``price_sum``. Each table is
    scanned once, regardless of the number of snapshots.
    """
    versions = {snapshot.feed_date: snapshot.version for snapshot in snapshots}
    # Zero-count placeholder rows keep empty tables in the result.
    placeholders = [
        (name, day, None, None, 0) for name in FEED_TABLES for day in versions
    ]
    schema = f"table_name string, snapshot_date date, {RETAILER_ID} string, price {MONEY_SUM_TYPE}, n int"
    dfs = [literal_table(warehouse.spark, placeholders, schema)]
    for name in FEED_TABLES if versions else []:
        df = warehouse.read(
            reduce(
                StoredTable.plus,
                [version.tables[name] for version in versions.values()],
            )
        )
        price = [f"{LIST_PRICE} AS price"] if name == PRICES else []
        dfs.append(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"{FEED_DATE} AS snapshot_date",
                RETAILER_ID,
                *price,
                "1 AS n",
            )
        )
    return (
        stack(dfs)
        .groupBy("table_name", "snapshot_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct(RETAILER_ID).alias("n_retailers"),
            F.sum("price").cast(MONEY_SUM_TYPE).alias("price_sum"),
        )
    )


def _write_days(
    screened: ScreeningResult,
    warehouse: Warehouse,
    days: list[date],
    on_written: Callable[[str], None] | None,
) -> dict[date, list[StoredTable]]:
    """Write the tables and return them by day. Days share a retailer table only if their columns match."""
    retailers_by_day, notify = {}, on_written or (lambda name: None)
    blocks = _filter_by_dates(screened.blocks, days)
    columns_by_day = extract.retailer_columns(blocks)
    for columns in set(columns_by_day.values()):
        matching_days = [day for day in days if columns_by_day[day] == columns]
        retailers = extract.retailers(
            _filter_by_dates(blocks, matching_days), [FEED_DATE], columns
        ).drop("row_no")
        retailers_by_day |= dict.fromkeys(
            matching_days, _write(warehouse, RETAILERS, retailers)
        )
    notify(RETAILERS)

    shared_tables = []
    for name, df in extract.feed_tables(blocks, [FEED_DATE], [STORES, PRICES]):
        shared_tables.append(_write(warehouse, name, df))
        notify(name)
    shared_tables.append(
        _write(warehouse, FINDINGS, _filter_by_dates(screened.findings, days))
    )
    return {
        day: [retailer_table, *shared_tables]
        for day, retailer_table in retailers_by_day.items()
    }


def _filter_by_dates(df: DataFrame, days: list[date]) -> DataFrame:
    return df.filter(F.col(FEED_DATE).isin(days))


def _write(warehouse: Warehouse, name: str, df: DataFrame) -> StoredTable:
    return warehouse.write(
        name, df, partition_by=FEED_DATE, cluster_by=LOOKUP_COLUMNS.get(name)
    )


def _publish(
    warehouse: Warehouse, tables: list[StoredTable], feed_date: date
) -> Snapshot:
    draft = warehouse.draft()
    draft.tables.pop(FINDINGS, None)
    draft.tables.update({table.name: table.only([feed_date]) for table in tables})
    return Snapshot(draft.publish(feed_date=feed_date.isoformat()))
