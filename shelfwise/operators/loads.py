"""Alternatives to the daily full refresh: date-partitioned loads and loads that quarantine invalid bundles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import EAN, FEED_DATE, LIST_PRICE, RETAILER_ID
from shelfwise.functions.money import MONEY_SUM_TYPE
from shelfwise.operators import extract
from shelfwise.operators.screening import FINDINGS, ScreeningResult, screen
from shelfwise.operators.shaping import stack
from shelfwise.operators.snapshots import LOOKUP_COLUMNS
from shelfwise.plans.scratch import stage_lookup_table, scratch_scope, stage
from shelfwise.sources import pipe_text
from shelfwise.sources.archives import BUNDLE_KEY, bundles, unpack
from shelfwise.sources.schemas import FEED_TABLES, PRICES, RETAILERS, STORES
from shelfwise.sources.warehouse import Transaction, Version, Warehouse

LEDGER = "archives"
BUNDLES = "bundles"
QUARANTINE = "quarantine"

ROW_COUNTS = {
    RETAILERS: "n_retailer_rows",
    STORES: "n_store_rows",
    PRICES: "n_price_rows",
}


def load_dated(
    archives: DataFrame, warehouse: Warehouse, tables: Sequence[str] = FEED_TABLES
) -> Version:
    """Overwrite ``tables`` with the records of all accepted archives, partitioned by feed date."""
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        for name, df in extract.feed_tables(
            _unpack_and_screen(archives, tables).blocks, [FEED_DATE], tables
        ):
            draft.replace(
                name, df, partition_by=FEED_DATE, cluster_by=LOOKUP_COLUMNS.get(name)
            )
    return draft.publish()


def append_archives(
    archives: DataFrame, draft: Transaction, tables: Sequence[str] = FEED_TABLES
) -> bool:
    """Append unprocessed archives to the date-partitioned tables and return whether the draft changed.

    Each archive is written as new files in its feed date partition, leaving existing rows and other
    partitions untouched. The ledger of processed archives is updated in the same transaction, so reruns
    and restarts are idempotent. Rejected archives are also recorded, along with their findings.
    """
    if LEDGER in draft.tables:
        new_ids = stage(
            archives.select("archive_id").join(
                draft.read(LEDGER), "archive_id", "left_anti"
            )
        )
        if not new_ids.n_rows:
            return False
        archives = archives.join(new_ids.for_join(), "archive_id", "left_semi")

    screened = _unpack_and_screen(archives, tables)
    metadata_cols = [FEED_DATE, "archive_id"]
    for name, df in extract.feed_tables(
        screened.blocks, metadata_cols, [name for name in tables if name != PRICES]
    ):
        draft.append(name, df, partition_by=FEED_DATE)
    if PRICES in tables:
        extract.append_prices(screened.blocks, metadata_cols, draft)
    draft.accumulate(FINDINGS, screened.findings)
    draft.accumulate(LEDGER, screened.verdicts)
    return True


def backfill_prices(archives: DataFrame, warehouse: Warehouse) -> Version:
    """Backfill price history by appending unprocessed archives to ``precios``, partitioned by feed date."""
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        changed = append_archives(archives, draft, [PRICES])
    return draft.publish() if changed else warehouse.current()


def summarize_dated_prices(dated_prices: DataFrame) -> DataFrame:
    """Count rows, distinct archives and distinct barcodes, and sum prices, per feed date and retailer."""
    return dated_prices.groupBy(FEED_DATE, RETAILER_ID).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("archive_id").alias("n_archives"),
        F.count_distinct(EAN).alias("n_eans"),
        F.sum(LIST_PRICE).cast(MONEY_SUM_TYPE).alias("price_sum"),
    )


def load_with_quarantine(archives: DataFrame, warehouse: Warehouse) -> Version:
    """Load every valid bundle, even if others in its archive are invalid, and quarantine the rest.

    The ``bundles`` table lists every bundle with its fault, if any. The ``quarantine`` table stores the
    raw bytes of invalid bundles, split into chunks if large, so they can be sent back or repaired.
    """
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        blocks = unpack(archives)
        draft.replace(
            BUNDLES,
            blocks.groupBy(*BUNDLE_KEY).agg(
                pipe_text.most_severe_fault().alias("fault")
            ),
        )
        invalid = stage_lookup_table(draft.read(BUNDLES).filter(F.isnotnull("fault")))
        for name, df in extract.feed_tables(
            blocks.join(invalid, BUNDLE_KEY, "left_anti"), [FEED_DATE, *BUNDLE_KEY]
        ):
            draft.replace(name, df, cluster_by=LOOKUP_COLUMNS.get(name))
        raw_bundles = bundles(
            archives.join(invalid, "archive_id", "left_semi"),
            with_content=True,
            salvage=True,
        )
        draft.replace(QUARANTINE, raw_bundles.drop("members").join(invalid, BUNDLE_KEY))
    return draft.publish()


def with_stored_counts(
    df: DataFrame, version: Version, keys: Sequence[str]
) -> DataFrame:
    """Add per-table stored row counts and ``price_sum`` to each archive or bundle in ``df``."""
    stored_rows = stack(
        version.read(name).select(
            *keys,
            F.lit(name).alias("table_name"),
            *([LIST_PRICE] if name == PRICES else [])
        )
        for name in ROW_COUNTS
    )
    count_exprs = [
        F.count_if(F.col("table_name") == name).alias(count_col)
        for name, count_col in ROW_COUNTS.items()
    ]
    totals = stored_rows.groupBy(*keys).agg(
        *count_exprs, F.sum(LIST_PRICE).cast(MONEY_SUM_TYPE).alias("price_sum")
    )
    return df.join(totals, list(keys), "left").fillna(0, list(ROW_COUNTS.values()))


def _unpack_and_screen(archives: DataFrame, tables: Sequence[str]) -> ScreeningResult:
    return screen(
        unpack(archives, text_of=[extract.TABLE_ROLES[name] for name in tables])
    )
