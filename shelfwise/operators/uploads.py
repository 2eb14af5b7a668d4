"""Read files that retailers upload between daily feeds and upsert them into warehouse tables.

``files`` is a DataFrame with ``file_id``, ``file_path``, ``landed_at`` and ``content``: either a table
of uploads or the result of ``sources.landing.read_landing_files``.

Each merged row records its source upload, so merges are idempotent and order-independent, and an
older upload never overwrites a newer one. Tables are merge-on-read: a merge writes only the uploaded
records, and the latest record per key is resolved at read time.
"""

import io
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import (
    LIST_PRICE,
    LISTING_KEY,
    STORE_KEY,
    STORE_COLUMNS,
    STORE_DETAIL_COLUMNS,
)
from shelfwise.functions.ids import clean_ids
from shelfwise.functions.money import parse_price
from shelfwise.functions.names import PRICES_ROLE, STORES_ROLE, has_role
from shelfwise.operators.offers import store_prices, with_valid_price
from shelfwise.operators.shaping import conform, where_not_null
from shelfwise.plans.ranking import first_by
from shelfwise.plans.reporting import report_findings
from shelfwise.plans.scratch import scratch_scope, stage
from shelfwise.plans.workers import flat_map
from shelfwise.sources import pipe_text
from shelfwise.sources.text_blocks import (
    BLOCK_SCHEMA,
    DEFAULT_OPTIONS,
    ReadOptions,
    cut,
)
from shelfwise.sources.warehouse import Version, Warehouse

LISTING_PRICES = "listing_prices"
CURRENT_STORES = "current_stores"


def upload_blocks(
    files: DataFrame, options: ReadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Split the files into text blocks, recording any read error in ``fault``."""
    contents = files.select(
        "file_id", "file_path", "landed_at", F.col("content").cast("binary")
    )
    blocks = flat_map(
        contents,
        lambda content: cut(io.BytesIO(content), options),
        ["content"],
        BLOCK_SCHEMA,
    )
    return pipe_text.with_column_names(blocks)


def read_uploads(
    files: DataFrame,
    role: str,
    columns: Sequence[str],
    options: ReadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Read all files of one role as string columns, unioned by name. Corrupt files are reported and skipped."""
    blocks = pipe_text.stage_blocks(
        upload_blocks(files.filter(has_role(F.col("file_path"), role)), options)
    )
    bad_blocks = blocks.filter(F.isnotnull("fault"))
    corrupt_files = stage(
        bad_blocks.groupBy("file_id", "file_path").agg(
            pipe_text.most_severe_fault().alias("fault")
        )
    )
    if corrupt_files.n_rows:
        report_findings("Damaged file skipped", corrupt_files.rows)
        blocks = blocks.join(corrupt_files.for_join(), "file_id", "left_anti")
    return pipe_text.records(blocks, ["file_id", "landed_at"], columns)


def start_prices(prices: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the merge target for price uploads with the lowest list price per listing."""
    _initialize_table(
        warehouse,
        LISTING_PRICES,
        store_prices(prices).withColumn("previous_price", F.col(LIST_PRICE)),
    )


def merge_prices(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert price uploads, keeping each listing's lowest price from its latest file. Returns ``merged_prices``."""
    with scratch_scope(warehouse.spark):
        records = clean_ids(
            read_uploads(files, PRICES_ROLE, [*LISTING_KEY, LIST_PRICE])
        )
        valid_df = with_valid_price(
            records.withColumn(LIST_PRICE, parse_price(LIST_PRICE))
        )
        return merged_prices(
            _upsert(
                warehouse,
                LISTING_PRICES,
                where_not_null(valid_df, *LISTING_KEY),
                _latest_prices,
            )
        )


def merged_prices(version: Version) -> DataFrame:
    """Return one row per listing with its current price.

    Each row also has ``previous_price`` (the initial price), ``file_id`` (the source upload) and
    ``action`` (``kept``, ``inserted``, ``confirmed`` or ``updated``).
    """
    merged = _latest_prices(version.read(LISTING_PRICES))
    action = _merge_action(
        is_new=F.isnull("previous_price"),
        is_unchanged=F.col(LIST_PRICE) == F.col("previous_price"),
    )
    return merged.select(*LISTING_KEY, LIST_PRICE, "previous_price", "file_id", action)


def start_stores(stores: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the merge target for store uploads, keeping the row per store whose details sort first."""
    deduped = (
        where_not_null(stores, *STORE_KEY)
        .groupBy(*STORE_KEY)
        .agg(first_by(*STORE_DETAIL_COLUMNS).alias("first"))
    )
    details = deduped.select(
        *STORE_KEY, *[f"first.{name}" for name in STORE_DETAIL_COLUMNS]
    )
    baseline_cols = {
        "row_no": F.lit(0).cast("bigint"),
        "start": F.struct(*STORE_DETAIL_COLUMNS),
    }
    _initialize_table(warehouse, CURRENT_STORES, details.withColumns(baseline_cols))


def merge_stores(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert store uploads, overwriting all details with each store's latest record. Returns ``merged_stores``."""
    with scratch_scope(warehouse.spark):
        records = clean_ids(read_uploads(files, STORES_ROLE, STORE_COLUMNS))
        return merged_stores(
            _upsert(
                warehouse,
                CURRENT_STORES,
                where_not_null(records, *STORE_KEY),
                _latest_stores,
            )
        )


def merged_stores(version: Version) -> DataFrame:
    """Return one row per store with its current details. See ``merged_prices`` for ``file_id`` and ``action``."""
    merged = _latest_stores(version.read(CURRENT_STORES))
    action = _merge_action(
        is_new=F.isnull("start"),
        is_unchanged=F.col("start") == F.struct(*STORE_DETAIL_COLUMNS),
    )
    return merged.select(*STORE_COLUMNS, "file_id", action)


def _latest_prices(rows: DataFrame) -> DataFrame:
    precedence = F.struct(
        "landed_at", "file_id", (-F.col(LIST_PRICE)).alias("cheapness"), LIST_PRICE
    )
    latest = rows.groupBy(*LISTING_KEY).agg(
        F.max(precedence).alias("won"), F.max("previous_price").alias("previous_price")
    )
    return latest.select(*LISTING_KEY, "previous_price", "won.*").drop("cheapness")


def _latest_stores(rows: DataFrame) -> DataFrame:
    precedence = F.struct("landed_at", "file_id", "row_no", *STORE_DETAIL_COLUMNS)
    latest = rows.groupBy(*STORE_KEY).agg(
        F.max(precedence).alias("won"), F.max("start").alias("start")
    )
    return latest.select(*STORE_KEY, "start", "won.*")


def _merge_action(is_new: Column, is_unchanged: Column) -> Column:
    action = (
        F.when(F.isnull("file_id"), "kept")
        .when(is_new, "inserted")
        .when(is_unchanged, "confirmed")
    )
    return action.otherwise("updated").alias("action")


def _initialize_table(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    null_upload_cols = {
        "landed_at": F.lit(None).cast("timestamp"),
        "file_id": F.lit(None).cast("bigint"),
    }
    warehouse.replace(name, rows.withColumns(null_upload_cols))


def _upsert(
    warehouse: Warehouse,
    name: str,
    records: DataFrame,
    dedupe: Callable[[DataFrame], DataFrame],
) -> Version:
    draft = warehouse.draft()
    if name not in draft.tables:
        raise LookupError(
            f"Write the starting table {name} in {warehouse.path} before merging into it."
        )
    draft.accumulate(name, conform(records, draft.tables[name].schema), dedupe)
    return draft.publish()
