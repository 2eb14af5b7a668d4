"""Load the feed into warehouse tables. All returned metrics are read back from the published data."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import EAN, FEED_DATE, PRODUCTS_FOUND, PRICE_COLUMNS
from shelfwise.functions.dates import WEEKDAYS
from shelfwise.operators import (
    compare,
    loads,
    offers,
    restart_drill,
    snapshots,
    uploads,
)
from shelfwise.operators.screening import screen
from shelfwise.plans.literals import literal_table
from shelfwise.plans.scratch import scratch_scope
from shelfwise.queries import defaults
from shelfwise.sources.archives import BUNDLE_KEY, unpack
from shelfwise.sources.schemas import FEED_TABLES, PRICES, RETAILERS
from shelfwise.sources.tables import TableReader
from shelfwise.sources.warehouse import Warehouse


def refresh_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily load for each feed date in order, and summarise the current snapshot after each run."""
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        snapshots_by_date = snapshots.load_days(
            screen(unpack(TableReader(spark, data_dir).archives())), warehouse
        )
    return _summarize_current_snapshots(snapshots_by_date, warehouse)


def weekday_feed_load(
    spark: SparkSession,
    data_dir: str,
    prefix: str = defaults.ARCHIVE_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Run the daily load with a one-week lookback, selecting archives by weekday name; return per-run metrics."""
    archives = TableReader(spark, data_dir).archives()
    warehouse = Warehouse(spark, output)
    counts_by_date = dict(archives.groupBy(FEED_DATE).count().collect())
    selected = snapshots.select_by_weekday(archives, prefix).filter(
        F.col(FEED_DATE).isin(list(counts_by_date))
    )
    screened = screen(unpack(selected))
    summary = _summarize_current_snapshots(
        snapshots.load_days(screened, warehouse, list(counts_by_date)), warehouse
    )

    lookback_counts = [
        (
            run_date,
            sum(
                n
                for day, n in counts_by_date.items()
                if 0 <= (run_date - day).days < len(WEEKDAYS)
            ),
        )
        for run_date in counts_by_date
    ]
    validation_results = selected.select("archive_id", "fetched_for").join(
        screened.verdicts, "archive_id"
    )
    selection_counts = validation_results.groupBy(FEED_DATE).agg(
        F.count("*").alias("n_chosen"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(F.col("accepted") & (F.col("fetched_for") < F.col(FEED_DATE))).alias(
            "n_stale"
        ),
    )
    runs = (
        literal_table(spark, lookback_counts, f"{FEED_DATE} date, n_seen bigint")
        .join(selection_counts, FEED_DATE, "left")
        .fillna(0)
    )
    return runs.join(
        summary.filter(F.col("table_name") == PRICES), FEED_DATE, "left"
    ).selectExpr(
        f"{FEED_DATE} AS run_date",
        "n_chosen",
        "n_seen - n_chosen AS n_skipped",
        "n_accepted",
        "n_stale",
        "snapshot_date",
        "n_rows AS n_price_rows",
        "price_sum",
    )


def refresh_snapshot_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a load that fails after writing two tables, and report what readers see before and after restarts."""
    return restart_drill.simulate_restart(
        TableReader(spark, data_dir).archives(), Warehouse(spark, output)
    )


def feed_to_basket_ranking(
    spark: SparkSession,
    data_dir: str,
    eans: Sequence[str] = defaults.DEFAULT_BASKET,
    output: str | None = None,
) -> DataFrame:
    """Load daily retailers and prices from the archives, and rank the chains for a basket per feed date."""
    published = loads.load_dated(
        TableReader(spark, data_dir).archives(),
        Warehouse(spark, output),
        [RETAILERS, PRICES],
    )
    basket_prices = offers.filter_by_eans(published.read(PRICES), eans)
    best_prices = offers.best_prices(
        basket_prices, published.read(RETAILERS), within=[FEED_DATE]
    )
    return compare.rank_chains(best_prices, len(eans), within=[FEED_DATE]).drop(
        PRODUCTS_FOUND
    )


def bundle_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid bundles and quarantine invalid ones; return each bundle's rejection reason or row counts."""
    published = loads.load_with_quarantine(
        TableReader(spark, data_dir).archives(), Warehouse(spark, output)
    )
    return loads.with_stored_counts(
        published.read(loads.BUNDLES), published, BUNDLE_KEY
    ).drop("price_sum")


def backfill_dated_prices(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = defaults.LANDING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Backfill dated prices in two batches split at ``first_run_at``, rerun the second and summarise the table."""
    archives = TableReader(spark, data_dir).archives()
    warehouse = Warehouse(spark, output)
    before_cutoff = F.col("landed_at") < first_run_at
    for batch_filter in (before_cutoff, ~before_cutoff, ~before_cutoff):
        loads.backfill_prices(archives.filter(batch_filter), warehouse)
    return loads.summarize_dated_prices(warehouse.current().read(PRICES))


def merge_price_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed's prices, upsert the uploaded price files and return the merge outcome per listing."""
    tables = TableReader(spark, data_dir)
    warehouse = Warehouse(spark, output)
    uploads.start_prices(tables.prices(), warehouse)
    return uploads.merge_prices(tables.uploads(), warehouse)


def merge_store_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed's stores, upsert the uploaded store files and return the merge outcome per store."""
    tables = TableReader(spark, data_dir)
    warehouse = Warehouse(spark, output)
    uploads.start_stores(tables.stores(), warehouse)
    return uploads.merge_stores(tables.uploads(), warehouse)


def clustered_price_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full price table, clustered by barcode for fast lookups, and return the stored table."""
    prices = TableReader(spark, data_dir).prices().select(PRICE_COLUMNS)
    return Warehouse(spark, output).replace(PRICES, prices, cluster_by=EAN)


def snapshot_replace(
    spark: SparkSession,
    data_dir: str,
    feed_date: date = defaults.PARSED_FEED_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the three parsed tables as a snapshot, and return its summary."""
    warehouse = _publish_parsed_feed(TableReader(spark, data_dir), feed_date, output)
    return snapshots.summarize_snapshots(
        warehouse, [snapshots.open_snapshot(spark, warehouse.path)]
    )


def snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    feed_date: date = defaults.PARSED_FEED_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the three parsed tables as a snapshot, then reopen it and return its prices."""
    warehouse = _publish_parsed_feed(TableReader(spark, data_dir), feed_date, output)
    return snapshots.open_snapshot(spark, warehouse.path).prices


def _summarize_current_snapshots(
    snapshots_by_date: dict[date, snapshots.Snapshot | None], warehouse: Warehouse
) -> DataFrame:
    current_snapshots = {
        day: snapshot for day, snapshot in snapshots_by_date.items() if snapshot
    }
    date_pairs = [
        (day, snapshot.feed_date) for day, snapshot in current_snapshots.items()
    ]
    runs = literal_table(
        warehouse.spark, date_pairs, f"{FEED_DATE} date, snapshot_date date"
    )
    summary = snapshots.summarize_snapshots(warehouse, current_snapshots.values())
    return runs.join(summary, "snapshot_date").select(FEED_DATE, *summary.columns)


def _publish_parsed_feed(
    tables: TableReader, feed_date: date, output: str | None
) -> Warehouse:
    warehouse = Warehouse(tables.spark, output)
    snapshots.replace_snapshot(warehouse, *map(tables.raw, FEED_TABLES), feed_date)
    return warehouse
