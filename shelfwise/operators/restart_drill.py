"""Crash recovery test for the daily load: inject a failure mid-write, restart, and record what readers see.

Run it in an unused directory on production storage to verify that recovery works there too.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import snapshots
from shelfwise.operators.screening import screen
from shelfwise.operators.shaping import conform, stack
from shelfwise.plans.literals import literal_table
from shelfwise.plans.reporting import log
from shelfwise.sources.archives import role_file_blocks
from shelfwise.sources.schemas import FEED_TABLES
from shelfwise.sources.warehouse import Warehouse

_REPORT_SCHEMA = "phase string, table_name string, snapshot_date date, n_rows bigint"


class SimulatedCrash(Exception):
    """Raised inside a load to simulate a failure mid-write."""


def simulate_restart(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the second-to-last usable day, then crash, restart and rerun the last day's load.

    Returns the ``snapshot_date`` and ``n_rows`` visible to a new reader, per ``phase`` and table.
    """
    warehouse.require_unused()
    feed_dates = [
        feed_date
        for feed_date, is_usable in screen(
            role_file_blocks(archives, text_of=[])
        ).usable_days.items()
        if is_usable
    ]
    if not feed_dates:
        return literal_table(warehouse.spark, [], _REPORT_SCHEMA)
    if len(feed_dates) > 1:
        _try_load(archives, feed_dates[-2], warehouse)

    phase_reports = []
    for phase, on_written in {
        "stopped": _crash_after_two_tables,
        "restarted": None,
        "repeated": None,
    }.items():
        _try_load(archives, feed_dates[-1], warehouse, on_written)
        phase_reports.append(
            conform(
                _read_published_counts(warehouse).withColumn("phase", F.lit(phase)),
                _REPORT_SCHEMA,
            )
        )
    return stack(phase_reports)


def _try_load(
    archives: DataFrame,
    feed_date: date,
    warehouse: Warehouse,
    on_written: Callable[[str], None] | None = None,
) -> None:
    try:
        snapshots.refresh_snapshot(
            warehouse.spark, archives, feed_date, warehouse.path, on_written=on_written
        )
    except SimulatedCrash as exc:
        log.error("The load of %s failed: %s", feed_date, exc)


def _crash_after_two_tables(name: str) -> None:
    if name == FEED_TABLES[1]:
        raise SimulatedCrash(f"stopped after writing {name}")


def _read_published_counts(warehouse: Warehouse) -> DataFrame:
    if snapshot := snapshots.open_snapshot(warehouse.spark, warehouse.path):
        return snapshots.summarize_snapshots(warehouse, [snapshot])
    return literal_table(
        warehouse.spark,
        [(name, 0) for name in FEED_TABLES],
        "table_name string, n_rows bigint",
    )
