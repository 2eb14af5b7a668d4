"""Replay a stored log through a streaming job, to backfill a live table or test checkpoint recovery."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.plans.scratch import new_folder
from shelfwise.sources.warehouse import Version, Warehouse

StreamJob = Callable[[DataFrame, str], DataStreamWriter]


def replay(
    log: DataFrame,
    order_by: str,
    job: StreamJob,
    output: str | None = None,
    sessions: int = 2,
) -> Version:
    """Stream every row of ``log`` through ``job`` and return the final published version.

    ``order_by`` must be a non-null timestamp or sequence number column. Its values are split into
    ``sessions`` ranges, which are written to a landing directory one at a time. The stream processes
    each range and stops, then restarts from its checkpoint for the next.
    """
    spark = log.sparkSession
    warehouse = Warehouse(spark, output)
    warehouse.require_unused()

    landing_dir = new_folder(spark, "landing")
    for start, end in pairwise(_compute_range_boundaries(log, order_by, sessions)):
        log.filter((F.col(order_by) >= start) & (F.col(order_by) < end)).write.mode(
            "append"
        ).parquet(landing_dir.path)
        stream = spark.readStream.schema(log.schema).parquet(landing_dir.path)
        job(stream, warehouse.path).trigger(
            availableNow=True
        ).start().awaitTermination()
    landing_dir.remove()
    return warehouse.current()


def _compute_range_boundaries(
    log: DataFrame, column_name: str, n_ranges: int
) -> list[Column]:
    """Return evenly spaced boundaries from the column's minimum to just above its maximum."""
    min_value, max_value = (
        bound or 0
        for bound in log.select(
            F.min(column_name).cast("bigint"), F.max(column_name).cast("bigint")
        ).first()
    )
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // n_ranges
        for i in range(n_ranges + 1)
    ]
    return [
        F.lit(boundary).cast(log.schema[column_name].dataType)
        for boundary in boundaries
    ]
