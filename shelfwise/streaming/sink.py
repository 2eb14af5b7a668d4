"""The idempotent ``foreachBatch`` sink shared by all streaming jobs.

Rows can arrive arbitrarily late and must still be processed, so no watermark could safely evict
state. The published tables therefore serve as the state: they live on shared storage rather than
in executors, and each batch only appends its own rows or rewrites the date partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.plans.scratch import scratch_scope
from shelfwise.sources.warehouse import Transaction, Warehouse


def build_stream_writer(
    stream: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, Transaction], object],
) -> DataStreamWriter:
    """Build a writer that commits each batch atomically. The caller sets a trigger and calls ``start``.

    The batch ID is committed with the batch's changes. If the stream stops after the commit but before
    checkpointing, Spark redelivers the batch and it is skipped. The checkpoint is stored in the output
    directory so that the two are retained or lost together; each stream needs its own directory.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = Warehouse(batch.sparkSession, output).draft()
        if batch_id > draft.notes.get("batch_id", -1):
            with scratch_scope(batch.sparkSession):
                apply_batch(batch, draft)
            draft.publish(batch_id=batch_id)

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
