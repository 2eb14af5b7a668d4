"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Staging a result cuts its lineage, survives the loss of any executor, lets several consumers read
it without recomputing it, and replaces the planner's guess at its size with a measurement.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.sizes import bytes_setting, row_bytes
from shelfwise.sources.folders import ScratchFolder

_MAX_BROADCAST_BYTES = "32m"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate table and the metrics collected on write. ``n_bytes`` is its in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]
    folder: ScratchFolder

    @property
    def is_small(self) -> bool:
        """Whether the rows may be broadcast: they take no more than ``spark.shelfwise.maxBroadcastBytes``."""
        spark = self.rows.sparkSession
        return self.n_bytes <= bytes_setting(
            spark, "spark.shelfwise.maxBroadcastBytes", _MAX_BROADCAST_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint suited to its size, if one is needed.

        Small tables are broadcast. Otherwise both sides are shuffled separately, which lets AQE's
        skew join optimization split a hot key across tasks.
        """
        if self.is_small:
            return F.broadcast(self.rows)
        # Prevent an auto-broadcast: Spark uses the compressed file size, which can be far below the in-memory size.
        threshold = bytes_setting(
            self.rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.rows.hint("merge") if self.folder.size() <= threshold else self.rows

    def release(self) -> None:
        """Delete the staged files early. ``rows`` must not be read afterwards."""
        self.folder.remove()


def stage(
    rows: DataFrame, options: dict[str, Any] | None = None, **figures: Column
) -> Staged:
    """Eagerly write ``rows`` to scratch with the given Parquet options, computing named aggregates in the same pass."""
    return _written(rows, new_folder(rows.sparkSession, "stage"), options, figures)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], **figures: Column
) -> Staged:
    """Stage the result of ``build`` and delete any intermediate tables that it staged."""
    folder = new_folder(spark, "stage")
    with scratch_scope(spark):
        return _written(build(), folder, None, figures)


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage the smaller side of a join whose other side may have hot keys; see ``Staged.for_join``."""
    return stage(rows).for_join()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged in the block on exit, so that long-running jobs do not accumulate scratch data."""
    folder = new_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def new_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new folder scoped to the enclosing ``scratch_scope``, or to the application if there is none."""
    return ScratchFolder(spark, _scope.get() or _application_folder(spark), label)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def _written(
    rows: DataFrame,
    folder: ScratchFolder,
    options: dict | None,
    figures: dict[str, Column],
) -> Staged:
    observation = Observation()
    size_metrics = {"_n_rows": F.count("*"), "_n_bytes": F.sum(row_bytes(rows.schema))}
    observed_df = rows.observe(
        observation,
        *[metric.alias(name) for name, metric in (figures | size_metrics).items()],
    )
    observed_df.write.options(**options or {}).parquet(folder.path)

    metrics = dict(observation.get)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    return Staged(
        staged_df, metrics.pop("_n_rows"), metrics.pop("_n_bytes") or 0, metrics, folder
    )


def _application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        folder = ScratchFolder(spark, shared_dir, "shelfwise")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]
