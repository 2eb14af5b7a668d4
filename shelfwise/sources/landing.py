"""Read landing folders into DataFrames compatible with the downloads and uploads tables."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE
from shelfwise.functions.dates import utc_date
from shelfwise.functions.names import base_name
from shelfwise.plans.literals import literal_table
from shelfwise.plans.reporting import log
from shelfwise.sources.folders import Folder

# An archive up to this size is read by one task. For larger archives, tasks fetch individual bundles.
MAX_WHOLE_ARCHIVE_BYTES = 128 << 20

_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files recursively as ``file_id``, ``file_path``, ``uri``, ``landed_at``, ``n_bytes`` and ``content``.

    The ID is a hash of the path and modification time, so it is stable across runs and a reused
    file name gets a new ID. Spark's reader skips empty files; they are added back from its file
    listing with a null ``landed_at``. ``content`` can be selected for files of up to 2 GiB.

    Names that start with ``_`` or ``.`` mark in-progress or non-data files.
    Spark does not read them, and each one is logged as skipped.
    """
    _warn_about_hidden_files(spark, folder)
    binary_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    non_empty = _select_file_columns(binary_files)
    listing = literal_table(
        spark, [(uri,) for uri in binary_files.inputFiles()], "uri string"
    )
    empty = listing.select(_normalize_uri("uri").alias("uri")).join(
        non_empty, "uri", "left_anti"
    )
    empty_defaults = {"n_bytes": F.lit(0), "content": F.lit(b"")}
    return _with_file_id_and_path(
        non_empty.unionByName(
            empty.withColumns(empty_defaults), allowMissingColumns=True
        )
    )


def read_landing_archives(
    spark: SparkSession,
    folder: str,
    feed_date: date | None = None,
    max_whole_bytes: int = MAX_WHOLE_ARCHIVE_BYTES,
) -> DataFrame:
    """Read all files under a folder as archives. ``feed_date`` defaults to each file's UTC landing date.

    If any file is larger than ``max_whole_bytes``, all archives are referenced by ``uri`` and have no
    size limit. The workers then read them through Arrow's file systems: a mount, HDFS, S3, GCS or Azure.
    """
    files = read_landing_files(spark, folder)
    return _as_archives(
        files,
        feed_date,
        by_uri=not files.filter(F.col("n_bytes") > max_whole_bytes).isEmpty(),
    )


def stream_landing_archives(
    spark: SparkSession, folder: str, by_uri: bool = False
) -> DataFrame:
    """Stream files arriving under a folder as archives, using the UTC landing date as the feed date.

    Files must appear atomically, e.g. by rename. Use ``by_uri`` for large files; see ``read_landing_archives``.
    Hidden files (see ``read_landing_files``) are logged when the stream is defined.
    """
    _warn_about_hidden_files(spark, folder)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return _as_archives(
        _with_file_id_and_path(_select_file_columns(reader.load(str(folder)))),
        None,
        by_uri,
    )


def _warn_about_hidden_files(spark: SparkSession, folder: str) -> None:
    for path in Folder(spark, folder).find(_HIDDEN_FILE_GLOB):
        # Spark treats a name such as _day=1 as a partition directory and does read it.
        if not re.search(r"/_[^/]*=[^/]*$", path):
            log.warning(
                "Skipped because its name hides it; rename it to have it read: %s", path
            )


def _select_file_columns(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        _normalize_uri("_metadata.file_path").alias("uri"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("n_bytes"),
        "content",
    )


def _with_file_id_and_path(files: DataFrame) -> DataFrame:
    file_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    return files.select(
        F.xxhash64("uri", "landed_at").alias("file_id"),
        file_path.alias("file_path"),
        *files.columns,
    )


def _as_archives(files: DataFrame, feed_date: date | None, by_uri: bool) -> DataFrame:
    source_cols = (
        [F.regexp_replace("uri", "^s3a:", "s3:").alias("uri"), "n_bytes"]
        if by_uri
        else ["content"]
    )
    return files.select(
        F.col("file_id").alias("archive_id"),
        base_name(F.col("file_path")).alias("file_name"),
        (F.lit(feed_date) if feed_date else utc_date(F.col("landed_at"))).alias(
            FEED_DATE
        ),
        "landed_at",
        *source_cols,
    )


def _normalize_uri(col_name: str) -> Column:
    """Normalize ``file:/data`` to ``file:///data``, since Spark uses both forms."""
    return F.regexp_replace(col_name, r"^(\w+):/(?!/)", "$1:///")
