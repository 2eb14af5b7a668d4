"""Streaming ingestion of incoming archives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.operators.loads import append_archives
from shelfwise.streaming.sink import build_stream_writer


def ingest_archives(archives: DataFrame, output: str) -> DataStreamWriter:
    """Append each accepted archive to the date-partitioned tables ``comercios``, ``sucursales`` and ``precios``.

    A rejected archive does not stop the stream. The ``archives`` table records which archives were
    accepted, and ``findings`` records the failing member or role of each rejected archive.
    """
    return build_stream_writer(archives, output, append_archives)
