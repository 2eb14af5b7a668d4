"""Helpers for joining results back to documents with null or duplicate IDs and arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build ``doc``, a non-null join key that is equal for rows with the same ``doc_id`` and ``text``.

    Keys sort by ``doc_id``, with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc, text)`` before exploding. Selecting the key with a generator would rehash the text per output row."""
    return docs.select(document_key(), "text")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc, row)``, nesting the original columns in ``row`` to avoid name collisions in joins."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any existing columns of the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
