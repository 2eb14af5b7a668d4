"""Parse the feed's pipe-delimited text with Spark expressions.

Spark's CSV reader binds columns by position and cannot read archive members or column values.
In this feed, every file has its own columns and column order. Files are split into *blocks* of
complete records (see ``text_blocks``), so a large file can be parsed in parallel.

The dialect: lines end in LF or CRLF, empty lines are skipped and values are not trimmed. A field
that starts with ``"`` is quoted and may contain ``|``, line breaks and ``""``; anywhere else a quote
is a literal character. Missing trailing fields are read as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import fold
from shelfwise.plans.scratch import stage_lookup_table, stage

# Values parsed as null in every column, whether quoted or not.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

_NULLIFY_SQL_TEMPLATE = f"if({{0}} IN {tuple(NULL_TOKENS)}, NULL, {{0}})"

# Fault types, most severe first: unreadable archive, unreadable bundle, decompression or decoding
# failure, missing header, duplicate column name, and a record with extra fields or an unclosed quote.
FAULTS_BY_SEVERITY = ["archive", "zip", "encoding", "empty", "header", "record"]

# Keep row groups small because they are the unit of parallelism for downstream tasks.
_BLOCK_PARQUET_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 8,
    "parquet.page.size.row.check.max": 32,
    "parquet.enable.dictionary#body": False,
}


def with_column_names(blocks: DataFrame) -> DataFrame:
    """Split each block's ``header``, add the normalized names as ``columns``, and flag duplicates in ``fault``."""
    has_duplicate_columns = F.size(F.array_distinct("columns")) < F.size("columns")
    return (
        blocks.withColumn("header", _split_fields(F.col("header")))
        .withColumn("columns", F.transform("header", fold))
        .withColumn(
            "fault", F.when(has_duplicate_columns, "header").otherwise(F.col("fault"))
        )
    )


def stage_blocks(blocks: DataFrame) -> DataFrame:
    """Materialize blocks so that validation can skip the text and parsing is distributed across the cluster."""
    return stage(blocks, _BLOCK_PARQUET_OPTIONS).rows


def most_severe_fault() -> Column:
    """Return an aggregate expression for the most severe ``fault`` in a group of blocks, or null if none."""
    # Avoid element_at: on a literal array it returns the last element for a null index.
    return F.get(
        F.lit(FAULTS_BY_SEVERITY),
        F.min(F.array_position(F.lit(FAULTS_BY_SEVERITY), F.col("fault"))).cast("int")
        - 1,
    )


def drop_faulty_groups(blocks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop every file or bundle, as identified by ``key_cols``, that has a fault in any block."""
    faulty_keys = stage_lookup_table(
        blocks.filter(F.isnotnull("fault")).select(*key_cols).distinct()
    )
    return blocks.join(faulty_keys, list(key_cols), "left_anti")


def parse_field_arrays(blocks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per record with ``keep_cols``, ``row_no`` and the unquoted ``fields`` in header order."""
    split_records = F.transform(F.split("body", "\n"), _split_fields)
    exploded = blocks.select(
        *keep_cols, "first_row", F.posexplode(split_records).alias("offset", "fields")
    )
    return exploded.select(
        *keep_cols, (F.col("first_row") + F.col("offset")).alias("row_no"), "fields"
    )


def nullify_null_tokens(field_expr: str) -> Column:
    """Return the value of the SQL expression ``field_expr``, replacing null tokens with null."""
    return F.expr(_NULLIFY_SQL_TEMPLATE.format(field_expr))


def records(
    blocks: DataFrame, keep_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per record with ``columns`` as strings. Columns missing from a file are null.

    This unions any number of file schemas by name in a single plan: each column is looked up in the
    header once per block.
    """
    indices = {
        f"_place_{i}": F.array_position("columns", column).cast("int") - 1
        for i, column in enumerate(columns)
    }
    values = [
        nullify_null_tokens(f"get(fields, {index_col})").alias(name)
        for index_col, name in zip(indices, columns)
    ]
    # A generator evaluates the values once; predicate pushdown would otherwise duplicate the expressions.
    inlined = F.inline(F.array(F.struct(*values)))
    return parse_field_arrays(
        blocks.withColumns(indices), [*keep_cols, *indices]
    ).select(*keep_cols, "row_no", inlined)


def explode_cells(blocks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per record and header column with ``row_no``, ``column_pos``, ``header`` and ``field_value``."""
    exploded = parse_field_arrays(blocks, [*keep_cols, "header"]).select(
        *keep_cols, "row_no", "fields", F.posexplode("header").alias("index", "header")
    )
    value = nullify_null_tokens("get(fields, index)").alias("field_value")
    return exploded.select(
        *keep_cols, "row_no", (F.col("index") + 1).alias("column_pos"), "header", value
    )


def parse_value_arrays(blocks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``column_names`` and ``field_values`` per record. No schema is enforced, so their lengths may differ."""
    values = F.expr(
        f"transform(fields, field -> {_NULLIFY_SQL_TEMPLATE.format('field')})"
    ).alias("field_values")
    names = F.col("columns").alias("column_names")
    return parse_field_arrays(blocks, [*keep_cols, "columns"]).select(
        *keep_cols, "row_no", names, values
    )


def parse_value_maps(blocks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return a ``values`` map per record, keyed by column name. Accepts any header, but expects fault-free files."""
    values = F.map_from_arrays(
        F.slice("column_names", 1, F.size("field_values")), "field_values"
    )
    return parse_value_arrays(blocks, keep_cols).select(
        *keep_cols, "row_no", values.alias("values")
    )


def _split_fields(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        return F.when(
            field.startswith('"'), F.url_decode(F.btrim(field, F.lit('"')))
        ).otherwise(field)

    fields = F.split(line, r"\|")
    return F.when(line.contains('"'), F.transform(fields, unquote_field)).otherwise(
        fields
    )
