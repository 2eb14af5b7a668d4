"""Inspect downloaded archives without loading them: integrity, contents and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE
from shelfwise.functions.dates import archive_name
from shelfwise.functions.names import PRICES_ROLE
from shelfwise.functions.text import fold
from shelfwise.plans.ranking import first_by
from shelfwise.plans.scratch import stage_lookup_table, stage
from shelfwise.sources import pipe_text
from shelfwise.sources.archives import (
    BUNDLE_KEY,
    ROLE_FILE_KEY,
    bundles,
    compute_digests,
    read_zip_directories,
    role_file_blocks,
    routes,
    unpack,
)
from shelfwise.sources.text_blocks import ReadOptions

# Ordered from narrowest to widest; a column's inferred type is the widest type among its values.
VALUE_TYPES = ["empty", "integer", "decimal", "text"]

_SENDER_PATTERN = r"comercio-([0-9]+)\.zip\z"


def audit(archives: DataFrame) -> DataFrame:
    """Report whether each archive is readable and its entry count. Failures are returned as rows, never raised."""
    is_readable = F.isnull("error").alias("ok")
    return read_zip_directories(archives).select(
        "archive_id", "file_name", "n_bytes", is_readable, "n_entries", "error"
    )


def manifest(archives: DataFrame) -> DataFrame:
    """List the entries of every readable bundle with their position and uncompressed size."""
    entries = bundles(archives).select(
        *BUNDLE_KEY, "bundle", F.posexplode("members").alias("index", "entry")
    )
    return entries.selectExpr(
        *BUNDLE_KEY,
        "bundle",
        "index + 1 AS member_pos",
        "entry.name AS member",
        "entry.n_bytes AS member_bytes",
    )


def resolve_role_members(archives: DataFrame) -> DataFrame:
    """Return the member a load would read and the number of matching members, per bundle and role."""
    return bundles(archives).select(*BUNDLE_KEY, F.inline(routes()))


def check_names(archives: DataFrame, prefix: str) -> DataFrame:
    """Compare each archive's file name with the name expected for its weekday."""
    expected = archive_name(F.col(FEED_DATE), prefix)
    matches = F.col("file_name") == expected
    return archives.select(
        "archive_id",
        FEED_DATE,
        "file_name",
        expected.alias("expected_name"),
        matches.alias("name_matches"),
    )


def find_duplicate_archives(archives: DataFrame) -> DataFrame:
    """Link each archive to the earliest one with identical content. Only SHA-256 digests are shuffled."""
    digests = stage(
        compute_digests(archives, ["archive_id", FEED_DATE, "landed_at"])
    ).rows
    first_seen = digests.groupBy("digest").agg(
        first_by("landed_at", "archive_id", FEED_DATE).alias("first"),
        F.count("*").alias("n_copies"),
    )
    return digests.join(stage_lookup_table(first_seen), "digest").select(
        "archive_id",
        F.col("first.archive_id").alias("first_archive_id"),
        (F.col("archive_id") != F.col("first.archive_id")).alias("is_repeat"),
        "n_copies",
        F.datediff(FEED_DATE, f"first.{FEED_DATE}").alias("days_apart"),
    )


def preview(
    archives: DataFrame, n_records: int = 2, role: str = PRICES_ROLE
) -> DataFrame:
    """Return the first records of each bundle's ``role`` file, one row per cell, without decompressing the rest."""
    if n_records < 1:
        raise ValueError(f"A preview needs at least one record, not {n_records}.")
    blocks = role_file_blocks(archives, [role], ReadOptions(max_records=n_records))
    valid_blocks = blocks.withColumn(
        "n_faults", F.count("fault").over(Window.partitionBy(*BUNDLE_KEY))
    ).filter("n_faults = 0")
    return pipe_text.explode_cells(valid_blocks, BUNDLE_KEY)


def schema_profile(archives: DataFrame) -> DataFrame:
    """Profile each column of every valid role file: header, non-null count and inferred type."""
    blocks = pipe_text.drop_faulty_groups(unpack(archives), ROLE_FILE_KEY)
    column_key = [*ROLE_FILE_KEY, "index"]
    headers = (
        blocks.select(
            *ROLE_FILE_KEY, "n_records", F.posexplode("header").alias("index", "header")
        )
        .groupBy(*column_key, "header")
        .agg(F.sum("n_records").alias("n_records"))
    )
    value_stats = (
        pipe_text.parse_field_arrays(blocks, ROLE_FILE_KEY)
        .select(*ROLE_FILE_KEY, F.posexplode("fields").alias("index", "field"))
        .filter(pipe_text.nullify_null_tokens("field").isNotNull())
        .groupBy(*column_key)
        .agg(
            F.count("*").alias("n_filled"),
            F.max(_value_type_index(F.col("field"))).alias("widest_type"),
        )
    )
    profiled = headers.join(value_stats, column_key, "left").fillna(
        {"n_filled": 0, "widest_type": VALUE_TYPES.index("empty")}
    )
    return profiled.select(
        *ROLE_FILE_KEY,
        (F.col("index") + 1).alias("column_pos"),
        "header",
        fold(F.col("header")).alias("column_name"),
        "n_records",
        "n_filled",
        F.get(F.lit(VALUE_TYPES), "widest_type").alias("inferred_type"),
    )


def schema_drift(archives: DataFrame) -> DataFrame:
    """Detect columns added or removed since the previous delivery, per sender and role."""
    headers = role_file_blocks(archives, text_of=[])
    with_sender = headers.withColumn(
        "sender", F.regexp_extract("bundle", _SENDER_PATTERN, 1)
    ).filter("sender != ''")
    files = with_sender.groupBy(*ROLE_FILE_KEY, "sender", FEED_DATE).agg(
        F.first("columns").alias("columns"), F.count("fault").alias("n_faults")
    )
    delivery_key = ["sender", "role", FEED_DATE]
    column_names = files.filter("n_faults = 0").select(
        *delivery_key, F.explode("columns").alias("name")
    )
    schemas = column_names.groupBy(*delivery_key).agg(
        F.collect_set("name").alias("now")
    )

    window = Window.partitionBy("sender", "role").orderBy(FEED_DATE)
    with_previous = schemas.withColumns(
        {
            "before": F.lag("now").over(window),
            "previous_date": F.lag(FEED_DATE).over(window),
        }
    )
    changed_cols = F.concat(
        F.array_except("now", "before"), F.array_except("before", "now")
    )
    change = F.when(F.array_contains("now", F.col("column_name")), "added").otherwise(
        "removed"
    )
    return with_previous.withColumn("column_name", F.explode(changed_cols)).select(
        *delivery_key, "column_name", "previous_date", change.alias("change")
    )


def _value_type_index(value: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the narrowest type that can represent a non-null value."""
    return (
        F.when(
            ~value.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"), VALUE_TYPES.index("text")
        )
        .when(value.contains("."), VALUE_TYPES.index("decimal"))
        .otherwise(VALUE_TYPES.index("integer"))
    )
