"""Read nested archives. Each download is a ZIP file with one inner ZIP file (a *bundle*) per retailer delivery.

``archives`` is a DataFrame with ``archive_id``, ``file_name``, ``feed_date`` and binary ``content``,
taken from the downloads table or from ``landing.read_landing_archives``. Archives that are too
large to hold in a binary column have ``uri`` and ``n_bytes`` instead of ``content``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import FEED_DATE
from shelfwise.functions.names import ROLES, has_role
from shelfwise.plans.partitions import spread
from shelfwise.plans.workers import flat_map
from shelfwise.sources import pipe_text, unzip
from shelfwise.sources.text_blocks import BLOCK_SCHEMA, DEFAULT_OPTIONS, ReadOptions

ARCHIVE_COLUMNS = ["archive_id", "file_name", FEED_DATE]
BUNDLE_KEY = ["archive_id", "bundle_pos"]
ROLE_FILE_KEY = [*BUNDLE_KEY, "role"]

_DIRECTORY_SCHEMA = "n_entries bigint, n_bundles int, error string"
_BUNDLE_SCHEMA = "bundle_pos int, bundle string, members array<struct<name: string, n_bytes: bigint>>"


def read_zip_directories(archives: DataFrame) -> DataFrame:
    """Return each archive's ``n_bytes``, ``n_entries`` and ``n_bundles``, with an ``error`` if it is unreadable."""
    if "content" in archives.columns:
        n_bytes = F.length("content").cast("bigint").alias("n_bytes")
        sources = archives.select(
            *ARCHIVE_COLUMNS, n_bytes, F.col("content").alias("source")
        )
    else:
        sources = archives.select(
            *ARCHIVE_COLUMNS, "n_bytes", "uri", F.col("uri").alias("source")
        )
    return flat_map(sources, unzip.archive_directory, ["source"], _DIRECTORY_SCHEMA)


def bundles(
    archives: DataFrame, with_content: bool = False, salvage: bool = False
) -> DataFrame:
    """Return one row per bundle with its ``members``, which is null if the bundle cannot be opened.

    An archive that is unreadable or has no bundles produces one row with ``bundle_pos`` 0. With
    ``salvage``, ``content`` falls back to the whole archive when a bundle cannot be extracted,
    and content that is too large for one value is split across rows numbered by ``part``.
    """
    output_schema = (
        _BUNDLE_SCHEMA + ", part int" * salvage + ", content binary" * with_content
    )
    read_bundles = partial(unzip.archive_bundles, salvage=salvage)
    if "content" in archives.columns:
        return flat_map(
            archives.select(*ARCHIVE_COLUMNS, "content"),
            read_bundles,
            ["content"],
            output_schema,
        )

    # One task reads the archive's ZIP directory, then separate tasks fetch the individual bundles.
    positions = F.sequence(F.least("n_bundles", F.lit(1)), "n_bundles")
    bundle_refs = read_zip_directories(archives).select(
        *ARCHIVE_COLUMNS, "uri", F.explode(positions).alias("position")
    )
    return flat_map(
        spread(bundle_refs), read_bundles, ["uri", "position"], output_schema
    )


def compute_digests(archives: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and the hex-encoded SHA-256 ``digest`` of each archive."""
    if "content" in archives.columns:
        return archives.select(*keep_cols, F.sha2("content", 256).alias("digest"))
    return flat_map(
        spread(archives.select(*keep_cols, "uri")),
        unzip.stored_digest,
        ["uri"],
        "digest string",
    )


def routes(roles: Sequence[str] = ROLES) -> Column:
    """Map each role to its first matching member as ``struct<role, member, n_matches>``; null if unreadable."""

    def build_route(role: str) -> Column:
        matches = F.filter("members.name", lambda name: has_role(name, role))
        first_match = F.get(matches, 0)
        return F.struct(
            F.lit(role).alias("role"),
            first_match.alias("member"),
            F.size(matches).alias("n_matches"),
        )

    return F.when(F.isnotnull("members"), F.array(*map(build_route, roles)))


def role_file_blocks(
    archives: DataFrame,
    roles: Sequence[str] = ROLES,
    options: ReadOptions = DEFAULT_OPTIONS,
    text_of: Sequence[str] = ROLES,
) -> DataFrame:
    """Read the role files of all bundles as text blocks, recording any error in ``fault``.

    Bundles are shuffled while still compressed to distribute a large archive across tasks. Unreadable
    input also produces a row: ``member`` is null for a missing role, and ``role`` is null for an archive
    or bundle that cannot be opened. Only the roles in ``text_of`` keep their ``body``; the other
    files are still validated, but their text is discarded in the worker.
    """
    routed_bundles = (
        bundles(archives, with_content=True)
        .withColumn("routes", routes(roles))
        .drop("members")
    )
    blocks = flat_map(
        routed_bundles.hint("rebalance", *BUNDLE_KEY),
        partial(unzip.bundle_blocks, options=options, text_of=text_of),
        ["content", "routes"],
        f"role string, member string, {BLOCK_SCHEMA}",
    )
    open_fault = F.when(F.col("bundle_pos") == unzip.NO_BUNDLE, "archive").when(
        F.isnull("role"), "zip"
    )
    return pipe_text.with_column_names(
        blocks.withColumn("fault", open_fault.otherwise(F.col("fault")))
    )


def unpack(
    archives: DataFrame,
    options: ReadOptions = DEFAULT_OPTIONS,
    text_of: Sequence[str] = ROLES,
) -> DataFrame:
    """Extract all role files once and materialize the ``role_file_blocks`` output as a staging table."""
    return pipe_text.stage_blocks(role_file_blocks(archives, ROLES, options, text_of))
