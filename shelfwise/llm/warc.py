"""Write pages to WARC archives and read archives of any size in parallel splits.

An archive is a sequence of gzip members, one per record, with no index. Each task scans its split for
the gzip magic bytes, accepts a candidate only if it decompresses to a complete WARC record, and emits
the records that start inside the split. Folders may be on any file system that PyArrow can open by URI.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import utf8
from shelfwise.plans.partitions import default_partition_count
from shelfwise.plans.scratch import stage_lookup_table, stage
from shelfwise.plans.sizes import bytes_setting
from shelfwise.plans.workers import flat_map
from shelfwise.sources.folders import Folder

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

_MANIFEST_NAME = "_manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = "offset bigint, record_type string, headers map<string, string>, http_headers string, payload binary"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_STEP_BYTES = 8 << 10
# Maximum size of a stored (uncompressed) DEFLATE block.
_STORED_BLOCK_BYTES = 65_535


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used in WARC headers."""
    hex_digest = F.sha1(payload)
    chunks = [
        F.lpad(F.conv(F.substring(hex_digest, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return its ``list_warc_files``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written
    as a response, and the others as revisits that reference it and have no payload. The ``Page-ID``
    header holds the page's ID, and ``Refers-To-Page-ID`` holds the ID of the referenced response.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null ID is omitted and
    sorts last. Duplicate rows produce duplicate records. Other columns are ignored. Each task attempt
    writes its own file, and a manifest, committed last, lists the files from successful attempts.
    """
    uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x1F\x7F]", "%20"
    )
    payloads = pages.select("page_id", uri.alias("uri"), utf8("html").alias("payload"))
    page = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "uri").alias("page")
    hashed_pages = payloads.select(
        page, payload_digest(F.col("payload")).alias("digest"), "payload"
    )
    dedup_candidates = hashed_pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.min("page").alias("original"), F.count("*").alias("n")
    )
    records = hashed_pages.join(
        stage_lookup_table(originals.filter("n > 1")), "digest", "left"
    ).select(_serialize_record(captured_at))

    folder_uri = Folder(pages.sparkSession, folder).uri()
    manifest = records.mapInArrow(
        partial(_write_archive, folder_uri), "name string, length bigint"
    )
    manifest.write.parquet(f"{folder_uri}/{_MANIFEST_NAME}/files")
    return list_warc_files(pages.sparkSession, folder)


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(path, length)`` for each archive in the manifest, or every ``*.warc.gz`` if there is no manifest."""
    archive_dir = Folder(spark, folder)
    if archive_dir.has(_MANIFEST_NAME):
        manifest = spark.read.schema("name string, length bigint").parquet(
            f"{archive_dir.path}/{_MANIFEST_NAME}/files"
        )
        return manifest.select(
            F.concat(F.lit(f"{archive_dir.uri()}/"), "name").alias("path"), "length"
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "length")


def read_warc(files: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Read ``(path, length)`` files into ``(file, offset, record_type, headers, http_headers, payload)`` records.

    Header names are lowercased. For non-HTTP records, the payload is the entire content block.
    A corrupt byte range produces a ``damaged`` row at its start offset, and reading resumes at the
    next valid record. Null paths and empty files are skipped. The result does not depend on
    ``split_bytes``, which defaults to ``spark.sql.files.maxPartitionBytes``.
    """
    spark = files.sparkSession
    size = split_bytes or bytes_setting(spark, "spark.sql.files.maxPartitionBytes")
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(size))
    ).alias("start")
    staged_files = stage(
        files.filter("path IS NOT NULL AND length > 0").select("path", "length"),
        total=F.sum("length"),
    )
    n_tasks = max(
        default_partition_count(spark),
        (staged_files.figures["total"] or 0) // max(size, _READ_BYTES),
    )
    splits = staged_files.rows.select(
        F.col("path").alias("file"), "path", split_starts
    ).repartition(n_tasks, "path", "start")
    return flat_map(
        splits, partial(_read_split, size), ["path", "start"], _RECORD_SCHEMA
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Build an expression that serializes a page to a binary WARC record."""

    def build_record_id(page_col: str) -> Column:
        hex_digest = F.md5(
            F.concat_ws(" ", f"{page_col}.page_id", f"{page_col}.uri", "digest")
        )
        return F.regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    is_revisit = F.coalesce(F.col("page") != F.col("original"), F.lit(False))
    http_format = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers = F.format_string(http_format, F.octet_length("payload"))
    body = F.when(is_revisit, b"").otherwise(F.col("payload"))
    warc_headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "Page-ID": F.col("page.page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_headers) + F.octet_length(body),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in warc_headers.items()
    ]
    header_text = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), http_headers
    )
    return F.concat(header_text.cast("binary"), body, F.lit(_BLANK_LINE)).alias(
        "record"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path, escaping it because PyArrow expects a URI."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _write_archive(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
        for batch in batches
        for record in batch[0]
    )
    if (first_member := next(members, None)) is None:
        return
    file_name = f"pages-{uuid4().hex}.warc.gz"
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=_READ_BYTES
    ) as archive:
        length = archive.write(first_member) + sum(map(archive.write, members))
    yield pa.record_batch({"name": [file_name], "length": [length]})


@dataclass(frozen=True)
class _GzipMember:
    """A gzip member containing one WARC record."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def row(self) -> dict:
        http_headers, payload = None, self.block
        if self.headers.get("content-type", "").startswith("application/http"):
            header_bytes, _, payload = self.block.partition(_BLANK_LINE)
            http_headers = header_bytes.decode("latin-1")
        record = {
            "offset": self.start,
            "record_type": self.headers["warc-type"],
            "headers": self.headers,
        }
        return record | {"http_headers": http_headers, "payload": payload}


class _ArchiveReader:
    """Locates gzip members in an open file using a bounded read buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._window, self._window_start = b"", 0

    def next_member(self, start: int, before: int) -> _GzipMember | None:
        """Return the first valid member that starts in ``[start, before)``, or None."""
        while start < min(before, self.size):
            magic_offset = self._read(start, _STEP_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            if 0 <= magic_offset < before - start and (
                member := self._member_at(start + magic_offset)
            ):
                return member
            start += magic_offset + 1 if magic_offset >= 0 else _STEP_BYTES
        return None

    def entry_point(self, start: int, end: int) -> int | None:
        """Return a verified record boundary to read a split from, or None if no record can start in the split.

        A payload may itself be an archive whose members DEFLATE stores verbatim. A chain of nested members
        never exceeds one stored block, so a longer chain is top-level. If none is found, search further back.
        """
        if not start:
            return 0
        if not (candidate := self.next_member(start, end)):
            return None
        lookback = _STORED_BLOCK_BYTES
        while not (candidate and self._heads_a_long_chain(candidate)):
            if start <= lookback:
                return 0
            candidate = self.next_member(start - lookback, start)
            lookback = 2 * lookback
        return candidate.start

    def _heads_a_long_chain(self, first_member: _GzipMember) -> bool:
        member = first_member
        while (
            member
            and member.end < self.size
            and member.end - first_member.start <= _STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _member_at(self, start: int) -> _GzipMember | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content, offset = bytearray(), start
        while (
            not decompressor.eof
            and _VERSION.startswith(content[: len(_VERSION)])
            and offset < self.size
        ):
            compressed = self._read(offset, _STEP_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
        header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        headers = {
            name.strip().lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        block = body.removesuffix(_BLANK_LINE)
        is_complete = (
            decompressor.eof
            and headers.get("content-length", "").zfill(20) == f"{len(block):020}"
        )
        if not (
            is_complete and header_bytes.startswith(_VERSION) and "warc-type" in headers
        ):
            return None
        return _GzipMember(
            start, offset - len(decompressor.unused_data), headers, block
        )

    def _read(self, start: int, length: int) -> bytes:
        if (
            not self._window_start
            <= start
            <= min(start + length, self.size)
            <= self._window_start + len(self._window)
        ):
            self._window, self._window_start = (
                self._file.read_at(min(_READ_BYTES, self.size - start), start),
                start,
            )
        return self._window[
            start - self._window_start : start - self._window_start + length
        ]


def _read_split(size: int, path: str, start: int) -> Iterator[dict]:
    """Yield the records that start in a split. Corruption is reported by the split owning the preceding record."""
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        reader = _ArchiveReader(file)
        offset, owns_previous = reader.entry_point(start, start + size), start == 0
        while offset is not None and offset < reader.size:
            member = reader.next_member(offset, max(start + size, offset + 1))
            if owns_previous and (member is None or member.start > offset):
                yield {"offset": offset, "record_type": DAMAGED}
            if member is None or member.start >= start + size:
                return
            offset, owns_previous = member.end, member.start >= start
            if owns_previous:
                yield member.row()
