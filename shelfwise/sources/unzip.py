"""Read ZIP files, which Spark has no built-in reader for. These functions run in Python workers.

An archive's ``source`` is either its bytes or its URI. With a URI, only the requested byte ranges
are read, so many tasks can process one archive of any size in parallel.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem

from shelfwise.sources.text_blocks import ReadOptions, cut, find_last_record_end

BUNDLE_SUFFIX = ".zip"

# Sentinel bundle position for an archive that is unreadable or has no bundles.
NO_BUNDLE = 0

# Chunk size for hashing and salvaging whole archives.
PART_BYTES = 64 << 20

# Exceptions that zipfile raises for corrupt data, encryption or unsupported compression methods.
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. This fails the task so that Spark retries it, and does not imply a corrupt archive."""


class _StoredFile:
    """File-like wrapper for shared storage that keeps read errors distinct from archive corruption."""

    def __init__(self, uri: str):
        # Spark leaves accented characters in URIs unescaped, which Arrow rejects.
        file_system, path = FileSystem.from_uri(quote(uri, safe="%:/@"))
        self._file = file_system.open_input_file(path)
        self.seekable, self.tell = self._file.seekable, self._file.tell

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # zipfile seeks before the start of a short file and expects an OSError.
            raise OSError(str(error)) from error

    def read(self, size: int = -1) -> bytes:
        remaining = max(self._file.size() - self.tell(), 0)
        try:
            return self._file.read(remaining if size < 0 else min(size, remaining))
        except OSError as error:
            raise StorageError(str(error)) from error


def archive_directory(source: bytes | str) -> Iterator[dict]:
    """Yield one row with the archive's entry and bundle counts, or the error if it cannot be opened."""
    file = _open_source(source)
    try:
        archive = zipfile.ZipFile(file)
    except _CORRUPT_ZIP_ERRORS as error:
        yield {"n_bundles": 0, "error": f"{type(error).__name__}: {error}"}
    else:
        yield {
            "n_bundles": len(_list_bundle_entries(archive)),
            "n_entries": len(archive.infolist()),
        }


def stored_digest(uri: str) -> Iterator[dict]:
    """Yield one row with the file's SHA-256 digest, computed in chunks to support any file size."""
    digest = hashlib.sha256()
    for chunk in _iter_byte_chunks(uri):
        digest.update(chunk)
    yield {"digest": digest.hexdigest()}


def archive_bundles(
    source: bytes | str, only: int | None = None, salvage: bool = False
) -> Iterator[dict]:
    """Yield one row per bundle, or just the bundle at position ``only``. Unreadable bundles have no ``members``.

    With ``salvage``, yield one row per ``part`` of the bundle's bytes, or of the archive's if extraction fails.
    """
    for row in _iter_bundle_rows(source, only):
        if salvage:
            chunks = enumerate(_iter_byte_chunks(row.get("content", source)), 1)
            yield from (
                row | {"part": part_number, "content": chunk}
                for part_number, chunk in chunks
            )
        else:
            yield row


def bundle_blocks(
    content: bytes | None,
    routes: list[dict] | None,
    options: ReadOptions,
    text_of: Sequence[str],
) -> Iterator[dict]:
    """Yield each routed member's text blocks, or a placeholder row for a missing role or a bundle without routes."""
    if not routes:
        yield {}
        return
    bundle = zipfile.ZipFile(io.BytesIO(content))
    read_blocks = _iter_blocks if options.max_records is None else _read_preview_blocks
    for route in routes:
        if route["member"] is None:
            yield route
            continue
        # Opening by name would pick the last entry if names are duplicated.
        entry = next(
            entry for entry in bundle.infolist() if entry.filename == route["member"]
        )
        body_override = {} if route["role"] in text_of else {"body": None}
        try:
            yield from (
                route | block | body_override
                for block in read_blocks(bundle, entry, options)
            )
        except _CORRUPT_ZIP_ERRORS:
            yield route | {"fault": "encoding"}


def _iter_blocks(
    bundle: zipfile.ZipFile, entry: zipfile.ZipInfo, options: ReadOptions
) -> Iterator[dict]:
    with bundle.open(entry) as stream:
        yield from cut(stream, options)


def _read_preview_blocks(
    bundle: zipfile.ZipFile, entry: zipfile.ZipInfo, options: ReadOptions
) -> list[dict]:
    """Read the blocks for a preview, ignoring any corruption after the requested records."""
    try:
        return list(_iter_blocks(bundle, entry, options))
    except _CORRUPT_ZIP_ERRORS:
        # A failed read discards its decompressed output, so reread byte by byte up to the corruption.
        recovered = bytearray()
        with suppress(*_CORRUPT_ZIP_ERRORS), bundle.open(entry) as stream:
            stream.MIN_READ_SIZE = 1
            while byte := stream.read(1):
                recovered += byte
        blocks = list(
            cut(io.BytesIO(recovered[: find_last_record_end(recovered)]), options)
        )
        if sum(block.get("n_records", 0) for block in blocks) < options.max_records:
            raise
        return blocks


def _iter_bundle_rows(source: bytes | str, only: int | None) -> Iterator[dict]:
    file = _open_source(source)
    try:
        archive = zipfile.ZipFile(file)
        entries = _list_bundle_entries(archive)
    except _CORRUPT_ZIP_ERRORS:
        entries = []
    if not entries:
        yield {"bundle_pos": NO_BUNDLE}
    for position, entry in enumerate(entries, 1):
        if only in (None, position):
            yield {"bundle_pos": position, "bundle": entry.filename} | _read_bundle(
                archive, entry
            )


def _iter_byte_chunks(source: bytes | str) -> Iterator[bytes]:
    """Yield the source's bytes in chunks. An empty source yields one empty chunk."""
    read_chunk = partial(_open_source(source).read, PART_BYTES)
    yield read_chunk()
    yield from iter(read_chunk, b"")


def _open_source(source: bytes | str) -> io.BytesIO | _StoredFile:
    return _StoredFile(source) if isinstance(source, str) else io.BytesIO(source)


def _list_bundle_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        entry for entry in archive.infolist() if entry.filename.endswith(BUNDLE_SUFFIX)
    ]


def _read_bundle(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    """Return a bundle's ``content`` and ``members``, omitting whichever cannot be read."""
    result = {}
    try:
        result["content"] = archive.read(entry)
        members = zipfile.ZipFile(io.BytesIO(result["content"])).infolist()
    except _CORRUPT_ZIP_ERRORS:
        return result
    return result | {
        "members": [
            {"name": member.filename, "n_bytes": member.file_size} for member in members
        ]
    }
