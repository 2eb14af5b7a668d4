"""Split a stream of pipe-delimited text into blocks that tasks can parse independently.

Whether a line break ends a record depends on every preceding quote, so this step must read each
file sequentially. It runs in Python workers, buffers one block at a time and leaves field parsing
to Spark: within a block, every line is a record and every ``|`` is a delimiter, because the few
quoted fields that contain these characters are percent-encoded.
"""

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

BLOCK_SCHEMA = (
    "fault string, header string, first_row bigint, n_records bigint, body string"
)

# Matches quoted fields that need escaping. Captures the text inside the quotes and any text after them.
_FIELD_TO_ESCAPE_PATTERN = re.compile(
    rb"""
    " (?<! [^|\n]" )                                # a quote that starts a field,
    (?! [^"|\r\n%+]*+ " (?: \| | \r?\n | \Z ) )     # unless only harmless text follows up to its end;
    ( (?: [^"]++ | "" )*+ )
    (?: " ( (?: [^|\r\n]++ | \r(?!\n) )*+ ) )?      # the closing quote may be missing
    """,
    re.VERBOSE,
)
_SPECIAL_CHAR_PATTERN = re.compile(rb'["|\r\n%+]')


@dataclass(frozen=True)
class ReadOptions:
    """File read options. ``encoding`` must be ASCII-compatible; ``max_records`` limits the rows in a preview."""

    encoding: str = "utf-8"
    block_bytes: int = 256 << 10
    max_records: int | None = None


DEFAULT_OPTIONS = ReadOptions()


def cut(stream: BinaryIO, options: ReadOptions = DEFAULT_OPTIONS) -> Iterator[dict]:
    """Split a file into one or more blocks, each with the header and its starting row number."""
    header, n_emitted = None, 0
    for lines in filter(
        None, map(_split_records, _iter_record_chunks(stream, options.block_bytes))
    ):
        if header is None:
            header = lines.pop(0)
        if options.max_records is not None:
            lines = lines[: options.max_records - n_emitted]
        yield _build_block(header, lines, n_emitted + 1, options.encoding)
        n_emitted += len(lines)
        if n_emitted == options.max_records:
            return
    if header is None:
        yield {"fault": "empty"}


def _iter_record_chunks(stream: BinaryIO, chunk_size: int) -> Iterator[bytes]:
    """Yield chunks of about ``chunk_size`` bytes, aligned to record boundaries."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while True:
        # Doubling the read size keeps the runtime linear when a record is much longer than a block.
        read_size = max(chunk_size, len(buffer))
        chunk = stream.read(read_size)
        buffer += chunk
        if len(chunk) < read_size:
            yield buffer
            return
        end = find_last_record_end(buffer)
        yield buffer[:end]
        buffer = buffer[end:]


def find_last_record_end(text: bytes) -> int:
    """Return the byte offset just past the last newline-terminated record, or 0 if there is none."""
    newline_pos = text.rfind(b"\n")
    for field in reversed(list(_FIELD_TO_ESCAPE_PATTERN.finditer(text))):
        if field.start() < newline_pos < field.end():
            newline_pos = text.rfind(b"\n", 0, field.start())
    return newline_pos + 1


def _split_records(text: bytes) -> list[bytes]:
    lines = (
        _FIELD_TO_ESCAPE_PATTERN.sub(_escape_field, text)
        .replace(b"\r\n", b"\n")
        .split(b"\n")
    )
    return list(filter(None, lines))


def _escape_field(field: re.Match) -> bytes:
    quoted_text, suffix = field.groups()
    value = quoted_text.replace(b'""', b'"') + (suffix or b"")
    encoded = _SPECIAL_CHAR_PATTERN.sub(lambda match: b"%%%02X" % ord(match[0]), value)
    return b'"' + encoded + (b"" if suffix is None else b'"')


def _build_block(
    header: bytes, lines: list[bytes], first_row: int, encoding: str
) -> dict:
    try:
        decoded = {
            "header": header.decode(encoding),
            "body": b"\n".join(lines).decode(encoding) or None,
        }
    except UnicodeDecodeError:
        return {"fault": "encoding"}
    n_delimiters = header.count(b"|")
    has_extra_fields = any(line.count(b"|") > n_delimiters for line in lines)
    last_field = (lines[-1] if lines else header).rpartition(b"|")[2]
    has_unclosed_quote = last_field.startswith(b'"') and last_field.count(b'"') == 1
    fault = "record" if has_extra_fields or has_unclosed_quote else None
    return decoded | {"fault": fault, "first_row": first_row, "n_records": len(lines)}
