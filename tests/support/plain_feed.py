"""A slow, single-machine reference reader that parses the feed character by character, used to verify job output."""

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import pyarrow.parquet as pq

from shelfwise.columns import ID_COLUMNS, MONEY_COLUMNS
from shelfwise.sources.pipe_text import NULL_TOKENS

ROLES = ["retailer", "stores", "prices"]
TABLE_ROLES = {"comercios": "retailer", "sucursales": "stores", "precios": "prices"}


def split_lines(text: str) -> tuple[list[list[str]], bool]:
    """Return the fields of each non-empty line and whether the last line has an unclosed quote."""
    lines = []
    fields = []
    value = ""
    state = "line start"
    offset = 0
    while offset < len(text):
        char = text[offset]
        pair = text[offset : offset + 2]
        offset += 1
        if state == "quoted":
            if pair == '""':
                value, offset = value + '"', offset + 1
            elif char == '"':
                state = "plain"
            else:
                value += char
        elif char == "\n" or pair == "\r\n":
            if state != "line start":
                lines.append([*fields, value])
            fields, value, state = [], "", "line start"
        elif char == "|":
            fields = [*fields, value]
            value = ""
            state = "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            value, state = value + char, "plain"
    if state != "line start":
        lines.append([*fields, value])
    return lines, state == "quoted"


@dataclass
class ParsedFile:
    header: list[str]
    rows: list[list[str | None]]
    fault: str | None

    @property
    def names(self) -> list[str]:
        return [name.strip().lower() for name in self.header]


def read_file(content: bytes | None, max_records: int | None = None) -> ParsedFile:
    if content is None:
        return ParsedFile([], [], "encoding")
    lines, has_unclosed_quote = split_lines(
        content.decode("utf-8-sig", "surrogateescape")
    )
    if max_records is not None and len(lines) > max_records + 1:
        lines = lines[: max_records + 1]
        has_unclosed_quote = False
    header, *records = lines or [[]]
    rows = [
        [None if value in NULL_TOKENS else value for value in record]
        for record in records
    ]
    file = ParsedFile(
        header, [row + [None] * (len(header) - len(row)) for row in rows], None
    )
    if re.search("[\udc80-\udcff]", "".join(map("".join, lines))):
        file.fault = "encoding"
    elif not lines:
        file.fault = "empty"
    elif len(set(file.names)) < len(header):
        file.fault = "header"
    elif has_unclosed_quote or any(len(row) > len(header) for row in rows):
        file.fault = "record"
    return file


def get_file_roles(path: str) -> list[str]:
    name = path.split("/")[-1].lower()
    matches = [
        "comercio" in name and "sucursal" not in name,
        "sucursal" in name,
        "productos" in name,
    ]
    return [role for role, is_match in zip(ROLES, matches) if is_match]


@dataclass
class Bundle:
    position: int
    name: str
    members: list[zipfile.ZipInfo] | None = None
    contents: dict[str, bytes | None] = field(default_factory=dict)
    files: dict[str, ParsedFile] = field(default_factory=dict)

    @property
    def fault(self) -> str | None:
        faults = (
            {file.fault for file in self.files.values()}
            if self.members is not None
            else {"zip"}
        )
        return next(
            (
                fault
                for fault in ["zip", "encoding", "empty", "header", "record"]
                if fault in faults
            ),
            None,
        )


@dataclass
class Archive:
    id: int
    feed_date: date
    n_entries: int | None
    bundles: list[Bundle]

    @property
    def accepted(self) -> bool:
        roles = {role for bundle in self.bundles for role in bundle.files}
        return len(roles) == 3 and not any(bundle.fault for bundle in self.bundles)

    def records(self, role: str) -> Iterator[tuple[tuple, dict]]:
        """Yield each record's source position and cleaned, typed values. Rejected archives yield nothing."""
        for bundle in self.bundles if self.accepted else []:
            if file := bundle.files.get(role):
                for row_no, row in enumerate(file.rows, 1):
                    yield (self.id, bundle.position, row_no), {
                        name: parse_value(name, v) for name, v in zip(file.names, row)
                    }


def clean_id(text: str | None) -> str | None:
    return None if text in (None, "nan", "nan.0") else text.removesuffix(".0")


def parse_value(column: str, text: str | None):
    if column in MONEY_COLUMNS:
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
        ):
            return None
        number = Decimal(text)
        return (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(number) < 10**14 - Decimal("0.00005")
            else None
        )
    return clean_id(text) if column in ID_COLUMNS else text


def _try_open_zip(content: bytes | None) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def _try_read_entry(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> bytes | None:
    try:
        return archive.read(entry)
    except (zipfile.BadZipFile, zlib.error):
        return None


def _read_bundle(position: int, name: str, content: bytes | None) -> Bundle:
    bundle = Bundle(position, name)
    if bundle_zip := _try_open_zip(content):
        bundle.members = bundle_zip.infolist()
        for member in bundle.members:
            for role in get_file_roles(member.filename):
                bundle.contents.setdefault(role, _try_read_entry(bundle_zip, member))
        bundle.files = {role: read_file(data) for role, data in bundle.contents.items()}
    return bundle


@cache
def read_archives(folder: str) -> list[Archive]:
    archives = []
    for row in pq.read_table(f"{folder}/feed_archives.parquet").to_pylist():
        outer_zip = _try_open_zip(row["content"])
        entries = [
            entry
            for entry in (outer_zip.infolist() if outer_zip else [])
            if entry.filename.endswith(".zip")
        ]
        bundles = [
            _read_bundle(position, entry.filename, _try_read_entry(outer_zip, entry))
            for position, entry in enumerate(entries, 1)
        ]
        archives.append(
            Archive(
                row["archive_id"],
                row["feed_date"],
                outer_zip and len(outer_zip.infolist()),
                bundles,
            )
        )
    return archives


def read_bundles(folder: str) -> list[tuple[Archive, Bundle]]:
    return [
        (archive, bundle)
        for archive in read_archives(folder)
        for bundle in archive.bundles
    ]


def total(values) -> Decimal | None:
    """Sum the non-null values, returning ``None`` if there are none, like SQL ``SUM``."""
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def count_distinct(values) -> int:
    return len(set(values) - {None})
