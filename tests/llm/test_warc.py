"""WARC round-trip tests. The pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import TaskContext

from shelfwise.llm import queries, warc
from shelfwise.llm.sql import REVISITS_SQL
from tests.llm.corpus import assert_matches_sql, prose, table
from tests.support.results import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def member(block: bytes, level: int = 6) -> bytes:
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )
    return gzip.compress(record, level, mtime=0)


def test_round_trip_stores_one_response_per_payload(spark, tmp_path):
    long_html = prose(random.Random(15), 200_000, "zé")
    rows = [
        (5, "http://a.test/", long_html),
        (2, None, long_html),
        (3, "http://b.test/\r\nWARC-Type: x", None),
        (4, "u", ""),
    ]
    rows += [(6, "é", "\r\n\r\nWARC/1.1\0")] * 2 + [
        (None, "v", long_html),
        (None, None, "alone"),
    ]
    table(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    refers_to = [2, None, None, 3, None, None, 2, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, refers_to)
    ]
    output = tmp_path / "día 1+100%"
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path), str(output)), expected
    )
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in output.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(b"WARC/1.1\r\n") == len(rows)
        and warc_bytes.count(long_html.encode()) == 1
    )


@pytest.mark.parametrize("split_bytes", [997, 40_000, None])
def test_reads_each_record_once_regardless_of_split_boundaries(
    spark, tmp_path, split_bytes
):
    rng = random.Random(16)
    nested_archive = b"".join(member(rng.randbytes(300)) for _ in range(300))
    blocks = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 50 + gzip.compress(b"no record"),
        *map(rng.randbytes, [70_000, 9, 5000]),
    ]
    parts = [
        (member(block, level=0), "resource", block)
        for block in [*blocks, nested_archive[:3000]]
    ]
    parts.insert(
        4,
        (member(b"flipped", level=0).replace(b"flipped", b"flopped"), "damaged", None),
    )
    parts.append((member(rng.randbytes(2000))[:-10], "damaged", None))
    (tmp_path / "a b.warc.gz").write_bytes(
        b"".join(gzip_member for gzip_member, _, _ in parts)
    )
    (tmp_path / "empty.warc.gz").touch()

    records_df = warc.read_warc(warc.list_warc_files(spark, str(tmp_path)), split_bytes)
    offsets = accumulate((len(gzip_member) for gzip_member, _, _ in parts), initial=0)
    expected = [
        (offset, record_type, block)
        for offset, (_, record_type, block) in zip(offsets, parts)
    ]
    assert_same_rows(records_df.select("offset", "record_type", "payload"), expected)


def test_split_can_start_at_any_byte(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        b"junk" + member(b"one") + member(member(b"inner"), level=0) + member(b"two")
    )
    records_df = warc.read_warc(
        warc.list_warc_files(spark, str(tmp_path)), split_bytes=1
    )
    assert_same_rows(
        records_df.select("payload"),
        [(None,), (b"one",), (member(b"inner"),), (b"two",)],
    )


def test_ignores_files_from_failed_task_attempts(spark, output, monkeypatch):
    def write_then_fail_first_attempt(folder, batches, write=warc._write_archive):
        yield from write(folder, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(warc, "_write_archive", write_then_fail_first_attempt)
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    files_df = warc.write_warc(
        pages_df, output, datetime(2025, 1, 1, tzinfo=UTC), min_revisit_bytes=3
    )
    assert len(list(Path(output).glob("*.warc.gz"))) == 2 * files_df.count()
    expected = [
        ("response", b"ab"),
        ("response", b"ab"),
        ("response", b"abc"),
        ("revisit", b""),
    ]
    assert_same_rows(
        warc.read_warc(files_df).select("record_type", "payload"), expected
    )


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), REVISITS_SQL, sample_dir
    )
