"""Tests that sharding co-locates linked documents while keeping shards balanced."""

import random
import zlib
from collections import Counter

from shelfwise.llm import queries
from shelfwise.llm.sharding import assign_shards, build_duplicate_text_edges
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, assert_no_python_in_plan, table
from tests.support.plain_tables import group_by_key

LINKS_SCHEMA = "a bigint, b bigint"


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = group_by_key((row.shard, row.slot) for row in rows)
    sizes = [len(slots_by_shard.get(shard, [])) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_swaps_alone_colocate_communities(spark):
    rng = random.Random(14)
    edges = [
        (node, rng.randrange(100) * 3 + node % 3)
        for node in range(300)
        for _ in range(6)
    ]
    docs_df = table(spark, [(node, None) for node in range(300)])
    rows = assign_shards(
        docs_df, table(spark, edges, LINKS_SCHEMA), 3, max_sweeps=10
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 3)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.35 * len(edges)


def test_shards_stay_balanced_with_oversized_group_and_edge_cases(spark, settings):
    docs = [(n, "hot") for n in range(40)] + [(n, f"text {n}") for n in range(40, 100)]
    docs = table(
        spark, [*docs, (0, "hot"), (None, "hot"), (None, None), (100, None), (101, "")]
    )
    edges_df = build_duplicate_text_edges(docs).union(
        table(spark, [(50, 50), (51, None), (52, 999)], LINKS_SCHEMA).select("a", "b")
    )
    with settings({"spark.shelfwise.maxGroupRows": "20"}):
        sharded_df = assign_shards(docs, edges_df, 4)
    rows = sharded_df.collect()
    assert (
        sharded_df.columns
        == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "shard", "slot"]
        and len(rows) == 105
    )
    assert_shards_balanced_and_contiguous(rows, 4)
    assert max(Counter(row.shard for row in rows if row.text == "hot").values()) >= 26


def test_hot_key_does_not_prevent_colocating_small_groups(spark):
    texts = (
        ["hot"] * 8000
        + [f"copy {n}" for n in range(300) for _ in range(2)]
        + [None] * 11_400
    )
    docs_df = table(spark, list(enumerate(texts)))
    rows = assign_shards(docs_df, build_duplicate_text_edges(docs_df), 10).collect()
    assert_shards_balanced_and_contiguous(rows, 10)
    assert (
        len({(row.text, row.shard) for row in rows if row.text not in ("hot", None)})
        == 300
    )


def test_duplicate_texts_in_sample_data_share_a_shard(spark, sample_dir):
    texts = dict(
        queries.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    sharded_df = queries.document_shards(spark, sample_dir)
    rows = sharded_df.collect()
    assert_no_python_in_plan(sharded_df)
    assert_shards_balanced_and_contiguous(rows, 40)
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert (
        len({(texts[row.doc_id], row.shard) for row in rows})
        == len(set(texts.values()))
        < len(texts)
    )
