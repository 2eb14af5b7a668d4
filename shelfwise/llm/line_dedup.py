"""Corpus-wide exact and near-duplicate line removal.

Each distinct normalised line gets a 512-bit SimHash of its n-grams, split into 16 blocks. Lines that share
a block are candidates: by the pigeonhole principle these include all lines whose fingerprints differ in
up to 15 bits, and most that differ in up to 100, since the bits an edit flips cluster in a few blocks (see
``simhash``). 32-bit blocks keep random collisions rare. Candidates are verified by exact edit distance.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import map_texts, struct_array, utf8
from shelfwise.llm.documents import pack_keyed_rows, select_keyed_texts, unpack_rows
from shelfwise.llm.edit_distance import batch_within_edit_distance
from shelfwise.llm.linking import (
    SKETCH_WORDS,
    TILE_KEY,
    find_connected_groups,
    select_pair_nodes,
    assign_groups,
    join_node_details,
    assign_nodes,
)
from shelfwise.llm.simhash import BLOCK_BITS, N_BLOCKS, compute_fingerprints
from shelfwise.llm.words import SPACE, normalize_text, lookup_sorted
from shelfwise.plans.scratch import (
    Staged,
    stage_lookup_table,
    stage,
    stage_with_cleanup,
)

_LINES_SCHEMA = (
    "array<struct<line_no int, size int, digest binary, fingerprint binary>>"
)
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
# Hamming distance threshold. Similar lines that share a block rarely exceed it; unrelated lines average about 256.
_MAX_BITS = 144
_POSTING_DTYPE = np.dtype([("key", np.int64), ("node", np.int64), ("size", np.int32)])
_KEYS_PER_RANGE = 1 << 19
_LOAD_BYTES, _POSTING_BYTES = 4 << 20, 200
_PAIR_BATCH_SIZE = 20_000


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.9, max_bits: int = _MAX_BITS
) -> DataFrame:
    """Keep only the first occurrence of each group of similar lines, ordered by ``doc_id`` and then position.

    Text is split on line feeds and normalised for comparison: it is lowercased, digits become 0, and each
    run of punctuation and whitespace becomes one space. Two lines match if their fingerprints share a block
    and differ in at most ``max_bits`` bits, and their edit distance is at most ``1 - min_similarity`` times
    the longer line's length. Identical lines always match. Groups are the connected components of the matches.

    Returns every row with its ``text`` rewritten, plus ``n_lines`` and ``n_removed_lines``, which overwrite
    existing columns of those names. Punctuation-only lines are always kept, and null text stays null.
    Null ids sort last. Rows with the same id and text count as one document and get the same result.
    """
    rewritten = _rewrite_documents(docs, min_similarity, max_bits)
    return unpack_rows(
        rewritten,
        **{name: F.col(name) for name in ("text", "n_lines", "n_removed_lines")},
    )


def drop_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.9, max_bits: int = _MAX_BITS
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents left blank by deduplication."""
    rewritten = _rewrite_documents(docs, min_similarity, max_bits)
    # Filter with explode, because a pushed-down predicate would rebuild each text a second time.
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    retained_docs = rewritten.select(
        "row", F.explode(F.when(should_keep, F.array("text"))).alias("rest")
    )
    return unpack_rows(retained_docs, text=F.col("rest"))


def _rewrite_documents(
    docs: DataFrame, min_similarity: float, max_bits: int
) -> DataFrame:
    """Remove duplicate lines and return ``(row, text, n_lines, n_removed_lines)`` for each document."""
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    removals = stage_with_cleanup(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, min_similarity, max_bits)
    )
    return _remove_lines(pack_keyed_rows(docs).join(removals.for_join(), "doc", "left"))


def _find_lines_to_remove(
    docs: DataFrame, min_similarity: float, max_bits: int
) -> DataFrame:
    """Return ``(doc, removed)`` with the line numbers to remove from each document."""
    lines = assign_nodes(
        select_keyed_texts(docs).select(
            "doc", F.inline(map_texts(_compute_line_signatures, _LINES_SCHEMA, "text"))
        )
    )
    distinct_lines = lines.filter("is_leader")
    shared_blocks = stage(_find_shared_blocks(distinct_lines)).rows
    postings = _deduplicate_buckets(shared_blocks).withColumn(
        "reach", F.ceil(F.col("size") / min_similarity)
    )
    colliding_lines = distinct_lines.join(
        stage_lookup_table(postings.select("node").distinct()), "node", "left_semi"
    )
    bits = F.arrow_udf(_unpack_sketches, "array<bigint>")("fingerprint")
    candidates = stage(
        colliding_lines.select("node", "doc", "line_no", bits.alias("bits"))
    ).rows
    sketches = candidates.select("node", "bits", F.lit(max_bits / 2).alias("slack"))
    texts = _fetch_line_texts(docs, candidates)
    tolerance = 1 - Fraction(str(min_similarity))
    find_tile_edges = partial(_find_edges_in_tiles, texts, tolerance, max_bits)
    groups = find_connected_groups(
        postings,
        sketches,
        partial(_verify_candidates, texts, tolerance),
        find_tile_edges,
    )

    grouped = assign_groups(
        lines.select("node", "is_leader", F.struct("doc", "line_no").alias("place")),
        groups,
    )
    duplicate_groups = (
        grouped.filter("NOT is_leader OR node != group").select("group").distinct()
    )
    occurrences = grouped.join(
        stage_lookup_table(duplicate_groups), "group", "left_semi"
    )
    first_occurrences = occurrences.groupBy("group").agg(F.min("place").alias("first"))
    duplicates = occurrences.join(
        stage_lookup_table(first_occurrences), "group"
    ).filter("place != first")
    return duplicates.groupBy("place.doc").agg(
        F.collect_set("place.line_no").alias("removed")
    )


def _find_shared_blocks(distinct_lines: DataFrame) -> DataFrame:
    """Return ``(key, node, size)`` for shared blocks. These are rare, so postings are shuffled as packed runs, not rows."""
    span = (N_BLOCKS << BLOCK_BITS) // (
        N_BLOCKS * distinct_lines.count() // _KEYS_PER_RANGE + 1
    )
    runs = distinct_lines.select("node", "size", "fingerprint").mapInArrow(
        partial(_runs, span), "range bigint, run binary"
    )
    return runs.groupBy("range").applyInArrow(
        _filter_shared_postings, "key bigint, node bigint, size int"
    )


def _runs(span: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Range-partition each batch's postings into sorted runs. A key is a block value prefixed with its index.

    Two postings prove a key is shared, so any others go to a batch-specific negative range to avoid hot-key skew.
    """
    for batch in filter(len, batches):
        blocks = _concat_buffers(batch["fingerprint"], np.uint32).reshape(-1, N_BLOCKS)
        keys = (blocks + (np.arange(N_BLOCKS) << BLOCK_BITS)).ravel()
        order = np.argsort(keys)
        keys, rows = keys.take(order), order // N_BLOCKS
        nodes, sizes = (batch[name].to_numpy().take(rows) for name in ("node", "size"))
        ranges = keys // span
        ranges[2:][keys[2:] == keys[:-2]] = -1 - nodes[0]
        boundaries = np.flatnonzero(ranges[1:] != ranges[:-1]) + 1
        postings = np.frombuffer(
            np.rec.fromarrays([keys, nodes, sizes], _POSTING_DTYPE), np.uint8
        )
        runs = [
            run.tobytes()
            for run in np.split(postings, boundaries * _POSTING_DTYPE.itemsize)
        ]
        yield pa.record_batch({"range": ranges[np.append(0, boundaries)], "run": runs})


def _filter_shared_postings(runs: pa.Table) -> pa.Table:
    postings = _concat_buffers(runs["run"], _POSTING_DTYPE)
    if runs["range"][0].as_py() >= 0:
        keys = np.sort(postings["key"])
        shared, _ = lookup_sorted(keys[1:][keys[1:] == keys[:-1]], postings["key"])
        postings = postings[shared]
    return pa.table({name: postings[name].copy() for name in _POSTING_DTYPE.names})


def _unpack_sketches(packed: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        _concat_buffers(packed, np.int64), SKETCH_WORDS
    ).cast(pa.list_(pa.int64()))


def _concat_buffers(
    buffers: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _deduplicate_buckets(postings: DataFrame) -> DataFrame:
    """Keep the first bucket for each distinct member set, since near-duplicates collide in many buckets."""
    signature_aggs = [
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    ]
    keys = (
        postings.groupBy("key")
        .agg(*signature_aggs)
        .groupBy("first", "members")
        .agg(F.min("key").alias("key"))
    )
    return postings.join(stage_lookup_table(keys.select("key")), "key", "left_semi")


def _fetch_line_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch ``(node, line)`` for the candidate lines in a single pass over the documents."""
    candidates_by_doc = candidates.groupBy("doc").agg(
        F.collect_list(F.struct("node", "line_no")).alias("wanted")
    )
    matched_docs = select_keyed_texts(docs).join(
        stage_lookup_table(candidates_by_doc), "doc"
    )
    exploded = matched_docs.select(
        F.split("text", "\n").alias("lines"), "wanted"
    ).select("lines", F.inline("wanted"))
    return stage(
        exploded.select(
            "node", F.col("lines")[F.col("line_no")].alias("line")
        ).distinct()
    ).rows


def _verify_candidates(
    texts: DataFrame, tolerance: Fraction, pairs: Staged
) -> DataFrame:
    are_similar = map_texts(
        partial(_are_similar, tolerance), "boolean", "left.line", "right.line"
    )
    return (
        join_node_details(
            pairs.rows, texts.join(select_pair_nodes(pairs), "node", "left_semi")
        )
        .filter(are_similar)
        .select("a", "b")
    )


def _find_edges_in_tiles(
    texts: DataFrame,
    tolerance: Fraction,
    max_bits: int,
    outsiders: DataFrame,
    everyone: DataFrame,
) -> DataFrame:
    """Join line texts to their tiles and compare within each tile. Small tiles are batched into a few megabytes."""
    left, right = (
        side.select(
            F.xxhash64(*TILE_KEY).alias("tile"),
            F.lit(name == "left").alias("is_left"),
            "key",
            f"{name}.*",
        )
        for name, side in (("left", outsiders), ("right", everyone))
    )
    members = stage(left.union(right), weight=F.sum(F.col("size") + _POSTING_BYTES))
    batch_id = F.pmod("tile", F.lit(members.figures["weight"] // _LOAD_BYTES + 1))
    batched = members.rows.join(texts.hint("merge"), "node").withColumns(
        {"load": batch_id, "line": utf8("line")}
    )
    return batched.groupBy("load").applyInArrow(
        lambda batch: _find_spanning_edges(tolerance, max_bits, batch),
        "a bigint, b bigint",
    )


def _find_spanning_edges(
    tolerance: Fraction, max_bits: int, load: pa.Table
) -> pa.Table:
    """Build a spanning forest of the similar lines in these tiles using union-find. It has fewer edges than members."""
    load = load.sort_by([("tile", "ascending"), ("is_left", "descending")])
    nodes, groups, lines = (
        load[name].to_pylist() for name in ("node", "group", "line")
    )
    parents = dict(zip(groups, groups))
    edges = []
    candidates = _generate_candidate_pairs(max_bits, load)

    def find_root(row: int) -> int:
        group = groups[row]
        while parents[group] != group:
            parents[group] = group = parents[parents[group]]
        return group

    while pairs := list(
        islice(
            ((a, b) for a, b in candidates if find_root(a) != find_root(b)),
            _PAIR_BATCH_SIZE,
        )
    ):
        for a, b in compress(
            pairs,
            _are_similar(
                tolerance, *[[lines[row] for row in side] for side in zip(*pairs)]
            ),
        ):
            if find_root(a) != find_root(b):
                parents[find_root(a)] = find_root(b)
                edges.append({"a": nodes[a], "b": nodes[b]})
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _generate_candidate_pairs(
    max_bits: int, load: pa.Table
) -> Iterator[tuple[int, int]]:
    """Yield row pairs within Hamming distance ``max_bits``, each only from the bucket of its first shared block."""
    columns = ("tile", "key", "node", "is_left", "is_outside")
    tiles, keys, nodes, is_left, is_outside = (
        load[name].to_numpy() for name in columns
    )
    blocks = (
        load["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint32)
        .reshape(-1, N_BLOCKS)
    )
    for rows in np.split(np.arange(len(load)), np.flatnonzero(np.diff(tiles)) + 1):
        left_rows = rows[is_left[rows]]
        right_rows = rows[~is_left[rows]]
        block_distances = np.bitwise_count(blocks[left_rows, None] ^ blocks[right_rows])
        is_first_shared_block = (
            block_distances.argmin(axis=2) == keys[rows[0]] >> BLOCK_BITS
        )
        is_canonical_pair = (nodes[left_rows, None] < nodes[right_rows]) | ~is_outside[
            right_rows
        ]
        a, b = np.nonzero(
            is_first_shared_block
            & is_canonical_pair
            & (block_distances.sum(axis=2, dtype=np.uint16) <= max_bits)
        )
        yield from zip(left_rows[a].tolist(), right_rows[b].tolist())


def _remove_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines listed in ``removed``, splitting only the texts that have lines to remove."""
    split_docs = docs.select(
        "row",
        "removed",
        F.when(F.isnotnull("removed"), F.split("row.text", "\n")).alias("lines"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    n_line_feeds = F.octet_length("row.text") - F.octet_length(
        F.replace("row.text", F.lit("\n"))
    )
    return split_docs.select(
        "row",
        F.coalesce(deduped_text, "row.text").alias("text"),
        F.coalesce(F.array_size("lines"), n_line_feeds + 1, F.lit(0)).alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).alias("n_removed_lines"),
    )


def _normalise_lines(text: bytes) -> list[bytes]:
    codes = np.frombuffer(
        b" " + normalize_text(text).translate(_DIGITS_TO_ZERO), np.uint8
    )
    is_non_space = codes != SPACE
    return [
        line.strip()
        for line in codes[1:][is_non_space[1:] | is_non_space[:-1]]
        .tobytes()
        .split(b"\n")
    ]


def _compute_line_signatures(texts: list[bytes]) -> pa.Array:
    lines_per_text = [
        [(line_no, line) for line_no, line in enumerate(_normalise_lines(text)) if line]
        for text in texts
    ]
    lines = [line for numbered_lines in lines_per_text for _, line in numbered_lines]
    signatures = struct_array(
        line_no=[
            line_no
            for numbered_lines in lines_per_text
            for line_no, _ in numbered_lines
        ],
        size=[len(line.decode()) for line in lines],
        digest=[xxhash.xxh3_128_digest(line) for line in lines],
        fingerprint=[blocks.tobytes() for blocks in compute_fingerprints(lines)],
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, lines_per_text)], dtype=np.int32), signatures
    )


def _are_similar(
    tolerance: Fraction, lefts: list[bytes], rights: list[bytes]
) -> np.ndarray:
    normalised = {
        line: _normalise_lines(line)[0].decode() for line in {*lefts, *rights}
    }
    numerator, denominator = tolerance.as_integer_ratio()
    pairs = zip(map(normalised.get, lefts), map(normalised.get, rights))
    return batch_within_edit_distance(
        [(a, b, max(len(a), len(b)) * numerator // denominator) for a, b in pairs]
    )
