"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, the prefixes of two similar sets overlap. Candidate pairs are
generated by joining on prefix shingles under the first ordering, then filtered by prefix overlap
under every other ordering. Only the remaining pairs have their texts fetched and compared. The
filter follows Rong et al., "Efficient and scalable processing of string similarity join" (2013).

All orderings put rare shingles first, based on a hashed frequency table over the whole corpus.
Estimation errors affect only run time, never the matches. Shingles are compared by 64-bit hashes.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import compute_histogram, list_array, map_texts, struct_array
from shelfwise.llm.documents import document_key, pack_keyed_rows
from shelfwise.llm.linking import (
    SKETCH_BITS,
    find_connected_groups,
    select_pair_nodes,
    assign_groups,
    join_node_details,
    assign_nodes,
)
from shelfwise.llm.words import distinct, mix64, ngram_hashes, word_hashes
from shelfwise.plans.scratch import (
    Staged,
    stage_lookup_table,
    stage,
    stage_with_cleanup,
)

_SIGNATURE_SCHEMA = "struct<size bigint, digest binary, bits array<bigint>, prefix array<bigint>, others array<array<int>>>"
# Loosens the filter bounds so that floating-point rounding cannot drop a true match.
_MARGIN = 1e-3
# Sets are joined only within size classes, which grow geometrically by this ratio.
_SIZE_CLASS_RATIO = 1.25


def cluster_similar_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
    n_cells: int = 1 << 22,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each ``(doc_id, text)`` row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set
    of ``width``-word shingles, or by a single shingle if it has fewer words. Two documents match if
    the Jaccard similarity of their sets is at least ``threshold``, and ``component_id`` is the
    smallest ID in the document's connected component, including its own.

    Null or blank texts have no shingles and no matches. Duplicate rows each get a result row, and
    ``component_id`` is null only if the component has no non-null ID. Other columns are ignored.
    ``n_orders`` and ``n_cells`` (the frequency table size) affect only performance; increase
    ``n_cells`` for larger corpora.
    """
    clustered = _assign_components(docs, width, threshold, n_orders, n_cells)
    component_id = F.col("first_doc.doc_id").alias("component_id")
    return clustered.select(
        "doc.doc_id", F.col("size").alias("n_shingles"), component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
    n_cells: int = 1 << 22,
) -> DataFrame:
    """Keep the row with the smallest ID in each ``cluster_similar_documents`` component, with all its columns.

    Exact duplicates are reduced to one row. Rows without words never match, so they are all kept.
    """

    def find_duplicate_keys() -> DataFrame:
        clustered = _assign_components(
            docs, width, threshold, n_orders, n_cells
        ).filter("component_size > 1")
        key_counts = clustered.groupBy(
            "doc", (F.col("doc") == F.col("first_doc")).alias("stays")
        ).count()
        return key_counts.filter("NOT stays OR count > 1")

    duplicate_keys = stage_with_cleanup(
        docs.sparkSession, find_duplicate_keys, n_repeated=F.count_if("stays")
    )
    deduplicated = pack_keyed_rows(docs).join(
        duplicate_keys.for_join(), "doc", "left_anti"
    )
    if duplicate_keys.figures["n_repeated"]:
        exact_duplicates = pack_keyed_rows(docs).join(
            duplicate_keys.for_join().filter("stays"), "doc", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, width: int, threshold: float, n_orders: int, n_cells: int
) -> DataFrame:
    if not (0 < threshold <= 1 and width >= 1 and n_orders >= 2):
        raise ValueError(
            "The threshold must be above 0 and at most 1, the width at least 1 and the orders at least 2."
        )
    min_similarity = Fraction(str(threshold))
    frequencies = _estimate_shingle_frequencies(docs, width, n_cells)
    signature_fn = partial(
        _compute_signatures,
        width,
        min_similarity,
        n_orders,
        frequencies,
        int(np.median(frequencies)),
    )
    signatures = docs.select(
        document_key(),
        map_texts(signature_fn, _SIGNATURE_SCHEMA, "text").alias("signature"),
    )
    doc_nodes = assign_nodes(signatures.select("doc", "signature.*"))
    leaders = doc_nodes.filter("is_leader AND size > 0")

    # Each shingle flips one sketch bit, so the Hamming distance is at most the size of the symmetric difference.
    slack = F.col("size") * float((1 - min_similarity) / (1 + min_similarity)) + _MARGIN
    sketches = leaders.select("node", "bits", slack.alias("slack"))
    groups = find_connected_groups(
        _build_prefix_postings(leaders, min_similarity),
        sketches,
        partial(_verify_candidates, docs, leaders, width, min_similarity),
    )

    members = assign_groups(doc_nodes.select("doc", "size", "node"), groups)
    components = (
        members.filter("size > 0")
        .groupBy("group")
        .agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    )
    return members.join(
        stage_lookup_table(components.filter("n > 1")), "group", "left"
    ).select(
        "doc",
        "size",
        F.coalesce("first", "doc").alias("first_doc"),
        F.coalesce("n", F.lit(1)).alias("component_size"),
    )


def _estimate_shingle_frequencies(
    docs: DataFrame, width: int, n_cells: int
) -> np.ndarray:
    """Count shingles per hash bucket, subtract the minimum count and clip to the uint16 range."""
    counts = compute_histogram(
        docs,
        lambda texts: np.concatenate(_build_shingle_sets(texts, width)) % n_cells,
        n_cells,
    )
    counts -= counts.min()
    return counts.clip(max=np.iinfo(np.uint16).max, out=counts).astype(np.uint16)


def _build_prefix_postings(leaders: DataFrame, least: Fraction) -> DataFrame:
    """Emit a posting per prefix shingle and size class, from the set's own class to that of its largest possible match."""
    size = F.col("size")
    # If nothing matches before this position, only the remaining shingles can overlap, which bounds the other set's size.
    max_match_size = (
        (size - F.col("place")) * float((1 + least) / least) - size + _MARGIN
    )
    exploded = leaders.select(
        "node", "size", F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("reach", max_match_size)
    min_class, max_class = (
        F.floor(F.log(_SIZE_CLASS_RATIO, bound))
        for bound in (size, F.greatest(size, "reach"))
    )
    postings = exploded.withColumn(
        "size_class", F.explode(F.sequence(min_class, max_class))
    )
    return postings.select(
        F.xxhash64("shingle", "size_class").alias("key"), "node", "size", "reach"
    )


def _verify_candidates(
    docs: DataFrame, leaders: DataFrame, width: int, least: Fraction, candidates: Staged
) -> DataFrame:
    prefixes = leaders.join(select_pair_nodes(candidates), "node", "left_semi").select(
        "node", "others"
    )
    overlaps = F.zip_with(
        "left.others", "right.others", lambda left, right: F.arrays_overlap(left, right)
    )
    pairs = stage(
        join_node_details(candidates.rows, prefixes)
        .filter(F.array_min(overlaps))
        .select("a", "b")
    )
    if not pairs.n_rows:
        return pairs.rows

    node_lookup = stage_lookup_table(
        leaders.join(select_pair_nodes(pairs), "node", "left_semi").select(
            "doc", "node"
        )
    )
    texts = stage(
        docs.select(document_key(), "text")
        .join(node_lookup, "doc")
        .select("node", "text")
        .distinct()
    )
    are_similar = map_texts(
        partial(_are_similar, width, least), "boolean", "left.text", "right.text"
    )
    return (
        join_node_details(pairs.rows, texts.rows).filter(are_similar).select("a", "b")
    )


def _build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    return [
        distinct(ngram_hashes(words, min(width, len(words))))
        for words in word_hashes([*map(bytes.lower, texts)])
    ]


def _compute_signatures(
    width: int,
    least: Fraction,
    n_orders: int,
    commonness: np.ndarray,
    typical: int,
    texts: list[bytes],
) -> pa.Array:
    """Compute each text's filter signature. The first ordering is by frequency; the others rank rare shingles equally."""
    shingle_sets = _build_shingle_sets(texts, width)
    prefixes = []
    secondary_prefixes = []
    sketches = []
    for shingles in shingle_sets:
        prefix_length = len(shingles) - math.ceil(least * len(shingles)) + 1
        ranks = commonness[shingles % len(commonness)].astype(np.uint64) << 48
        prefixes.append(np.sort(ranks | shingles >> 16)[:prefix_length])
        ranks = np.maximum(ranks, np.uint64(typical << 48))
        secondary_prefixes += [
            np.sort(ranks | mix64(shingles + order) >> 16)[:prefix_length]
            for order in range(1, n_orders)
        ]
        flip_counts = np.bincount(
            (shingles >> 32).astype(np.intp) % SKETCH_BITS, minlength=SKETCH_BITS
        )
        sketches.append(np.packbits(flip_counts & 1).view(np.int64))
    secondary_offsets = np.arange(
        0, len(secondary_prefixes) + 1, n_orders - 1, dtype=np.int32
    )
    return struct_array(
        size=[len(shingles) for shingles in shingle_sets],
        digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        bits=list_array(sketches, np.int64),
        prefix=list_array(prefixes, np.int64),
        others=pa.ListArray.from_arrays(
            secondary_offsets, list_array(secondary_prefixes, np.int32)
        ),
    )


def _are_similar(
    width: int, least: Fraction, lefts: list[bytes], rights: list[bytes]
) -> list[bool]:
    texts = list({*lefts, *rights})
    shingle_sets = dict(zip(texts, _build_shingle_sets(texts, width)))
    pair_shingles = [
        np.concatenate([shingle_sets[left], shingle_sets[right]])
        for left, right in zip(lefts, rights)
    ]
    union_sizes = [len(distinct(shingles)) for shingles in pair_shingles]
    return [
        len(shingles) - union_size >= least * union_size
        for shingles, union_size in zip(pair_shingles, union_sizes)
    ]
