"""Benchmark decontamination: detect benchmark items in documents, even when reordered or fragmented.

Documents and items are joined on seeds, which are hashed n-grams of ``min_match`` words. Candidate pairs with
enough shared seeds are verified by greedy string tiling, which repeatedly marks the longest common run of
unmarked words on both sides (Wise, "String similarity via greedy string tiling and running Karp-Rabin
matching", 1993). An item's coverage is the fraction of its words covered by tiles. Matching ignores case
and punctuation.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import list_array, map_texts
from shelfwise.llm.documents import document_key, pack_keyed_rows, select_keyed_texts
from shelfwise.llm.words import distinct, normalize_text, ngram_hashes, word_hashes
from shelfwise.plans.partitions import spread
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

_TILES_SCHEMA = "array<struct<item_start int, doc_start int, length int>>"
_HASH_BASE = 0x9E3779B97F4A7C15
# A seed shared by more items than this is treated as template text, such as boilerplate question wording.
_TEMPLATE_ITEM_THRESHOLD = 16
# Size bounds, in 64-bit words, of the bitmap that prefilters seeds during the scan: 256 KiB to 32 MiB.
_MIN_SCREEN_WORDS = 1 << 15
_MAX_SCREEN_WORDS = 1 << 22


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage, tiles)`` for each ``(doc_id, text)`` row.

    A document is contaminated if it covers at least ``min_coverage`` of any ``(item_id, text)`` benchmark
    item, and ``n_items`` counts those items. The remaining columns describe the item with the highest
    coverage, using word offsets, with ties broken by smallest id. They are null for a clean document.

    Null and empty texts are clean, and items shorter than ``min_match`` words never match. Items are
    deduplicated by text, keeping the smallest id. Ids may be null, duplicate input rows each produce
    an output row, and other columns are ignored.
    """
    sort_key = F.struct(-F.col("coverage"), F.isnull("item_id"), "item_id", "tiles")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias(
        "best"
    )
    matches_df = (
        _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
        .groupBy("doc")
        .agg(F.count("*").alias("n"), best_match)
    )
    joined_df = docs.select(document_key()).join(
        stage_lookup_table(matches_df), "doc", "left"
    )
    n_items = F.coalesce("n", F.lit(0))
    return joined_df.select(
        "doc.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows that ``find_benchmark_overlaps`` flags as contaminated, preserving all columns."""
    contaminated_df = stage_lookup_table(
        _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
        .select("doc")
        .distinct()
    )
    return (
        pack_keyed_rows(docs).join(contaminated_df, "doc", "left_anti").select("row.*")
    )


def find_greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, doc_start, length)`` tiles for two word hash arrays, longest first, then leftmost."""
    item_state = _TilingState(item, np.isin(item, doc))
    doc_state = _TilingState(doc, np.isin(doc, item))

    def has_no_match(length: int) -> bool:
        return set(item_state.windows(length).values()).isdisjoint(
            doc_state.windows(length).values()
        )

    tiles = []
    lengths = range(min_match, min(len(item), len(doc)) + 1)
    while n_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        length, lengths = (
            lengths[n_matching_lengths - 1],
            lengths[: n_matching_lengths - 1],
        )
        doc_starts_by_hash = defaultdict(deque)
        for start, window_hash in doc_state.windows(length).items():
            doc_starts_by_hash[window_hash].append(start)
        for start, window_hash in item_state.windows(length).items():
            while (
                doc_starts_by_hash[window_hash]
                and item_state.free[start : start + length].all()
            ):
                doc_start = doc_starts_by_hash[window_hash].popleft()
                item_span = slice(start, start + length)
                doc_span = slice(doc_start, doc_start + length)
                if doc_state.free[doc_span].all() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    item_state.free[item_span] = doc_state.free[doc_span] = False
                    tiles.append((start, doc_start, length))
    return tiles


class _TilingState:
    """Karp-Rabin prefix sums for a word sequence, with a mask of the words still available for tiling."""

    def __init__(self, words: np.ndarray, free_mask: np.ndarray):
        self.free = free_mask
        self._sums = np.cumulative_sum(
            words * np.full(len(words), _HASH_BASE, np.uint64).cumprod(),
            include_initial=True,
        )
        self._inverse_powers = np.full(
            len(words), pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def windows(self, length: int) -> dict[int, int]:
        """Return the rolling hash of each window of ``length`` available words, keyed by start offset."""
        n_free = np.cumulative_sum(self.free, include_initial=True)
        starts = np.flatnonzero(n_free[length:] - n_free[:-length] == length)
        hashes = (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return dict(zip(starts.tolist(), hashes.tolist()))


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return ``(doc, item_id, coverage, tiles)`` for every document-item pair that meets ``min_coverage``."""
    if not (min_match >= 1 and 0 < min_coverage <= 1):
        raise ValueError(
            "A match needs at least one word, and the coverage must be above 0 and at most 1."
        )
    unique_items_df = benchmark.groupBy(F.col("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    item_seeds_df = unique_items_df.withColumn(
        "seeds",
        map_texts(
            partial(_extract_seeds, min_match, None), "array<bigint>", "item_text"
        ),
    )
    n_words = F.array_size("seeds") + (min_match - 1)
    staged_items = stage(
        item_seeds_df.withColumns(
            {"item": F.monotonically_increasing_id(), "n_words": n_words}
        )
    )
    seed_index = _build_seed_index(staged_items.rows, min_match, min_coverage)

    doc_seeds = map_texts(
        partial(_extract_seeds, min_match, _build_seed_filter(seed_index)),
        "array<bigint>",
        "text",
    )
    seed_matches_df = (
        select_keyed_texts(docs)
        .select("doc", F.explode(doc_seeds).alias("seed"))
        .join(seed_index.for_join(), "seed")
    )
    # Prune by an upper bound on coverage: every tiled word lies in a shared seed, and each seed spans min_match words.
    candidates_df = (
        seed_matches_df.groupBy("doc", "item", "needed")
        .count()
        .filter(F.col("count") * min_match >= F.col("needed"))
    )

    pairs_df = docs.select(document_key(), "text").join(
        stage_lookup_table(candidates_df.select("doc", "item")), "doc"
    )
    tiles = map_texts(
        partial(_compute_tilings, min_match), _TILES_SCHEMA, "item_text", "text"
    )
    unique_pairs_df = spread(
        pairs_df.join(staged_items.for_join(), "item"), "doc", "item"
    ).dropDuplicates(["doc", "item"])
    tiled_df = stage(
        unique_pairs_df.select("doc", "item_id", "n_words", tiles.alias("tiles"))
    ).rows
    n_covered = F.aggregate("tiles.length", F.lit(0), lambda acc, length: acc + length)
    return tiled_df.withColumn("coverage", n_covered / F.col("n_words")).filter(
        F.col("coverage") >= min_coverage
    )


def _build_seed_index(items: DataFrame, min_match: int, min_coverage: float) -> Staged:
    """Build an inverted index of ``(seed, item, needed)`` with one row per seed occurrence.

    ``needed`` is the number of the item's words that matching indexed seeds must cover.

    Template seeds would join every document containing one to all items that share it. To limit this fan-out,
    an item's template seeds are excluded and their words counted as covered, unless they alone meet the
    coverage threshold.
    """
    required_words = F.floor(F.col("n_words") * min_coverage).alias("needed")
    postings_df = items.select(
        "item", required_words, F.posexplode("seeds").alias("start", "seed")
    )
    template_seeds_df = (
        postings_df.groupBy("seed")
        .agg(F.count_distinct("item").alias("n"))
        .filter(F.col("n") > _TEMPLATE_ITEM_THRESHOLD)
    )
    flagged_df = postings_df.join(
        stage_lookup_table(template_seeds_df), "seed", "left"
    ).withColumn("in_template", F.isnotnull("n"))
    word_offset = F.explode(F.sequence("start", F.col("start") + (min_match - 1)))
    template_words_df = (
        flagged_df.filter("in_template")
        .select("item", "needed", word_offset)
        .distinct()
    )
    template_counts_df = (
        template_words_df.groupBy("item", "needed")
        .agg(F.count("*").alias("granted"))
        .filter("granted < needed")
    )
    pruned_df = flagged_df.join(template_counts_df, ["item", "needed"], "left").filter(
        "granted IS NULL OR NOT in_template"
    )
    return stage(
        pruned_df.select(
            "seed", "item", (F.col("needed") - F.zeroifnull("granted")).alias("needed")
        )
    )


def _build_seed_filter(seed_index: Staged) -> np.ndarray:
    """Build a size-bounded, single-hash Bloom filter of the indexed seeds: no false negatives, few false positives."""
    n_words = min(max(16 * seed_index.n_rows, _MIN_SCREEN_WORDS), _MAX_SCREEN_WORDS)
    word_index = (F.shiftrightunsigned("seed", 6) % n_words).alias("word")
    bits = F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits")
    nonzero_words = seed_index.rows.groupBy(word_index).agg(bits).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _hash_normalized_words(texts: list[bytes]) -> list[np.ndarray]:
    return word_hashes([normalize_text(text) for text in texts])


def _extract_seeds(
    min_match: int, screen: np.ndarray | None, texts: list[bytes]
) -> pa.Array:
    """Return each text's seeds in order or, given the Bloom filter ``screen``, the distinct seeds that pass it."""
    seed_arrays = [
        ngram_hashes(words, min_match) for words in _hash_normalized_words(texts)
    ]
    if screen is not None:
        seed_arrays = [
            distinct(seeds[screen[(seeds >> 6) % len(screen)] >> (seeds & 63) & 1 == 1])
            for seeds in seed_arrays
        ]
    return list_array(seed_arrays, np.int64)


def _compute_tilings(
    min_match: int, items: list[bytes], docs: list[bytes]
) -> list[list[tuple[int, int, int]]]:
    return [
        find_greedy_tiles(item, doc, min_match)
        for item, doc in zip(
            _hash_normalized_words(items), _hash_normalized_words(docs)
        )
    ]
