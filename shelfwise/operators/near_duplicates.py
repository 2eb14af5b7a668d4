"""Find barcodes with near-duplicate descriptions, as candidates for merging catalogue entries.

Similarity is the Jaccard index of two texts' character trigrams. MinHash buckets and sketches are
probabilistic and miss a few similar pairs, but none are lost to a cap on comparisons per text:

1. Exact duplicates are resolved by an aggregation; only distinct texts are processed further.
2. MinHash banding (LSH) assigns similar texts to the same buckets.
3. Each text is compared with two pivots from each of its buckets, which fully covers a small bucket,
   and with its alphabetical neighbours. In a cluster of near duplicates this gives every text a match.
4. In larger buckets, each text is then searched only for a significantly better match. Such a match
   must share one of its rarest trigrams (the prefix and position filters of Xiao et al., "Efficient
   similarity joins for near duplicate detection", 2008), and the better the current match, the
   fewer trigrams qualify. The search starts with the few texts that secondary hashes assign to the
   same cell (sub-bucket), which is cheap and finds most such matches.
5. With its threshold raised, the text is compared with every text sharing its bucket and trigram that
   could still reach it. This is quadratic in a cluster that the filters cannot prune.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import DESCRIPTION, EAN, POSITION
from shelfwise.functions.minhash import (
    is_band_needed,
    may_meet_similarity,
    minhash_summary,
)
from shelfwise.functions.text import normalize_alphanumeric, char_ngrams
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import most_frequent, numbered
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

MIN_SIMILARITY = 0.8

# A match is accepted if no other candidate's similarity exceeds it by more than this.
TOLERANCE = 0.05

# Keeps floating-point error from excluding a pair that is exactly at a bound.
_EPSILON = 1e-9

_TEXTS_PER_CELL = 4

# The leading bits of three secondary hashes fit into one bigint.
_EXTRA_HASH_BITS = 21


def near_duplicates(prices: DataFrame) -> DataFrame:
    """Match each barcode to another whose most frequent description is at least 80% similar, if one exists."""
    products = stage(_canonical_texts(prices)).rows.filter(F.length("text") >= 3)
    texts = stage(_distinct_texts(products))

    barcodes = texts.for_join().selectExpr("id AS other", "first_ean AS other_ean")
    matches = (
        _find_best_matches(texts)
        .filter(F.col("similarity") >= MIN_SIMILARITY)
        .join(barcodes, "other")
    )
    candidates = texts.rows.select("text", "id", "first_ean", "last_ean").join(
        matches, "id", "left"
    )
    has_exact_match = F.col("first_ean") != F.col("last_ean")
    exact_match_ean = F.when(
        F.col(EAN) == F.col("first_ean"), F.col("last_ean")
    ).otherwise(F.col("first_ean"))
    return products.join(
        stage_lookup_table(candidates.filter(has_exact_match | F.isnotnull("other"))),
        "text",
    ).select(
        EAN,
        F.when(has_exact_match, exact_match_ean)
        .otherwise(F.col("other_ean"))
        .alias("similar_ean"),
        F.when(has_exact_match, 1.0).otherwise(F.col("similarity")).alias("similarity"),
    )


def _canonical_texts(prices: DataFrame) -> DataFrame:
    counts = (
        where_not_null(prices, EAN, DESCRIPTION)
        .groupBy(EAN, DESCRIPTION)
        .agg(F.count("*").alias("n"))
    )
    canonical = counts.groupBy(EAN).agg(
        most_frequent(F.col(DESCRIPTION), F.col("n")).alias(DESCRIPTION)
    )
    return canonical.select(
        EAN, normalize_alphanumeric(F.col(DESCRIPTION)).alias("text")
    )


def _distinct_texts(products: DataFrame) -> DataFrame:
    """Deduplicate texts, giving each a numeric ``id``, its minimum and maximum barcodes and a MinHash summary."""
    texts = spread(
        products.groupBy("text").agg(
            F.min(EAN).alias("first_ean"), F.max(EAN).alias("last_ean")
        )
    )
    tokenized = _with_trigrams(texts.withColumn("id", F.monotonically_increasing_id()))
    return tokenized.withColumn("minhash", minhash_summary("trigrams")).drop("trigrams")


def _with_trigrams(texts: DataFrame) -> DataFrame:
    """Add hashed trigrams. They are eight times the size of the text, so they are not persisted."""
    return texts.withColumn(
        "trigrams",
        F.transform(char_ngrams(F.col("text"), 3), lambda trigram: F.xxhash64(trigram)),
    )


def _find_best_matches(texts: Staged) -> DataFrame:
    postings = texts.rows.select(
        "id", F.posexplode("minhash.buckets").alias("band", "bucket")
    )
    pivot_hash = F.xxhash64("id", "bucket")
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.array(F.min_by("id", pivot_hash), F.max_by("id", pivot_hash)).alias("pivots"),
    )
    members = stage(
        postings.join(stage_lookup_table(buckets.filter("n > 1")), "bucket")
    ).rows
    is_large_bucket = F.col("n") > F.size("pivots") + 1
    large_bucket_members = (
        members.filter(is_large_bucket).select("band", "bucket", "id").hint("merge")
    )
    large_bucket_texts = stage(
        texts.rows.select("id", "text").join(large_bucket_members, "id", "left_semi")
    )

    with_pivots = members.withColumn("other", F.explode("pivots"))
    pairs = (
        with_pivots.filter(~is_large_bucket)
        .select("id", "other")
        .union(_alphabetical_neighbours(large_bucket_texts.rows))
    )
    candidates = (
        with_pivots.filter(is_large_bucket)
        .select("id", "other")
        .union(_symmetrize_pairs(pairs))
    )
    text_lookup = stage_lookup_table(texts.rows.select("id", "text"))
    best = stage(_select_best_match(_scored(candidates, text_lookup))).rows

    prefix_trigrams = _rare_trigrams(large_bucket_texts).join(
        texts.rows.select("id", "minhash.*"), "id"
    )
    entries = stage(
        _assign_cells(prefix_trigrams.join(large_bucket_members, "id"))
    ).rows
    for within, subset in (
        ("cell", entries),
        ("key", _filter_multi_cell_keys(entries)),
    ):
        best = stage(
            _select_best_match(
                best.unionByName(
                    _scored(_possibly_better(subset, best, within), text_lookup)
                )
            )
        ).rows
    return best


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, id, other, other, id) AS (id, other)")


def _alphabetical_neighbours(texts: DataFrame) -> DataFrame:
    ranked = numbered(texts.select("id", "text"), [], ["text"])
    successors = ranked.select(
        F.col("id").alias("other"), (F.col(POSITION) - 1).alias(POSITION)
    )
    return ranked.join(successors, POSITION).select("id", "other")


def _rare_trigrams(texts: Staged) -> DataFrame:
    """Apply the prefix filter: return each text's rarest trigrams, at least one of which any match must share.

    ``left`` counts a trigram and all more frequent ones: the maximum overlap if it is the rarest shared trigram.
    """
    frequencies = stage_lookup_table(
        _explode_trigrams(texts.rows)
        .groupBy("gram")
        .agg(F.count("*").alias("frequency"))
    )
    # Repartition by id before exploding, so that trigrams (at most one per byte) are ranked within their partition.
    tokens = _explode_trigrams(spread(texts.rows, "id", n_rows=texts.n_bytes))
    max_overlap = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("frequency"), "gram")
    )
    return (
        tokens.join(frequencies, "gram")
        .withColumn("left", max_overlap)
        .filter(F.col("left") >= F.col("size") * (MIN_SIMILARITY - _EPSILON))
        .select("id", "size", "gram", "left")
    )


def _explode_trigrams(texts: DataFrame) -> DataFrame:
    return _with_trigrams(texts).select(
        "id", F.size("trigrams").alias("size"), F.explode("trigrams").alias("gram")
    )


def _assign_cells(entries: DataFrame) -> DataFrame:
    """Split texts sharing a bucket and trigram into small ``cell`` groups, ordered by secondary hashes.

    An entry that is alone in its bucket and trigram has no candidate pairs and is dropped.
    """
    band_offset = F.pmod(
        F.col("band") + F.pmod("gram", F.size("buckets") - 1) + 1, F.size("buckets")
    ).cast("int")
    secondary_hash = F.lit(0).cast("bigint")
    for step in range(3):
        bucket = F.col("buckets")[(band_offset + step) % F.size("buckets")]
        secondary_hash = F.shiftleft(secondary_hash, _EXTRA_HASH_BITS) + F.shiftright(
            bucket, 64 - _EXTRA_HASH_BITS
        )
    keyed = entries.withColumns(
        {"key": F.xxhash64("bucket", "gram"), "further": secondary_hash}
    ).drop("buckets", "bucket")
    masked_sketch = F.transform("sketch", lambda word: word.bitwiseAND(F.col("key")))
    ranked = numbered(
        keyed.drop("gram"),
        ["key"],
        ["further", masked_sketch, F.xxhash64("key", "sketch")],
    )
    cell = F.xxhash64("key", F.floor((F.col(POSITION) - 1) / _TEXTS_PER_CELL))
    last_position = F.max(POSITION).over(Window.partitionBy("key", "cell"))
    non_singletons = (
        ranked.withColumn("cell", cell)
        .withColumn("last", last_position)
        .filter("last > 1")
    )
    return non_singletons.select(
        "key", "cell", "last", "id", "band", "sketch", "size", "left"
    )


def _filter_multi_cell_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose key spans multiple cells. Single-cell keys are fully covered by the per-cell pass."""
    # Only the last cell of a key can be partially filled.
    candidates = entries.filter(F.col("last") >= _TEXTS_PER_CELL)
    multi_cell_keys = (
        candidates.filter(F.col("last") > _TEXTS_PER_CELL).select("key").distinct()
    )
    return candidates.join(stage_lookup_table(multi_cell_keys), "key", "left_semi")


def _possibly_better(entries: DataFrame, so_far: DataFrame, within: str) -> DataFrame:
    """Return pairs ``within`` a cell or key that could beat the first text's match in ``so_far`` by ``TOLERANCE``."""
    threshold = (
        F.greatest(F.lit(MIN_SIMILARITY), F.col("similarity") + TOLERANCE) - _EPSILON
    )
    # Check the upper bound once per distinct join key, so groups that cannot pass are never expanded into pairs.
    join_keys = [within, "other_size", "other_left"]
    candidates = entries.select(within, "size", "left", "id", "sketch").toDF(
        *join_keys, "other", "theirs"
    )
    upper_bound = _jaccard(
        F.least("left", "other_left"), F.col("size"), F.col("other_size")
    )
    return (
        entries.join(so_far.select("id", "similarity"), "id", "left")
        .withColumn("needed", threshold)
        .filter("left >= size * needed")
        .filter(is_band_needed(F.col("band"), F.col("needed")))
        .join(candidates.select(*join_keys).distinct().hint("merge"), within)
        .filter(upper_bound >= F.col("needed"))
        .join(candidates.hint("merge"), join_keys)
        .filter(may_meet_similarity(F.col("sketch"), F.col("theirs"), F.col("needed")))
        .select("id", "other")
    )


def _scored(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute each distinct pair's similarity, splitting ``(id, text)`` rows into trigrams only after the joins."""
    text_pairs = (
        pairs.filter("id != other")
        .distinct()
        .join(texts, "id")
        .join(texts.toDF("other", "theirs"), "other")
    )
    trigram_pairs = text_pairs.withColumns(
        {name: char_ngrams(F.col(name), 3) for name in ("text", "theirs")}
    )
    with_overlap = trigram_pairs.withColumn(
        "shared", F.size(F.array_intersect("text", "theirs"))
    )
    return with_overlap.select(
        "id", "other", _jaccard(F.col("shared"), F.size("text"), F.size("theirs"))
    )


def _select_best_match(scored_pairs: DataFrame) -> DataFrame:
    best_match = F.max_by("other", "similarity").alias("other")
    return scored_pairs.groupBy("id").agg(
        best_match, F.max("similarity").alias("similarity")
    )


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return (overlap / (size + other_size - overlap)).alias("similarity")
