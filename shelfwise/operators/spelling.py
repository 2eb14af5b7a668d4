"""Spelling suggestions for search terms, based on the catalogue vocabulary.

Candidate pairs come from a join on blocking keys that any two words within two edits are guaranteed
to share, and edit distance is computed only for those pairs. Short words use symmetric delete keys
(up to two characters removed). Long words would have too many of those, so catalogue words are split
into three segments: two edits leave at least one segment intact, at nearly the same offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import DESCRIPTION
from shelfwise.functions.text import words
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import first_by
from shelfwise.plans.scratch import stage_lookup_table, stage

MAX_DISTANCE = 2

_PARTS = MAX_DISTANCE + 1
_LONGEST_SHORT_WORD = 20


def suggest_spellings(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Suggest the closest product description word for each out-of-vocabulary search word.

    Ties go to the word found in the most descriptions. The suggestion is null if no word is within two edits.
    """
    word_counts = _word_counts(
        spread(prices.select(DESCRIPTION).distinct()), DESCRIPTION, "weight"
    )
    vocabulary = stage(
        spread(word_counts).withColumn("entry", F.monotonically_increasing_id())
    )
    unmatched = _word_counts(searches, "texto", "n_searches").join(
        vocabulary.for_join(), "word", "left_anti"
    )
    probes = stage(unmatched.withColumn("probe", F.monotonically_increasing_id()))

    entry_keys = vocabulary.rows.select(
        "entry", F.explode(_index_keys(F.col("word"))).alias("key")
    )
    probe_keys = probes.rows.select(
        "probe", F.explode(_query_keys(F.col("word"))).alias("key")
    )
    candidates = (
        entry_keys.join(stage_lookup_table(probe_keys), "key")
        .select("probe", "entry")
        .distinct()
    )
    nearest = (
        candidates.join(probes.for_join(), "probe")
        .join(vocabulary.for_join().withColumnRenamed("word", "suggestion"), "entry")
        .withColumns(
            {
                "distance": F.levenshtein("word", "suggestion", MAX_DISTANCE),
                "rarity": -F.col("weight"),
            }
        )
        .filter("distance >= 0")
        .groupBy("probe")
        .agg(first_by("distance", "rarity", "suggestion").alias("best"))
    )
    return probes.rows.join(nearest, "probe", "left").select(
        "word", "n_searches", "best.suggestion", "best.distance"
    )


def _word_counts(df: DataFrame, text_col: str, count: str) -> DataFrame:
    distinct_words = F.explode(F.array_distinct(words(F.col(text_col))))
    return (
        df.select(distinct_words.alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias(count))
    )


def _deletion_keys(word: Column) -> Column:
    def generate_deletions(text: Column) -> Column:
        """Return every single-character deletion, plus the original text (from the position past its end)."""
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )

    variants = F.array(word)
    for _ in range(MAX_DISTANCE):
        variants = F.flatten(F.transform(variants, generate_deletions))
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _part_keys(word: Column, length: Column, offset: Column) -> Column:
    """Hash the segments of ``word``, using the boundaries for a word of ``length`` shifted by ``offset``."""
    size = F.floor(length / _PARTS).cast("int")
    starts = [F.greatest(size * part + offset + 1, F.lit(1)) for part in range(_PARTS)]
    return F.array(
        *[
            F.xxhash64(length, F.lit(part), word.substr(start, size))
            for part, start in enumerate(starts)
        ]
    )


def _index_keys(word: Column) -> Column:
    length = F.length(word)
    keys = F.when(length <= _LONGEST_SHORT_WORD, _deletion_keys(word)).otherwise(
        _part_keys(word, length, F.lit(0))
    )
    return F.array_distinct(keys)


def _query_keys(word: Column) -> Column:
    length = F.length(word)
    offsets = F.sequence(F.lit(-MAX_DISTANCE), F.lit(MAX_DISTANCE))
    parts = F.transform(
        offsets,
        lambda delta: F.transform(
            offsets, lambda off: _part_keys(word, length + delta, off)
        ),
    )
    short_word_keys = F.when(
        length - MAX_DISTANCE <= _LONGEST_SHORT_WORD, _deletion_keys(word)
    )
    long_word_keys = F.when(
        length + MAX_DISTANCE > _LONGEST_SHORT_WORD, F.flatten(F.flatten(parts))
    )
    return F.array_distinct(
        F.flatten(F.array_compact(F.array(short_word_keys, long_word_keys)))
    )
