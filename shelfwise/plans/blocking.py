"""Blocking: generate candidate matches between probes and entries without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.scratch import Staged, stage


def candidates_by_rarest_key(
    needs: DataFrame, entries: Staged, postings: DataFrame
) -> DataFrame:
    """Return the candidate postings for each ``probe``, with no false negatives.

    ``needs`` holds ``(probe, key)`` pairs; an entry must have all of a probe's keys to match it.
    ``entries`` are identified by ``entry``, and ``postings`` is their inverted index, with one row per
    entry and ``key``. Any required key is a safe blocking key, so each probe joins on its least frequent.
    """
    required = stage(needs)
    frequencies = (
        postings.join(required.for_join(), "key", "left_semi")
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )
    rarest_keys = stage(
        required.rows.join(frequencies, "key", "left")
        .groupBy("probe")
        .agg(F.min_by("key", F.coalesce("n", F.lit(0))).alias("key"))
    )
    if rarest_keys.is_small:
        return postings.join(rarest_keys.for_join(), "key")
    # Drop the entry columns to reduce shuffle size, then join them back for matching postings only.
    pruned_postings = postings.drop(
        *[name for name in entries.rows.columns if name != "entry"]
    )
    return pruned_postings.join(rarest_keys.for_join(), "key").join(
        entries.for_join(), "entry"
    )
