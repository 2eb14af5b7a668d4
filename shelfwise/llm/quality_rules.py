"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Each rule thresholds one signal. Candidate cutoffs form a grid: each level places the cutoff a fixed number
of spreads from the stratum's median, which is computed without the labelled holdout. Starting from the
most lenient, levels are certified as long as the exact (Clopper-Pearson) binomial bound on the fraction
of good holdout documents rejected by any rule stays within the target risk. Fixed-sequence testing
corrects for multiple levels and a Bonferroni correction for multiple strata, so the guarantee holds
for any certified level (Angelopoulos et al., "Learn then test", 2021).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwise.llm.batches import map_texts, struct_array
from shelfwise.llm.words import ngram_hashes, word_hashes
from shelfwise.plans.scratch import stage_lookup_table, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]
# Byte values matched by each count. Every UTF-8 character except ASCII whitespace has exactly one byte in the first set.
_COUNTED_BYTES = {
    "word_chars": bytes(set(range(256)) - set(range(0x80, 0xC0)) - set(b" \t\n\v\f\r")),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_REPEAT_NGRAM_SIZE = 3
# Distance of each cutoff from the median in multiples of the spread, from most lenient to strictest.
_CUTOFF_LEVELS = [round(2 ** (step / 4), 3) for step in range(28, -1, -1)]
_CALIBRATION_SCHEMA = "level double, n_good bigint, n_good_rejected bigint, risk_bound double, n_bad bigint, n_bad_rejected bigint"


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``count / per`` ratio is too high, or too low if ``sign`` is -1.

    ``usual`` is the fallback median for strata with no unlabelled documents.
    """

    name: str
    count: str
    per: str
    min_spread: float
    usual: float = 0.0
    sign: int = 1

    def signal(self) -> Column:
        """Return the ratio, rounded to limit the memory used by exact quantiles and signed so that higher is worse."""
        return F.round(F.zeroifnull(F.try_divide(self.count, self.per)) * 1000) * (
            self.sign / 1000
        )


RULES = (
    Rule("symbols", "n_symbols", "word_chars", min_spread=0.005),
    Rule("capitals", "n_capitals", "word_chars", min_spread=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.05),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.05),
    Rule("long_words", "word_chars", "n_words", min_spread=0.25, usual=5.0),
    Rule("short_words", "word_chars", "n_words", min_spread=0.25, usual=5.0, sign=-1),
)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute quality metrics for each ``(doc_id, text)`` row and stage them with the id and ``stratum``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their characters. ``n_symbols`` counts
    ``#*$%&|<>`` and ``n_capitals`` counts A to Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier one. ``n_repeat_words`` counts the words in trigrams that occur more than
    once. Null text gives zero counts. Null strata form one stratum, and other columns are ignored.
    """
    counts = map_texts(
        _compute_text_counts,
        f"struct<{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}>",
        "text",
    )
    # Wrap the stratum in a struct to make joins on it null-safe.
    with_counts = docs.select(
        "doc_id",
        F.struct(F.col(stratum).alias("name")).alias("stratum"),
        counts.alias("counts"),
    )
    n_words = F.col("counts.n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return stage(
        with_counts.select(
            "doc_id", "stratum", "counts.*", base_failed.alias("base_failed")
        )
    ).rows


def calibrate(
    metrics: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Choose each stratum's ``cutoffs``, one per rule, from ``measure`` output and a holdout ``(doc_id, quality)``.

    If the holdout is a random sample, the cutoffs reject at most a fraction ``risk`` of the good documents
    that pass the base rules, with the given confidence across all strata jointly. The certified level with
    the fewest holdout errors is selected, using the middle one on a tie. The other columns hold the
    supporting statistics. A stratum with too few good examples is omitted and so has no cutoffs.

    Quality 1 means good. Labels containing a null are ignored, and an id is good if any of its labels is good.
    """
    if not (0 < risk < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "The risk must lie between 0 and 1, and the confidence between one half and 1."
        )
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("is_good")
    ).dropna()
    doc_labels = stage_lookup_table(
        valid_labels.groupBy("doc_id").agg(F.max("is_good").alias("is_good"))
    )
    eligible_docs = metrics.filter("NOT base_failed").join(doc_labels, "doc_id", "left")
    signal_stats = stage(
        eligible_docs.groupBy("stratum").agg(
            F.array(*map(_aggregate_signal_stats, RULES)).alias("scales")
        )
    )

    holdout = (
        eligible_docs.filter("is_good IS NOT NULL")
        .distinct()
        .join(signal_stats.for_join(), "stratum")
    )
    n_passed = F.array_size(
        F.filter(
            F.lit(_CUTOFF_LEVELS),
            lambda level: F.array_size(_find_violated_rules(_compute_cutoffs(level)))
            == 0,
        )
    )
    label_counts = holdout.groupBy("stratum", n_passed.alias("n_passed")).agg(
        F.count_if("is_good").alias("n_good"),
        F.count_if(~F.col("is_good")).alias("n_bad"),
    )
    histograms = label_counts.groupBy("stratum").agg(
        F.collect_list(F.struct("n_passed", "n_good", "n_bad")).alias("tallies")
    )
    alpha = (1 - confidence) / max(signal_stats.n_rows, 1)
    calibrate_udf = F.udf(
        lambda histogram: _calibrate_stratum(risk, alpha, histogram),
        _CALIBRATION_SCHEMA,
        useArrow=True,
    )
    calibrated = stage(
        histograms.select("stratum", calibrate_udf("tallies").alias("found")).select(
            "stratum", "found.*"
        )
    ).rows
    selected_levels = calibrated.filter("level IS NOT NULL").join(
        signal_stats.for_join(), "stratum"
    )
    return selected_levels.withColumn("cutoffs", _compute_cutoffs(F.col("level"))).drop(
        "scales"
    )


def apply_quality_rules(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add a ``kept`` flag to each row of metrics, and list the violated rules by name in ``broken_rules``.

    A row is kept unless it violates a calibrated rule or fails the base rules: at least 50 words, of which
    at most half are repeated.
    """
    joined = metrics.join(
        stage_lookup_table(calibration.select("stratum", "cutoffs")), "stratum", "left"
    )
    evaluated = joined.withColumn(
        "broken_rules", _find_violated_rules(F.col("cutoffs"))
    )
    passes_rules = ~F.col("base_failed") & (F.array_size("broken_rules") == 0)
    return evaluated.select(
        "doc_id",
        *_COUNT_COLUMNS[:5],
        "base_failed",
        passes_rules.alias("kept"),
        "broken_rules",
        *_COUNT_COLUMNS[5:],
    )


def binomial_upper_bound(n_rejected: int, n: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate above which ``P(X <= n_rejected)`` is less than ``alpha``."""
    if n_rejected >= n:
        return 1.0
    # Above the observed rate the terms decay at least as fast as a Gaussian, so truncation error is below float precision.
    counts = np.arange(
        n_rejected, max(0, n_rejected - 12 * math.isqrt(n_rejected) - 60), -1
    )
    log_binom_coeff = (
        math.lgamma(n + 1)
        - math.lgamma(n_rejected + 1)
        - math.lgamma(n - n_rejected + 1)
    )
    low, high = n_rejected / n, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        pmf = math.exp(
            log_binom_coeff
            + n_rejected * math.log(rate)
            + (n - n_rejected) * math.log1p(-rate)
        )
        cdf = pmf * (
            1 + np.cumprod(counts / (n - counts + 1) * (1 - rate) / rate).sum()
        )
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _aggregate_signal_stats(rule: Rule) -> Column:
    """Aggregate a signal's median and spread (upper quartile minus median), excluding the holdout."""
    quantiles = F.percentile(F.when(F.isnull("is_good"), rule.signal()), [0.5, 0.75])
    spread = F.greatest(quantiles[1] - quantiles[0], F.lit(rule.min_spread))
    return F.struct(
        F.coalesce(quantiles[0], F.lit(rule.usual * rule.sign)).alias("median"),
        spread.alias("spread"),
    )


def _compute_cutoffs(level: Column) -> Column:
    signal_stats = [F.col("scales")[index] for index in range(len(RULES))]
    cutoffs = [
        (stats["median"] + level * stats["spread"]) * rule.sign
        for rule, stats in zip(RULES, signal_stats)
    ]
    return F.struct(*[cutoff.alias(rule.name) for rule, cutoff in zip(RULES, cutoffs)])


def _find_violated_rules(cutoffs: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(r.signal() > cutoffs[r.name] * r.sign, r.name) for r in RULES])
    )


def _calibrate_stratum(risk: float, alpha: float, histogram: list[Row]) -> tuple:
    """Select a stratum's cutoff level from its good and bad document counts by number of levels passed."""
    good_counts, bad_counts = np.zeros((2, len(_CUTOFF_LEVELS) + 1), np.int64)
    for row in histogram:
        good_counts[row["n_passed"]], bad_counts[row["n_passed"]] = (
            row["n_good"],
            row["n_bad"],
        )
    good_counts, bad_counts = (
        np.cumsum(good_counts).tolist(),
        np.cumsum(bad_counts).tolist(),
    )
    bounds = {
        n_rejected: binomial_upper_bound(n_rejected, good_counts[-1], alpha)
        for n_rejected in set(good_counts)
    }
    n_certified = next(
        index
        for index, n_rejected in enumerate(good_counts)
        if bounds[n_rejected] > risk
    )
    if not n_certified:
        return None, good_counts[-1], 0, None, bad_counts[-1], 0
    errors = np.subtract(good_counts, bad_counts)[:n_certified]
    best_indices = np.flatnonzero(errors == errors.min())
    index = best_indices[(len(best_indices) - 1) // 2]
    return (
        _CUTOFF_LEVELS[index],
        good_counts[-1],
        good_counts[index],
        bounds[good_counts[index]],
        bad_counts[-1],
        bad_counts[index],
    )


def _count_repeated_words(words: np.ndarray) -> int:
    ngrams = ngram_hashes(words, _REPEAT_NGRAM_SIZE)
    order = np.argsort(ngrams)
    duplicate_indices = np.flatnonzero(np.diff(ngrams[order]) == 0)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])][:, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return np.count_nonzero(is_repeated)


def _compute_text_counts(texts: list[bytes]) -> pa.Array:
    words = word_hashes(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts = {
        "n_words": [len(hashes) for hashes in words],
        "n_repeat_words": [_count_repeated_words(hashes) for hashes in words],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }
    for name, byte_values in _COUNTED_BYTES.items():
        counts[name] = [
            len(text) - len(text.translate(None, byte_values)) for text in texts
        ]
    return struct_array(**{name: counts[name] for name in _COUNT_COLUMNS})
