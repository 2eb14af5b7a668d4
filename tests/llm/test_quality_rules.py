"""Tests for quality metrics and the risk guarantee of calibrated cutoffs. The low-quality texts are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import queries
from shelfwise.llm.quality_rules import (
    calibrate,
    apply_quality_rules,
    measure,
    binomial_upper_bound,
)
from shelfwise.llm.sql import BASE_QUALITY_SQL
from tests.llm.corpus import assert_matches_sql, table, words
from tests.support.results import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize(("n_rejected", "n"), [(0, 1), (0, 90), (3, 200), (400, 1000)])
def test_binomial_tail_at_upper_bound_equals_significance_level(n_rejected, n):
    rate = binomial_upper_bound(n_rejected, n, 0.01)
    tail = sum(
        math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n_rejected + 1)
    )
    assert (
        tail == pytest.approx(0.01, rel=1e-6) and binomial_upper_bound(n, n, 0.01) == 1
    )


def test_metrics_and_base_rules_handle_edge_cases(spark):
    fifty_words = [f"w{n}" for n in range(10, 60)]
    half_repeated = " ".join(fifty_words[:13] + fifty_words[13:39] + fifty_words[:13])
    cases = {
        None: (0, 0, 0, 0, 0, True, False),
        " \n \n": (0, 0, 0, 0, 0, True, False),
        "a b c\n\n\na b c\r\na b c\n<é>\xa0🙂|": (10, 15, 3, 1, 9, True, False),
        " ".join(fifty_words[1:]): (49, 147, 0, 0, 0, True, False),
        " ".join(fifty_words): (50, 150, 0, 0, 0, False, True),
        half_repeated: (52, 156, 0, 0, 26, False, True),
        "la\n" * 200_000: (200_000, 400_000, 0, 199_999, 200_000, True, False),
    }
    rows = [(None, text, None) for text in [*cases, half_repeated]]
    metrics_df = measure(table(spark, rows, DOCS_SCHEMA))
    verdicts_df = apply_quality_rules(
        metrics_df, calibrate(metrics_df, table(spark, [], LABELS_SCHEMA))
    )
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[1:8]),
        [cases[text] for _, text, _ in rows],
    )


def test_per_stratum_cutoffs_meet_risk_bound_on_held_out_documents(spark):
    rng = random.Random(13)
    # Per stratum: (max symbol rate per word in good documents, min rate in bad documents, document count).
    strata = {
        "prose": (0.02, 0.3, 1000),
        None: (0.9, 0.6, 1600),
        "rare": (0.02, 0.3, 60),
    }
    rows, labels = [], []
    for lang, (good_rate, bad_rate, size) in strata.items():
        for _ in range(size):
            is_good = rng.random() < 0.85
            rate = (
                good_rate * rng.random() ** 3 if is_good else rng.uniform(bad_rate, 1)
            )
            labels.append((len(rows), int(is_good)))
            rows.append(
                (
                    len(rows),
                    " ".join(
                        word + "#" * (rng.random() < rate) for word in words(rng, 60)
                    ),
                    lang,
                )
            )
    docs_df = table(spark, rows, DOCS_SCHEMA)
    metrics_df = measure(docs_df)
    calibration_df = calibrate(
        metrics_df,
        table(spark, [*labels[::2], labels[0], (1, None), (None, 0)], LABELS_SCHEMA),
    )

    calibration_by_stratum = {row.stratum.name: row for row in calibration_df.collect()}
    assert calibration_by_stratum.keys() == {"prose", None}
    assert (
        calibration_by_stratum["prose"].cutoffs.symbols
        < calibration_by_stratum[None].cutoffs.symbols
    )
    for row in calibration_by_stratum.values():
        assert row.risk_bound == pytest.approx(
            binomial_upper_bound(row.n_good_rejected, row.n_good, 0.05 / 3)
        )
        assert row.risk_bound <= 0.05

    held_out_df = (
        apply_quality_rules(metrics_df, calibration_df)
        .join(table(spark, labels[1::2], LABELS_SCHEMA), "doc_id")
        .join(docs_df, "doc_id")
    )
    rates_df = held_out_df.groupBy("lang", "quality").agg(
        F.avg((~F.col("kept")).cast("int"))
    )
    rejection_rates = {
        (lang, quality): rejection_rate
        for lang, quality, rejection_rate in rates_df.collect()
    }
    assert (
        rejection_rates["prose", 1] <= 0.05
        and rejection_rates[None, 1] <= 0.05
        and rejection_rates["prose", 0] > 0.95
    )
    assert rejection_rates["rare", 0] == rejection_rates["rare", 1] == 0


def test_quality_verdicts_match_sql_on_sample_data(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, BASE_QUALITY_SQL, sample_dir)
    assert_same_rows(
        verdicts_df.select("base_failed", "kept").distinct(),
        [(True, False), (False, False), (False, True)],
    )
