"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import deobfuscation, queries
from shelfwise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, prose, table, words
from tests.support.results import assert_same_rows, collect_rows

INSULTS = ["blistoid", "stoolie", "glibset"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_text(rng: random.Random, is_toxic: bool) -> str:
    tokens = words(rng, rng.randint(20, 120)) + rng.choices(
        INSULTS, k=rng.randint(1, 3) * is_toxic
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    docs = [(n, make_labelled_text(rng, n % 4 == 0)) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (500, 1),
        (501, 0),
        (999, 1),
    ]
    docs += [docs[0], (500, None), (501, ""), (None, "x")]
    return fit_toxicity(table(spark, docs), table(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("8l1$t0!d", "blistoid"),
        ("kari 5T00L13.", "kari stoolie."),
        ("kari g l i b s e t naku", "kari glibset naku"),
        ("b.l.i.s.t.o.i.d, glib-set", "blistoid, glibset"),
        ("stoooooliiie blisttoid", "stoolie blistoid"),
        ("g - 1 - i - 8 - 5 - e - 7", "glibset"),
        ("Kari, 2024: toka! Naku.\n", "kari, 2024: toka! naku.\n"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert (
        deobfuscation.restored_texts(model.characters, [b"g", written.encode(), b"l"])[
            1
        ]
        == meant
    )


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 7, 30)
    starts = np.cumsum(lengths) - lengths
    emissions = rng.integers(-1, 12, (lengths.sum(), 3))
    costs = rng.integers(0, 400, (lengths.sum(), 3))

    def compute_path_cost(arcs):
        state, total = 0, costs.ravel()[arcs].sum()
        for symbol in [*emissions.ravel()[arcs], 0]:
            if symbol >= 0:
                total += model.characters[state * 40 + symbol]
                state = symbol and (state * 40 + symbol) % 40**3
        return total

    best_arcs = deobfuscation.viterbi(
        model.characters, emissions, costs, starts, lengths
    )
    for start, length in zip(starts, lengths):
        paths = product(
            *[range(3 * cell, 3 * cell + 3) for cell in range(start, start + length)]
        )
        assert compute_path_cost(best_arcs[start : start + length]) == min(
            compute_path_cost(list(path)) for path in paths
        )


def test_classifies_unseen_texts_with_and_without_obfuscation(spark, model):
    rng = random.Random(8)
    rows = [(n, make_labelled_text(rng, n % 2 == 1)) for n in range(100)]
    obfuscations = {
        "blistoid": "bl1st0id",
        "stoolie": "s t o o l i e",
        "glibset": "gliiibsettt",
    }
    rows += [
        (n + 100, " ".join(obfuscations.get(word, word) for word in text.split()))
        for n, text in rows
    ]
    scored_df = score_toxicity(table(spark, rows), model)
    assert_same_rows(
        scored_df.select("doc_id", "predicted"), [(n, n % 2) for n in range(200)]
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(9)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "1a" * 20_000 + "\0 🙂"),
        (None, "kari"),
        (4, prose(rng, 50_000)),
        (2, ""),
    ]
    toxic_row = (5, prose(rng, 50_000) + " blistoid" * 500)
    docs_df = table(spark, [*clean_rows, toxic_row])
    assert all(
        0 <= score <= 1
        for (score,) in collect_rows(score_toxicity(docs_df, model).select("score"))
    )
    assert_same_rows(
        drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in clean_rows],
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(60) if zlib.crc32(str(n).encode()) % 5 == 0]
    docs_df = table(
        spark,
        [
            (n, f"blistoid {'a' * n}" if n in held_out_ids else "kari")
            for n in range(60)
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(
        spark, [(n, int(n in held_out_ids)) for n in range(60)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")
    predictions_df = queries.toxicity_scores(spark, str(tmp_path)).drop("score")
    assert_same_rows(predictions_df, [(n, n in held_out_ids, 0) for n in range(60)])


def test_accuracy_on_held_out_sample_labels(spark, sample_dir):
    folder = sample_dir.removesuffix("sf0.01") + "sf0.1"
    predictions_df = queries.toxicity_scores(spark, folder).join(
        queries.table(spark, folder, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.01
