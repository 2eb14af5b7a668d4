"""Score texts for toxicity after restoring obfuscated words; see ``deobfuscation``.

Only a few words make a document toxic, and document-level labels do not identify them. The cues (whole
words and word prefixes) are therefore weighted by a noisy-OR model, in which true cues explain away
words that merely co-occur with them. Logistic regression then maps the total weight and the density
of the matched cues to a probability.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import list_array, map_texts, struct_array
from shelfwise.llm.deobfuscation import (
    fit_character_model,
    deobfuscate,
    deobfuscate_to_code_points,
)
from shelfwise.llm.words import (
    map_code_points,
    code_points,
    distinct,
    lookup_sorted,
    runs,
    hash_spans,
)
from shelfwise.plans.scratch import stage_lookup_table, stage

THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6)
_HITS_SCHEMA = "struct<n_words bigint, cues array<int>, counts array<int>>"
_SAMPLE_KEY_RANGE = 1 << 52
_MIN_TOXIC_DOCS = 2
_EM_STEPS = 100
# Priors: a pseudo-count of clean documents per cue, and coefficients that favour clean when there is no evidence.
_PRIOR_CLEAN_DOCS = 2
_PRIOR_COEFFICIENTS = np.array([-2.0, 1.0, 1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, sorted cue hashes, cue weights and logistic regression coefficients."""

    characters: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null text is scored as an empty string."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        n_words, text_indices, cue_indices = _match_cues(
            self.cues, deobfuscate_to_code_points(self.characters, texts)
        )
        return _logistic(
            _build_design_matrix(
                np.bincount(text_indices, self.weights[cue_indices], len(texts)),
                n_words,
            ),
            self.curve,
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_cues: int = 4000
) -> ToxicityModel:
    """Fit the character model on all ``(doc_id, text)`` rows, and learn cues from ``(doc_id, toxic)`` labels.

    The classifier is trained on at most ``max_docs`` labelled ids, sampled by hash, and uses at most
    ``max_cues`` cues. Labels with a null field or no matching document are ignored. Examples are deduplicated
    by id and by text, and count as toxic if any of their labels is toxic. Without toxic examples, every text
    scores below the threshold. Other columns are ignored.
    """
    character_model = fit_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = stage(doc_labels.join(docs.select("doc_id").distinct(), "doc_id"))
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE
    )
    sampled_labels = (
        matched_labels.rows.filter(sample_key * matched_labels.n_rows < max_docs)
        .orderBy(sample_key, "doc_id")
        .limit(max_docs)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        stage_lookup_table(sampled_labels), "doc_id"
    )
    texts = labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = stage(
        examples.select("toxic", deobfuscate("text", character_model).alias("text"))
    )

    cues = _select_candidate_cues(sample.rows, max_cues)
    doc_hits = sample.rows.select(
        "toxic",
        F.xxhash64("text"),
        map_texts(partial(_count_cue_hits, cues), _HITS_SCHEMA, "text"),
    )
    hits_table = (
        doc_hits.toDF("toxic", "order", "hits")
        .select("toxic", "order", "hits.*")
        .toArrow()
        .sort_by("order")
    )
    sample.release()

    is_toxic = hits_table["toxic"].to_numpy()
    hits = hits_table["cues"].combine_chunks()
    text_indices = hits.value_parent_indices().to_numpy()
    cue_indices = hits.flatten().to_numpy()
    weights = _fit_noisy_or_weights(is_toxic, text_indices, cue_indices, len(cues))
    evidence = np.bincount(
        text_indices,
        weights[cue_indices] * hits_table["counts"].combine_chunks().flatten(),
        len(hits_table),
    )
    coefficients = _fit_logistic_regression(
        _build_design_matrix(evidence, hits_table["n_words"].to_numpy()), is_toxic
    )
    return ToxicityModel(
        character_model, cues[weights > 0], weights[weights > 0], coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``score`` and ``predicted``, which is 1 when the score is at least 0.5.

    Only ``text`` is read, and each row is scored independently.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, preserving all columns."""
    return docs.filter(model.score("text") < THRESHOLD)


def _select_candidate_cues(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Return the sorted hashes of the top features, ranked by toxic minus clean document frequency."""
    features = sample.select(
        "toxic",
        F.explode(map_texts(_extract_distinct_features, "array<bigint>", "text")).alias(
            "cue"
        ),
    )
    doc_freq_diff = F.count_if("toxic") - F.count_if(~F.col("toxic"))
    candidates = (
        features.groupBy("cue")
        .agg(doc_freq_diff.alias("lead"))
        .filter(F.col("lead") >= _MIN_TOXIC_DOCS)
    )
    return np.sort(
        candidates.orderBy(F.desc("lead"), "cue")
        .limit(max_cues)
        .toArrow()["cue"]
        .to_numpy()
        .view(np.uint64)
    )


def _extract_features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count per text, and the text index and hash of every word and word prefix."""
    (is_letter,) = map_code_points(codes, str.isalpha)
    starts, ends = runs(is_letter > 0)
    n_words = np.diff(np.searchsorted(starts, np.flatnonzero(codes == 0)), prepend=0)
    word_text_indices = np.repeat(np.arange(len(n_words)), n_words)
    code_units = codes.astype(np.uint16)
    text_indices = [word_text_indices]
    hashes = [~hash_spans(code_units, starts, ends)]
    for prefix_length in _STEM_LENGTHS:
        eligible_words = np.flatnonzero(ends - starts >= prefix_length)
        text_indices.append(word_text_indices[eligible_words])
        hashes.append(
            hash_spans(
                code_units,
                starts[eligible_words],
                starts[eligible_words] + prefix_length,
            )
        )
    return n_words, np.concatenate(text_indices), np.concatenate(hashes)


def _extract_distinct_features(texts: list[bytes]) -> pa.Array:
    _, text_indices, hashes = _extract_features(code_points(texts))
    order = np.argsort(text_indices, kind="stable")
    return list_array(
        [
            distinct(text_hashes)
            for text_hashes in _split_by_text(
                hashes[order], text_indices[order], len(texts)
            )
        ],
        np.int64,
    )


def _match_cues(
    cues: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count per text, and the text index and cue index of every match."""
    n_words, text_indices, hashes = _extract_features(codes)
    matched, cue_indices = lookup_sorted(cues, hashes)
    return n_words, text_indices[matched], cue_indices


def _count_cue_hits(cues: np.ndarray, texts: list[bytes]) -> pa.Array:
    n_words, text_indices, cue_indices = _match_cues(cues, code_points(texts))
    hit_keys, counts = np.unique(text_indices << 32 | cue_indices, return_counts=True)
    per_text = [
        list_array(_split_by_text(values, hit_keys >> 32, len(texts)), np.int32)
        for values in (hit_keys, counts)
    ]
    return struct_array(n_words=n_words, cues=per_text[0], counts=per_text[1])


def _split_by_text(
    values: np.ndarray, sorted_text_indices: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(sorted_text_indices, np.arange(1, n_texts)))


def _fit_noisy_or_weights(
    is_toxic: np.ndarray, text_indices: np.ndarray, cues: np.ndarray, n_cues: int
) -> np.ndarray:
    """Estimate the probability that each cue makes a document toxic, using expectation maximisation.

    An increasing discount on the expected counts prunes cues that explain less than one document.
    """
    n_docs = np.bincount(cues, minlength=n_cues) + _PRIOR_CLEAN_DOCS
    text_indices, cues = (
        text_indices[is_toxic[text_indices]],
        cues[is_toxic[text_indices]],
    )
    weights = np.bincount(cues, minlength=n_cues) / n_docs
    for discount in np.linspace(0, 1, _EM_STEPS):
        toxic_probs = -np.expm1(
            np.bincount(text_indices, np.log1p(-weights[cues]), len(is_toxic))
        )
        expected_counts = np.bincount(
            cues, weights[cues] / toxic_probs[text_indices].clip(min=1e-9), n_cues
        )
        weights = (expected_counts - discount).clip(min=0) / n_docs
    return weights


def _build_design_matrix(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    per_hundred_words = 100 * evidence / np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(10 * evidence),
            np.log1p(10 * per_hundred_words),
        ]
    )


def _logistic(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * coefficients).sum(axis=1) / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression with L2 regularisation towards the prior. A fixed Hessian bound keeps updates stable."""
    coefficients = _PRIOR_COEFFICIENTS
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.eye(len(coefficients))
    )
    for _ in range(5 * _EM_STEPS):
        coefficients = coefficients + inv_hessian_bound @ (
            features.T @ (is_toxic - _logistic(features, coefficients))
            - (coefficients - _PRIOR_COEFFICIENTS)
        )
    return coefficients
