"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition
weights encourage adjacent words to share a label, and the forward-backward algorithm computes each
word's marginal probabilities given the whole text. Each document is labeled with a single language,
so code-switched training sequences are synthesized by splicing passages from different documents.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.batches import (
    SLICE_BYTES,
    map_texts,
    slice_batch,
    struct_array,
    utf8,
)
from shelfwise.llm.documents import unpack_rows
from shelfwise.llm.words import (
    map_code_points,
    code_points,
    mix64,
    lookup_sorted,
    expand_spans,
    runs,
    hash_spans,
)
from shelfwise.plans.ranking import top_n_per_group
from shelfwise.plans.scratch import stage_lookup_table, stage

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred string, score double, spans array<struct<start int, end int, lang string>>>"
_FEATURE_BITS = 18
_AFFIX_LENGTHS = (3, 4)
_MIN_LEXICON_COUNT = 3
_SAMPLE_KEY_RANGE = 1 << 52
_PASSAGE_CHARS = 600
_MAX_SPAN_WORDS = 24
_SEQUENCE_WORDS = 64
_BATCH_SEQUENCES = 32
_MIN_STEPS = 60
_EPOCHS = 2
_LEARNING_RATE = 0.2


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts.

    ``scores`` has one row per word, with the sequences concatenated. Sequences are processed in
    lockstep, longest first, so that the words at each time step are contiguous.
    """
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_starts = np.cumsum(n_active) - n_active
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_starts[expand_spans(np.zeros_like(lengths), lengths)] + np.repeat(
        ranks, lengths
    )
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    ones = np.ones_like(transitions)

    steps = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), n_active[1:].tolist())
    )
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr, n in steps:
        unnormalized = (
            forward[prev : prev + n].dot(exp_transitions) * emissions[curr : curr + n]
        )
        forward[curr : curr + n] = unnormalized / unnormalized.dot(ones)
    for prev, curr, n in reversed(steps):
        unnormalized = (emissions[curr : curr + n] * backward[curr : curr + n]).dot(
            exp_transitions.T
        )
        backward[prev : prev + n] = unnormalized / unnormalized.dot(ones)

    probabilities = (forward * backward)[packed_idx]
    probabilities /= probabilities @ ones
    noninitial_idx = np.flatnonzero(packed_idx >= np.count_nonzero(lengths))
    prev_forward = forward[packed_idx[noninitial_idx - 1]]
    return probabilities, exp_transitions * (
        prev_forward.T
        @ (probabilities[noninitial_idx] / (prev_forward @ exp_transitions))
    )


@dataclass(frozen=True)
class _Words:
    """A tokenized batch of texts. Words are lowercased runs of letters and marks, stored as spans of ``letters``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Words":
        codes = code_points(texts)
        letters, is_letter = map_code_points(codes, _encode_letter, str.isalpha)
        starts, ends = runs(letters > 0)
        has_letter = np.logical_or.reduceat(is_letter > 0, starts)
        text_starts = np.concatenate([[0], np.flatnonzero(codes == 0) + 1])
        return cls(
            letters.astype(np.uint16), starts[has_letter], ends[has_letter], text_starts
        )

    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.text_starts))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.letters, self.starts, self.ends)

    def features(
        self, word_idx: np.ndarray, lexicons: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' features as parallel arrays of positions in ``word_idx`` and feature IDs."""
        starts = self.starts[word_idx]
        ends = self.ends[word_idx]
        all_rows = np.arange(len(word_idx))
        char_idx = expand_spans(starts, ends - starts)
        char_rows = np.repeat(all_rows, ends - starts)
        hashed_features = []
        ngrams = np.zeros(len(char_idx), np.uint64)
        for shift in (0, -1, 1):
            ngrams = (ngrams << 16 | self.letters[char_idx + shift]) + np.uint64(1)
            hashed_features.append((char_rows, mix64(ngrams)))
        for length in _AFFIX_LENGTHS:
            hashed_features.append(
                (
                    all_rows,
                    hash_spans(self.letters, starts, np.minimum(ends, starts + length)),
                )
            )
            hashed_features.append(
                (
                    all_rows,
                    ~hash_spans(self.letters, np.maximum(starts, ends - length), ends),
                )
            )
        indexed_features = [
            (rows, (hashes >> (64 - _FEATURE_BITS)).view(np.int64))
            for rows, hashes in hashed_features
        ]
        word_hashes = hash_spans(self.letters, starts, ends)
        for feature_id, lexicon in enumerate(lexicons, start=1 << _FEATURE_BITS):
            matched_rows, _ = lookup_sorted(lexicon, word_hashes)
            indexed_features.append(
                (matched_rows, np.full(len(matched_rows), feature_id))
            )
        rows, feature_ids = zip(*indexed_features)
        return np.concatenate(rows), np.concatenate(feature_ids)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: a lexicon of sorted hashes, a row of feature weights and a row of transitions per language."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``spans``. See ``identify_languages``."""
        return map_texts(
            self._labels, _PREDICTION_SCHEMA, text, slice_bytes=2 * SLICE_BYTES
        )

    def word_scores(self, word_idx: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word, returning one column per language."""
        return np.column_stack(
            [np.bincount(word_idx, weights[feature_ids]) for weights in self.weights]
        )

    def _labels(self, texts: list[bytes]) -> pa.Array | list:
        words = _Words.of(texts)
        if not (self.languages and len(words.starts)):
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        _, unique_idx, inverse_idx = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        lengths = words.per_text()
        scores = self.word_scores(*words.features(unique_idx, self.lexicons))
        probabilities, _ = forward_backward(
            scores[inverse_idx], self.transitions, lengths
        )

        text_idx = np.repeat(np.arange(len(texts)), lengths)
        expected_counts = np.column_stack(
            [np.bincount(text_idx, column, len(texts)) for column in probabilities.T]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        word_labels = probabilities.argmax(axis=1)
        first_word_idx = np.flatnonzero(
            np.diff(text_idx * len(names) + word_labels, prepend=-1)
        )
        last_word_idx = np.append(first_word_idx[1:], len(word_labels)) - 1
        offsets = words.text_starts[text_idx[first_word_idx]]
        spans = struct_array(
            start=words.starts[first_word_idx] - offsets,
            end=words.ends[last_word_idx] - offsets,
            lang=names.take(word_labels[first_word_idx]),
        )
        return struct_array(
            lang_pred=names.take(
                np.where(
                    lengths > 0, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            score=(expected_counts.max(axis=1) / np.maximum(lengths, 1)).round(9),
            spans=pa.ListArray.from_arrays(
                np.searchsorted(text_idx[first_word_idx], np.arange(len(texts) + 1)),
                spans,
            ),
        )


def fit_languages(
    docs: DataFrame, docs_per_language: int = 500, lexicon_size: int = 20_000
) -> LanguageModel:
    """Fit a model on ``(text, lang)``, ignoring other columns and rows with a null language or no letters.

    Lexicons are built from all rows and contain words with a relative frequency of at least
    ``1 / lexicon_size`` in their language. Weights are fitted on a hash-based sample of at most
    ``docs_per_language`` distinct texts per language, using one passage from anywhere in each text.
    """
    valid_docs = (
        docs.select(F.col("lang").cast("string"), "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_KEY_RANGE))
    start = (
        sample_key % (F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(0)) + 1)
    ).cast("int") + 1
    sample_keys = _select_lowest_sample_keys(
        valid_docs.select("lang", sample_key.alias("lot")), docs_per_language
    )
    sampled_docs = valid_docs.withColumn("lot", sample_key).join(
        stage_lookup_table(sample_keys), ["lang", "lot"], "left_semi"
    )
    passages = sampled_docs.select(
        "lot", "lang", utf8(F.substring("text", start, _PASSAGE_CHARS))
    ).distinct()
    sample = sorted(
        (sample_key, lang, bytes(passage))
        for sample_key, lang, passage in passages.collect()
    )

    languages = sorted({lang for _, lang, _ in sample})
    weights = np.zeros((len(languages), (1 << _FEATURE_BITS) + len(languages)))
    lexicons = _build_lexicons(valid_docs, languages, lexicon_size)
    model = LanguageModel(
        languages, lexicons, weights, np.zeros((len(languages), len(languages)))
    )
    if sample:
        words = _Words.of([passage for _, _, passage in sample])
        _train(
            model,
            words,
            np.repeat(
                [languages.index(lang) for _, lang, _ in sample], words.per_text()
            ),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns, based only on ``text``.

    ``lang_pred`` is the language with the highest expected word count, with ties broken by name, and
    ``score`` is its share of the words. ``spans`` lists single-language segments as zero-based,
    end-exclusive character offsets. If the text is null or has no letters, or the model was fitted on no
    valid rows, the result is ``und`` with a score of 0 and no spans. Each row is labeled independently.
    """
    predictions = docs.select(
        F.struct("*").alias("row"), model.label("text").alias("labels")
    )
    return unpack_rows(
        predictions,
        **{name: F.col("labels")[name] for name in ("lang_pred", "score", "spans")},
    )


def _encode_letter(character: str) -> int:
    """Return a nonzero, case-insensitive 16-bit code for a Unicode letter or mark, and 0 otherwise."""
    return (
        ord(character.lower()[0]) % 0xFFFF + 1
        if unicodedata.category(character)[0] in "LM"
        else 0
    )


def _select_lowest_sample_keys(sample_keys: DataFrame, count: int) -> DataFrame:
    """Select up to ``count`` distinct keys per language. Keys are uniformly distributed, so only the lowest are ranked."""
    distinct_keys = stage(sample_keys.distinct()).rows
    key_counts = stage_lookup_table(
        distinct_keys.groupBy("lang").agg(F.count("*").alias("n"))
    )
    candidates = distinct_keys.join(key_counts, "lang").filter(
        F.col("lot") / _SAMPLE_KEY_RANGE * F.col("n") < count
    )
    return top_n_per_group(candidates, ["lang"], ["lot"], count).select("lang", "lot")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            hashes = np.concatenate(
                [
                    _Words.of(texts.take(rows).to_pylist()).hashes()
                    for rows in slice_batch([texts])
                ]
            )
            words, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "word": words, "n": counts}
            )


def _build_lexicons(
    docs: DataFrame, languages: list[str], lexicon_size: int
) -> list[np.ndarray]:
    batch_counts = docs.withColumn("text", utf8("text")).mapInArrow(
        _count_words, "lang string, word bigint, n bigint"
    )
    word_counts = batch_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stage(word_counts.filter(F.col("n") >= _MIN_LEXICON_COUNT))
    totals = stage(counts.rows.groupBy("lang").agg(F.sum("n").alias("total")))
    frequent_words = (
        counts.rows.join(totals.for_join(), "lang")
        .filter(F.col("n") >= F.col("total") / lexicon_size)
        .toArrow()
    )
    hashes = frequent_words["word"].to_numpy().view(np.uint64)
    word_langs = frequent_words["lang"].to_numpy()
    return [np.sort(hashes[word_langs == lang]) for lang in languages]


def _generate_training_batches(n_words: int) -> Iterator[np.ndarray]:
    """Yield batches of word indices indefinitely by shuffling random-length spans with a fixed seed."""
    rng = np.random.default_rng(0)
    while n_words:
        split_points = np.cumsum(rng.integers(1, _MAX_SPAN_WORDS + 1, n_words))
        boundaries = np.concatenate(
            [[0], split_points[split_points < n_words], [n_words]]
        )
        order = rng.permutation(len(boundaries) - 1)
        shuffled_idx = expand_spans(boundaries[:-1][order], np.diff(boundaries)[order])
        yield from np.array_split(
            shuffled_idx, -(-n_words // (_BATCH_SEQUENCES * _SEQUENCE_WORDS))
        )


def _train(model: LanguageModel, words: _Words, true_labels: np.ndarray) -> None:
    """Train the model in place with AdaGrad to maximize the conditional likelihood of the true labels."""
    n_steps = max(
        _MIN_STEPS, _EPOCHS * len(true_labels) // (_BATCH_SEQUENCES * _SEQUENCE_WORDS)
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _, batch in zip(range(n_steps), _generate_training_batches(len(true_labels))):
        word_idx, feature_ids = words.features(batch, model.lexicons)
        lengths = np.bincount(np.arange(len(batch)) // _SEQUENCE_WORDS)
        scores = model.word_scores(word_idx, feature_ids)
        probabilities, expected_transitions = forward_backward(
            scores, model.transitions, lengths
        )
        labels = np.eye(len(model.languages))[true_labels[batch]]

        active_features, inverse_idx = np.unique(feature_ids, return_inverse=True)
        gradient = np.array(
            [
                np.bincount(inverse_idx, errors[word_idx])
                for errors in (labels - probabilities).T
            ]
        )
        weight_accumulator[:, active_features] += gradient**2
        model.weights[:, active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[:, active_features])
        )

        noninitial_idx = np.flatnonzero(np.arange(len(batch)) % _SEQUENCE_WORDS)
        gradient = (
            labels[noninitial_idx - 1].T @ labels[noninitial_idx] - expected_transitions
        )
        transition_accumulator += gradient**2
        model.transitions[:] += gradient / np.sqrt(transition_accumulator)
