"""Deobfuscate words disguised by leetspeak, inserted separators or repeated letters.

Obfuscation is modeled as a noisy channel. Each observed character has up to four candidate
decodings: itself, one of two letters that it resembles, or a deletion. The candidates form a lattice,
and the Viterbi algorithm finds the most likely path under the channel model and a character
language model fitted on the whole corpus. Costs are negative log probabilities, in hundredths of
a nat.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfwise.llm.batches import compute_histogram, map_texts
from shelfwise.llm.words import (
    map_code_points,
    code_points,
    is_ascii_whitespace,
    expand_spans,
    runs,
    hash_spans,
)

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

_HOMOGLYPH_COST = 300
_STRAY_SYMBOL_COST = 400
_SEPARATOR_COST = 100
_FIRST_REPEAT_COST = 500
_FURTHER_REPEAT_COST = 50
_MAX_LETTER_COST = 2500
_INVALID_ARC = -1
_UINT32_SENTINEL = np.iinfo(np.uint32).max

# Model alphabet: 0 is a word boundary, 1 to 26 are a to z, and all other letters share the remaining indices.
_N_SYMBOLS = 40
_CONTEXT_LENGTH = 3
_N_STATES = _N_SYMBOLS**_CONTEXT_LENGTH
_MAX_SEPARATOR_LENGTH = 3
# Longer spans are decoded in chunks, which also keeps path costs from overflowing _COST_BITS.
_MAX_LATTICE_LENGTH = 256
_COST_BITS = 20


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model on ``text`` with Witten-Bell smoothing and return its cost table."""
    counts = compute_histogram(
        docs, _extract_four_grams, _N_STATES * _N_SYMBOLS
    ).astype(np.float32)
    probabilities = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS, np.float32)
    for context_length in range(_CONTEXT_LENGTH + 1):
        ngram_counts = counts.reshape(-1, _N_SYMBOLS**context_length, _N_SYMBOLS).sum(
            axis=0
        )
        n_distinct = (
            np.count_nonzero(ngram_counts, axis=1, keepdims=True)
            .clip(min=1)
            .astype(np.float32)
        )
        backoff = np.tile(probabilities, (len(ngram_counts) // len(probabilities), 1))
        probabilities = (ngram_counts + n_distinct * backoff) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    costs = np.rint(
        -100 * np.log(probabilities.clip(min=np.exp(-_MAX_LETTER_COST / 100)))
    ).astype(np.int16)
    costs[0, 0] = 0
    return costs.ravel()


def deobfuscate(text: Column | str, character_model: np.ndarray) -> Column:
    """Lowercase the text and restore its obfuscated words. Null input returns an empty string."""
    return map_texts(partial(restored_texts, character_model), "string", text)


def restored_texts(character_model: np.ndarray, texts: list[bytes]) -> list[str]:
    """Deobfuscate a batch of texts. See ``deobfuscate``."""
    return (
        deobfuscate_to_code_points(character_model, texts)
        .tobytes()
        .decode("utf-32-le")
        .split("\0")[:-1]
    )


def deobfuscate_to_code_points(
    character_model: np.ndarray, texts: list[bytes]
) -> np.ndarray:
    """Return the deobfuscated ``code_points``, skipping unambiguous words and decoding each distinct word once."""
    codes, symbols, is_homoglyph = map_code_points(
        code_points(texts),
        _lowercase_code_point,
        _symbol_index,
        HOMOGLYPHS.__contains__,
    )
    is_letter = symbols > 0
    is_homoglyph = is_homoglyph > 0
    is_separator = _find_separators(codes, is_letter | is_homoglyph)
    is_repeat = np.concatenate([[False], codes[1:] == codes[:-1]]) & (
        is_letter | is_homoglyph
    )
    starts, lengths = _find_lattice_spans(
        is_letter | is_homoglyph | is_separator,
        is_letter,
        is_homoglyph | is_separator | is_repeat,
    )

    _, unique_idx, inverse_idx = np.unique(
        hash_spans(codes, starts, starts + lengths),
        return_index=True,
        return_inverse=True,
    )
    positions = expand_spans(starts[unique_idx], lengths[unique_idx])
    lattice_starts = np.cumsum(lengths[unique_idx]) - lengths[unique_idx]
    deletion_cost = np.select(
        [
            is_separator[positions],
            is_repeat[positions] & is_repeat[positions - 1],
            is_repeat[positions],
        ],
        [_SEPARATOR_COST, _FURTHER_REPEAT_COST, _FIRST_REPEAT_COST],
        _INVALID_ARC,
    )
    letters = map_code_points(
        codes[positions], partial(_resolve_homoglyph, 0), partial(_resolve_homoglyph, 1)
    )
    candidates = np.column_stack(
        [
            codes[positions],
            *letters,
            np.full(len(positions), _UINT32_SENTINEL, np.uint32),
        ]
    )
    letter_costs = [
        np.where(letter > 0, _HOMOGLYPH_COST, _INVALID_ARC) for letter in letters
    ]
    costs = np.column_stack(
        [is_homoglyph[positions] * _STRAY_SYMBOL_COST, *letter_costs, deletion_cost]
    )
    arc_symbols = np.column_stack(
        [
            symbols[positions],
            *[letter % 32 for letter in letters],
            np.full(len(positions), -1),
        ]
    )

    decoded = candidates.ravel()[
        viterbi(
            character_model, arc_symbols, costs, lattice_starts, lengths[unique_idx]
        )
    ]
    codes[expand_spans(starts, lengths)] = decoded[
        expand_spans(lattice_starts[inverse_idx], lengths)
    ]
    return codes[codes != _UINT32_SENTINEL]


def viterbi(
    character_model: np.ndarray,
    arc_symbols: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the arc on the minimum-cost path at each position, as an index into the flattened arcs.

    ``arc_symbols`` and ``costs`` have one row per position and one column per arc; a negative symbol emits nothing.
    All lattices are decoded in lockstep, and each keeps its best path into each model state.
    """
    n_arcs = costs.shape[1]
    lattice = np.arange(len(starts))
    state, path_cost = np.zeros((2, len(starts)), np.int64)
    active, backpointers = lattice, []
    for step in range(lengths.max(initial=0)):
        position = starts[lattice[active]] + step
        path, column = np.divmod(
            np.flatnonzero(costs.take(position, axis=0) != _INVALID_ARC), n_arcs
        )
        arc = position[path] * n_arcs + column
        parent = active[path]
        lattice = lattice[parent]
        state = state[parent]
        symbol = arc_symbols.ravel()[arc]
        ngram = state * _N_SYMBOLS + symbol
        path_cost = (
            path_cost[parent]
            + costs.ravel()[arc]
            + character_model[ngram] * (symbol >= 0)
        )
        state = np.where(symbol < 0, state, ngram % _N_STATES * (symbol > 0))
        is_final = lengths[lattice] == step + 1
        path_cost = path_cost + character_model[state * _N_SYMBOLS] * is_final
        state = state * ~is_final

        state_key = lattice * _N_STATES + state
        order = np.argsort(state_key << _COST_BITS | path_cost, kind="stable")
        best_idx = order[np.diff(state_key[order], prepend=-1) != 0]
        lattice = lattice[best_idx]
        state = state[best_idx]
        path_cost = path_cost[best_idx]
        is_final = is_final[best_idx]
        backpointers.append(
            (
                parent[best_idx].astype(np.int32),
                arc[best_idx].astype(np.int32),
                np.flatnonzero(is_final),
            )
        )
        active = np.flatnonzero(~is_final)

    best_arcs = np.zeros(len(costs), np.int64)
    best_paths = np.zeros(0, np.int32)
    for parent, arc, finished_paths in reversed(backpointers):
        best_paths = np.concatenate([best_paths, finished_paths])
        best_arcs[arc[best_paths] // n_arcs] = arc[best_paths]
        best_paths = parent[best_paths]
    return best_arcs


def _lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0])


def _symbol_index(character: str) -> int:
    code = _lowercase_code_point(character)
    if not character.isalpha():
        return 0
    return code % 32 if code < 128 else 27 + code % (_N_SYMBOLS - 27)


def _resolve_homoglyph(choice: int, character: str) -> int:
    letters = HOMOGLYPHS.get(character, "")
    return ord(letters[choice]) if choice < len(letters) else 0


def _extract_four_grams(texts: list[bytes]) -> np.ndarray:
    """Encode each letter and word ending together with up to three preceding letters of the same word."""
    (symbols,) = map_code_points(code_points(texts), _symbol_index)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _CONTEXT_LENGTH + 1):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols > 0
        ngrams += prev_symbols * in_word * np.uint32(_N_SYMBOLS**lag)
    return ngrams[ngrams > 0]


def _find_separators(codes: np.ndarray, is_glyph: np.ndarray) -> np.ndarray:
    """Flag possible separators within a word: one punctuation mark, or a short gap between single characters."""
    starts, ends = runs(is_glyph)
    is_single = ends - starts == 1
    gap_starts = ends[:-1]
    gap_lengths = starts[1:] - ends[:-1]
    is_punctuation = (gap_lengths == 1) & ~is_ascii_whitespace(codes[gap_starts])
    gaps = np.flatnonzero(
        is_punctuation
        | is_single[:-1] & is_single[1:] & (gap_lengths <= _MAX_SEPARATOR_LENGTH)
    )
    text_ends = np.flatnonzero(codes == 0)
    gaps = gaps[
        np.searchsorted(text_ends, ends[gaps])
        == np.searchsorted(text_ends, starts[gaps + 1])
    ]
    is_separator = np.zeros(len(codes), bool)
    is_separator[expand_spans(gap_starts[gaps], gap_lengths[gaps])] = True
    return is_separator


def _find_lattice_spans(
    in_word: np.ndarray, is_letter: np.ndarray, is_ambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of spans that contain both a letter and an ambiguous character."""
    starts, ends = runs(in_word)
    needs_decoding = np.logical_or.reduceat(
        is_ambiguous, starts
    ) & np.logical_or.reduceat(is_letter, starts)
    starts = starts[needs_decoding]
    ends = ends[needs_decoding]
    n_chunks = -((starts - ends) // _MAX_LATTICE_LENGTH)
    starts = (
        np.repeat(starts, n_chunks)
        + expand_spans(np.zeros_like(n_chunks), n_chunks) * _MAX_LATTICE_LENGTH
    )
    return starts, np.minimum(np.repeat(ends, n_chunks) - starts, _MAX_LATTICE_LENGTH)
