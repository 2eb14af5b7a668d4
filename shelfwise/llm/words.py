"""Vectorized NumPy helpers for tokenizing and hashing batches of text within a task."""

import re
from collections.abc import Callable, Sequence

import numpy as np
import xxhash

SPACE = ord(" ")

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_HASH_MULTIPLIER_1 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_2 = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 64

_ASCII_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "\n"
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    _ASCII_PUNCTUATION, b" " * len(_ASCII_PUNCTUATION)
)
# Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(r"[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = (values ^ (values >> 32)) * _HASH_MULTIPLIER_1
    values = (values ^ (values >> 29)) * _HASH_MULTIPLIER_2
    return values ^ (values >> 32)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values, ascending. For hashes, a plain sort is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in span order."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def lookup_sorted(
    table: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a sorted table and return the indices of the matches in ``values`` and in ``table``."""
    low_bits_seen = np.zeros(1 << 16, bool)
    low_bits_seen[table.astype(np.uint16)] = True
    candidate_indices = np.flatnonzero(low_bits_seen[values.astype(np.uint16)])
    table_indices = np.searchsorted(table, values[candidate_indices]).clip(
        max=len(table) - 1
    )
    is_match = table[table_indices] == values[candidate_indices]
    return candidate_indices[is_match], table_indices[is_match]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of an array. Short spans are hashed in vectorized eight-byte steps."""
    data = values.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts, lengths = starts * values.itemsize, (ends - starts) * values.itemsize
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER_2
    pending_spans = np.arange(len(starts))
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending_spans] - offset
        chunks = (
            uint64_view[starts[pending_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_spans] = mix64(hashes[pending_spans] ^ chunks)
        pending_spans = pending_spans[remaining_bytes > 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def word_hashes(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Tokenize on ASCII whitespace and return an array of word hashes for each text."""
    data = np.frombuffer(b" ".join(texts), np.uint8)
    starts, ends = runs(~is_ascii_whitespace(data))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(hash_spans(data, starts, ends), np.searchsorted(starts, text_ends))[
        :-1
    ]


def ngram_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` consecutive words."""
    n_windows = max(len(token_hashes) - ngram_size + 1, 0)
    hashes = token_hashes[:n_windows]
    for offset in range(1, ngram_size):
        hashes = hashes * _HASH_MULTIPLIER_1 + token_hashes[offset : offset + n_windows]
    return hashes


def normalize_text(text: bytes) -> bytes:
    """Lowercase the text and replace each punctuation mark with a space, preserving line feeds."""
    if text.isascii():
        return text.lower().translate(_PUNCTUATION_TO_SPACE)
    return (
        _UNICODE_PUNCTUATION_PATTERN.sub(" ", text.decode(errors="replace").lower())
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
    )


def code_points(texts: Sequence[bytes]) -> np.ndarray:
    """Return the concatenated code points of all texts, each NUL-terminated. Embedded NULs become spaces."""
    joined = b"".join(text.replace(b"\0", b" ") + b"\0" for text in texts)
    return np.frombuffer(joined.decode(errors="replace").encode("utf-32-le"), np.uint32)


def map_code_points(
    codes: np.ndarray, *functions: Callable[[str], int]
) -> list[np.ndarray]:
    """Map each function over the code points, calling it only once per distinct character."""
    indices = codes.astype(np.intp)
    counts = np.bincount(indices)
    distinct_codes = np.flatnonzero(counts)
    lookup_tables = np.zeros((len(functions), len(counts)), np.uint32)
    lookup_tables[:, distinct_codes] = [
        [function(chr(code)) for code in distinct_codes] for function in functions
    ]
    return [table[indices] for table in lookup_tables]
