"""SimHash fingerprints of lines, designed so that a small edit leaves at least one block unchanged.

Each bit is a majority vote over a line's n-gram hashes. If every n-gram contributed to every bit, a
one-character edit in a short line would flip a few bits in every block. The hyperplanes are therefore
sparse: each block uses its own nine n-grams, sampled by hash so that a shared n-gram is likely to be
sampled in every line that contains it. A block is unchanged by any edit that does not affect its sample.
"""

import numpy as np

N_BLOCKS = 16
BLOCK_BITS = 32

_SLOTS_PER_BLOCK = 9
_N_SLOTS = _SLOTS_PER_BLOCK * N_BLOCKS
_EMPTY_SLOT = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PADDING = b"  "
# Batch sizes small enough to keep the slots and the n-grams, respectively, in the CPU cache.
_LINES_AT_ONCE, _LINES_SEATED_AT_ONCE = 1024, 96

# Longer n-grams would reduce chance matches between long lines, but each edit would affect more n-grams.
_NGRAM_BYTES = 5


def compute_fingerprints(lines: list[bytes]) -> np.ndarray:
    """Return one row of fingerprint blocks per non-empty line. Each fingerprint is independent of the other lines."""
    blocks = np.zeros((len(lines), N_BLOCKS), np.uint32)
    for start in range(0, len(lines), _LINES_AT_ONCE):
        batch = slice(start, start + _LINES_AT_ONCE)
        blocks[batch] = _majority_vote(_sample_ngram_hashes(lines[batch], _NGRAM_BYTES))
    return blocks


def _mix32(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> 15
    return values


def _sample_ngram_hashes(lines: list[bytes], ngram_size: int) -> np.ndarray:
    """Return the sampled n-gram hash for each slot of each line."""
    batch_size = _LINES_SEATED_AT_ONCE
    min_hashes = np.concatenate(
        [
            _min_hash_per_slot(lines[start : start + batch_size], ngram_size)
            for start in range(0, len(lines), batch_size)
        ]
    )
    return _densify(min_hashes).reshape(len(lines), _N_SLOTS)


def _min_hash_per_slot(lines: list[bytes], ngram_size: int) -> np.ndarray:
    """Bucket each line's n-grams into slots by hash and return the minimum hash per slot, flattened in line order."""
    lengths = np.array([len(line) + len(_PADDING) for line in lines])
    ends = np.cumsum(lengths)
    data = _PADDING.join([b"", *lines, bytes(ngram_size)])
    uint32_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    ngram_hashes = (
        _mix32(uint32_windows[: ends[-1]])
        + uint32_windows[ngram_size - 4 :][: ends[-1]]
    ) * _HASH_MULTIPLIER
    # Mask each line's trailing n-grams, which overlap the next line.
    ngram_hashes[ends[:, None] - np.arange(1, ngram_size - len(_PADDING))] = _EMPTY_SLOT
    min_hashes = np.full(len(lines) * _N_SLOTS, _EMPTY_SLOT)
    np.minimum.at(
        min_hashes,
        np.repeat(np.arange(len(lines)) * _N_SLOTS, lengths)
        + ((ngram_hashes >> 8) * _N_SLOTS >> 24),
        ngram_hashes,
    )
    return min_hashes


# Offsets from each slot (column) to every slot in a fixed random order, with one row per probe attempt.
_PROBE_OFFSETS = np.random.RandomState(0).random((_N_SLOTS, _N_SLOTS)).argsort(
    axis=0
) - np.arange(_N_SLOTS)


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty slot from the first non-empty slot in its probe sequence (Shrivastava's densification, 2017)."""
    densified = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY_SLOT)
    slots = empty_indices % _N_SLOTS
    for offsets in _PROBE_OFFSETS:
        densified[empty_indices] = probed_hashes = min_hashes.take(
            empty_indices + offsets.take(slots)
        )
        if not len(still_empty := np.flatnonzero(probed_hashes == _EMPTY_SLOT)):
            break
        empty_indices = empty_indices.take(still_empty)
        slots = slots.take(still_empty)
    return densified


def _majority_vote(slot_hashes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each block's hashes, salted by slot so an n-gram votes differently in each."""
    votes = _mix32(_mix32(slot_hashes + np.arange(_N_SLOTS, dtype=np.uint32)))
    at_least_k_votes = np.zeros(
        (_SLOTS_PER_BLOCK // 2 + 2, len(slot_hashes), N_BLOCKS), np.uint32
    )
    at_least_k_votes[0] = ~np.uint32(0)
    for vote in np.split(votes, _SLOTS_PER_BLOCK, axis=1):
        at_least_k_votes[1:] |= at_least_k_votes[:-1] & np.ascontiguousarray(vote)
    return at_least_k_votes[-1]
