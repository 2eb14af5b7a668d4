"""Exact edit distance threshold checks, with fast paths for near-duplicate and unrelated texts."""

from os.path import commonprefix

import numpy as np

# Number of matching characters required to realign two texts after a mismatch.
_ANCHOR_LENGTH = 20
_STEP = 32
# Banded DP is cheaper than the greedy bound up to the first limit, and cheaper than full DP up to the second.
_CHEAP_BAND_LIMIT, _MAX_BAND_LIMIT = 70, 200
_PAIR_BATCH_SIZE = 512


def batch_within_edit_distance(pairs: list[tuple[str, str, int]]) -> np.ndarray:
    """Evaluate ``is_within_edit_distance`` for each ``(left, right, limit)``, vectorizing over unresolved pairs."""
    pairs = [
        (*_trim_common_affixes(left, right), limit) for left, right, limit in pairs
    ]
    within_limit = np.zeros(len(pairs), bool)
    unresolved = []
    for idx, (left, right, limit) in enumerate(pairs):
        if max(len(left), len(right)) <= limit:
            within_limit[idx] = True
        elif limit > _MAX_BAND_LIMIT or abs(len(left) - len(right)) > limit:
            within_limit[idx] = is_within_edit_distance(left, right, limit)
        elif (
            limit > _CHEAP_BAND_LIMIT
            and _greedy_edit_upper_bound(left, right, limit) <= limit
        ):
            within_limit[idx] = True
        else:
            unresolved.append(idx)
    unresolved.sort(key=lambda idx: len(pairs[idx][0]))
    for offset in range(0, len(unresolved), _PAIR_BATCH_SIZE):
        batch = unresolved[offset : offset + _PAIR_BATCH_SIZE]
        within_limit[batch] = _check_banded_distances(
            *zip(*[pairs[idx] for idx in batch])
        )
    return within_limit


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the texts differ by at most ``limit`` insertions, deletions and substitutions."""
    if abs(len(left) - len(right)) > limit:
        return False
    if _greedy_edit_upper_bound(left, right, limit) <= limit:
        return True
    # Dropping equal-length suffixes never increases the distance, so prefixes can reject unrelated texts early.
    prefix_length = limit + limit // 2 + 8 * _STEP
    while (suffix_length := min(len(left), len(right)) - prefix_length) > prefix_length:
        if edit_distance(left[:-suffix_length], right[:-suffix_length]) > limit:
            return False
        prefix_length *= 2
    return edit_distance(left, right) <= limit


def edit_distance(left: str, right: str) -> int:
    """Compute Levenshtein distance with Myers's algorithm, storing each DP column as +1 and -1 delta bit vectors."""
    codes = np.frombuffer(left.encode("utf-32-le"), np.uint32)
    char_masks = {
        char: int.from_bytes(
            np.packbits(codes == ord(char), bitorder="little"), "little"
        )
        for char in set(left)
    }
    all_ones = (1 << len(left)) - 1
    vertical_pos, vertical_neg = all_ones, 0
    for char in right:
        match_mask = char_masks.get(char, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        )
        horizontal_pos = (
            vertical_neg | all_ones ^ (diagonal_zero | vertical_pos)
        ) << 1 | 1
        vertical_pos = (
            (diagonal_zero & vertical_pos) << 1
            | all_ones ^ (diagonal_zero | horizontal_pos)
        ) & all_ones
        vertical_neg = diagonal_zero & horizontal_pos & all_ones
    return len(right) + vertical_pos.bit_count() - vertical_neg.bit_count()


def _trim_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Trim the common prefix and suffix in blocks of ``_STEP`` characters, preserving the edit distance."""
    start, i, j = 0, len(left), len(right)
    n_blocks = min(i, j) // _STEP
    while n_blocks and left[start : start + _STEP] == right[start : start + _STEP]:
        start, n_blocks = start + _STEP, n_blocks - 1
    while n_blocks and left[i - _STEP : i] == right[j - _STEP : j]:
        i = i - _STEP
        j = j - _STEP
        n_blocks = n_blocks - 1
    return left[start:i], right[start:j]


def _check_banded_distances(
    left_texts: tuple[str, ...], right_texts: tuple[str, ...], limits: tuple[int, ...]
) -> np.ndarray:
    """Check distances with banded DP, using one column per pair and only the diagonals reachable within the limits.

    Each cell stores its distance minus its diagonal offset, which turns insertions into a running minimum.
    """
    lengths = np.array([len(left) for left in left_texts])
    diagonals = [len(right) for right in right_texts] - lengths
    # A path below the main diagonal needs as many edits again to return, which halves the lower bandwidth.
    lower_bandwidths = (limits - diagonals) // 2
    n_rows, width = lengths.max(), max(limits) + 1
    left_codes = _to_code_point_matrix(left_texts, n_rows + 1)
    right_codes = _to_code_point_matrix(
        [" " * n + right for n, right in zip(lower_bandwidths.tolist(), right_texts)],
        n_rows + width,
    )
    band = np.where(np.arange(width)[:, None] < lower_bandwidths, 2 * width, 0).astype(
        np.int16 if n_rows < 30_000 else np.int32
    )
    last_rows = band.copy()
    distinct_lengths = set(lengths.tolist())
    for row in range(n_rows):
        deletion_costs = band[1:] + 2
        band += right_codes[row : row + width] != left_codes[row]
        np.minimum(band[:-1], deletion_costs, out=band[:-1])
        for power in range((width - 1).bit_length()):
            band[1 << power :] = np.minimum(band[1 << power :], band[: -(1 << power)])
        if row + 1 in distinct_lengths:
            np.copyto(last_rows, band, where=lengths == row + 1)
    return (
        last_rows[diagonals + lower_bandwidths, np.arange(len(left_texts))] + diagonals
        <= limits
    )


def _to_code_point_matrix(
    texts: list[str] | tuple[str, ...], length: int
) -> np.ndarray:
    codes = np.frombuffer(
        "".join(text.ljust(length) for text in texts).encode("utf-32-le"), np.uint32
    )
    return (
        codes.astype(np.min_scalar_type(codes.max()))
        .reshape(len(texts), length)
        .T.copy()
    )


def _greedy_edit_upper_bound(left: str, right: str, limit: int) -> int:
    """Bound the distance in linear time by replacing each mismatch up to the next anchor. Stop once over ``limit``."""
    i = j = edits = 0
    while edits <= limit and i < len(left) and j < len(right):
        left_block = left[i : i + _STEP]
        right_block = right[j : j + _STEP]
        if left_block[0] != right_block[0]:
            left_offset, right_offset = _find_next_anchor(left, i, right, j)
            i = i + left_offset
            j = j + right_offset
            edits = edits + max(left_offset, right_offset)
        else:
            n_matched = (
                len(left_block)
                if left_block == right_block
                else len(commonprefix([left_block, right_block]))
            )
            i, j = i + n_matched, j + n_matched
    return edits + max(len(left) - i, len(right) - j)


def _find_next_anchor(left: str, i: int, right: str, j: int) -> tuple[int, int]:
    """Return offsets to the next shared anchor, or to the text ends if none is found. The stride grows with the window."""
    stride = 1
    while True:
        window = stride * _STEP
        for start in range(i, min(i + window, len(left)), stride):
            if (
                match_start := right.find(
                    left[start : start + _ANCHOR_LENGTH], j, j + window + _ANCHOR_LENGTH
                )
            ) >= 0:
                return start - i, match_start - j
        if i + window >= len(left) and j + window >= len(right):
            return len(left) - i, len(right) - j
        stride *= 4
