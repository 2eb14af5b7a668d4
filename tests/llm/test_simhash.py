"""Tests for the recall of SimHash block matching on edited lines. The lines and edits are synthetic."""

import random

import numpy as np
import pytest

from shelfwise.llm import simhash
from shelfwise.llm.simhash import compute_fingerprints

LETTERS = b"etaoinshrdlucmfw   "


def random_lines(rng: random.Random, length: int, count: int = 500) -> list[bytes]:
    return [bytes(rng.choices(LETTERS, k=length)) for _ in range(count)]


def add_typos(rng: random.Random, line: bytes, n_letters: int, n_places: int) -> bytes:
    for offset in rng.sample(range(len(line) - n_letters + 1), n_places):
        line = (
            line[:offset]
            + bytes(rng.choices(b"jkqvxz", k=n_letters))
            + line[offset + n_letters :]
        )
    return line


@pytest.mark.parametrize(
    ("length", "n_letters", "n_places", "least_recall"),
    [
        (30, 1, 1, 0.55),
        (60, 1, 1, 0.95),
        (60, 6, 1, 0.5),
        (150, 6, 1, 0.97),
        (400, 6, 4, 0.9),
        (5000, 6, 30, 0.95),
    ],
)
def test_edited_lines_share_a_block(length, n_letters, n_places, least_recall):
    rng = random.Random(length)
    lines = random_lines(rng, length)
    edited_fingerprints = compute_fingerprints(
        [add_typos(rng, line, n_letters, n_places) for line in lines]
    )
    assert (compute_fingerprints(lines) == edited_fingerprints).any(
        axis=1
    ).mean() >= least_recall


@pytest.mark.parametrize("length", [700, 2000, 5000])
@pytest.mark.parametrize(("spacing", "least_recall"), [(50, 0.92), (25, 0.35)])
def test_recall_with_scattered_typos_holds_across_line_lengths(
    length, spacing, least_recall
):
    rng = random.Random(length)
    lines = random_lines(rng, length)
    edited_fingerprints = compute_fingerprints(
        [add_typos(rng, line, 1, length // spacing) for line in lines]
    )
    assert (compute_fingerprints(lines) == edited_fingerprints).any(
        axis=1
    ).mean() >= least_recall


@pytest.mark.parametrize("length", [30, 300, 3000])
def test_unrelated_lines_share_no_blocks_and_differ_in_half_their_bits(length):
    blocks = compute_fingerprints(random_lines(random.Random(1), length))
    assert all(len(set(column)) == len(blocks) for column in blocks.T)
    assert 250 < np.bitwise_count(blocks[1:] ^ blocks[:-1]).sum(axis=1).mean() < 262


def test_slightly_extended_line_shares_a_block_at_every_length():
    (line,) = random_lines(random.Random(2), 6000, count=1)
    lengths = range(100, 5600, 20)
    shorter, longer = (
        compute_fingerprints([line[: int(length * factor)] for length in lengths])
        for factor in (1, 1.05)
    )
    assert (shorter == longer).any(axis=1).all()


def test_fingerprints_are_independent_of_batching():
    rng = random.Random(3)
    lines = [
        line
        for length in (1, 2, 900, 5, 7000, 40, 801)
        for line in random_lines(rng, length, count=90)
    ]
    assert np.array_equal(
        compute_fingerprints(lines),
        np.concatenate([compute_fingerprints([line]) for line in lines]),
    )
    assert compute_fingerprints([]).shape == (0, simhash.N_BLOCKS)


def test_majority_vote_matches_per_bit_counts():
    sampled_hashes = simhash._sample_ngram_hashes(
        random_lines(random.Random(4), 80, count=20), 5
    )
    votes = simhash._mix32(
        simhash._mix32(
            sampled_hashes + np.arange(sampled_hashes.shape[1], dtype=np.uint32)
        )
    )
    set_bit_counts = np.unpackbits(votes.view(np.uint8)).reshape(20, 9, 512).sum(axis=1)
    assert (
        simhash._majority_vote(sampled_hashes).tobytes()
        == np.packbits(set_bit_counts >= 5).tobytes()
    )
