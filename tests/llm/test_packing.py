"""Tests that sequence packing is lossless and respects its limits. The conversations are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from shelfwise.llm import packing, queries
from shelfwise.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    pack_bins_by_dot_product,
    pack,
)
from shelfwise.llm.tokens import token_ids, resolve_tokenizer_path
from tests.llm.corpus import prose, table
from tests.support.plain_tables import group_by_key
from tests.support.results import assert_same_rows, collect_rows

EXAMPLES_SCHEMA = "example_id bigint, ids binary, loss_mask string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  3.14\tΟΔΟΣ x",
    "e\u0301 \u0301a\xa0b\x1cc\x85d",
    "a<|endoftext|>b \0 東京 🙂",
]


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_encoder(name: str = queries.TOKENIZER_FILENAME):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(pieces):
    """Group pieces by sequence and assert that each sequence's pieces are contiguous."""
    sequences = group_by_key((piece.sequence_id, piece) for piece in pieces).values()
    for sequence in sequences:
        assert [piece.offset for piece in sequence] == [
            0,
            *np.cumsum([piece.length for piece in sequence])[:-1],
        ]
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    rng, encode = random.Random(4), make_encoder(name)
    fragments = [
        *map(chr, range(0x180)),
        *"abst  .,!'" * 20,
        "'re",
        "\u0301",
        "<|endoftext|>",
    ]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
        )
    )
    actual = (
        table(spark, rows)
        .coalesce(1)
        .select("doc_id", token_ids("text", resolve_tokenizer_path(name), by_word))
    )
    assert_same_rows(
        actual, [(doc_id, token_ids_to_bytes(encode(text))) for doc_id, text in rows]
    )


def test_dot_product_heuristic_selects_best_fit_for_remaining_capacity():
    demands = np.array([[6, 1], [1, 6], [7, 2], [3, 3], [2, 7]])
    assert list(pack_bins_by_dot_product(demands, np.array([10, 10]))) == [
        [2, 4],
        [0, 1, 3],
    ]


def test_documents_round_trip_with_little_padding(spark):
    rng, encode = random.Random(5), make_encoder()
    texts = [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096, prose(rng, 20_000)]
    texts += [prose(rng, rng.randrange(900)) for _ in range(200)]
    pieces = queries.pack_documents(
        table(spark, list(enumerate(texts))).coalesce(1)
    ).collect()

    for doc_id, doc_pieces in group_by_key(
        (piece.doc_id, piece) for piece in pieces
    ).items():
        doc_pieces.sort(key=lambda piece: piece.start)
        ids = [*encode(texts[doc_id]), queries.END_ID]
        assert b"".join(piece.ids for piece in doc_pieces) == token_ids_to_bytes(
            ids
        ) and len(doc_pieces) == -(-len(ids) // 4096)
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(
                token_ids_to_bytes(ids[piece.start : piece.start + piece.length])
            )
            assert piece.doc_tokens == len(ids)
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in group_by_sequence(pieces)
    ]
    assert len({piece.doc_id for piece in pieces}) == len(texts)
    assert max(lengths) <= 4096 and sum(lengths) > 0.97 * 4096 * len(lengths)


def test_respects_all_sequence_limits_across_pools_and_retries(spark, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(packing, "_POOL_PIECES", 40)
    rng = random.Random(6)
    limits = SequenceLimits(tokens=100, segments=5, loss_tokens=40)
    masks = [
        "0" * rng.choice([0, 3, 60, 130]) + "1" * rng.choice([1, 2, 30, 70])
        for _ in range(300)
    ]
    rows = [
        (n, token_ids_to_bytes(range(len(mask))), mask) for n, mask in enumerate(masks)
    ]
    rows += [
        rows[0],
        (None, token_ids_to_bytes(range(50)), None),
        (-1, None, None),
        (-2, b"", ""),
    ]
    packed = pack(table(spark, rows, EXAMPLES_SCHEMA), limits)
    pieces = packed.collect()

    for sequence in group_by_sequence(pieces):
        loss_token_counts = [
            (piece.loss_mask or "1" * piece.length).count("1") for piece in sequence
        ]
        assert loss_token_counts == [piece.loss_tokens for piece in sequence]
        assert (
            sum(piece.length for piece in sequence) <= 100
            and len(sequence) <= 5
            and sum(loss_token_counts) <= 40
        )
    packed_tokens = [
        (str(piece.example_id), token)
        for piece in pieces
        for token in np.frombuffer(piece.ids, "<u4")
    ]
    assert sorted(packed_tokens) == sorted(
        (str(n), token)
        for n, ids, _ in rows
        for token in np.frombuffer(ids or b"", "<u4")
    )
    assert_same_rows(packed.mapInArrow(fail_first_attempt, packed.schema), pieces)


def test_loss_mask_includes_only_assistant_turns(spark):
    turns = [
        (1, 1, "assistant", "b c"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        *[(None, 0, "assistant", "a")] * 2,
    ]
    conversations = table(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    ).coalesce(1)
    a, b, c = make_encoder()("a b c")
    examples = build_conversation_examples(
        conversations,
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        end_id=2,
        max_turns=2,
    )
    expected = [
        (1, 0, [a, 2, b, c, 2], "00111"),
        (1, 1, [2], "0"),
        *[(None, part, [a, 2], "11") for part in (0, 1)],
    ]
    actual = examples.select("example_id.*", "ids", "loss_mask")
    assert_same_rows(
        actual,
        [
            (conv_id, part, token_ids_to_bytes(ids), mask)
            for conv_id, part, ids, mask in expected
        ],
    )


def test_packed_sample_conversations_respect_token_limits(spark, sample_dir):
    totals = (
        queries.conversation_packing(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length", "loss_tokens")
    )
    assert all(
        n_tokens <= 4096 and n_loss_tokens <= 3072
        for _, n_tokens, n_loss_tokens in collect_rows(totals)
    )
