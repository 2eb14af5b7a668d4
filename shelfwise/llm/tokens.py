"""Tokenize text into a ``binary`` column of little-endian uint32 token ids, the format training loaders read."""

import os
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from shelfwise.llm.batches import SLICE_BYTES, map_texts

ID_BYTES = 4

_WORD_CACHE_SIZE = 300_000
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LATIN_LETTERS}]+)(?P<marks>[.,;:!?#$%&*)]*)$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column | str, tokenizer_path: str, by_word: bool = False) -> Column:
    """Encode text as token ids using a ``tokenizers`` file, without special tokens. Null text yields no ids.

    ``by_word`` encodes each distinct word once, which is several times faster. It is only correct for
    tokenizers that discard whitespace and encode each run of letters independently.
    """
    encoder = _Encoder(Path(tokenizer_path).read_text("utf-8"))
    return map_texts(
        encoder.by_word if by_word else encoder.by_text,
        "binary",
        text,
        slice_bytes=6 * SLICE_BYTES,
    )


def ids_as_bytes(ids: list[int]) -> bytes:
    """Pack token ids into the column's binary format."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoder:
    """Encodes texts as token ids within a task. Embeds the tokenizer definition so executors do not need the file."""

    def __init__(self, definition: str):
        self._definition = definition

    def by_text(self, texts: list[bytes]) -> list[bytes]:
        return [self._encoded(text) for text in texts]

    def by_word(self, texts: list[bytes]) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        prefix_ids = _encode_with_dedup(letters.fill_null(""), self._encoded_letters)
        remainder_ids = _encode_with_dedup(
            pc.coalesce(punctuation, words.dictionary), self._encoded
        )
        ids = pc.binary_join_element_wise(prefix_ids, remainder_ids, b"").take(
            words.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _encoded(self, text: bytes) -> bytes:
        return ids_as_bytes(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    @cached_property
    def _encoded_letters(self) -> Callable[[bytes], bytes]:
        """Return a cached fast-path encoder for runs of Latin letters.

        Normalisation and pre-tokenization dominate the library's runtime. For these inputs they reduce to
        a per-character mapping, so a translation table replaces them.
        """
        tokenizer = self._tokenizer
        tokenize = self._tokenizer.model.tokenize
        normalised = map(
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str,
            _LATIN_LETTERS,
        )
        pre_tokenized = [
            tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in normalised
        ]
        translation_table = str.maketrans(dict(zip(_LATIN_LETTERS, pre_tokenized)))

        @lru_cache(_WORD_CACHE_SIZE)
        def encode_letters(letters: bytes) -> bytes:
            return ids_as_bytes(
                [
                    token.id
                    for token in tokenize(letters.decode().translate(translation_table))
                ]
            )

        return encode_letters


def _encode_with_dedup(texts: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
    distinct = texts.cast(pa.binary()).dictionary_encode()
    ids = list(map(encode, distinct.dictionary.to_numpy(zero_copy_only=False)))
    return pa.array(ids, pa.binary()).take(distinct.indices)
