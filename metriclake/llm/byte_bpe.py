"""Byte-level BPE: token ids and character offsets of whole texts, and the way back from ids to bytes."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from metriclake.llm.batches import Batches, map_batches, slices

# Contractions, words, numbers and signs with the space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split always ends a match before a space that something other than white space follows.
BEFORE_WORD = re.compile(r"(?= \S)")
CHARACTERS_KEPT = 6_000_000
CHARACTERS_AT_ONCE = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_of(ranks: dict[bytes, int], split: str = SPLIT) -> Tokenizer:
    """A tokenizer that joins, within each match of ``split``, the neighbours whose union has the lowest rank.

    The library lists joins by pairs, so every way to cut a token into two
    tokens of lower rank is a pair of its own.
    """
    characters = byte_characters()
    names = {token: "".join(characters[byte] for byte in token) for token in ranks}
    pairs = []
    for token in sorted(ranks, key=ranks.get):
        cuts = ((token[:at], token[at:]) for at in range(1, len(token)))
        known = [cut for cut in cuts if all(ranks.get(part, len(ranks)) < ranks[token] for part in cut)]
        pairs += [(names[left], names[right]) for left, right in sorted(known, key=lambda cut: [ranks[part] for part in cut])]
    vocabulary = {names[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, pairs, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(split), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


class ByteTokenizer:
    """Encodes and decodes whole texts, remembering the ids of words already seen.

    What is remembered has at most ``CHARACTERS_KEPT`` characters, and one text more.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer_of(read_ranks(path))
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = {number: bytes(byte_of[c] for c in token) for token, number in vocabulary.items()}
        self._lengths = np.zeros(max(self._bytes) + 1, np.int64)
        for number, token in self._bytes.items():
            self._lengths[number] = len(token)
        self._ids: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = BEFORE_WORD.split(text) if text else []
        new = set(words).difference(self._ids)
        if new:
            if self._held > CHARACTERS_KEPT:
                self._ids, self._held = {}, 0
                new = set(words)
            # Only the first word of a text may lack the space that sets it apart from a word before it.
            self._learn([word for word in words[:1] if word in new] + list(new.difference(words[:1])))
        return b"".join([self._ids[word] for word in words])

    def _learn(self, words: list[str]) -> None:
        for part in _portions(words):
            raw = np.array(self._tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(word.encode()) for word in part])
            cuts = [0, *(4 * np.searchsorted(np.cumsum(self._lengths[raw]), ends, side="right")).tolist()]
            whole = raw.tobytes()
            self._ids.update(zip(part, (whole[a:b] for a, b in zip(cuts, cuts[1:])), strict=False))
            self._held += sum(map(len, part))

    def starts(self, text: str, ids: bytes) -> np.ndarray:
        """The character of ``text`` in which each token begins; tokens that share a split character begin in it."""
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        lengths = self._lengths[np.frombuffer(ids, "<u4")]
        return character[np.cumsum(lengths) - lengths].astype("<u4")

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for; ids outside the vocabulary stand for none."""
        return b"".join([self._bytes.get(number, b"") for number in np.frombuffer(ids, "<u4").tolist()])


def _portions(words: list[str]) -> Iterator[list[str]]:
    """The words in lists of bounded length in characters; a longer word is a list of its own."""
    part, held = [], 0
    for word in words:
        if part and held + len(word) > CHARACTERS_AT_ONCE:
            yield part
            part, held = [], 0
        part.append(word)
        held += len(word)
    if part:
        yield part


@cache
def _tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per Python worker, so that later tasks of the worker know its words."""
    return ByteTokenizer(path)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns ``id_col``, ``n_tokens``, ``ids`` and ``starts`` (the character in
    which each token begins, counted from 0), both as little-endian unsigned
    32-bit numbers.  No token is special: a text that spells one is ordinary.
    A null or empty text has no tokens; repeated rows stay; other columns are
    ignored.  Every executor reads ``ranks_path``.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("starts", T.BinaryType()),
    ])

    def run(batches: Batches) -> Batches:
        tokenizer = _tokenizer(ranks_path)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [text or "" for text in batch.column(text_col).to_pylist()]
            ids = [tokenizer.encode(text) for text in texts]
            starts = [tokenizer.starts(text, raw).tobytes() for text, raw in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([len(raw) // 4 for raw in ids], pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(starts, pa.binary())],
                schema.names,
            )

    return map_batches(docs.select(id_col, text_col), run, schema)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that ``ids_col`` stands for in place of it, in a binary column ``to``.

    Tokens may split a character, so only the bytes of a whole text are sure to
    be valid UTF-8.  Where ids were cut into pieces, join the bytes of the
    pieces before making text of them.  Null ids give null.
    """
    kept = [name for name in encoded.columns if name not in (ids_col, to)]
    schema = T.StructType([*(encoded.schema[name] for name in kept), T.StructField(to, T.BinaryType())])

    def run(batches: Batches) -> Batches:
        tokenizer = _tokenizer(ranks_path)
        for batch in (part for whole in batches for part in slices(whole)):
            decoded = [None if ids is None else tokenizer.decode(ids) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(decoded, pa.binary())], schema.names)

    return map_batches(encoded.select(*kept, ids_col), run, schema)
