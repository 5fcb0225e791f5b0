"""Packing of tokenized examples into training sequences under several limits at once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers

from metriclake.llm.batches import Batches, map_batches, slices

WORDS_KEPT = 500_000
WORD_END = "</w>"
LOOK_AHEAD = 256
TOKENS_AHEAD = 1 << 20


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words already seen.

    It serves tokenizers that compose characters, make them lower case, mark the
    end of a word and drop white space; for them the ids of a text are those of
    its words in a row.  Texts are normalised first, so that few words differ.
    At most ``WORDS_KEPT`` words are remembered at a time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.normalizer = normalizers.Sequence([])
        size = self._tokenizer.get_vocab_size()
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)])
        self._ids: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        # Letters are made lower case one by one, so a sigma does not depend on its place.
        words = normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ").split(" ")
        if new := set(words).difference(self._ids):
            if len(self._ids) > WORDS_KEPT:
                self._ids = {"": b""}
                new = set(words).difference(self._ids)
            self._learn(new)
        return b"".join([self._ids[word] for word in words])

    def _learn(self, words: set[str]) -> None:
        """Encode runs of letters together; a full stop or comma after one is a piece of its own."""
        stems = {word: word[:-1] for word in words if word[-1] in ".," and word[:-1].isalpha()}
        plain = [word for word in {*words, *stems.values()} if word.isalpha() and word not in self._ids]
        raw = np.array(self._tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        cuts = 4 * np.flatnonzero(self._ends_word[raw]) + 4 if len(raw) else []
        if len(cuts) == len(plain):  # else some letter is unknown to the tokenizer
            whole, cuts = raw.tobytes(), [0, *cuts]
            self._ids.update(zip(plain, (whole[a:b] for a, b in zip(cuts, cuts[1:])), strict=False))
        for word in words:
            if word in stems:
                self._ids[word] = self._one(stems[word]) + self._one(word[-1])
            else:
                self._one(word)

    def _one(self, word: str) -> bytes:
        if word not in self._ids:
            self._ids[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return self._ids[word]


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Example:
    """What is left of a tokenized example; its first ``prompt`` tokens bear no loss."""

    key: object
    ids: np.ndarray
    prompt: int
    start: int = 0

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.prompt))

    def room(self, free: np.ndarray) -> int:
        """How many of the next tokens fit into what is free."""
        without_loss = max(0, self.prompt - self.start)
        return int(min(self.left, free[0], without_loss + free[2]))

    @property
    def left(self) -> int:
        return len(self.ids) - self.start


class Pool:
    """The next examples and their demand for tokens, segments and loss-bearing tokens.

    It holds at most ``LOOK_AHEAD`` examples, and takes no more while those
    have over ``TOKENS_AHEAD`` tokens left.
    """

    def __init__(self, examples: Iterator[Example]):
        self._source = examples
        self.examples: list[Example | None] = [None] * LOOK_AHEAD
        self.demand = np.zeros((LOOK_AHEAD, 3))
        self._empty = list(range(LOOK_AHEAD))

    def refill(self) -> bool:
        """Take examples while there is room; tell whether any are held."""
        tokens = self.demand[:, 0].sum()
        while self._empty and tokens < TOKENS_AHEAD and (example := next(self._source, None)):
            slot = self._empty.pop()
            self.examples[slot] = example
            self.update(slot)
            tokens += example.left
        return len(self._empty) < LOOK_AHEAD

    def update(self, slot: int) -> None:
        example = self.examples[slot]
        self.demand[slot] = example.left, 1, example.loss(example.left)

    def release(self, slots: set[int]) -> None:
        """Free the slots of examples that have been placed whole."""
        for slot in slots:
            if not self.examples[slot].left:
                self.examples[slot] = None
                self.demand[slot] = 0
                self._empty.append(slot)


def pack(examples: Iterator[Example], limits: Limits) -> Iterator[list[tuple[Example, int, int]]]:
    """Sequences as lists of (example, start, length) pieces.

    Vector bin packing: the open sequence takes, of the examples in the pool,
    the one that fits whole and whose demand for tokens, segments and
    loss-bearing tokens has the largest dot product with what is still free.
    If none fits, the one with the most tokens that fit is cut.  A sequence
    that cannot be filled (a limit other than tokens is met, or nothing is
    left) is cut back to a power of two, which needs no padding, and the rest
    goes on.
    """
    size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pool = Pool(examples)
    while pool.refill():
        free, pieces = size.copy(), []
        waiting = pool.demand[:, 0] > 0
        while free[0] and free[1] and waiting.any():
            fits = waiting & (pool.demand <= free).all(axis=1)
            if fits.any():
                slot = int(np.where(fits, pool.demand @ (free / size**2), -1).argmax())
                length = pool.examples[slot].left
            else:
                rooms = {slot: pool.examples[slot].room(free) for slot in np.flatnonzero(waiting).tolist()}
                slot = max(rooms, key=rooms.get)
                length = rooms[slot]
                if not length:
                    break
            example = pool.examples[slot]
            free -= length, 1, example.loss(length)
            pieces.append((slot, example.start, length))
            example.start += length
            waiting[slot] = False
        total = int(size[0] - free[0])
        spare = 0 if total == limits.tokens else total - (1 << total.bit_length() - 1)
        touched = {slot for slot, _, _ in pieces}
        while spare:
            slot, start, length = pieces.pop()
            back = min(spare, length)
            pool.examples[slot].start -= back
            spare -= back
            if length > back:
                pieces.append((slot, start, length - back))
        yield [(pool.examples[slot], start, length) for slot, start, length in pieces]
        for slot in touched:
            pool.update(slot)
        pool.release(touched)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Tokenize every example and place all of its ids, and ``end_id`` after them, into sequences.

    The ids of ``prompt_col``, if given, come first and bear no loss.  Null and
    empty texts consist of the end id; repeated rows are packed one by one;
    other columns are ignored.  Returns one row per piece: ``id_col``,
    ``start`` (ids of the example before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` (all ids of the example), ``loss_tokens``
    (of the piece), ``sequence_id`` and ``offset`` in the sequence.

    Each input partition is packed by itself as it streams by, so memory is
    bounded by the pool of next examples and nothing is shuffled.
    """
    columns = [id_col, text_col, *([prompt_col] if prompt_col else [])]
    names = ("start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset")
    schema = T.StructType([
        examples.schema[id_col],
        *(T.StructField(name, T.BinaryType() if name == "ids" else T.LongType()) for name in names),
    ])

    def tokenized(batches: Batches) -> Iterator[Example]:
        encode = _tokenizer(tokenizer_path).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in (part for whole in batches for part in slices(whole)):
            keys, texts = batch.column(id_col).to_pylist(), batch.column(text_col).to_pylist()
            prompts = batch.column(prompt_col).to_pylist() if prompt_col else [None] * len(keys)
            for key, text, prompt in zip(keys, texts, prompts, strict=True):
                first = encode(prompt or "")
                yield Example(key, np.frombuffer(first + encode(text or "") + end, "<u4"), len(first) // 4)

    def run(batches: Batches) -> Batches:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for sequence, pieces in enumerate(pack(tokenized(batches), limits), sequence):
            offset = 0
            for example, start, length in pieces:
                part = Example(example.key, example.ids, example.prompt, start)
                raw = example.ids[start : start + length].tobytes()
                rows.append((example.key, start, length, raw, len(example.ids), part.loss(length), sequence, offset))
                offset += length
            if len(rows) >= 1024:
                yield _batch(rows, schema)
                rows = []
        if rows:
            yield _batch(rows, schema)

    return map_batches(examples.select(*columns), run, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow
    )


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks of the worker know its words."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]
