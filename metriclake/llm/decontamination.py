"""Benchmark items in training text: BM25 retrieval with block-max WAND, then checked word by word."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, slices

WORD = re.compile(r"\w+")
PASSAGE_WORDS = 64
BLOCK_ITEMS = 8
COARSE_BLOCKS = 32
PASSAGES_AT_ONCE = 512
TOKENS_KEPT = 300_000
SHINGLE = 5
CHARACTERS_IN_AN_INDEX = 16_000_000
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class Found:
    """An item found in a text: its number, the share of its (or a piece's) own BM25 score, and both overlaps."""

    item: int
    score: float
    question: float
    answer: float


def plain_word(token: str) -> str:
    """A token in lower case without its punctuation."""
    return "".join(WORD.findall(token.lower()))


def plain_words(tokens: Iterable[str]) -> list[str]:
    return [word for word in map(plain_word, tokens) if word]


class TermNumbers(dict):
    """Term number of every token seen so far; 0 for tokens that no item has."""

    def __init__(self, terms: dict[str, int]):
        self._terms = terms

    def __missing__(self, token: str) -> int:
        if len(self) > TOKENS_KEPT:
            self.clear()
        self[token] = number = self._terms.get(plain_word(token), 0)
        return number

    def __reduce__(self):
        return TermNumbers, (self._terms,)


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    """All runs of ``size`` words."""
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


class ItemIndex:
    """Inverted index of benchmark items, in blocks with the largest weight of each term.

    No passage holds an item longer than itself, so items are indexed in pieces
    of at most a passage.  Weights are BM25 contributions divided by the score
    that the piece itself would get, so a passage that holds the whole piece
    scores 1.
    """

    def __init__(self, texts: list[str], min_score: float, min_overlap: float):
        self.min_score, self.min_overlap = min_score, min_overlap
        items = [plain_words(text.split()) for text in texts]
        # The last line is the answer; an item of one line is all question.  A part
        # shorter than a run of words is checked with the words beside it.
        self._parts = []
        for words, text in zip(items, texts, strict=True):
            size = min(SHINGLE, len(words))
            last = len(plain_words(text.rstrip().rpartition("\n")[2].split()))
            cut = len(words) if last == len(words) else len(words) - last
            self._parts.append((size, shingles(words[: max(cut, size)], size), shingles(words[min(cut, len(words) - size) :], size)))
        self._sizes = [len(words) for words in items]
        self._owners, pieces = [], []
        for item, text in enumerate(texts):
            tokens = text.split()
            parts = ceil(len(tokens) / PASSAGE_WORDS)
            for part in range(parts):
                words = plain_words(tokens[len(tokens) * part // parts : len(tokens) * (part + 1) // parts])
                if words:
                    self._owners.append(item)
                    pieces.append(words)
        counts = [Counter(words) for words in pieces]
        documents = Counter(term for count in counts for term in count)
        mean = sum(map(len, pieces)) / max(1, len(pieces))
        postings = defaultdict(list)
        for piece, count in enumerate(counts):
            weights = {
                term: log(1 + (len(pieces) - documents[term] + 0.5) / (documents[term] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * len(pieces[piece]) / mean))
                for term, n in count.items()
            }
            best = sum(weights.values())
            for term, weight in weights.items():
                postings[term].append((piece, weight / best))
        self._numbers = TermNumbers({term: number for number, term in enumerate(postings, 1)})
        self._postings = [([], []), *(([i for i, _ in p], [w for _, w in p]) for p in postings.values())]
        self._blocks = np.zeros((len(self._postings), -(-len(pieces) // BLOCK_ITEMS)))
        for number, (found, weights) in enumerate(self._postings):
            np.maximum.at(self._blocks[number], np.array(found, int) // BLOCK_ITEMS, weights)
        self._most = self._blocks.max(axis=1, initial=0)
        self._group = BLOCK_ITEMS * (-(-self._blocks.shape[1] // COARSE_BLOCKS) or 1)
        starts = np.arange(0, self._blocks.shape[1], self._group // BLOCK_ITEMS)
        self._coarse = np.maximum.reduceat(self._blocks, starts, axis=1).astype(np.float32)
        self._essential, self._rest = self._essential_terms(len(pieces))

    def _essential_terms(self, pieces: int) -> tuple[np.ndarray, float]:
        """Largest weight of each term, 0 for the most frequent ones, and what those add up to in a piece at most.

        Terms are set aside, the most frequent first, while they cannot make up
        half of the least score in any piece.
        """
        essential, aside = self._most.copy(), np.zeros(pieces)
        for number in sorted(range(1, len(self._postings)), key=lambda n: -len(self._postings[n][0])):
            found, weights = self._postings[number]
            if (aside[found] + weights).max() > self.min_score / 2:
                break
            aside[found] += weights
            essential[number] = 0
        return essential, float(aside.max(initial=0))

    def find(self, text: str | None) -> list[Found]:
        """All items that the text holds, each with the best passage that holds it."""
        tokens = (text or "").split()
        terms = np.array([self._numbers[token] for token in tokens], np.int64)
        scores: dict[tuple[int, int], float] = {}
        for start, group, distinct in self._promising(terms):
            for piece, score in self._above(distinct, group * self._group, (group + 1) * self._group):
                at = self._owners[piece], start
                scores[at] = max(scores.get(at, 0.0), score)
        out: dict[int, Found] = {}
        # A passage that only quotes the question may score higher than the one with the answer.
        for (item, start), score in sorted(scores.items(), key=lambda x: (x[0][0], -x[1], x[0][1])):
            if item in out:
                continue
            reach = self._sizes[item]
            size, *parts = self._parts[item]
            near = shingles(plain_words(tokens[max(0, start - reach) : start + PASSAGE_WORDS + reach]), size)
            question, answer = (len(part & near) / len(part) for part in parts)
            if question >= self.min_overlap and answer >= self.min_overlap:
                out[item] = Found(item, score, question, answer)
        return list(out.values())

    def _promising(self, terms: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """Passages (start, group of blocks, distinct terms) that could reach the least score in the group.

        Passages overlap by half.  Those without enough weight in terms other
        than the most frequent go first.
        """
        step = PASSAGE_WORDS // 2
        halves = max(1, -(-len(terms) // step) - 1)
        padded = np.zeros((halves + 1) * step, np.int64)
        padded[: len(terms)] = terms
        weight = self._essential[padded].reshape(-1, step).sum(axis=1)
        least = self.min_score - 1e-4
        starts = np.flatnonzero(weight[:-1] + weight[1:] >= least - self._rest) * step
        for first in range(0, len(starts), PASSAGES_AT_ONCE):
            some = starts[first : first + PASSAGES_AT_ONCE]
            passages = np.sort(padded[some[:, None] + np.arange(PASSAGE_WORDS)], axis=1)
            passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = 0  # repeats count once
            for at, group in np.argwhere(self._coarse[passages].sum(axis=1) >= least).tolist():
                yield int(some[at]), group, passages[at][passages[at] > 0].tolist()

    def _above(self, terms: list[int], first: int, end: int) -> Iterator[tuple[int, float]]:
        """Block-max WAND: every piece from ``first`` up to ``end`` that scores at least ``min_score`` for the terms.

        Lists are kept in order of their next piece.  Pieces before the first one
        at which the terms' largest weights add up to the least score cannot
        reach it; where the weights of its block cannot either, the whole block
        is passed over.
        """
        places = {term: bisect_left(self._postings[term][0], first) for term in terms}
        while True:
            heads = sorted((self._postings[t][0][at], t) for t, at in places.items() if at < len(self._postings[t][0]) and self._postings[t][0][at] < end)
            total, pivot = 0.0, None
            for item, term in heads:
                total += self._most[term]
                if total >= self.min_score:
                    pivot = item
                    break
            if pivot is None or pivot >= end:
                return
            block = pivot // BLOCK_ITEMS
            if self._blocks[[t for _, t in heads], block].sum() < self.min_score:
                goal = (block + 1) * BLOCK_ITEMS
            else:
                goal, score = pivot + 1, 0.0
                for _, term in heads:
                    items, weights = self._postings[term]
                    at = bisect_left(items, pivot, places[term])
                    if at < len(items) and items[at] == pivot:
                        score += weights[at]
                if score >= self.min_score:
                    yield pivot, score
            for _, term in heads:
                places[term] = bisect_left(self._postings[term][0], goal, places[term])


def _indexes(items: DataFrame, id_col: str, text_col: str, min_score: float, min_overlap: float) -> Iterator[tuple[list, ItemIndex]]:
    """Item ids and index of each part of the benchmark; a part has a bounded number of characters on average."""
    usable = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(r"(?U)\w"))
    characters = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = ceil(characters / CHARACTERS_IN_AN_INDEX)
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        if rows:
            rows.sort(key=lambda r: (r.id is None, r.id))
            yield [r.id for r in rows], ItemIndex([r.text for r in rows], min_score, min_overlap)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    min_overlap: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items that documents hold, one row per document and item.

    Passages of 64 words, half overlapping, query an inverted index of the
    items, long ones in pieces of up to 64 words; those with at least
    ``min_score`` of the BM25 score of an item, or of a piece of it, are checked: ``min_overlap`` of the five-word runs of both its question and its
    answer (the last of several lines) must stand near the passage.

    Returns ``id_col``, ``item_id_col``, ``score``, ``question_overlap`` and
    ``answer_overlap``.  Null and empty texts and items match nothing; repeated
    rows and items are reported one by one; other columns are ignored.  The
    benchmark is indexed in parts of bounded size, each sent to all executors.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField(item_id_col, items.schema[item_id_col].dataType),
        *(T.StructField(name, T.DoubleType()) for name in ("score", "question_overlap", "answer_overlap")),
    ])
    out = docs.sparkSession.createDataFrame([], schema)
    for ids, index in _indexes(items, item_id_col, item_text_col, min_score, min_overlap):
        shared = docs.sparkSession.sparkContext.broadcast((ids, index))

        def run(batches: Batches, shared=shared) -> Batches:
            ids, index = shared.value
            for batch in (part for whole in batches for part in slices(whole)):
                found = [(row, x) for row, text in enumerate(batch.column(text_col).to_pylist()) for x in index.find(text)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(id_col).take(pa.array([row for row, _ in found], pa.int64())),
                        pa.array([ids[x.item] for _, x in found], pa.array(ids).type),
                        *(pa.array([getattr(x, name) for _, x in found], pa.float64()) for name in ("score", "question", "answer")),
                    ],
                    schema.names,
                )

        out = out.unionByName(map_batches(docs.select(id_col, text_col), run, schema))
    return out


def remove_contaminated(
    docs: DataFrame, items: DataFrame, min_score: float = 0.5, min_overlap: float = 0.5,
    text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no benchmark item; see :func:`find_contamination`."""
    for _, index in _indexes(items, item_id_col, item_text_col, min_score, min_overlap):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Batches, shared=shared) -> Batches:
            for batch in (part for whole in batches for part in slices(whole)):
                yield batch.filter(pa.array([not shared.value.find(text) for text in batch.column(text_col).to_pylist()], pa.bool_()))

        docs = map_batches(docs, run, docs.schema)
    return docs
