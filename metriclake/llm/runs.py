"""Periodic runs of words: stretches in which a piece of text repeats at least twice in a row.

Every run holds a Lyndon word of its period's length that is the longest one
from where it starts, under one order of the words or the reverse one.  The
first phase of Baier's suffix sorting groups positions by just these words, so
it is done under both orders, and each Lyndon word found is extended to both
sides as far as its period lasts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, slices, utf8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(symbols: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Positions are grouped by their first symbol.  Groups are taken from the
    greatest down.  Each position of a group hands the group's word to the
    nearest position before it that has not been taken; those that received it
    leave their group for one just above it, further up the more often they did.
    """
    size = len(symbols)
    letters = sorted(set(symbols))
    number = {letter: group for group, letter in enumerate(letters)}
    group_of = [number[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in letters]
    for position, group in enumerate(group_of):
        members[group].append(position)
    length = [1] * len(letters)
    below = list(range(-1, len(letters) - 1))
    above = [*range(1, len(letters)), -1]
    free = list(range(size + 1))  # from each position on to the left, the way to the nearest one not taken, plus 1
    out = np.zeros(size, np.int64)
    group = len(letters) - 1
    while group >= 0:
        taken = [position for position in members[group] if group_of[position] == group]
        members[group] = []
        out[taken] = length[group]
        for position in taken:
            free[position + 1] = position
        received: dict[int, int] = {}
        for position in taken:
            at = position
            while free[at] != at:
                free[at] = free[free[at]]
                at = free[at]
            if at:
                received[at - 1] = received.get(at - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for position, times in received.items():
            moved.setdefault((times, group_of[position]), []).append(position)
        for times, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[times, old])
            length.append(length[old] + times * length[group])
            for position in members[new]:
                group_of[position] = new
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new
        group = below[group]
    return out


class CommonExtensions:
    """How far two positions of a sequence agree, to the right or to the left.

    Pieces of 1, 2, 4 ... symbols have equal numbers where they are equal.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._names = [symbols.astype(np.int64)]
        step = 1
        while 2 * step <= self.size:
            last = self._names[-1]
            pairs = last[:-step] * (self.size + 1) + last[step:]
            self._names.append(np.unique(pairs, return_inverse=True)[1])
            step *= 2

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common symbols from ``a`` and from ``b`` > ``a`` on."""
        out = np.zeros(len(a), np.int64)
        for level in range(len(self._names) - 1, -1, -1):
            names = self._names[level]
            fits = np.flatnonzero(b + out < len(names))
            out[fits[names[(a + out)[fits]] == names[(b + out)[fits]]]] += 1 << level
        return out

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common symbols before ``a`` and before ``b`` > ``a``."""
        out = np.zeros(len(a), np.int64)
        for level in range(len(self._names) - 1, -1, -1):
            names, step = self._names[level], 1 << level
            fits = np.flatnonzero(a - out >= step)
            out[fits[names[(a - out)[fits] - step] == names[(b - out)[fits] - step]]] += step
        return out


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Start, length and period (columns) of every run, by start and period.

    ``symbols`` are numbers from 0, below their count.
    """
    extensions = CommonExtensions(symbols)
    found = []
    for ordered in (symbols, -symbols):
        period = lyndon_lengths(ordered.tolist())
        start = np.arange(len(symbols))
        before = extensions.left(start, start + period)
        after = extensions.right(start, start + period)
        runs = np.column_stack((start - before, before + period + after, period))
        found.append(runs[runs[:, 1] >= np.maximum(min_length, 2 * period)])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[np.append(True, (runs[1:] != runs[:-1]).any(axis=1))[: len(runs)]]


def word_runs(words: list[bytes], min_length: int) -> np.ndarray:
    """Start, length and period of every run of words, by start and period.

    Each word of a run lies in a piece of half the least length that occurs
    twice, so only stretches covered by such pieces are searched.
    """
    none = np.zeros((0, 3), np.int64)
    half, count = min_length // 2, len(words)
    if count < min_length:
        return none
    hashes = np.fromiter(map(hash, words), np.int64, count).view(np.uint64)
    pieces = hashes[: count - half + 1].copy()
    for at in range(1, half):
        pieces = pieces * _FACTOR + hashes[at : count - half + 1 + at]
    order = np.argsort(pieces)
    same = pieces[order][1:] == pieces[order][:-1]
    if not same.any():
        return none
    repeated = np.zeros(len(pieces), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(count + 1, np.int64)
    change[: len(pieces)] += repeated
    change[half : half + len(pieces)] -= repeated
    covered = np.concatenate(([False], np.cumsum(change)[:count] > 0, [False]))
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    out = [none]
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if end - start >= min_length:
            numbers: dict[bytes, int] = {}
            symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
            out.append(find_runs(symbols, min_length) + (start, 0, 0))
    return np.concatenate(out)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[at] for at in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    Words are what ASCII white space separates, numbered from 0.  A run is a
    stretch of at least ``min_length`` words, and of two periods, in which words
    one period apart are equal, and which no neighbouring word continues.

    Returns ``id_col``, ``n_words``, ``runs`` (an array of ``start``, ``length``
    and ``period``, ordered by start, then period) and ``collapsed``, the words
    left over with single spaces between them.  A null or empty text has no
    words, no runs and an empty ``collapsed``; repeated rows stay; other columns
    are ignored.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")
    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([
        docs.schema[id_col], T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType()),
    ])

    def run(batches: Batches) -> Batches:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, counts, found, texts = [], [0], [], []
            for text in utf8(batch, text_col):
                words = (text or b"").split()
                runs = word_runs(words, min_length)
                sizes.append(len(words))
                counts.append(counts[-1] + len(runs))
                found.append(runs)
                texts.append(b" ".join(without_repeats(words, runs)))
            flat = np.concatenate(found)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, at]) for at in range(3)], run_type.names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(counts, pa.int32()), structs), pa.array(texts, pa.binary()).cast(pa.string())],
                schema.names,
            )

    return map_batches(docs.select(id_col, text_col), run, schema)
