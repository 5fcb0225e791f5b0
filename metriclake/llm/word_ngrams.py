"""Interpolated modified Kneser-Ney models of words, estimated and applied by joins of counts.

A word is a 64-bit hash.  The key of a gram turns the key of the words before
its last one by ``TURN`` bits and adds the last word by exclusive or, so Spark
columns and numpy arrays give the same keys.

The log probability of a word is a sum: what an unseen word gets, plus one value
for every shorter or longer gram that ends there and that the model knows, plus
one for every known context.  So a text is scored by an inner join of its grams
with one table of values.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclake.llm.batches import Batches, map_batches, slices

WORD = re.compile(r"\w+|[^\w\s]+")
START, END = 1, 2  # stand before and after the words of a text
TURN = 21
WORDS_REMEMBERED = 500_000
GRAMS_AT_ONCE = 1 << 20


class WordNumbers(dict):
    """Hashes of words, computed once while they are remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = number = xxhash.xxh3_64_intdigest(word)
        return number

    def of_text(self, text: str | None, order: int) -> np.ndarray:
        """The words and signs of a text in lower case, between its edges; nothing if it has none."""
        found = [self[word] for word in WORD.findall((text or "").lower())]
        return np.array([START] * (order - 1) + found + [END] if found else [], np.uint64)


def gram_keys(words: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the grams of one, two and up to ``order`` words that end a context or a prediction."""
    keys, out = words, []
    for size in range(1, order + 1):
        if size > 1:
            keys = (keys[:-1] << np.uint64(TURN) | keys[:-1] >> np.uint64(64 - TURN)) ^ words[size - 1 :]
        out.append(keys[max(order - 1 - size, 0) :])
    return out


def key_of(names: list[str]) -> Column:
    """The same key from columns of words."""
    key = F.col(names[0])
    for name in names[1:]:
        key = F.shiftleft(key, TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - TURN)).bitwiseXOR(F.col(name))
    return key


def count_words(texts: DataFrame, order: int) -> DataFrame:
    """``w1``, ``w2`` and so on, and ``n``: how often each gram of ``order`` words occurs in column ``text``.

    Counts are added up in each task before they are shuffled.
    """
    names = _names(order)

    def counted(waiting: list[np.ndarray]) -> Batches:
        if waiting:
            words = np.concatenate(waiting, axis=1)
            _, first, counts = np.unique(_keys_of_rows(words), return_index=True, return_counts=True)
            columns = [pa.array(row[first].view(np.int64)) for row in words]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*names, "n"])

    def run(batches: Batches) -> Batches:
        numbers, waiting, held = WordNumbers(), [], 0
        for batch in (part for whole in batches for part in slices(whole)):
            for text in batch.column("text").to_pylist():
                words = numbers.of_text(text, order)
                if len(words):
                    waiting.append(np.lib.stride_tricks.sliding_window_view(words, order).T)
                    held += len(words)
                if held > GRAMS_AT_ONCE:
                    yield from counted(waiting)
                    waiting, held = [], 0
        yield from counted(waiting)

    counts = map_batches(texts.select("text"), run, ", ".join(f"{name} long" for name in [*names, "n"]))
    return counts.groupBy(*names).agg(F.sum("n").alias("n"))


def _names(order: int) -> list[str]:
    return [f"w{at}" for at in range(1, order + 1)]


def _keys_of_rows(words: np.ndarray) -> np.ndarray:
    keys = words[0]
    for row in words[1:]:
        keys = (keys << np.uint64(TURN) | keys >> np.uint64(64 - TURN)) ^ row
    return keys


def estimate(counts: DataFrame, order: int, write: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, float]:
    """The model of the grams in ``counts``: ``key``, ``value`` and ``n``, and the log2 probability of an unseen word.

    ``counts`` must be a stored table with at least one row; ``write`` stores
    the tables in between.  Grams shorter than ``order`` are counted by how many
    different words stand before them.  Each size has one discount for counts of
    one, two and more.  ``n`` tells how common a gram is.
    """
    names = _names(order)
    levels = {order: counts}
    for size in range(order - 1, 0, -1):
        shorter = levels[size + 1].groupBy(*names[order - size :]).agg(F.count("*").alias("n"))
        levels[size] = write(shorter, f"words-of-{size}")

    cut = _discount(levels[1])
    total, left, known = levels[1].agg(F.sum("n"), F.sum(cut), F.count("*")).first()
    unseen = left / total / (known + 1)
    p = (F.col("n") - cut) / total + unseen
    lower = levels[1].select(names[-1], "n", p.alias("p"), F.log2(p / unseen).alias("value"))
    parts = []
    for size in range(2, order + 1):
        own = names[order - size :]
        parts.append(lower.select(key_of(own[1:]).alias("key"), "value", "n"))
        cut = _discount(levels[size])
        contexts = levels[size].groupBy(*own[:-1]).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("weight"))
        parts.append(contexts.select(key_of(own[:-1]).alias("key"), F.log2("weight").alias("value"), F.col("total").alias("n")))
        rest = F.col("weight") * F.col("p_shorter")
        p = (F.col("n") - cut) / F.col("total") + rest
        lower = (
            levels[size].join(contexts, own[:-1])
            .join(lower.select(*own[1:], F.col("p").alias("p_shorter")), own[1:])
            .select(*own, "n", p.alias("p"), F.log2(p / rest).alias("value"))
        )
        if size < order:
            lower = write(lower, f"probabilities-of-{size}")
    longest = lower.select(key_of(names).alias("key"), "value", "n")
    if not parts:
        return longest, math.log2(unseen)
    shorter = parts[0]
    for part in parts[1:]:
        shorter = shorter.unionByName(part)
    # A short gram has a value as a gram and one as a context.
    merged = shorter.groupBy("key").agg(F.sum("value").alias("value"), F.max("n").alias("n"))
    return merged.unionByName(longest), math.log2(unseen)


def _discount(level: DataFrame) -> Column:
    """What a count loses, from how many grams occur once to four times; never nothing, nor the whole count."""
    t = level.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()
    share = t[0] / max(t[0] + 2 * t[1], 1)
    d = [min(max(k - (k + 1) * share * t[k] / max(t[k - 1], 1), 0.1), k - 0.1) for k in (1, 2, 3)]
    return F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
