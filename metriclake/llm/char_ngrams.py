"""Interpolated Kneser-Ney models of characters, estimated by joins of counts and stored in sorted arrays.

A gram of up to four characters is one 64-bit number with 16 bits for each
character, so the context of a gram and its shorter form are bit operations
that Spark and numpy share.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclake.llm.batches import Batches, map_batches, slices, written

ORDER = 4
BITS = 16
TEXT_AT_ONCE = 1 << 18
GRAMS_AT_ONCE = 1 << 20
UNIFORM = -float(BITS)  # log2 probability of a character that was never seen


@cache
def letters_only() -> np.ndarray:
    """Code point to symbol: letters and marks in lower case; all else is 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(char := chr(code))[0] in "LM":
            table[code] = (ord(char.lower()[0]) & 0xFFFF) or 1
    return table


def grams(text: str, table: np.ndarray) -> Iterator[np.ndarray]:
    """All grams of ``ORDER`` symbols of a text in pieces, one gram ending at each symbol.

    Runs of symbol 0 count as one; a text starts after zeros.
    """
    before = np.zeros(ORDER - 1, np.uint16)
    for at in range(0, len(text), TEXT_AT_ONCE):
        codes = np.frombuffer(text[at : at + TEXT_AT_ONCE].encode("utf-32-le", "surrogatepass"), "<u4")
        found = table[codes]
        if not found.all():
            found = found[(found != 0) | (np.concatenate((before[-1:], found[:-1])) != 0)]
        joined = np.concatenate((before, found)).astype(np.uint64)
        before = np.concatenate((before, found))[-(ORDER - 1) :]
        out = joined[ORDER - 1 :].copy()
        for back in range(1, ORDER):
            out |= joined[ORDER - 1 - back : len(joined) - back] << np.uint64(BITS * back)
        yield out


def count_grams(docs: DataFrame, text_col: str, model: Column, table_of) -> DataFrame:
    """``model``, ``gram`` and ``n``: how often each gram occurs in the texts of each model.

    Counts are added up in each task before they are shuffled.
    """

    def run(batches: Batches) -> Batches:
        table = table_of()
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0
        for batch in (part for whole in batches for part in slices(whole)):
            for name, text in zip(batch.column("model").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for found in grams(text, table):
                    waiting.setdefault(name, []).append(found)
                    held += len(found)
                    if held > GRAMS_AT_ONCE:
                        yield from _counted(waiting)
                        waiting, held = {}, 0
        yield from _counted(waiting)

    rows = docs.select(model.alias("model"), F.col(text_col).alias("text")).where("model is not null and text <> ''")
    counts = map_batches(rows, run, "model string, gram long, n long")
    return counts.groupBy("model", "gram").agg(F.sum("n").alias("n"))


def _counted(waiting: dict[str, list[np.ndarray]]) -> Batches:
    for name, parts in waiting.items():
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)],
            ["model", "gram", "n"],
        )


def _shorter(gram: str, size: int) -> Column:
    """The last ``size`` symbols of a gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << BITS * size) - 1))


def estimate(counts: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney estimates from the counts of each model.

    Returns ``model``, ``size``, ``is_weight``, ``gram`` and ``value``: the log2
    probability of the last symbol of a gram after the others, or, where
    ``is_weight``, what a context leaves to the next shorter one.  Grams shorter
    than ``ORDER`` are counted by how many different symbols stand before them.
    The discount is one number per model and size.
    """
    levels = {ORDER: written(counts, "gram-counts")}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = levels[size + 1].groupBy("model", _shorter("gram", size).alias("gram")).agg(F.count("*").alias("n"))
    out, lower = None, None
    for size in range(1, ORDER + 1):
        context = F.shiftrightunsigned("gram", BITS)
        whole = Window.partitionBy("model", "context")  # at most one row for each symbol
        level = (
            levels[size]
            .join(_discounts(levels[size]), "model")
            .withColumn("context", context)
            .withColumn("total", F.sum("n").over(whole))
            .withColumn("weight", F.sum("cut").over(whole) / F.col("total"))
            .withColumn("own", (F.col("n") - F.col("cut")) / F.col("total"))
        )
        if lower is None:
            shorter = F.lit(2.0**UNIFORM)
        else:
            level = level.withColumn("short", _shorter("gram", size - 1)).join(lower, ["model", "short"])
            shorter = F.col("p_short")
        level = written(
            level.select("model", "gram", "context", "weight", (F.col("own") + F.col("weight") * shorter).alias("p")),
            f"grams-of-{size}",
        )
        lower = level.select("model", F.col("gram").alias("short"), F.col("p").alias("p_short"))
        values = level.select("model", F.lit(size).alias("size"), F.lit(False).alias("is_weight"), "gram", F.log2("p").alias("value"))
        weights = level.select(
            "model", F.lit(size).alias("size"), F.lit(True).alias("is_weight"), F.col("context").alias("gram"), F.log2("weight").alias("value")
        ).distinct()
        both = values.unionByName(weights)
        out = both if out is None else out.unionByName(both)
    return out


def _discounts(level: DataFrame) -> DataFrame:
    """The discount of each model from how many grams occur once and twice; never 0, nor a whole count."""
    once, twice = (F.count_if(F.col("n") == k).cast("double") for k in (1, 2))
    share = once / F.greatest(once + 2 * twice, F.lit(1.0))
    return level.groupBy("model").agg(F.least(F.greatest(share, F.lit(0.1)), F.lit(0.9)).alias("cut"))


class GramModel:
    """Estimates of one or more models in sorted arrays, with a column for each model."""

    def __init__(self, rows: pa.Table, names: list[str]):
        self.names = names
        column = {name: i for i, name in enumerate(names)}
        models = np.array([column[x] for x in rows["model"].to_pylist()], np.int64)
        sizes, grams_, values = (rows[x].to_numpy() for x in ("size", "gram", "value"))
        is_weight = rows["is_weight"].to_numpy()
        self._keys, self._values, self._contexts, self._weights = {}, {}, {}, {}
        for size in range(1, ORDER + 1):
            for weight, keys, table in ((True, self._contexts, self._weights), (False, self._keys, self._values)):
                chosen = (sizes == size) & (is_weight == weight)
                found, place = np.unique(grams_[chosen].view(np.uint64), return_inverse=True)
                matrix = np.full((len(found), len(names)), 0.0 if weight else np.nan, np.float32)
                matrix[place, models[chosen]] = values[chosen]
                keys[size], table[size] = found, matrix
            # A gram that one model lacks but another has gets the value of its shorter form.
            absent = np.isnan(self._values[size])
            rest = np.flatnonzero(absent.any(axis=1))
            self._values[size][absent] = self._backed_off(size, self._keys[size][rest])[absent[rest]]

    def log2(self, found: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Log2 probabilities of grams (rows) under each model (columns)."""
        if not size:
            return np.full((len(found), len(self.names)), UNIFORM, np.float32)
        place, known = _find(self._keys[size], found)
        out = np.take(self._values[size], place, axis=0) if len(self._keys[size]) else np.zeros((len(found), len(self.names)), np.float32)
        if not known.all():
            unknown = np.flatnonzero(~known)
            out[unknown] = self._backed_off(size, found[unknown])
        return out

    def _backed_off(self, size: int, found: np.ndarray) -> np.ndarray:
        shorter = self.log2(found & np.uint64((1 << BITS * (size - 1)) - 1), size - 1)
        place, known = _find(self._contexts[size], found >> np.uint64(BITS))
        shorter[known] += self._weights[size][place[known]]
        return shorter


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted ``keys``, and whether the key there is the one wanted."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted

