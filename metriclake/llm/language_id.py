"""Language identification by character language models with calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, slices
from metriclake.llm.char_ngrams import GramModel, count_grams, estimate, grams, letters_only

UNKNOWN = "und"
EVIDENCE = 20  # characters whose likelihoods the score compares
SHORT_TEXT_SLACK = 8.0  # bits by which one character may exceed a limit; falls with the root of the length


@dataclass
class LanguageModel:
    """Character models of the learned languages and the bits per character each accepts."""

    model: GramModel
    limits: np.ndarray

    def judge(self, text: str | None) -> tuple[str, float, bool, float | None]:
        """Language, score, whether it is accepted, and bits per character under it."""
        if not self.model.names:
            return UNKNOWN, 0.0, True, None  # nothing to reject it by
        bits, count = self.bits(text)
        if not count:
            return UNKNOWN, 0.0, False, None
        best = int(bits.argmin())
        likely = 2.0 ** (EVIDENCE * (bits[best] - bits))
        accepted = bits[best] <= self.limits[best] + SHORT_TEXT_SLACK / np.sqrt(count)
        return self.model.names[best], float(1 / likely.sum()), bool(accepted), float(bits[best])

    def bits(self, text: str | None) -> tuple[np.ndarray, int]:
        """Cross-entropy per character under every language, and the number of characters (0: no letter)."""
        total, count = np.zeros(len(self.model.names)), 0
        for found in grams(text or "", letters_only()):
            total -= self.model.log2(found).sum(axis=0, dtype=float)
            count += len(found)
        return total / max(count, 1), count if any(map(str.isalpha, text or "")) else 0


def fit_languages(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    sample_by: Column | None = None,
    characters: int = 8_000_000,
) -> LanguageModel:
    """Learn from labelled rows; those without a language or text are left out.

    About ``characters`` characters of each language are used, drawn by a hash
    of ``sample_by`` (by default of the text), which bounds the models and their
    estimation.  A tenth of the draw is kept for calibration: a language
    accepts texts up to half-way between the median bits per character of its
    own texts and of the others'.  If no row is labelled, every text is ``und``
    with score 0, and none is rejected.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(sample_by if sample_by is not None else F.col(text_col)), F.lit(1_000_000)) / 1e6).alias("draw"),
    )
    totals = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    if not totals:
        nothing = {"model": pa.string(), "size": pa.int32(), "is_weight": pa.bool_(), "gram": pa.int64(), "value": pa.float64()}
        return LanguageModel(GramModel(pa.schema(list(nothing.items())).empty_table(), []), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, characters / n))))
    drawn = labelled.withColumn("place", F.col("draw") / shares[F.col("lang")]).where("place < 1")
    rows = estimate(count_grams(drawn.where("place >= 0.1"), "text", F.col("lang"), letters_only)).toArrow()
    names = sorted(set(rows["model"].to_pylist())) or sorted(totals)
    learned = LanguageModel(GramModel(rows, names), np.full(len(names), np.inf))
    learned.limits = _limits(learned, drawn.where("place < 0.1"))
    return learned


def _limits(learned: LanguageModel, drawn: DataFrame) -> np.ndarray:
    """Half-way between the median bits of a language's own texts and of the others'; none if either is missing."""
    shared = drawn.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Batches) -> Batches:
        for batch in (part for whole in batches for part in slices(whole)):
            bits = [shared.value.bits(text)[0].tolist() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(bits, pa.list_(pa.float64()))], ["lang", "bits"])

    scored = map_batches(drawn.select("lang", "text"), run, "lang string, bits array<double>")
    medians = {
        (r.language, r.own): r.median
        for r in scored.select("lang", F.posexplode("bits").alias("language", "bits"))
        .groupBy("language", (F.col("lang") == F.element_at(F.lit(learned.model.names), F.col("language") + 1)).alias("own"))
        .agg(F.percentile_approx("bits", 0.5).alias("median"))
        .collect()
    }
    return np.array([
        (medians[i, True] + medians[i, False]) / 2 if (i, True) in medians and (i, False) in medians else np.inf
        for i in range(len(learned.model.names))
    ])


def identify_languages(
    docs: DataFrame, learned: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text of ``docs``.

    Returns ``id_col``, ``lang_pred`` (the language with the fewest bits per
    character; ties go to the first in alphabetical order; ``und`` for a null
    or a text without a letter), ``score`` from 0 to 1, ``accepted`` and
    ``bits``.  Repeated rows stay; other columns are ignored.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()), T.StructField("bits", T.DoubleType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Batches) -> Batches:
        types = pa.string(), pa.float64(), pa.bool_(), pa.float64()
        for batch, judged in _judged(batches, text_col, shared.value):
            columns = [pa.array(x, t) for x, t in zip(zip(*judged, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *columns], schema.names)

    return map_batches(docs.select(id_col, text_col), run, schema)


def keep_known_languages(docs: DataFrame, learned: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose language is accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def run(batches: Batches) -> Batches:
        for batch, judged in _judged(batches, text_col, shared.value):
            yield batch.filter(pa.array([accepted for _, _, accepted, _ in judged]))

    return map_batches(docs, run, docs.schema)


def _judged(batches: Batches, text_col: str, learned: LanguageModel) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    for batch in (part for whole in batches for part in slices(whole)):
        yield batch, [learned.judge(text) for text in batch.column(text_col).to_pylist()]
