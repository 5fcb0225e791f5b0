"""Text quality by perplexity under a word model of trusted text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, numbered, passing_tables, slices, written
from metriclake.llm.word_ngrams import WordNumbers, count_words, estimate, gram_keys

COMMON_GRAMS = 1_000_000
FILTER_BITS = 1 << 27


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.995,
    order: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Perplexity per word of every document, and whether it is as low as that of trusted text.

    ``trusted_ids`` has the ids of trusted documents in ``id_col``.  All of
    their text, but for every tenth id, trains an interpolated modified
    Kneser-Ney model of ``order`` words.  Those tenths, which the model has not
    seen, set the limit of each language: the given quantile of their
    perplexities, or of those of all languages where a language has none.

    Returns ``id_col``, ``lang_col``, ``perplexity``, ``max_perplexity`` and
    ``keep``, one row per row of ``docs``.  A null text or one of white space
    has a null perplexity and is not kept.  Without any trusted text all others
    are kept, with perplexity 1.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    held_out = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    with passing_tables(docs.sparkSession) as write:
        ids = write(trusted_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct(), "trusted-ids")
        model, unseen = _fit(rows.where(~held_out).join(ids, "id", "left_semi"), order, write)
        scores = write(_bits(rows, model, unseen, order, write), "bits")
        trusted = scores.where(held_out & F.col("bits").isNotNull()).join(ids, "id", "left_semi")
        limit = F.percentile_approx("bits", quantile, 10_000).alias("limit")
        overall = trusted.agg(limit).first()[0]
        limits = trusted.groupBy("lang").agg(limit).select(F.col("lang").alias("of"), "limit")
        most = F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf")))
        judged = scores.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
            F.col("id").alias(id_col),
            F.col("lang").alias(lang_col),
            F.pow(F.lit(2.0), "bits").alias("perplexity"),
            F.pow(F.lit(2.0), most).alias("max_perplexity"),
            F.coalesce(F.col("bits") <= most, F.lit(False)).alias("keep"),
        )
        return written(judged, "quality")


def _fit(texts: DataFrame, order: int, write: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, float]:
    with passing_tables(texts.sparkSession) as write_here:
        counts = write_here(count_words(texts, order), "word-counts")
        if counts.isEmpty():
            return texts.sparkSession.createDataFrame([], "key long, value float, n long"), 0.0
        model, unseen = estimate(counts, order, write_here)
        return write(model.withColumn("value", F.col("value").cast("float")), "word-model"), unseen


@dataclass
class Summary:
    """Of a model of any size: the values of its most common grams, and a filter that all its grams pass."""

    keys: np.ndarray
    values: np.ndarray
    bits: np.ndarray

    def look_up(self, keys: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
        """The sum over common grams, and which of the others the model may know."""
        gain, common = 0.0, np.zeros(len(keys), bool)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            common = self.keys[place] == keys
            gain = float(self.values[place[common]] @ counts[common])
        slot = keys & np.uint64(FILTER_BITS - 1)
        passes = self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)
        return gain, ~common & passes.astype(bool)


def _summary(model: DataFrame) -> Summary:
    """Holds at most ``COMMON_GRAMS`` grams and ``FILTER_BITS`` bits, however large the model."""
    step = F.floor(F.log2("n") * 4)
    least, held = None, 0
    for row in sorted(model.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > COMMON_GRAMS:
            break
        least = row.step
    common = model.where(step >= least if least is not None else F.lit(False)).select("key", "value").toArrow()
    keys = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    filled = (
        model.groupBy(F.shiftright(slot, 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return Summary(keys[order], common["value"].to_numpy()[order].astype(float), bits)


def _bits(
    rows: DataFrame, model: DataFrame, unseen: float, order: int, write: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """``id``, ``lang`` and ``bits`` per word of every row.

    Tasks count the grams of each document and add up the common ones, which
    would be hot keys in a join.  The rest, without grams that the model cannot
    know, is joined with the model, which is spread over the executors.
    """
    schema = T.StructType([
        rows.schema["id"], rows.schema["lang"], T.StructField("words", T.LongType()), T.StructField("gain", T.DoubleType()),
        T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("counts", T.ArrayType(T.IntegerType())),
    ])
    shared = rows.sparkSession.sparkContext.broadcast(_summary(model))

    def run(batches: Batches) -> Batches:
        numbers = WordNumbers()
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, gains, keys, counts = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = numbers.of_text(text, order)
                found, times = np.unique(np.concatenate(gram_keys(words, order)), return_counts=True)
                gain, rest = shared.value.look_up(found, times)
                sizes.append(max(len(words) - order + 1, 0))
                gains.append(gain)
                keys.append(found[rest].view(np.int64))
                counts.append(times[rest].astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (keys, counts)]
            columns = [batch.column("id"), batch.column("lang"), pa.array(sizes, pa.int64()), pa.array(gains, pa.float64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    texts, row = numbered(write(map_batches(rows, run, schema), "word-grams"))
    rare = (
        texts.select(row, F.inline(F.arrays_zip("keys", "counts")).alias("key", "times"))
        .join(model.select("key", "value"), "key")
        .groupBy(row)
        .agg(F.sum(F.col("times") * F.col("value")).alias("more"))
    )
    gain = F.col("gain") + F.coalesce("more", F.lit(0.0))
    return texts.select(row, "id", "lang", "words", "gain").join(rare, row, "left").select(
        "id", "lang", F.when(F.col("words") > 0, -(F.lit(unseen) + gain / F.col("words"))).alias("bits")
    )
