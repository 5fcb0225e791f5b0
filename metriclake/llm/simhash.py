"""Near-duplicate documents by SimHash fingerprints within a Hamming distance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from metriclake.llm.batches import Batches, map_batches, numbered, slices, utf8, written
from metriclake.llm.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased and words split at ASCII white space.  A bit is set if
    it is set in over half of the XXH64 hashes of all runs of ``words`` words,
    repeats included.  A text with fewer words is one run; one without words,
    or a null, has fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(found)) - 1
    starts, ends = starts[: len(found) - span], ends[span:]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        block = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [
            xxh64_intdigest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[block].tolist(), ends[block].tolist(), strict=True)
        ]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def simhash_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3
) -> DataFrame:
    """``id_col`` and ``fingerprint`` (its 64 bits as a signed long) of every row of ``docs``."""
    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])

    def run(batches: Batches) -> Batches:
        for batch in (part for whole in batches for part in slices(whole)):
            prints = np.array([fingerprint(x, words) for x in utf8(batch, text_col)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(prints.view(np.int64))], [id_col, "fingerprint"]
            )

    return map_batches(docs.select(id_col, text_col), run, schema)


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` (an even number) apart.

    Every distinct fingerprint emits all variants within half the distance.
    Two fingerprints within the distance meet at the variant half-way between
    them, and any two that meet are within it, so linking each one to the
    smallest at the same variant loses no connection.  At most as many
    fingerprints meet at a variant as one fingerprint has variants.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    flips = [sum(1 << bit for bit in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.lit(np.array(flips, np.uint64).view(np.int64).tolist())
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # Spark would merge the small rows before they grow
    meetings = (
        prints.select("fingerprint")
        .distinct()
        .repartition(tasks)
        .select("fingerprint", F.explode(masks).alias("mask"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
        .groupBy("variant")
        .agg(F.collect_list("fingerprint").alias("met"))
        .where(F.size("met") > 1)
    )
    return (
        meetings.select(F.explode("met").alias("a"), F.array_min("met").alias("b"))
        .where("a <> b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``id_col``, ``fingerprint`` (signed
    long) and ``component_id``, the smallest ``id_col`` in its group.  Null and
    empty texts have fingerprint 0 and are linked like any other; repeated rows
    stay; a group in which every id is null has a null ``component_id``.  Other
    columns are ignored.
    """
    prints = written(simhash_fingerprints(docs, id_col, text_col, words), "fingerprints")
    roots = connected_components(close_fingerprints(prints, max_bits))
    named = (
        prints.groupBy("fingerprint")
        .agg(F.min(id_col).alias("first_id"))
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_per_group(
    docs: DataFrame, text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The first row, with all columns, of every group that :func:`simhash_groups` finds.

    ``docs`` must be a table of files, whose rows keep their order.
    """
    rows, row = numbered(docs)
    groups = simhash_groups(rows, row, text_col, words, max_bits)
    return rows.join(groups.where(F.col(row) == F.col("component_id")).select(row), row, "left_semi").drop(row)
