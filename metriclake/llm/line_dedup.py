"""Fuzzy removal of repeated lines: MinHash signatures, banding, exact Jaccard checks and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metriclake.llm.batches import Batches, free_name, map_batches, numbered, passing_tables, slices, written
from metriclake.llm.components import connected_components

SHINGLE = 5
CHARACTERS_AT_ONCE = 1 << 17
HASHES_KEPT = 200_000
FEW = 64
SKETCH_BITS = 17  # of 64; lines of similarity 0.8 differ in 6 on average, and in more than 17 about once in 10,000
BLOCK_LINES = 512
BLOCK_CHARACTERS = 1 << 21
RARE = 16
SHINGLES_AT_ONCE = 512
SLOTS = 32
OUTER_SPACE = " \t\r"


def line_key(line: str) -> str:
    """What two equal lines share: lower case, without white space at the ends."""
    return line.strip(OUTER_SPACE).lower()


def shingles(line: str) -> set[str]:
    """All runs of five characters; a shorter line is one run."""
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


class MinHashes:
    """``bands`` numbers for each line, each made of ``rows`` MinHash values of its shingles."""

    def __init__(self, bands: int, rows: int, seed: int):
        random = np.random.default_rng(seed)
        self._bands, self._rows = bands, rows
        self._factors = random.integers(0, 1 << 31, bands * rows, np.uint32) * 2 + 1
        self._offsets = random.integers(0, 1 << 32, bands * rows, np.uint32)
        self._mixers = random.integers(0, 1 << 63, (bands, rows), np.uint64) * 2 + 1

    def signatures(self, lines: list[str]) -> np.ndarray:
        """The smallest value of each hash function (row) over the shingles of each line (column)."""
        pieces, owners = [], []
        for line in lines:  # a long line is hashed in overlapping pieces
            owners.append(len(pieces))
            padded = line.ljust(SHINGLE)
            pieces += [padded[at : at + CHARACTERS_AT_ONCE + SHINGLE - 1] for at in range(0, len(padded) - SHINGLE + 1, CHARACTERS_AT_ONCE)]
        out = np.empty((self._bands * self._rows, len(pieces)), np.uint32)
        first, held = 0, 0
        for last, piece in enumerate(pieces, 1):
            held += len(piece)
            if held >= CHARACTERS_AT_ONCE or last == len(pieces):
                out[:, first:last] = self._smallest(pieces[first:last])
                first, held = last, 0
        return np.minimum.reduceat(out, owners, axis=1)

    def _smallest(self, pieces: list[str]) -> np.ndarray:
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4")
        count = len(codes) - SHINGLE + 1
        hashed = np.zeros(count, np.uint32)
        for at in range(SHINGLE):
            hashed = (hashed ^ codes[at : at + count]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
        ends = np.cumsum([len(piece) for piece in pieces])
        bounds = np.column_stack((np.concatenate(([0], ends[:-1])), ends - SHINGLE + 1)).ravel()[:-1]
        return np.stack([
            np.minimum.reduceat(hashed * factor + offset, bounds)[::2]
            for factor, offset in zip(self._factors, self._offsets, strict=True)
        ])

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """A number for each line (row) and band (column); lines that agree in a band share it."""
        parts = signatures.reshape(self._bands, self._rows, -1).astype(np.uint64)
        mixed = (parts * self._mixers[:, :, None]).sum(axis=1, dtype=np.uint64)
        return np.ascontiguousarray(((mixed ^ mixed >> np.uint64(29)) * self._mixers[:, :1]).T).view(np.int64)


# Two lines of similarity 0.8 share one of the bands with probability 0.995.
FIRST = MinHashes(10, 4, seed=20)


def sketches(signatures: np.ndarray) -> np.ndarray:
    """64 bits of the signature of each line; the less similar two lines are, the more bits differ."""
    values = (signatures.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    bits = np.concatenate((values & np.uint64(1), (values[: 64 - len(values)] >> np.uint64(1)) & np.uint64(1)))
    return np.packbits(bits.astype(np.uint8), axis=0, bitorder="little").T.copy().view("<i8").ravel()


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))


def read_lines(rows: DataFrame, row: str, text_col: str) -> DataFrame:
    """``row``, ``line`` (from 0) and ``hash`` of every line that is not blank.

    ``key``, ``bands`` and ``sketch`` are set where a task meets a line for the
    first time, and null on most repeats.
    """

    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in (part for whole in batches for part in slices(whole)):
            places, numbers, hashes, new = [], [], [], {}
            for place, text in zip(batch.column(row).to_pylist(), batch.column(text_col).to_pylist(), strict=True):
                for number, key in enumerate(map(line_key, (text or "").split("\n"))):
                    if key:
                        value = xxh64_intdigest(key.encode(), 42)
                        if value not in seen:
                            seen.add(value)
                            new[len(hashes)] = key
                        places.append(place)
                        numbers.append(number)
                        hashes.append(value)
            if len(seen) > HASHES_KEPT:
                seen.clear()
            at = np.full(len(hashes), -1, np.int32)
            at[list(new)] = np.arange(len(new))
            at = pa.array(at, mask=at < 0)
            signatures = FIRST.signatures(list(new.values())) if new else np.zeros((40, 0), np.uint32)
            columns = pa.array(new.values(), pa.string()), _lists(FIRST.bands(signatures)), pa.array(sketches(signatures))
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(numbers, pa.int32()), pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 *(column.take(at) for column in columns)],
                ["row", "line", "hash", "key", "bands", "sketch"],
            )

    return map_batches(rows.select(row, text_col), run, "row long, line int, hash long, key string, bands array<long>, sketch long")


def similar_lines(lines: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Links ``a``, ``b`` between the hashes of similar lines.

    ``lines`` has ``hash``, ``key``, ``bands`` and ``sketch``, repeats included.
    Lines that share a band form a bucket.  In buckets of at most ``FEW`` lines
    all lines are compared, in larger ones each line with one of them.  Where
    some are unlike that one, all lines of the bucket are compared too.
    """
    with passing_tables(lines.sparkSession) as passing:
        texts = lines.select("hash", "key")
        found, mixed = _compared(lines, texts, min_similarity, passing)
        mixed = passing(mixed, "mixed-line-buckets")
        crowded = texts.join(mixed.select("hash").distinct(), "hash", "left_semi").dropDuplicates(["hash"])
        rest = _links_in_large_buckets(mixed.join(crowded, "hash"), min_similarity, passing)
        return written(found.union(rest).select(F.col("hash").alias("a"), F.col("hub").alias("b")), "similar-lines")


def _compared(signatures: DataFrame, texts: DataFrame, min_similarity: float, passing) -> tuple[DataFrame, DataFrame]:
    """Similar pairs ``hash``, ``hub`` in the buckets of ``signatures``, and the large buckets with unlike lines.

    The latter have ``band``, ``hash`` and ``linked``: whether the line is, or is like, the one that all were compared with.

    Most lines are alone in a band, so those that aren't are found first, with as
    few columns as possible.
    """
    waiting = signatures.select(F.explode("bands").alias("band"), "hash")
    shared = waiting.groupBy("band").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("band")
    members = passing(waiting.join(shared, "band", "left_semi").distinct(), "line-buckets")
    spread = F.col("hash").bitwiseXOR(F.col("band"))  # another line comes first in each bucket
    buckets = members.groupBy("band").agg(F.min(spread).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    sized = members.join(buckets, "band").select("band", "hash", F.col("first").bitwiseXOR(F.col("band")).alias("hub"), "rows")
    small = sized.where(F.col("rows") <= FEW).join(signatures.select("hash", "sketch").distinct(), "hash")
    few = small.groupBy("band").agg(F.collect_list(F.struct("hash", "sketch")).alias("all"))
    pairs = few.select(F.explode("all").alias("one"), "all").select(F.col("one.hash").alias("hash"), F.explode(_partners()).alias("hub"))
    many = passing(sized.where(F.col("rows") > FEW).select("band", "hash", "hub"), "large-line-buckets")
    found = _similar(pairs.union(many.where("hash <> hub").select("hash", "hub")), texts, min_similarity, passing)
    links = found.withColumn("linked", F.lit(True))
    judged = many.join(links, ["hash", "hub"], "left").select("band", "hash", (F.col("linked").isNotNull() | F.expr("hash = hub")).alias("linked"))
    return found, judged.join(judged.where("not linked").select("band").distinct(), "band", "left_semi")


def _links_in_large_buckets(members: DataFrame, min_similarity: float, passing) -> DataFrame:
    """Links ``hash``, ``hub`` that join all similar lines of each bucket, however large it is.

    ``members`` has ``band``, ``hash``, ``key`` and ``linked``; linked
    lines of a bucket are known to belong together.  A bucket is cut into blocks
    of limited size, and each pair of blocks is compared on its own.
    """
    size = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_LINES), F.ceil(F.sum(F.length("key")) / BLOCK_CHARACTERS))
    members = passing(members, "unlike-lines")
    dealt = members.join(members.groupBy("band").agg(size.alias("blocks")), "band").withColumn("block", F.expr("pmod(xxhash64(hash), blocks)"))
    blocks = passing(dealt.groupBy("band", "block").agg(F.collect_list(F.struct("hash", "linked", "key")).alias("lines")), "line-blocks")
    # Blocks of one bucket are dealt out to slots, so that several tasks share it.
    ones = blocks.withColumn("slot", F.col("block") % SLOTS)
    others = blocks.select("band", F.col("block").alias("other"), F.col("lines").alias("others")).withColumn(
        "slot", F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("other"), F.lit(SLOTS - 1)).cast("long")))
    )
    tiles = ones.join(others.hint("merge"), ["band", "slot"]).where("block <= other").select("lines", F.when(F.expr("block < other"), F.col("others")).alias("others"))
    return passing(map_batches(tiles, _linked_tiles(min_similarity), "hash long, hub long"), "links-in-large-buckets", rows_at_once=8)


def _linked_tiles(min_similarity: float):
    """Links between the lines of two blocks, or of one; lines that earlier links join get no further link."""

    def run(batches: Batches) -> Batches:
        for lines, others in ((t["lines"], t["others"]) for batch in batches for t in batch.to_pylist()):
            both = lines + (others or [])
            start = len(lines) if others else 0
            similar = _similarities([x["key"] for x in both], len(lines), start) >= min_similarity
            group = np.where([x["linked"] for x in both], -1, np.arange(len(both)))
            found = []
            for a in np.flatnonzero(similar.any(axis=1)).tolist():
                for b in (np.flatnonzero(similar[a] & (group[start:] != group[a])) + start).tolist():
                    if group[a] != group[b]:
                        found.append((both[a]["hash"], both[b]["hash"]))
                        group[group == group[b]] = group[a]
            hashes = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], ["hash", "hub"])

    return run


def _similarities(lines: list[str], end: int, start: int) -> np.ndarray:
    """Jaccard similarity of each of ``lines[:end]`` (row) with each other one of ``lines[start:]`` (column).

    Pairs of lines are listed for each shingle that few lines have.  The others
    are counted by products of matrices that tell which line has which shingle.
    """
    numbers: dict[str, int] = {}
    runs = [[numbers.setdefault(run, len(numbers)) for run in shingles(line)] for line in lines]
    sizes = np.array([len(run) for run in runs])
    owners, found = np.repeat(np.arange(len(lines)), sizes), np.concatenate(runs)
    order = np.argsort(found, kind="stable")
    owners, found = owners[order], found[order]
    having = np.bincount(found)[found]
    rare = having <= RARE
    few, of = owners[rare], found[rare]
    pairs = [np.zeros(0, np.int64)]
    for apart in range(1, RARE):
        at = np.flatnonzero(of[apart:] == of[:-apart])
        pairs.append(few[at] * len(lines) + few[at + apart])
    once = np.bincount(np.concatenate(pairs), minlength=len(lines) ** 2).reshape(len(lines), -1)
    shared = (once + once.T)[:end, start:].astype(float)
    many, of = owners[~rare], np.unique(found[~rare], return_inverse=True)[1]
    for first in range(0, of.max(initial=-1) + 1, SHINGLES_AT_ONCE):
        part = slice(*np.searchsorted(of, (first, first + SHINGLES_AT_ONCE)))
        has = np.zeros((len(lines), SHINGLES_AT_ONCE), np.float32)
        has[many[part], of[part] - first] = 1
        shared += has[:end] @ has[start:].T
    return shared / (sizes[:end, None] + sizes[start:] - shared)


def _partners() -> Column:
    """Hashes of the lines in ``all`` that may be similar to ``one``, each pair from one side."""
    likely = F.filter(
        "all", lambda x: (x["hash"] < F.col("one.hash")) & (F.bit_count(x["sketch"].bitwiseXOR(F.col("one.sketch"))) <= SKETCH_BITS)
    )
    return F.transform(likely, lambda x: x["hash"])


def _similar(pairs: DataFrame, texts: DataFrame, min_similarity: float, passing) -> DataFrame:
    """Those of ``pairs`` (``hash``, ``hub``) whose lines share ``min_similarity`` of their shingles."""
    pairs = passing(pairs.distinct(), "likely-lines")
    wanted = pairs.select("hash").union(pairs.select("hub")).distinct()
    texts = texts.join(wanted, "hash", "left_semi").dropDuplicates(["hash"])
    texts = passing(texts, "compared-lines")
    both = pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("hub"), F.col("key").alias("hub_key")), "hub")

    def run(batches: Batches) -> Batches:
        last, b = None, set()
        for batch in batches:
            similar = []
            for key, hub_key in zip(batch.column("key").to_pylist(), batch.column("hub_key").to_pylist(), strict=True):
                if hub_key != last:
                    last, b = hub_key, shingles(hub_key)
                a = shingles(key)
                shared = len(a & b)
                similar.append(shared >= min_similarity * (len(a) + len(b) - shared))
            yield batch.select(["hash", "hub"]).filter(pa.array(similar, pa.bool_()))

    return passing(map_batches(both.select("hash", "hub", "key", "hub_key"), run, "hash long, hub long"), "similar-pairs")


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """``docs`` with each line kept only where it, or one like it, stands first.

    Lines are alike if at least ``min_similarity`` of their five-character runs
    are shared, case and outer white space aside; chains of such lines form one
    group.  The first line of a group, by row and then position, stays.  Blank
    lines always stay and null texts stay null; a text of which every line is
    repeated becomes empty.  All columns and rows are returned, with
    ``lines_dropped`` added (replaced if it exists).

    ``docs`` must be a table of files, whose rows keep their order.
    """
    rows, row = numbered(docs)
    with passing_tables(docs.sparkSession) as passing:
        lines = passing(read_lines(rows, row, text_col), "lines")
        links = similar_lines(lines.where("key is not null"), min_similarity)
        groups = connected_components(links).withColumnRenamed("node", "hash")
        places = lines.select("row", "line", "hash").join(groups, "hash", "left").select(
            "row", "line", F.coalesce("component", "hash").alias("group")
        )
        # The first row of a group, then the first of its lines there.
        first = places.groupBy("group", "row").agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("lines"))
        first = first.groupBy("group").agg(F.min("row").alias("first_row"), F.min_by("line", "row").alias("first_line"), F.sum("lines").alias("lines"))
        repeats = places.join(first.where("lines > 1"), "group").where("row <> first_row or line <> first_line")
        dropped = written(repeats.groupBy("row").agg(F.collect_list("line").alias("lines")), "dropped-lines")
    return _without(rows, row, text_col, dropped)


def _without(rows: DataFrame, row: str, text_col: str, dropped: DataFrame) -> DataFrame:
    """``rows`` without the lines that ``dropped`` lists for each row, and without the number of the row."""
    gone = free_name(rows, "gone")
    joined = rows.drop("lines_dropped").join(dropped.select(F.col("row").alias(row), F.col("lines").alias(gone)), row, "left").drop(row)
    kept = joined.drop(gone)
    names = kept.columns

    def run(batches: Batches) -> Batches:
        for batch in (part for whole in batches for part in slices(whole)):
            texts, counts = batch.column(text_col).to_pylist(), []
            for at, lines in enumerate(batch.column(gone).to_pylist()):
                counts.append(len(lines or ()))
                if lines:
                    unwanted = set(lines)
                    texts[at] = "\n".join([line for number, line in enumerate(texts[at].split("\n")) if number not in unwanted])
            columns = [pa.array(texts, pa.string()) if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], [*names, "lines_dropped"])

    return map_batches(joined, run, kept.withColumn("lines_dropped", F.lit(0)).schema)
