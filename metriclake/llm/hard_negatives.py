"""Hard negatives by a vertical scan: vectors stored by dimension, read until bounds leave only the rows that matter."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metriclake.llm.batches import Batches, map_batches, written

BLOCK_ROWS = 4096
DIMENSIONS_AT_ONCE = 8
EXACT = float(1 << 53)
LARGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each gets, and which shares of its score those may have.

    A negative's score lies between ``least`` and ``most`` hundredths of the positive's.
    """

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95
    scale: int = 256


class Scan:
    """One anchor against a block of vectors that is stored by dimension.

    The anchor's dimensions are read from the largest down, some at a time.
    After each step the least and the most that the rest can still add, from the
    block's smallest and largest value in each dimension, bound every score.
    """

    def __init__(self, anchor: np.ndarray, block: np.ndarray):
        self._anchor, self._block = anchor, block
        self._order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[:, None] * np.column_stack((block.min(axis=1), block.max(axis=1)))
        ends = ends[self._order]
        # What the dimensions from each place of the order on add at least and at most.
        self._low = np.append(np.cumsum(ends.min(axis=1)[::-1])[::-1], 0)
        self._high = np.append(np.cumsum(ends.max(axis=1)[::-1])[::-1], 0)

    def scores(self, rows: np.ndarray, may_matter) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of the rows for which ``may_matter(lowest, highest)`` held to the end."""
        partial = np.zeros(len(rows), self._block.dtype)
        for at in range(0, len(self._order), DIMENSIONS_AT_ONCE):
            some = self._order[at : at + DIMENSIONS_AT_ONCE]
            partial = partial + self._anchor[some] @ self._block[np.ix_(some, rows)]
            read = min(at + DIMENSIONS_AT_ONCE, len(self._order))
            kept = may_matter(partial + self._low[read], partial + self._high[read])
            rows, partial = rows[kept], partial[kept]
            if not len(rows):
                break
        return rows, partial


def best_rows(scan: Scan, rows: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` of ``rows`` with the highest scores, ties to smaller ids, and their scores."""

    def may_matter(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        if len(lowest) <= count:
            return np.ones(len(lowest), bool)
        return highest >= np.partition(lowest, len(lowest) - count)[len(lowest) - count]

    return _first(*scan.scores(rows, may_matter), ids, count)


def rows_in_windows(
    scan: Scan, rows: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]], count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (ends included), the ``count`` of ``rows`` with the highest scores in it."""
    least, most = min(low for low, _ in windows), max(high for _, high in windows)
    rows, scores = scan.scores(rows, lambda lowest, highest: (highest >= least) & (lowest <= most))
    inside = [(scores >= low) & (scores <= high) for low, high in windows]
    return [_first(rows[here], scores[here], ids, count) for here in inside]


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((rows, ids[rows], -scores))[:count]
    return rows[order], scores[order]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: Mining = Mining(),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its own positives.

    Components become ``floor(scale * x)``, and a row's score for an anchor is
    the inner product, a whole number.  The first rows of the anchor's label,
    other than itself, are its positives.  For each positive, the first rows of
    other labels whose scores lie in the positive's window are its negatives.
    Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  An anchor without positives, or
    a positive without negatives, has no rows.  Rows take no part if the id, the
    label (a whole number) or the vector is null, or if the vector is empty or
    holds null or non-finite components; vectors meet those of the same length
    only.  Repeated rows count one by one; other columns are ignored.  Scores
    beyond 64 bits are clipped to them.

    Vectors are stored in blocks by dimension, and all anchors of a block travel
    together to every block, once for positives and once for negatives, so no
    task needs all rows of a label.  A task takes one such pair at a time, as
    each holds megabytes.
    """
    blocks = written(_blocks(vectors, is_anchor, mining.scale, id_col, label_col, vector_col), "vector-columns")
    anchors = blocks.where(F.length("anchor_rows") > 0).select(
        "dim", F.col("block").alias("anchor_block"), "anchor_rows", "anchor_ids", "anchor_labels", "anchor_codes"
    )
    one_anchor = ["anchor_block", "anchor_row"]
    positives = _best(
        _meet(anchors, blocks, _positives_in(mining.positives), f"anchor_id long, {_FOUND}"), one_anchor, mining.positives
    )
    positives = written(positives.withColumnRenamed("rank", "place"), "positives", rows_at_once=1)
    wanted = positives.groupBy("anchor_block").agg(  # at most a block of anchors with a few positives each
        F.collect_list(F.struct("anchor_row", "place", "score")).alias("wanted")
    )
    negatives = _best(
        _meet(anchors.join(wanted, "anchor_block"), blocks, _negatives_in(mining), f"place int, {_FOUND}"),
        [*one_anchor, "place"], mining.negatives,
    )
    negatives = written(negatives, "negatives", rows_at_once=1)
    return negatives.join(
        positives.select(*one_anchor, "place", "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        [*one_anchor, "place"],
    ).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


_FOUND = "anchor_block long, anchor_row long, vec_id long, block long, row long, score long"


def _best(found: DataFrame, key: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each key over all blocks, with their ``rank``."""
    order = F.col("score").desc(), F.col("vec_id"), F.col("block"), F.col("row")
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= count)


def _meet(anchors: DataFrame, blocks: DataFrame, search, schema: str) -> DataFrame:
    """Rows that ``search`` finds for the anchors of every block in every block of vectors of the same length.

    Blocks are dealt out to slots, and every group of anchors goes to each slot.
    """
    slots = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everywhere = anchors.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    dealt = blocks.select((F.col("block") % slots).alias("slot"), "dim", "block", "ids", "labels", "codes")

    def run(batches: Batches) -> Batches:
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
            block = _matrix(row["codes"], row["dim"], len(ids))
            asked = _matrix(row["anchor_codes"], row["dim"], len(row["anchor_rows"]) // 8)
            exact = float(np.abs(asked).max()) * float(np.abs(block).max()) * row["dim"] < EXACT
            kind = np.float64 if exact else object  # else whole numbers of any size
            yield from search(row, ids, labels, _whole(asked, kind), _whole(block, kind))

    return map_batches(everywhere.join(dealt.hint("merge"), ["dim", "slot"]), run, schema)


def _anchors(row: dict):
    """Number in the group, row in its block, id and label of each anchor."""
    columns = (np.frombuffer(row[name], np.int64).tolist() for name in ("anchor_rows", "anchor_ids", "anchor_labels"))
    return enumerate(zip(*columns, strict=True))


def _found(row: dict, extra: tuple[str, int], anchor_row: int, ids: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    name, value = extra
    clipped = [max(-LARGEST, min(LARGEST, int(score))) for score in scores.tolist()]
    same = len(rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([value] * same, pa.int32() if name == "place" else pa.int64()), pa.array([row["anchor_block"]] * same, pa.int64()),
            pa.array([anchor_row] * same, pa.int64()), pa.array(ids[rows]), pa.array([row["block"]] * same, pa.int64()),
            pa.array(rows, pa.int64()), pa.array(clipped, pa.int64()),
        ],
        [name, "anchor_block", "anchor_row", "vec_id", "block", "row", "score"],
    )


def _positives_in(count: int):
    def search(row: dict, ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, block: np.ndarray) -> Batches:
        for at, (own, anchor_id, label) in _anchors(row):
            candidates = labels == label
            if row["anchor_block"] == row["block"]:
                candidates[own] = False
            if candidates.any():
                rows, scores = best_rows(Scan(asked[:, at], block), np.flatnonzero(candidates), ids, count)
                yield _found(row, ("anchor_id", anchor_id), own, ids, rows, scores)

    return search


def _negatives_in(mining: Mining):
    def search(row: dict, ids: np.ndarray, labels: np.ndarray, asked: np.ndarray, block: np.ndarray) -> Batches:
        wanted: dict[int, list[dict]] = {}
        for positive in row["wanted"]:
            wanted.setdefault(positive["anchor_row"], []).append(positive)
        for at, (own, _, label) in _anchors(row):
            positives = wanted.get(own, [])
            # Whole scores between the two shares of the positive's score.
            windows = [(-(-mining.least * p["score"] // 100), mining.most * p["score"] // 100) for p in positives]
            candidates = np.flatnonzero(labels != label)
            if positives and len(candidates):
                found = rows_in_windows(Scan(asked[:, at], block), candidates, ids, windows, mining.negatives)
                for positive, (rows, scores) in zip(positives, found, strict=True):
                    if len(rows):
                        yield _found(row, ("place", positive["place"]), own, ids, rows, scores)

    return search


def _blocks(vectors: DataFrame, is_anchor: Column, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """Blocks of at most ``BLOCK_ROWS`` whole-number vectors of one length, by dimension, with their anchors set apart."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(finite & (F.size(vector_col) > 0) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_col).cast("array<double>").alias("vector"),
    )
    binary = ("ids", "labels", "codes", "anchor_rows", "anchor_ids", "anchor_labels", "anchor_codes")

    def run(batches: Batches) -> Batches:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column("vector")
            lengths = np.diff(np.asarray(column.offsets))
            starts = np.cumsum(lengths) - lengths
            flat = np.floor(scale * np.asarray(column.flatten()))
            ids, labels = np.asarray(batch.column("vec_id")), np.asarray(batch.column("label"))
            asked = np.asarray(batch.column("is_anchor").to_pylist(), bool)
            for dim in np.unique(lengths).tolist():
                chosen = np.flatnonzero(lengths == dim)
                for here in (chosen[at : at + BLOCK_ROWS] for at in range(0, len(chosen), BLOCK_ROWS)):
                    codes = _smallest_type(flat[starts[here] + np.arange(dim)[:, None]])
                    own = np.flatnonzero(asked[here])
                    parts = (ids[here], labels[here], codes, own.astype(np.int64), ids[here][own], labels[here][own], codes[:, own])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number], pa.int64()), pa.array([dim], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                        ["block", "dim", *binary],
                    )
                    number += 1

    return map_batches(rows, run, "block long, dim int, " + ", ".join(f"{name} binary" for name in binary))


def _smallest_type(codes: np.ndarray) -> np.ndarray:
    """Whole numbers in 2 bytes if they fit, else as doubles."""
    return codes.astype(np.int16 if np.abs(codes).max(initial=0) < 1 << 15 else np.float64)


def _matrix(raw: bytes, dim: int, rows: int) -> np.ndarray:
    """Codes with a row for each dimension and a column for each vector, as doubles."""
    return np.frombuffer(raw, np.int16 if len(raw) == 2 * dim * rows else np.float64).reshape(dim, rows).astype(np.float64)


def _whole(codes: np.ndarray, kind: type) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(codes) if kind is object else codes
