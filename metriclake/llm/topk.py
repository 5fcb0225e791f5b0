"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, written

TILE_ROWS = 4096
ROWS_KEPT = 1 << 19
EXACT = float(1 << 53)


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for every query row.

    Components become ``floor(scale * x)``.  Queries are the rows where
    ``is_query`` holds; every row but the query's own is a candidate.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and fewer candidates give fewer rows.  Vectors that are null,
    empty or hold null or non-finite components take no part, nor do rows with
    a null id; vectors are compared with those of the same length only.
    Repeated rows are queries and candidates one by one; other columns are
    ignored.  Scores beyond 64 bits are clipped to them.

    Rows are packed into blocks.  The queries of up to 64 neighbouring blocks
    travel together to every block of candidates, one such pair at a time, as
    each holds megabytes.  Each tile is a matrix product whose best ``k`` per
    query are kept.  These lists are merged within each task, then over all.
    """
    blocks = written(_blocks(vectors, is_query, id_col, vector_col, scale), "vector-blocks")
    # Candidates are dealt out to slots, and every group of queries goes to each slot.
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = blocks.select((F.col("block") % slots).alias("slot"), "block", "dim", "ids", "codes")
    queries = (
        blocks.where(F.length("query_rows") > 0)
        .groupBy("dim", F.shiftright("block", 6).alias("neighbours"))
        .agg(F.collect_list(F.struct("block", "query_rows", "query_ids", "query_codes")).alias("queries"))
        .select("dim", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"))
    )
    # Every group of queries goes to all slots, which a broadcast would hold at once.
    pairs = queries.join(shards.hint("merge"), ["dim", "slot"]).select("dim", "block", "ids", "codes", "queries")
    tiles = written(map_batches(pairs, _best_of_tiles(k), _PARTIAL), "best-of-tiles", rows_at_once=1)
    order = F.col("score").desc(), F.col("vec_id"), F.col("block"), F.col("row")
    window = Window.partitionBy("query_block", "query_row").orderBy(*order)
    merged = tiles.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")


_PARTIAL = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("query_block", "query_row", "query_id", "block", "row", "vec_id", "score")
])


def _blocks(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Blocks of at most ``TILE_ROWS`` integer vectors of one length, with their queries set apart."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(finite & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    schema = (
        "block long, dim int, ids binary, codes binary, query_rows binary, query_ids binary, query_codes binary"
    )

    def run(batches: Batches) -> Batches:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            column = batch.column("vector")
            lengths = np.diff(np.asarray(column.offsets))
            ids = np.asarray(batch.column("vec_id"))
            asked = np.asarray(batch.column("is_query").to_pylist(), bool)
            flat = np.floor(scale * np.asarray(column.flatten()))
            starts = np.cumsum(lengths) - lengths
            for dim in np.unique(lengths).tolist():
                chosen = np.flatnonzero(lengths == dim)
                for at in range(0, len(chosen), TILE_ROWS):
                    rows_here = chosen[at : at + TILE_ROWS]
                    codes = _smallest_type(flat[starts[rows_here][:, None] + np.arange(dim)])
                    queries = np.flatnonzero(asked[rows_here])
                    values = (
                        number, dim, ids[rows_here].tobytes(), codes.tobytes(),
                        queries.astype(np.int64).tobytes(), ids[rows_here][queries].tobytes(), codes[queries].tobytes(),
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], t) for x, t in zip(values, [pa.int64(), pa.int32()] + 5 * [pa.binary()], strict=True)],
                        ["block", "dim", "ids", "codes", "query_rows", "query_ids", "query_codes"],
                    )
                    number += 1

    return map_batches(rows, run, schema)


def _best_of_tiles(k: int):
    """Score each joined pair of blocks and keep the best ``k`` candidates of every query in a task.

    Lists wait until there are ``ROWS_KEPT`` rows, so memory is limited however many queries a task meets.
    """

    def run(batches: Batches) -> Batches:
        kept, count = [], 0
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            codes = _matrix(row["codes"], len(ids), row["dim"])
            for part in row["queries"]:
                query_ids = np.frombuffer(part["query_ids"], np.int64)
                query_rows = np.frombuffer(part["query_rows"], np.int64)
                asked = _matrix(part["query_codes"], len(query_ids), row["dim"])
                own = query_rows if part["block"] == row["block"] else None
                scores = _scores(asked, codes)
                query, found = _select(scores, ids, own, k)
                columns = (
                    np.full(len(query), part["block"]), query_rows[query], query_ids[query],
                    np.full(len(query), row["block"]), found, ids[found], scores[query, found].astype(np.int64),
                )
                kept.append(np.stack(columns))
                count += len(query)
                if count >= ROWS_KEPT:
                    best = _merge(kept, k)
                    kept, count = [best], best.shape[1]
                    if count > ROWS_KEPT // 2:
                        yield _partial(best)
                        kept, count = [], 0
        if kept:
            yield _partial(_merge(kept, k))

    return run


def _merge(lists: list[np.ndarray], k: int) -> np.ndarray:
    """The best ``k`` columns of every query; the rows of each matrix are those of ``_PARTIAL``."""
    found = np.concatenate(lists, axis=1)
    query_block, query_row, _, block, row, ids, scores = found
    found = found[:, np.lexsort((row, block, ids, -scores, query_row, query_block))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(np.append(starts, found.shape[1])))
    return found[:, place < k]


def _partial(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in found], _PARTIAL.names)


def _smallest_type(codes: np.ndarray) -> np.ndarray:
    """Whole numbers in 2 or 4 bytes if they fit, else as doubles."""
    largest = np.abs(codes).max(initial=0)
    return codes.astype(np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.float64)


def _matrix(raw: bytes, rows: int, dim: int) -> np.ndarray:
    kind = {2: np.int16, 4: np.int32, 8: np.float64}[len(raw) // (rows * dim)]
    return np.frombuffer(raw, kind).reshape(rows, dim).astype(np.float64)


def _scores(queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Inner products: by floating point where that is exact, else by unbounded integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(codes).max(initial=0)) * codes.shape[1]
    if largest < EXACT:
        return queries @ codes.T
    whole = np.frompyfunc(int, 1, 1)
    limit = np.iinfo(np.int64).max
    return np.clip(whole(queries) @ whole(codes).T, -limit, limit).astype(np.int64)


def _select(scores: np.ndarray, ids: np.ndarray, own: np.ndarray | None, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, row) of the best ``k`` per query; ties go to smaller ids."""
    count, width = scores.shape
    usable = np.ones(scores.shape, bool)
    if own is not None:
        usable[np.arange(count), own] = False
    if width > k + 1:
        # With a query's own row set aside, its k-th best is among the k + 1 highest scores.
        cut = np.partition(scores, width - k - 1, axis=1)[:, width - k - 1]
        usable &= scores >= cut[:, None]
    query, row = np.nonzero(usable)
    order = np.lexsort((row, ids[row], -scores[query, row], query))
    query, row = query[order], row[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k]
