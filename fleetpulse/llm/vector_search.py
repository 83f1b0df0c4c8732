"""Exact nearest vectors by distributed histogram selection.

All scores between queries and vectors are computed, but never gathered. Each pass counts, per query,
how many scores fall into each bin of a range; the bin with the k-th best becomes the next range, until
the k-th best score is known exactly. A last pass keeps the vectors that reach it, and ties go to the
smaller id. Queries and vectors meet block by block, so a pass shuffles blocks and small counts only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.common import materialize

QUERY_BLOCK, VECTOR_BLOCK = 2048, 4096
ROWS = 256  # queries scored at once, which bounds a task's memory
BINS = 2048
# Whole numbers below are exact as floats and as doubles.
_FLOAT, _DOUBLE = 1 << 24, 1 << 53


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Rows with a null id or
    vector, or a null component, take no part; missing trailing components count as 0. A query is not
    compared with vectors of its own id. Repeated ids count each. With fewer than ``k`` vectors all are
    returned; an empty table gives an empty result.
    """
    (queries, n_queries, a), (vectors, n_vectors, b) = _blocks(queries, QUERY_BLOCK), _blocks(vectors, VECTOR_BLOCK)
    limit = int(a * b * (1 + 1e-9)) + 1
    queries = queries.withColumnRenamed("rows", "queries").withColumnRenamed("block", "q")
    queries = queries.withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1))))
    vectors = vectors.withColumnRenamed("block", "v").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    # Copies of the blocks are many times the table that the planner sees, so neither side may be broadcast.
    pairs = queries.hint("merge").join(vectors.hint("merge"), ["q", "v"])
    # The k-th best score of a query lies from its low to low + width - 1; fewer than k are above.
    width = BINS ** max(1, math.ceil(math.log(2 * limit + 1, BINS)))
    lows = None
    while width > 1:
        step = width // BINS
        counts = _over(pairs, lows).mapInArrow(_each(_count, k, -limit, step), "q int, place int, low long, bin long, n long")
        counts = counts.groupBy("q", "place", "low", "bin").agg(F.sum("n").alias("n"))
        reached = F.sum("n").over(Window.partitionBy("q", "place").orderBy(F.desc("bin"))) >= k
        # The bin of the k-th best, or the lowest one if there are fewer.
        found = counts.withColumn("reached", reached).groupBy("q", "place", "low").agg(
            F.coalesce(F.max(F.when(F.col("reached"), F.col("bin"))), F.min("bin")).alias("bin")
        )
        lows = materialize(found.select("q", "place", (F.col("low") + F.col("bin") * step).alias("low")))
        width = step
    best = _over(pairs, lows).mapInArrow(
        _each(_reaching, k, -limit, 1), "q int, place int, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("q", "place").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return best.select("query_id", rank, "vec_id", "score").filter(F.col("rank") <= k)


def _blocks(table: DataFrame, size: int) -> tuple[DataFrame, int, float]:
    """Rows of (block, rows) with about ``size`` vectors each, their number, and the largest norm."""
    whole = table.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    whole = whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, largest = whole.agg(F.count("*"), F.max(norm)).first()
    n = max(1, -(-count // size))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias("block")
    rows = whole.groupBy(block).agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))
    return rows, n, largest or 0.0


def _over(pairs: DataFrame, lows: DataFrame | None) -> DataFrame:
    """Pairs of blocks with the known lower bounds of their queries."""
    if lows is None:
        return pairs.withColumn("lows", F.lit(None).cast("array<struct<place:int,low:bigint>>"))
    return pairs.join(lows.groupBy("q").agg(F.collect_list(F.struct("place", "low")).alias("lows")), "q")


def _matrix(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    values = rows.values
    lists = values.field("vector")
    sizes, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    matrix = np.zeros((len(values), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = flat
    return values.field("vec_id").to_numpy(), matrix


def _each(score: Callable, k: int, low: int, step: int) -> Callable:
    """Runs ``score`` on the scores of each pair of blocks."""
    number = np.float32 if abs(low) < _FLOAT else np.float64 if abs(low) < _DOUBLE else np.int64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (query_ids, a), (ids, b) = _matrix(batch["queries"][i]), _matrix(batch["rows"][i])
                width = min(a.shape[1], b.shape[1])
                order = np.argsort(ids, kind="stable")
                a, b, ids = a[:, :width].astype(number), b[order, :width].astype(number).T, ids[order]
                lows, bounds = np.full(len(a), low), batch["lows"][i].values
                if bounds is not None:
                    lows[bounds.field("place").to_numpy()] = bounds.field("low").to_numpy()
                for start in range(0, len(a), ROWS):
                    part = slice(start, start + ROWS)
                    found = _candidates(a[part] @ b, query_ids[part], ids, lows[part], k)
                    yield score(batch["q"][i].as_py(), start, query_ids, ids, *found, lows, step, k)

    return run


def _candidates(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, lows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, column and score of all that reach their query's bound and may be among the ``k`` best of the block."""
    bound = lows
    if scores.shape[1] > 16 * k:
        # The k-th best of some other vectors is a lower bound of the k-th best of all.
        some = np.where(query_ids[:, None] != ids[: 16 * k], scores[:, : 16 * k], lows[:, None])
        bound = np.maximum(lows, np.partition(some, -k, axis=1)[:, -k].astype(np.int64))
    row, column = np.nonzero(scores >= bound.astype(scores.dtype)[:, None])
    other = query_ids[row] != ids[column]
    row, column = row[other], column[other]
    return row, column, scores[row, column].astype(np.int64)


def _count(q, start, query_ids, ids, row, column, scores, lows, step, k) -> pa.RecordBatch:
    """Scores per query and bin, from the top down to the block's own k-th best; the top bin takes all above."""
    bins = np.minimum((scores - lows[start + row]) // step, BINS)
    counts = np.bincount(row * (BINS + 1) + bins, minlength=ROWS * (BINS + 1)).reshape(ROWS, -1)
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    row, found = np.nonzero((counts > 0) & (above < k))
    return pa.record_batch({
        "q": pa.array([q] * len(row), pa.int32()), "place": (start + row).astype(np.int32), "low": lows[start + row],
        "bin": found, "n": counts[row, found],
    })


def _reaching(q, start, query_ids, ids, row, column, scores, lows, step, k) -> pa.RecordBatch:
    """The vectors that reach their query's bound, at most k from one block."""
    order = np.lexsort((column, -scores, row))
    row, column, scores = row[order], column[order], scores[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = start + row[best], column[best]
    return pa.record_batch({
        "q": pa.array([q] * len(row), pa.int32()), "place": row.astype(np.int32), "query_id": query_ids[row],
        "vec_id": ids[column], "score": scores[best],
    })
