"""Approximate nearest neighbours by low-dimensional Gaussian projections.

Vectors are dealt into blocks.  A block's vectors are projected to eight
dimensions and indexed by a kd-tree.  For a query the leaves are visited in the
order of their distance in the projection, and the vectors in them are verified
by exact distance.  The squared projected distance of a vector at distance ``d``
is ``d * d`` times a chi-square variable of eight degrees, which tells how likely
the vectors not yet visited hold a nearer one; the search ends when that is less
than ``1 - CONFIDENCE``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import grouped, keep
from paddock.llm.vectors import matrix, projections, usable

DIMENSIONS = 8      # even, for the closed form of the chi-square distribution
LEAF_ROWS = 64
CONFIDENCE = 0.98
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
SEED = 43


def chi_square_quantile(share: float, degrees: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over the projections of a block of vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.directions = projections(SEED, rows.shape[1], DIMENSIONS)
        points = rows @ self.directions
        leaves, open_ = [], [np.arange(len(rows))]
        while open_:
            part = open_.pop()
            if len(part) <= LEAF_ROWS:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[np.argpartition(points[part, axis], len(part) // 2)]
            open_ += [part[:len(part) // 2], part[len(part) // 2:]]
        order = np.concatenate(leaves)
        self.ids, self.rows = ids[order], rows[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.starts = self.ends - [len(x) for x in leaves]
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, query: np.ndarray, itself: int, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        point = query @ self.directions
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gap = (gap * gap).sum(axis=1)
        order = np.argsort(gap)
        ids, squares = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 4
        while done < len(order) and (len(ids) < k or gap[order[done]] < limit * squares[-1]):
            visit = np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in order[done:done + step]])
            visit = visit[self.ids[visit] != itself]
            away = self.rows[visit] - query
            ids = np.concatenate([ids, self.ids[visit]])
            squares = np.concatenate([squares, (away * away).sum(axis=1)])
            best = np.lexsort((ids, squares))[:k]
            ids, squares = ids[best], squares[best]
            done, step = done + step, step * 2
        return ids, np.sqrt(squares)


def _search(k: int, confidence: float):
    limit = chi_square_quantile(confidence)

    def work(table: pa.Table) -> pa.RecordBatch | None:
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        if asks.all() or not asks.any():
            return None
        ids = table.column("vec_id").to_numpy()
        rows = matrix(table.column("vector"))
        tree = ProjectedTree(ids[~asks], rows[~asks])
        found = [(query, *tree.search(row, query, k, limit)) for query, row in zip(ids[asks], rows[asks])]
        return pa.record_batch({"query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]),
                                "vec_id": np.concatenate([x[1] for x in found]),
                                "score": np.concatenate([x[2] for x in found])})
    return work


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by Euclidean distance.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; other columns serve
    ``is_query`` only.  Vectors that are null, empty, zero or hold null or
    non-finite components or have no id take no part, and a query meets vectors of its own
    length.  Returns ``query_id, rank, vec_id, score``, nearest first, ties to the
    smaller ``vec_id``; fewer rows where there are fewer candidates.  Of equal
    vectors only the ``k + 1`` smallest ids can be among the nearest; the others
    are left out of the index without changing the result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = keep(rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("length", F.size("vector")))
    equal = Window.partitionBy(F.xxhash64("vector"), F.hash("vector")).orderBy("vec_id")
    index = keep(rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
                 .select("vec_id", "vector", "length"))
    queries = rows.where("query")
    blocks, query_blocks = -(-index.count() // BLOCK_ROWS), -(-queries.count() // QUERY_ROWS)
    task = F.xxhash64("length", "block", "query_block").alias("task")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    stored = index.withColumn("block", deal(blocks)).withColumn("query_block", numbers(query_blocks))
    asked = queries.withColumn("query_block", deal(query_blocks)).withColumn("block", numbers(blocks))
    both = (stored.select("vec_id", "vector", F.lit(False).alias("asks"), task)
            .unionByName(asked.select("vec_id", "vector", F.lit(True).alias("asks"), task)))
    found = grouped(both, "task", _search(k, confidence), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
