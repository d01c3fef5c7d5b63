"""Approximate nearest neighbours by counting collisions in single projections.

Every task projects its vectors on ``PROJECTIONS`` random lines and keeps each line's values
sorted. Around a query's own value a window is opened on every line. A vector that lies in
the windows of at least ``COLLISIONS`` lines is verified by its exact distance. The windows
widen (virtual rehashing) until they are as wide as the distance of the k-th best vector so
far: a nearer vector then collides in two thirds of the lines on average, and is missed about
once in a hundred times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import kept

PROJECTIONS = 32
COLLISIONS = 15
WIDEN = 1.5
QUERIES_A_PASS = 4096
ROWS = 20_000


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part: finite, not zero, and of the most common length."""
    rows = vectors.select("vec_id", F.col(column).cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Best:
    """The k nearest vectors of each query so far, ties by the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.far, self.ids = np.full((queries, k), np.inf), np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, q: int, distances: np.ndarray, ids: np.ndarray) -> None:
        far, ids = np.concatenate((self.far[q], distances)), np.concatenate((self.ids[q], ids))
        order = np.lexsort((ids, far))[:self.far.shape[1]]
        self.far[q], self.ids[q] = far[order], ids[order]


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    lines = np.random.default_rng(5).standard_normal((vectors.shape[1], PROJECTIONS))
    values, centres = vectors @ lines, queries @ lines
    order = np.argsort(values, 0, kind="stable")
    values = np.take_along_axis(values, order, 0)
    spread = max(float(np.median(values[-1] - values[0])), 1e-12)
    for q in range(len(queries)):
        reach = best.far[q, -1] if np.isfinite(best.far[q, -1]) else spread / 64
        seen = ids == query_ids[q]
        while True:
            hits = [order[np.searchsorted(values[:, j], c - reach):np.searchsorted(values[:, j], c + reach, "right"), j] for j, c in enumerate(centres[q])]
            count = np.bincount(np.concatenate(hits), minlength=len(ids))
            new = np.flatnonzero((count >= COLLISIONS) & ~seen)
            if len(new):
                seen[new] = True
                best.add(q, np.sqrt(((vectors[new] - queries[q]) ** 2).sum(1)), ids[new])
            if reach >= best.far[q, -1] or seen.all():
                break
            reach = min(reach * WIDEN, best.far[q, -1]) if np.isfinite(best.far[q, -1]) else reach * WIDEN


def nearest(vectors: DataFrame, is_query: Column, column: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each row with ``is_query``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1, ties by the smaller id), ``vec_id`` and ``score``, the exact
    distance in double precision. Vectors that are null, zero or of another than the most common
    length, and those with null or non-finite components, take no part. Queries go to all tasks,
    ``QUERIES_A_PASS`` at a time; each pass reads all vectors, and a task returns at most ``k`` rows a query.
    """
    spark = vectors.sparkSession
    rows = kept(usable(vectors, column))
    asked = rows.where(is_query)
    passes = max(1, -(-asked.count() // QUERIES_A_PASS))
    result = None
    for turn in range(passes):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).toArrow().combine_chunks()
        own = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), _matrix(part["vector"].combine_chunks()) if part.num_rows else np.empty((0, 0))))

        def search(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            query_ids, queries = own.value
            best = Best(len(queries), k)
            for batch in batches:
                for start in range(0, batch.num_rows if len(queries) else 0, ROWS):
                    piece = batch.slice(start, ROWS)
                    _search(piece["vec_id"].to_numpy(), _matrix(piece["vector"]), query_ids, queries, best)
            q, place = np.nonzero(np.isfinite(best.far))
            yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "vec_id": best.ids[q, place], "score": best.far[q, place]})

        found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
        result = found if result is None else result.unionByName(found)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
