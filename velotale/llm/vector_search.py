"""Exact top-k search by inner product with norm-bucketed retrieval.

Candidates are sorted by length (norm) and cut into buckets of similar length.
A query's k-th best score so far gives each bucket a local cosine threshold:
the cosine a vector of that bucket needs to still get in.  Above one the
bucket is skipped; otherwise the bucket is pruned either by length (only its
longer vectors can reach the score) or, for a high threshold, by coordinates
(a bound from the query's strongest coordinates and the length of the rest).
What remains is verified with full inner products.

Every search starts from a threshold found among the longest vectors of all,
so no task has to find its own first.

Queries are taken in blocks of fixed size.  Each block is compared with all
candidates where they lie, and only each bucket's best rows per query are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries compared with all candidates at once; the block is sent to every task.
BLOCK_QUERIES = 16_384

# Candidates of one bucket.
BUCKET_ROWS = 2_048

# Coordinates used for the bound, and the local threshold from which it pays.
FOCUS = 8
COORDINATE_THRESHOLD = 0.6

_BEST = "query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the vector as whole numbers, ``floor(scale * x)`` of each component taken as double.

    Rows whose vector is null, empty, or has a null or non-finite component are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


class QueryBlock:
    """A block of query vectors and each one's k best scores so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.ids, self.k = ids, k
        self.vectors = vectors.astype(np.float64)
        self.norms = np.maximum(np.sqrt((self.vectors**2).sum(axis=1)), 1e-9)
        self.focus = np.argsort(-np.abs(self.vectors), axis=1)[:, :FOCUS]
        strong = np.take_along_axis(self.vectors, self.focus, axis=1)
        self.rest = np.sqrt(np.maximum(self.norms**2 - (strong**2).sum(axis=1), 0.0))
        self.strong = np.zeros_like(self.vectors)
        np.put_along_axis(self.strong, self.focus, strong, axis=1)
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor.copy()

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best rows of one bucket per query (query position, vec_id, score); raises the queries' floors.

        A row that scores exactly a query's floor may still win by its smaller
        id, so only rows that must score less are pruned.
        """
        norms = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-norms, kind="stable")
        ids, vectors, norms = ids[order], vectors[order], norms[order]
        slack = 1e-6 * (1.0 + self.norms * norms[0])
        needed = (self.floor - slack) / self.norms  # the length a vector needs in the query's direction
        threshold = needed / max(norms[0], 1e-9)
        found = []
        for by_coordinates in (False, True):
            rows = np.flatnonzero((threshold <= 1.0) & ((threshold > COORDINATE_THRESHOLD) == by_coordinates))
            if len(rows):
                long_enough = int(np.searchsorted(-norms, -needed[rows].min(), side="right"))
                found += self._verify(rows, ids[:long_enough], vectors[:long_enough], norms[:long_enough], by_coordinates, slack)
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(part) for part in zip(*found))

    def _verify(self, rows, ids, vectors, norms, by_coordinates, slack):
        if not len(ids):
            return
        if by_coordinates:
            bound = self.strong[rows] @ vectors.T + self.rest[rows, None] * norms
            hopeful = bound >= (self.floor - slack)[rows, None]
            keep = hopeful.any(axis=0)
            ids, vectors = ids[keep], vectors[keep]
            if not len(ids):
                return
        # Whole numbers below 2**53 are exact in floating point.
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows, None] == ids] = -np.inf
        kept = min(self.k, len(ids))
        if kept < len(ids):
            least = np.partition(scores, len(ids) - kept, axis=1)[:, len(ids) - kept]
        else:
            least = np.full(len(rows), -np.inf)
        if kept == self.k:
            self.floor[rows] = np.maximum(self.floor[rows], least)
        q, c = np.nonzero((scores >= np.maximum(least, self.floor[rows])[:, None]) & (scores > -np.inf))
        # Ties may be many: of equal scores only the smallest ids can count.
        order = np.lexsort((ids[c], -scores[q, c], q))
        q, c = q[order], c[order]
        place = np.arange(len(q)) - np.searchsorted(q, q, side="left")
        q, c = q[place < self.k], c[place < self.k]
        yield rows[q], ids[c], scores[q, c].astype(np.int64)


def _matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product.

    ``vectors`` and ``queries`` hold ``vec_id`` and ``vector`` (whole numbers,
    equally many in every row); a query is no candidate of its own.  Returns
    ``query_id, rank, vec_id, score``, ranks from 1 and ties to the smaller
    ``vec_id``; all candidates when there are fewer than ``k``.  Only vectors
    with as many components as most queries take part.  Queries that share an
    id count once; rows that do are candidates of their own.
    """
    spark = vectors.sparkSession
    width = queries.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors, queries = (t.where(F.size("vector") == width).select("vec_id", "vector") for t in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    # Ranges of falling length; vectors of equal length are spread by their id.
    falling = (F.col("norm").desc(), F.col("vec_id"))
    measured = vectors.withColumn("norm", norm)
    buckets = measured.repartitionByRange(*falling).sortWithinPartitions(*falling).drop("norm")
    longest = measured.orderBy(*falling).limit(BUCKET_ROWS).select("vec_id", "vector").toArrow()
    n_blocks = -(-queries.count() // block_queries)
    if n_blocks > 1:
        buckets = buckets.persist()
    parts = []
    for block in range(n_blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block) if n_blocks > 1 else queries
        table = chosen.toArrow()
        if table.num_rows:
            ids = table["vec_id"].to_numpy()
            asked = _matrix(table["vector"].combine_chunks(), width)
            start = QueryBlock(ids, asked, k)
            start.search(longest["vec_id"].to_numpy(), _matrix(longest["vector"].combine_chunks(), width))
            shared = spark.sparkContext.broadcast((ids, asked, k, start.floor))
            parts.append(buckets.mapInArrow(_searcher(shared, width), _BEST))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, width: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = QueryBlock(*shared.value)
        query, vec, score = (np.zeros(0, np.int64) for _ in range(3))
        for batch in rows:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(start, BUCKET_ROWS)
                found = block.search(part.column(0).to_numpy(), _matrix(part.column(1), width))
                query, vec, score = (np.concatenate(pair) for pair in zip((query, vec, score), found))
                order = np.lexsort((vec, -score, query))
                query, vec, score = query[order], vec[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query, side="left") < block.k
                query, vec, score = query[best], vec[best], score[best]
        yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(vec), pa.array(score)], ["query_id", "vec_id", "score"])

    return batches
