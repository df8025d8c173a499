"""Exact search for the vectors with the highest inner products.

Every vector's distances to a few pivots are computed once.  By the triangle
inequality they tell how near a vector can be to a query at most, and with the
lengths of both how high their inner product can be at most.  Candidates are
evaluated in the order of this bound, until the bound falls below the scores
already found; what is left cannot be among the best.

Queries are held by all tasks, one block of a bounded size at a time, while the
candidates stream past them.  Each task passes on its best few for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.tables import saved

PIVOTS = 24
#: Bytes of queries that are sent to the tasks together.
BLOCK_BYTES = 16 << 20
#: Bounds that a task holds at once, for some candidates and all queries of a block.
BOUNDS_AT_ONCE = 4_000_000
#: Candidates of a query that are evaluated before its bound is looked at again; doubled each time.
FIRST_STEP = 32
#: Components of candidates that are gathered for one such step, at most.
STEP_COMPONENTS = 2_000_000

_NO_ID, _NO_SCORE = np.iinfo(np.int64).max, np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame, is_query: Column, *, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, is_query, size, vector array<long>`` with components times ``scale``, rounded down.

    Vectors that are null or empty, or hold a null or a component that isn't
    finite, are left out, as are those without an id.
    """
    numbers = F.col(vector_col)
    finite = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return vectors.where(F.col(id_col).isNotNull() & finite & (F.size(numbers) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(numbers).alias("size"),
        F.transform(numbers, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


class PivotTable:
    """Distances of vectors to pivots, and what they allow for inner products."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        vectors, pivots = vectors.astype(float), pivots.astype(float)
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        squared = self.squares[:, None] + np.einsum("ij,ij->i", pivots, pivots) - 2 * vectors @ pivots.T
        self.distances = np.sqrt(np.maximum(squared, 0))

    def highest_products(self, other: PivotTable) -> np.ndarray:
        """For each row of this and of the other table, a number that their inner product doesn't exceed."""
        apart = np.zeros((len(self.squares), len(other.squares)))
        for own, others in zip(self.distances.T, other.distances.T):
            np.maximum(apart, np.abs(own[:, None] - others), out=apart)
        both = self.squares[:, None] + other.squares
        # The last terms make up for the rounding of floating-point numbers.
        return (both - apart**2) / 2 + 1e-6 * both + 1


class BestMatches:
    """The ``k`` best candidates so far of each query, by score and then smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.vectors, self.pivots, self.k = ids, vectors, pivots, k
        self.table = PivotTable(vectors, pivots)
        self.found = np.full((len(ids), k), _NO_ID)
        self.scores = np.full((len(ids), k), _NO_SCORE)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        """Take candidates into account, those with the highest bounds first; returns how many were evaluated."""
        bounds = self.table.highest_products(PivotTable(vectors, self.pivots))
        bounds[self.ids[:, None] == ids] = -np.inf  # no vector is its own match
        order = np.argsort(-bounds, axis=1)
        active, start, step, evaluated = np.arange(len(self.ids)), 0, FIRST_STEP, 0
        while start < len(ids):
            highest = bounds[active, order[active, start]]
            active = active[(highest >= self.scores[active, -1]) & (highest > -np.inf)]
            if not len(active):
                break
            step = max(1, min(step, STEP_COMPONENTS // (len(active) * vectors.shape[1])))
            chosen = order[active, start:start + step]
            scores = np.einsum("nd,nkd->nk", self.vectors[active], vectors[chosen])
            allowed = bounds[active[:, None], chosen] > -np.inf
            self._keep(active, np.where(allowed, ids[chosen], _NO_ID), np.where(allowed, scores, _NO_SCORE))
            evaluated += chosen.size
            start, step = start + step, 2 * step
        return evaluated

    def _keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.hstack([self.found[rows], ids]), np.hstack([self.scores[rows], scores])
        best = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
        self.found[rows], self.scores[rows] = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)


def _block_matches(candidates: DataFrame, queries: pa.Table, pivots: np.ndarray, k: int) -> DataFrame:
    """Each task's best candidates for a block of queries: ``query_id, vec_id, score``."""
    size = pivots.shape[1]
    held = candidates.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks(), size), pivots)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(*held.value, k)
        rows = max(1, BOUNDS_AT_ONCE // len(best.ids))
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                best.add(batch.column("id").to_numpy(), _matrix(batch.column("vector"), size))
        query, place = np.nonzero(best.found != _NO_ID)
        yield pa.record_batch({
            "query_id": best.ids[query], "vec_id": best.found[query, place], "score": best.scores[query, place],
        })

    return candidates.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")


def highest_inner_products(
    vectors: DataFrame, is_query: Column, *, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    scale: int = 1024, n_pivots: int = PIVOTS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each row that ``is_query``, the ``k`` other rows with the highest inner products.

    Components are multiplied by ``scale`` and rounded down, so that scores are
    exact whole numbers (they must fit 64 bits).  Returns ``query_id, rank,
    vec_id, score``; equal scores go by the smaller id, and with fewer candidates
    there are fewer rows.  Vectors that are null, empty or not wholly finite take
    no part, nor do those without an id; vectors of different lengths are never
    compared.  If rows share an id, each is a candidate, but the id is searched
    for once, by the smallest vector, and never matches itself.  Other columns
    are left behind.
    """
    spark = vectors.sparkSession
    whole = saved(whole_vectors(vectors, is_query, id_col=id_col, vector_col=vector_col, scale=scale))
    queries = saved(whole.where("is_query").groupBy("size", "id").agg(F.min("vector").alias("vector")))
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for row in queries.groupBy("size").count().orderBy("size").collect():
        same_size = whole.where(F.col("size") == row["size"])
        drawn = same_size.orderBy(F.xxhash64("id"), "vector").limit(n_pivots).select("vector").toArrow()
        pivots = _matrix(drawn["vector"].combine_chunks(), row["size"])
        n_blocks = -(-row["count"] * row["size"] * 8 // block_bytes)
        for block in range(n_blocks):
            in_block = (F.col("size") == row["size"]) & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)
            held = queries.where(in_block).select("id", "vector").toArrow()
            if held.num_rows:
                found = found.unionByName(_block_matches(same_size, held, pivots, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
