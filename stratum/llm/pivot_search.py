"""Exact search for the highest inner products, with distances to pivots as bounds.

Distances from every vector to a fixed set of pivots are computed once. By the triangle
inequality, the distance between a query and a candidate is at least the largest
difference of their distances to any pivot, and a least distance gives a highest possible
inner product. Candidates are evaluated in the order of that bound, until it falls below
the worst of the best ones found so far.

Vectors travel in blocks; each task compares blocks of queries with blocks of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, taken from the vectors with the smallest hash of their id.
PIVOTS = 24
QUERY_BLOCK, CANDIDATE_BLOCK = 256, 4096
#: Candidate blocks that a task compares a query block with; what the first ones give prunes the next.
BLOCKS_PER_TASK = 16
#: Candidates of one query evaluated before its bound is looked at again.
_STEP = 512
_BLOCKS = "ids binary, vectors binary, distances binary"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with components floor(scale * x); vectors with a NULL, NaN or infinite one are left out."""
    x = F.col(vector_col)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = vectors.where(x.isNotNull() & ~odd & F.col(id_col).isNotNull())
    return whole.select(F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have ``id`` and ``vector``, an array of whole numbers as doubles. A row with the
    query's own id is no candidate. Equal scores go to the smaller id. Shorter vectors count as
    ending in zeros. Scores are exact while they stay below 2**53.
    """
    width, n = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    pivots = np.array([[*r["vector"], *[0.0] * (width - len(r["vector"]))] for r in sample]).reshape(len(sample), width)

    def blocks(rows: DataFrame, count: int, size: int, per_task: int) -> DataFrame:
        parts = rows.repartition(1 + count // (size * per_task))
        return parts.mapInArrow(lambda b: _blocks(b, pivots, size), _BLOCKS).checkpoint()

    left = blocks(queries, queries.count(), QUERY_BLOCK, 1).toDF("q_ids", "q_vectors", "q_distances")
    # Every query is compared with every vector, one block with another.
    found = left.crossJoin(blocks(vectors, n, CANDIDATE_BLOCK, BLOCKS_PER_TASK)).mapInArrow(
        lambda b: _search(b, len(pivots), width, k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            lists = part.column("vector")
            length = np.diff(lists.offsets.to_numpy())
            matrix = np.zeros((part.num_rows, pivots.shape[1]))
            matrix[np.arange(pivots.shape[1]) < length[:, None]] = lists.flatten().to_numpy()
            square = (matrix**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * matrix @ pivots.T
            cells = part.column("id").to_numpy().astype("<i8"), matrix.astype("<f8"), np.sqrt(np.maximum(square, 0)).astype("<f8")
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in cells], names=["ids", "vectors", "distances"])


def _unpack(row: dict, prefix: str, width: int, n_pivots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.frombuffer(row[prefix + "ids"], "<i8"),
        np.frombuffer(row[prefix + "vectors"], "<f8").reshape(-1, width),
        np.frombuffer(row[prefix + "distances"], "<f8").reshape(-1, n_pivots),
    )


def _search(batches: Iterator[pa.RecordBatch], n_pivots: int, width: int, k: int) -> Iterator[pa.RecordBatch]:
    current, best = None, None
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            if row["q_ids"] != current:
                if best:
                    yield best.rows()
                current = row["q_ids"]
                best = _Best(*_unpack(row, "q_", width, n_pivots), k)
            best.compare(*_unpack(row, "", width, n_pivots))
    if best:
        yield best.rows()


class _Best:
    """The best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, k: int):
        self.ids, self.vectors, self.distances, self.k = ids, vectors, distances, k
        self.found = [np.zeros(0, np.int64)] * len(ids)
        self.scores = [np.zeros(0)] * len(ids)

    def compare(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        apart = np.zeros((len(self.ids), len(ids)))
        for mine, theirs in zip(self.distances.T, distances.T):
            np.maximum(apart, np.abs(mine[:, None] - theirs), out=apart)
        squares = (self.vectors**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        # A little above the bound, for what rounding may have taken from it.
        bounds = (squares - apart**2) / 2 + 1e-9 * squares + 1e-6
        for q, bound in enumerate(bounds):
            order = np.flatnonzero((bound >= self._least(q)) & (ids != self.ids[q]))
            order = order[np.argsort(-bound[order])]
            for at in range(0, len(order), _STEP):
                if bound[order[at]] < self._least(q):
                    break
                some = order[at : at + _STEP]
                self._add(q, ids[some], vectors[some] @ self.vectors[q])

    def _least(self, q: int) -> float:
        return self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf

    def _add(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self._least(q)
        ids, scores = np.concatenate((self.found[q], ids[good])), np.concatenate((self.scores[q], scores[good]))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[q], self.scores[q] = ids[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        queries = np.repeat(self.ids, [len(x) for x in self.found])
        columns = [queries, np.concatenate(self.found), np.concatenate(self.scores).astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query_id", "vec_id", "score"])
