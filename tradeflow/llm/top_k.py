"""Exact top-k search by inner product without random access.

Candidates are split into blocks.  In a block every dimension has a list of the
candidates sorted by their value.  A query reads its lists in step from the end
that adds most, and keeps for every candidate the sum of what it has seen.  What
is unseen lies between the list's worst value and the value just read, which
bounds each score from both sides.  Reading stops when few enough candidates can
still reach the k-th best lower bound; their scores are then resolved exactly.

Queries read to the same depths, so one matrix product per depth gives the bounds
of all queries that are still reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 8192
# Queries whose bounds a task holds at once.
QUERIES_AT_ONCE = 256
# Parts of the lists after which a query may stop reading.
DEPTHS = (0.25, 0.5, 1)


class SortedLists:
    """One block of candidates, with its sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, lists, axis=0)
        self.places = np.argsort(lists, axis=0)

    def bounds(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest value that each component can have after the first
        ``depth`` entries of its list: read from the top in the left half of the
        columns, for positive weights, and from the bottom in the right half."""
        from_top, from_bottom = self.places >= len(self.ids) - depth, self.places < depth
        known = lambda top, bottom: np.hstack([np.where(from_top, self.vectors, top), np.where(from_bottom, self.vectors, bottom)])
        least, most = self.values[0], self.values[-1]
        return known(least, self.values[depth - 1]), known(self.values[-depth], most)

    def top(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its place, and ids and scores of the k best candidates
        other than its own id; ties go to the smaller id."""
        n = len(self.ids)
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        reading = np.arange(len(queries))
        for depth in sorted({max(1, int(n * part)) for part in DEPTHS}):
            low, high = self.bounds(depth)
            going_on = []
            for begin in range(0, len(reading), QUERIES_AT_ONCE):
                asked = reading[begin:begin + QUERIES_AT_ONCE]
                # With a negative weight the largest value gives the lowest score.
                half = queries.shape[1]
                worst = np.hstack([low[:, :half], high[:, half:]])
                best = np.hstack([high[:, :half], low[:, half:]])
                own = own_ids[asked, None] == self.ids
                lower = np.where(own, -np.inf, weights[asked] @ worst.T)
                kth = np.partition(lower, -min(k, n), axis=1)[:, -min(k, n), None]
                alive = (weights[asked] @ best.T >= kth) & ~own
                done = (alive.sum(axis=1) <= 4 * k) | (depth == n)
                going_on.append(asked[~done])
                for place, rows in zip(asked[done], alive[done]):
                    left = np.flatnonzero(rows)
                    scores = self.vectors[left] @ queries[place]
                    first = np.lexsort((self.ids[left], -scores))[:k]
                    yield place, self.ids[left][first], scores[first]
            reading = np.concatenate(going_on) if going_on else reading[:0]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each row of ``vectors`` (vec_id and an array of whole numbers as
    doubles) that ``is_query`` picks, the ``k`` other rows with the highest inner
    product: ``query_id, rank, vec_id, score``.

    Ties go to the smaller vec_id.  With fewer than ``k`` other rows all are
    given.  Vectors of different length are compared over the shorter one's
    dimensions.  A query's repeated rows count once, a candidate's each.  Sums are
    exact below 2**53.  Blocks of queries meet blocks of candidates, so no task
    holds more than one block of each.
    """
    block = lambda rows, count: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // rows)))).cast("int")
    queries = vectors.where(is_query).dropDuplicates(["vec_id"])
    n_queries, n = queries.count(), vectors.count()
    query_blocks = max(1, -(-n_queries // QUERY_ROWS))
    candidates = vectors.select("vec_id", "vector", block(BLOCK_ROWS, n).alias("rows_block"),
                                F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                           block(QUERY_ROWS, n_queries).alias("query_block"),
                           F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-n // BLOCK_ROWS)) - 1))).alias("rows_block"))

    def matrix(rows: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(rows), width))
        for i, v in enumerate(rows):
            out[i, :len(v)] = v
        return out

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            width = max(map(len, [*asked["query"], *rows["vector"]]))
            lists = SortedLists(rows["vec_id"].to_numpy(), matrix(rows["vector"], width))
            query_ids = asked["query_id"].to_numpy()
            for place, ids, scores in lists.top(matrix(asked["query"], width), query_ids, k):
                found.append((np.full(len(ids), query_ids[place]), ids, scores.astype(np.int64)))
        columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["query_block", "rows_block"]
    best = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(rows: DataFrame, vector: str, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.
    Vectors that are null or hold a null or non-finite component are left out."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (rows.where(F.col(vector).isNotNull() & F.forall(vector, fine))
            .select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
