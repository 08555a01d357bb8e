"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers.  For each dimension the index lists the vectors
by value, so those that add the most to a query's score come first.  A query
reads these posting segments by falling impact over all dimensions at once and
adds up partial scores.  What a vector may still gain is bounded by the current
impact.  Reading stops once that bound proves that only few vectors can be
among the best, and those are scored again exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.neighbours import top_ranks, usable
from caselens.sources.tables import read_table

#: Vectors in an index and queries that read it in one go.
BLOCK, QUERIES = 32_768, 1024
#: Steps by which the impact falls, and possible members that end the reading.
LEVELS, FEW = 5, 64
#: A running total holds the score below this bit and the postings read above it.
READ = 44


class ImpactIndex:
    """Posting lists of a block of whole-number vectors, one per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best, ties included.

        Impacts count from the least that a dimension adds to any vector, so
        none is negative and a partial score never exceeds the full one.
        """
        n = len(self.ids)
        if n <= max(k, FEW):
            return np.arange(n)
        lists = []
        for d in np.flatnonzero(query):
            # Rising impact: where the query is negative, the list runs backwards.
            turn = slice(None, None, 1 if query[d] > 0 else -1)
            impact = self.values[d, turn] * query[d]
            lists.append((self.order[d, turn], impact - impact[0]))
        highest = max((int(impact[-1]) for _, impact in lists), default=0)
        if highest * len(lists) >= 1 << READ:
            return np.arange(n)
        total = np.zeros(n, np.int64)
        ends = [n] * len(lists)
        for level in range(LEVELS - 1, -1, -1):
            limit = highest * level // LEVELS
            for j, (rows, impact) in enumerate(lists):
                start = int(np.searchsorted(impact[:ends[j]], limit, side="right"))
                total[rows[start:ends[j]]] += impact[start:ends[j]] + (1 << READ)
                ends[j] = start
            score, unread = total & (1 << READ) - 1, len(lists) - (total >> READ)
            # Each unread posting adds the current limit at most.
            members = np.flatnonzero(score + unread * limit >= np.partition(score, n - k)[n - k])
            if len(members) <= FEW:
                break
        return members

    def search(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ids other than ``own`` with their exact scores."""
        rows = self.possible(query, k + int((self.ids == own).sum()))
        rows = rows[self.ids[rows] != own]
        score = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -score))[:k]
        return [(self.ids[rows][i], score[i]) for i in best]


def best_products(vectors: DataFrame, queries: Column, key: str = "vec_id",
                  vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank``,
    ``vec_id`` and ``score``.

    Components become ``floor(scale * x)``.  ``queries`` selects the query rows;
    each is compared with every row but those of its own key.  Null vectors,
    those with null or non-finite components and rows without a key take no part, and vectors of
    different length are not compared.  Repeated rows count once.  Ties go to
    the smaller key.

    Rows and queries are dealt into a grid of bounded cells, and each cell
    indexes its rows once for all its queries.
    """
    kind = dict(vectors.dtypes)[key]
    good = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).alias("vec_id"), F.coalesce(queries, F.lit(False)).alias("asked"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        F.size(vector).alias("size")).dropDuplicates(["vec_id", "vector"])
    count = good.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
    down, across = count.rows // BLOCK + 1, count.asked // QUERIES + 1
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = good.select("vec_id", "vector", "size", place(down).alias("y"), every(across).alias("x"))
    asked = good.where("asked").select(
        "vec_id", "vector", "size", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(across)).cast("int").alias("x"),
        every(down).alias("y"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            index = ImpactIndex(rows["vec_id"].to_numpy(), np.array(rows["vector"].tolist(), np.int64))
            for query, weights in zip(queries["vec_id"], queries["vector"]):
                out += [(query, *hit) for hit in index.search(np.asarray(weights, np.int64), query, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cell = ["size", "y", "x"]
    found = asked.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInPandas(
        search, f"query_id {kind}, vec_id {kind}, score long")
    return top_ranks(found, k)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector."""
    return best_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
