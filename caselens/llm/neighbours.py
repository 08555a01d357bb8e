"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again by a random direction, so near
vectors tend to share a leaf.  A query walks all trees through one priority
queue, ordered by how far it lies on the wrong side of the splits, and so
visits the most promising leaves of the whole forest first.  The vectors of
these leaves are then ranked by their exact cosine.

The splits are fitted on a bounded sample of vectors, every vector is indexed.
How far the queue is followed is calibrated on the sample as well: up to the
penalty that reaches ``recall`` of the sample's own nearest neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.llm.common import stored
from caselens.sources.tables import read_table

#: Vectors aimed at in a leaf, and vectors and queries compared in one go.
LEAF, BLOCK, QUERIES = 1000, 4096, 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def top_ranks(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query with their ``rank``: highest score, then
    smallest id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class Forest:
    """Complete binary trees; node ``i`` has the children ``2i+1`` and ``2i+2``."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, recall: float, k: int,
                 seed: int = 5):
        random = np.random.default_rng(seed)
        self.inner = 2 ** depth - 1
        self.directions = random.normal(size=(trees, self.inner, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.splits = np.zeros((trees, self.inner))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for i in range(self.inner):
                here = sample[node == i] @ self.directions[tree, i]
                self.splits[tree, i] = np.median(here) if len(here) else 0.0
                node[node == i] = 2 * i + 1 + (here > self.splits[tree, i])
        self.reach = self._calibrate(sample, recall, k)

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector lies beyond each split: (vector, tree, node)."""
        return np.einsum("nd,tid->nti", vectors, self.directions, optimize=True) - self.splits

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        sides = self.sides(vectors)
        n, trees = sides.shape[:2]
        node = np.zeros((n, trees), np.int64)
        rows, columns = np.arange(n)[:, None], np.arange(trees)
        while (node < self.inner).any():
            node = 2 * node + 1 + (sides[rows, columns, node] > 0)
        return node - self.inner

    def walk(self, sides: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Penalty, tree and leaf, the most promising first, of one query."""
        queue = [(0.0, tree, 0) for tree in range(len(sides))]
        while queue:
            penalty, tree, node = heapq.heappop(queue)
            while node < self.inner:
                side = sides[tree, node]
                heapq.heappush(queue, (penalty + side * side, tree, 2 * node + 1 + (side <= 0)))
                node = 2 * node + 1 + (side > 0)
            yield penalty, tree, node - self.inner

    def _calibrate(self, sample: np.ndarray, recall: float, k: int, queries: int = 200) -> float:
        if not self.inner:
            return 0.0
        asked = sample[:queries]
        near = asked @ sample.T
        near[np.arange(len(asked)), np.arange(len(asked))] = -2
        best = np.argsort(-near, axis=1)[:, :k]
        leaves, penalties = self.leaves(sample), []
        for sides, own in zip(self.sides(asked), best):
            cost = {(tree, leaf): penalty for penalty, tree, leaf in self.walk(sides)}
            penalties += [min(cost[tree, leaf] for tree, leaf in enumerate(leaves[i])) for i in own]
        return float(np.quantile(penalties, recall))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1)


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = _matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, queries: Column, key: str = "vec_id",
                       vector: str = "embedding", k: int = 5, trees: int = 4,
                       recall: float = 0.97, sample: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine: ``query_id``,
    ``rank``, ``vec_id`` and ``score``.

    ``queries`` selects the query rows; each is compared with every row but
    those of its own key.  Null and zero vectors, those with null or non-finite
    components and rows without a key take no part; vectors of different length
    are not compared, and each length has a forest of its own.  Repeated rows
    count once.  Ties go to the smaller key.
    """
    good = vectors.where(F.col(key).isNotNull() & usable(F.col(vector)) & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asked"))
    kind = dict(vectors.dtypes)[key]
    found = good.sparkSession.createDataFrame([], f"query_id {kind}, vec_id {kind}, score double")
    for row in good.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect():
        found = found.unionAll(_candidates(
            good.where(F.size("vector") == row["size"]), row["count"], k, trees, recall, sample))
    return top_ranks(found.dropDuplicates(["query_id", "vec_id"]), k)


def _candidates(good: DataFrame, count: int, k: int, trees: int, recall: float, sample: int) -> DataFrame:
    """The best rows of every leaf that a query visits, with their cosine."""
    fitted = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    # The sample bounds the depth, and with it what is sent to the tasks.
    depth = max(0, min(ceil(log2(count / LEAF)), int(log2(len(fitted) / 8))))
    forest = Forest(_unit(fitted["vector"]), trees, depth, recall, k)
    id_type = dict(good.dtypes)["vec_id"]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            leaves = forest.leaves(_unit(rows["vector"]))
            for tree in range(trees):
                yield rows[["vec_id", "vector"]].assign(leaf=leaves[:, tree] * trees + tree)

    indexed = stored(good.mapInPandas(index, f"vec_id {id_type}, vector array<double>, leaf int"),
                     "neighbours")
    # One row per leaf; a leaf of many equal vectors is dealt over several tasks.
    counts = {r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            visited = []
            for row, sides in enumerate(forest.sides(_unit(rows["vector"]))):
                seen = 0
                for penalty, tree, leaf in forest.walk(sides):
                    if penalty > forest.reach and seen > k * trees:
                        break
                    here = counts.get(leaf * trees + tree, 0)
                    seen += here
                    visited += [(row, leaf * trees + tree, block) for block in range(ceil(here / BLOCK))]
            found = np.array(visited, np.int64).reshape(-1, 3)
            yield rows[["vec_id", "vector"]].iloc[found[:, 0]].assign(
                leaf=found[:, 1], block=found[:, 2])

    asked = stored(good.where("asked").select("vec_id", "vector").mapInPandas(
        visit, f"vec_id {id_type}, vector array<double>, leaf int, block int"), "neighbours")
    visits = {r.leaf: r["count"] for r in asked.where("block = 0").groupBy("leaf").count().collect()}
    # The queries of a leaf are dealt as well; its rows go to each part of them.
    per_leaf = lambda sizes, most: F.create_map(*[F.lit(x) for leaf in counts for x in (
        leaf, max(1, ceil(sizes.get(leaf, 0) / most)))])
    part = lambda seed, sizes, most: F.pmod(
        F.xxhash64("vec_id", F.lit(seed)), F.element_at(per_leaf(sizes, most), F.col("leaf"))).cast("int")
    asked = asked.withColumn("part", part(1, visits, QUERIES))
    dealt = indexed.withColumns({
        "block": part(0, counts, BLOCK),
        "part": F.explode(F.sequence(F.lit(0), F.element_at(per_leaf(visits, QUERIES), F.col("leaf")) - 1))})

    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            scaled = _unit(rows["vector"])
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            asked, units = _matrix(queries["vector"]), _unit(queries["vector"])
            for query, plain, unit in zip(queries["vec_id"], asked, units):
                rough = scaled @ unit
                rough[ids == query] = -2
                last = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
                near = np.flatnonzero(rough >= max(last - 1e-9, -1.5))
                # The exact cosine, summed in the same way for every row.
                score = (vectors[near] * plain).sum(axis=1) / (lengths[near] * np.sqrt((plain * plain).sum()))
                best = np.lexsort((ids[near], -score))[:k]
                out += [(query, ids[near][i], score[i]) for i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    cell = ["leaf", "block", "part"]
    return asked.groupBy(*cell).cogroup(dealt.groupBy(*cell)).applyInPandas(
        rank, f"query_id {id_type}, vec_id {id_type}, score double")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
