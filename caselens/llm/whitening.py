"""Whitening of embeddings by an incremental eigendecomposition.

Each partition keeps the spectrum of its vectors' scatter and updates it by
centred rank-one terms: the new eigenvalues are the roots of the secular
equation, one between each two old ones.  A block of vectors is first squeezed
to as few rows as it has dimensions, so updates are few.  Spectra are combined
in the same way, sixteen at a time and level by level.  Their eigenvectors then
span the space of a Rayleigh-Ritz step over all vectors, which brings the
result to double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import stored
from caselens.sources.tables import read_table

#: How many partial results become one in a task.
FAN_IN = 16
#: Bytes of a block of vectors, at most.
BLOCK_BYTES = 64_000_000
EPS = np.finfo(float).eps
LONGEST = 2 ** 63 - 1


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each pole.

    ``poles`` ascend and differ, ``weights`` are positive.  Also returns
    ``poles[:, None] - roots`` without cancellation.  Each root is found as its
    distance from the nearer pole, by halving the range of possible doubles.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = poles + gaps / 2
    left = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) >= 0
    left[-1] = True
    origin = np.where(left, poles, np.append(poles[1:], 0))
    sign = np.where(left, 1.0, -1.0)
    apart = poles[:, None] - origin
    # Positive doubles are ordered like their bits.
    low = np.zeros(len(poles), np.int64)
    high = np.append(gaps[:-1] / 2, gaps[-1]).view(np.int64) + 1
    while (high - low > 1).any():
        half = low + (high - low) // 2
        with np.errstate(divide="ignore", over="ignore"):
            value = 1 + (weights[:, None] / (apart - sign * half.view(float))).sum(axis=0)
        below = sign * value < 0
        low, high = np.where(below, half, low), np.where(below, high, half)
    distance = sign * high.view(float)
    return origin + distance, apart - distance


@dataclass
class Spectrum:
    """Scatter of ``n`` vectors of whole numbers around their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray     # ascending
    vectors: np.ndarray    # in columns

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def update(self, term: np.ndarray) -> None:
        """Add ``term * term'`` to the scatter."""
        values, vectors, z = self.values, self.vectors, self.vectors.T @ term
        small = 8 * EPS * max(values[-1], z @ z)
        # Deflation: of equal eigenvalues only one takes part ...
        edges = np.flatnonzero(np.diff(values) > small) + 1
        for a, b in zip(np.append(0, edges), np.append(edges, len(values))):
            if b - a > 1:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(np.linalg.norm(mirror), mirror[-1])
                if mirror.any():
                    mirror /= np.linalg.norm(mirror)
                    vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
                    z[a:b - 1], z[b - 1] = 0, z[b - 1] - 2 * mirror[-1] * (mirror @ z[a:b])
        # ... and directions that the term doesn't touch stay.
        some = np.flatnonzero(z * z > small * EPS)
        if not len(some):
            return
        poles = values[some]
        roots, apart = secular_roots(poles, z[some] ** 2)
        # Weights for which these roots are exact keep the vectors orthogonal.
        ratio = -apart / (poles - poles[:, None] + np.eye(len(some)))
        weights = np.copysign(np.sqrt(np.abs(ratio.prod(axis=1))), z[some])
        turn = weights[:, None] / apart
        vectors[:, some] = vectors[:, some] @ (turn / np.linalg.norm(turn, axis=0))
        values[some] = roots
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def add(self, n: int, sums: np.ndarray, terms: np.ndarray) -> None:
        """Take in ``n`` more vectors whose own scatter is that of ``terms``."""
        if self.n:
            base = self.sums // self.n
            shift = (sums - n * base) / n - (self.sums - self.n * base) / self.n
            self.update(shift * np.sqrt(self.n * n / (self.n + n)))
        for term in terms:
            self.update(term)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_vectors(self, block: np.ndarray) -> None:
        if not len(block):
            return
        sums, n = block.sum(axis=0), len(block)
        centred = centre(block, n, sums)
        self.add(n, sums, np.linalg.qr(centred, mode="r") if n > len(sums) else centred)

    def add_spectrum(self, other: Spectrum) -> None:
        self.add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def centre(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole numbers minus their mean ``sums / n``, without loss of digits."""
    base = sums // n
    return (block - base) - (sums - n * base) / n


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Vectors as matrices of many more rows than columns, where there are enough."""
    rows, kept, count = max(size, min(32 * size, BLOCK_BYTES // (8 * size))), [], 0
    for batch in batches:
        kept.append(batch.column("vector").flatten().to_numpy().reshape(-1, size))
        count += len(kept[-1])
        if count >= rows:
            yield np.concatenate(kept)
            kept, count = [], 0
    if count:
        yield np.concatenate(kept)


def _gather(points: DataFrame, size: int, begin: Callable[[Iterator[np.ndarray]], Any],
            combine: Callable[[list], Any]) -> Any:
    """One result from all ``points``.  Each partition makes one with ``begin``;
    then sixteen at a time become one, until one is left for the driver."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(batches, size)
        one = next(blocks, None)
        if one is not None:
            result = begin(block for part in ([one], blocks) for block in part)
            yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(result)]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        states = [pickle.loads(s) for s in group.sort_values("part")["state"]]
        return pd.DataFrame({"part": group["part"].min() // FAN_IN, "state": [pickle.dumps(combine(states))]})

    level = points.select("vector").mapInArrow(first, "state binary").select(
        F.spark_partition_id().cast("long").alias("part"), "state")
    while True:
        level = stored(level, "whitening")
        if (level.agg(F.max("part")).first()[0] or 0) == 0:
            return pickle.loads(level.first().state)
        level = level.groupBy(F.floor(F.col("part") / FAN_IN).alias("_group")).applyInPandas(
            merge, "part long, state binary")


def _spectrum(blocks: Iterator[np.ndarray]) -> Spectrum:
    whole = None
    for block in blocks:
        whole = whole or Spectrum.empty(block.shape[1])
        whole.add_vectors(block)
    return whole


def _joined(parts: list[Spectrum]) -> Spectrum:
    for part in parts[1:]:
        parts[0].add_spectrum(part)
    return parts[0]


def _covariance(points: DataFrame, fit: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' coordinates in ``basis``, over all points."""
    def moments(blocks: Iterator[np.ndarray]) -> np.ndarray:
        total = 0
        for block in blocks:
            found = np.column_stack([np.ones(len(block)), centre(block, fit.n, fit.sums) @ basis])
            total = total + found.T @ found
        return total

    total = _gather(points, len(basis), moments, sum) / fit.n
    return total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])


def _deviations(block: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of ``(n * x - sums) ** 2``; None where 64 bits don't hold it."""
    base = sums // n
    apart, rest = block - base, sums - n * base
    limit = len(sums) * (float(n) * (np.abs(apart).max() + 1)) ** 2
    if limit < LONGEST:
        return ((n * apart - rest) ** 2).sum(axis=1).tolist()
    found = [sum((n * a - r) ** 2 for a, r in zip(row, rest.tolist())) for row in apart.tolist()]
    return [f if f <= LONGEST else None for f in found]


def whiten(frame: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Coordinates of vectors on their principal components, each of variance 1.

    Every entry c becomes the whole number ``floor(scale * c) + offset``, so
    sums are exact; scaled entries beyond a million millions count as that.
    Mean and components are fitted on each distinct vector once.  Returns one
    row per vector and component with variance: ``key``, ``component`` (from 1,
    largest variance first), ``n`` distinct vectors, ``deviation`` (exact sum of
    squares of ``n * x - sums``, null beyond 64 bits), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity, at most).

    Vectors that are null, empty or hold null or non-finite entries take no
    part.  Those of different lengths are fitted apart.  Rows with a null or
    repeated key are handled like others.
    """
    entry = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(1e12)), F.lit(-1e12))
    sound = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = frame.where(sound).select(F.col(key).alias("key"), F.transform(
        vector, lambda c: F.floor(entry(c)) + F.lit(offset).cast("long")).alias("vector"))
    points = stored(rows.select("vector").distinct(), "whitening")
    kind = dict(frame.dtypes)[key]
    columns = (f"key {kind}, component int, n long, deviation long, whitened double, "
               "explained double, identity_error double")
    found = frame.sparkSession.createDataFrame([], columns)
    for row in points.select(F.size("vector").alias("size")).distinct().orderBy("size").collect():
        of_size = F.size("vector") == row.size
        found = found.unionAll(_whiten(rows.where(of_size), points.where(of_size), row.size, components, columns))
    return found.withColumnRenamed("key", key)


def _whiten(rows: DataFrame, points: DataFrame, size: int, components: int, columns: str) -> DataFrame:
    fit = _gather(points, size, _spectrum, _joined)
    basis = np.linalg.qr(fit.vectors)[0]
    # Rayleigh-Ritz: solve the problem anew in the space that was found.
    values, turn = np.linalg.eigh(_covariance(points, fit, basis))
    total = values.sum()
    top = np.argsort(-values)[:components]
    top = top[values[top] > 1e-12 * total]
    if not len(top):
        return rows.sparkSession.createDataFrame([], columns)
    axes = basis @ turn[:, top] / np.sqrt(values[top])
    error = float(np.abs(_covariance(points, fit, axes) - np.eye(len(top))).max())
    n, sums, explained = fit.n, fit.sums, values[top] / total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            if not count:
                continue
            block = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            every = np.repeat(np.arange(count), len(top))
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key").take(pa.array(every)),
                "component": pa.array(np.tile(np.arange(1, len(top) + 1, dtype=np.int32), count)),
                "n": pa.array(np.full(len(every), n)),
                "deviation": pa.array(_deviations(block, n, sums), pa.int64()).take(pa.array(every)),
                "whitened": pa.array((centre(block, n, sums) @ axes).ravel()),
                "explained": pa.array(np.tile(explained, count)),
                "identity_error": pa.array(np.full(len(every), error))})

    return rows.mapInArrow(project, columns)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 16 principal components."""
    return whiten(read_table(spark, folder, "embeddings"))
