"""Whitening embeddings: turning them so that their main directions are
uncorrelated, and scaling each to unit deviation.

The directions and deviations are the singular vectors and values of the centred
table X, found by Golub-Kahan-Lanczos bidiagonalisation: from a starting vector v,
products u = Xv and v = X'u alternate, each made orthogonal to all earlier ones,
until X is written as U B V' with a small bidiagonal B. Its decomposition gives those
of X. One pass over the rows computes both products of a step, and only sums with one
value per dimension leave the tasks. The long vectors u are never stored: each is X
times a short vector w, and its products with others follow from w and X'u.

As many steps are taken as there are dimensions. Thus directions with equal
deviations are all found.

Entries are first put on a whole-number grid, ``floor(1024 * c) + 100000``, so that
sums over any number of rows are exact.

Defined cases: a row is left out if its vector is null, holds a null, a non-finite
entry or one beyond 2^40, or has another length than most vectors. Repeated rows count
each time. Directions without deviation can't be scaled and have no rows in the
result, so a table of equal vectors gives none. A row whose exact squared deviation
leaves 64 bits has a null there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popweave.llm import tables
from popweave.session import store_rows

COMPONENTS = 8
GRID, SHIFT = 1024, 100_000
LARGEST_ENTRY = 2.0**40
# Below this share of the largest singular value, one is rounding error.
NOTHING = 1e-10


def on_grid(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x`` of the vectors that can be used."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST_ENTRY, F.lit(False)))
    vectors = embeddings.where(usable & (F.size("embedding") > 0))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID).cast("bigint") + SHIFT)
    vectors = store_rows(vectors.select("vec_id", grid.alias("x")), "grid-vectors")
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("x") == (length[0] if length else 0))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its vectors as a matrix of whole numbers."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy().reshape(-1, dimensions)


def _sum_over_rows(vectors: DataFrame, dimensions: int, work: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum of ``work(block)``, ``length`` numbers, over all rows. Tasks add up their
    own blocks, and Spark adds up those sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for _, block in _blocks(batches, dimensions):
            total += work(block)
        yield pa.record_batch({"sums": pa.array([total], pa.list_(pa.float64()))})

    sums = vectors.select("x").mapInArrow(run, "sums array<double>")
    return np.array(sums.agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(length)])).first()[0], float)


def bidiagonalise(products: Callable[[np.ndarray], tuple[np.ndarray, float]], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The singular values of X, falling, and its right singular vectors as columns.
    ``products(z)`` gives X'Xz and the squared length of Xz."""
    random = np.random.default_rng(7)
    v, w, g = (np.zeros((dimensions, dimensions)) for _ in range(3))  # row j: v_j, then w and X'u of u_j = X w_j
    diagonal, beside = np.zeros(dimensions), np.zeros(dimensions)
    after, scale = np.zeros(dimensions), 0.0
    for j in range(dimensions):
        length = np.linalg.norm(after)
        if length <= NOTHING * scale or not j:
            # The products stay among the directions known: go on with a new one.
            length, after = 0.0, random.standard_normal(dimensions)
        for _ in range(2):
            after = after - v[:j].T @ (v[:j] @ after)
        v[j] = after / np.linalg.norm(after)
        if j:
            beside[j - 1] = length
        z = v[j] - beside[j - 1] * w[j - 1] if j else v[j]
        for _ in range(2):
            z = z - w[:j].T @ (g[:j] @ z)
        back, squared = products(z)
        diagonal[j] = np.sqrt(squared)
        scale = max(scale, diagonal[j])
        if diagonal[j] > NOTHING * scale:
            w[j], g[j] = z / diagonal[j], back / diagonal[j]
        else:
            diagonal[j] = 0.0
        after = g[j] - diagonal[j] * v[j]
        for _ in range(2):
            after = after - v[: j + 1].T @ (v[: j + 1] @ after)
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(beside[:-1], 1))
    return values, v.T @ turned.T


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each
    usable row and each of the main directions, numbered from 1 by falling deviation.

    ``n`` is the number of rows, ``deviation`` the squared distance from their mean
    times n squared, ``explained`` the direction's share of the whole variance, and
    ``identity_error`` how far the covariance of the result is from the identity."""
    vectors = on_grid(embeddings)
    first = vectors.select("x").first()
    dimensions = len(first[0]) if first else 0
    sums = vectors.agg(F.count("*"), F.array(*[F.sum(F.get("x", F.lit(i))) for i in range(dimensions)]).cast("array<bigint>")).first()
    n, totals = sums[0], np.array(sums[1], np.int64)
    mean = totals / max(n, 1)
    width = min(components, dimensions)

    def products(z: np.ndarray) -> tuple[np.ndarray, float]:
        def both(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            u = centred @ z
            return np.r_[u @ centred, u @ u]

        out = _sum_over_rows(vectors, dimensions, both, dimensions + 1)
        return out[:-1], float(out[-1])

    values, directions = bidiagonalise(products, dimensions) if n else (np.zeros(0), np.zeros((0, 0)))
    width = int((values[:width] > NOTHING * max(values, default=0)).sum()) if n else 0
    shares = values[:width] ** 2 / max((values**2).sum(), np.finfo(float).tiny)
    turn = directions[:, :width] / values[:width] * np.sqrt(n)

    def moments(block: np.ndarray) -> np.ndarray:
        white = (block - mean) @ turn
        return np.r_[white.sum(0), (white.T @ white).ravel()]

    error = 0.0
    if width:
        out = _sum_over_rows(vectors, dimensions, moments, width + width**2) / n
        covariance = out[width:].reshape(width, width) - np.outer(out[:width], out[:width])
        error = float(np.abs(covariance - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in _blocks(batches, dimensions):
            from_mean = n * block - totals
            fits = (from_mean.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((from_mean**2).sum(1), pa.int64(), mask=~fits)
            rows = np.repeat(np.arange(len(block)), width)
            size = len(rows)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(pa.array(rows)),
                    "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(block))),
                    "n": pa.array(np.full(size, n)),
                    "deviation": deviation.take(pa.array(rows)),
                    "whitened": pa.array(((block - mean) @ turn).ravel()),
                    "explained": pa.array(np.tile(shares, len(block))),
                    "identity_error": pa.array(np.full(size, error)),
                }
            )

    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their main directions, uncorrelated and of unit deviation."""
    return whiten(tables.embeddings(spark, tables_dir))
