"""Whitening of embedding vectors by their principal components.

The leading eigenvectors of the covariance come from the Jacobi-Davidson method.
The covariance itself is never formed: Spark multiplies it with a few vectors at a
time, in one pass over the centred rows. The driver holds only matrices of one row
for each dimension and a few dozen columns.

1. Rayleigh-Ritz: the best approximations within the current subspace.
2. Pairs whose residual is at the rounding error of doubles are locked.
3. For the others, MINRES solves the projected correction equation, for all pairs
   in step, so that a pass over the data serves every pair.
4. The corrections widen the subspace; a subspace grown large restarts from its best part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.shared import kept

COMPONENTS = 16
#: Steps of MINRES for each correction; the subspace restarts at this many times the wanted vectors.
INNER_STEPS, SUBSPACES = 6, 6
MOST_ROUNDS = 200
#: Vectors are whitened on a grid of this step, moved by the offset.
GRID, OFFSET = 64, 1_000_000
BLOCK = 1024


@dataclass(frozen=True)
class Whitening:
    """Fitted components: unit eigenvectors in the columns of ``vectors``, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is not null and has finite entries only."""
    entry = F.transform(vector, lambda c: c.cast("double"))
    return F.coalesce(F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def _grid(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * entries).astype(np.int64).reshape(-1, size) + OFFSET


def vector_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Each distinct vector of ``rows`` (``vector``, of ``size`` entries) once, in written blocks of many."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([x.tobytes() for x in _grid(batch.column(0), size)], pa.binary())], ["x"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs = batch.column(0).to_pylist()
            joined = [b"".join(xs[at:at + BLOCK]) for at in range(0, len(xs), BLOCK)]
            yield pa.record_batch([pa.array(joined, pa.binary())], ["block"])

    distinct = rows.select("vector").mapInArrow(encode, "x binary").distinct()
    return kept(distinct.mapInArrow(pack, "block binary"), "vector-blocks")


def total(blocks: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of(rows)`` over all blocks, flat. Tasks send one array each, and Spark adds them up by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            for block in batch.column(0):
                made = of(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size)).ravel()
                part = made if part is None else part + made
        if part is not None:
            yield pa.record_batch([pa.array(np.arange(len(part))), pa.array(part)], ["at", "part"])

    sums = blocks.mapInArrow(run, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("part"))
    return np.array([r.part for r in sums.orderBy("at").collect()])


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal ``basis``."""
    norms = np.linalg.norm(block, axis=0)
    block = block[:, norms > 0] / norms[norms > 0]
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        u, s, _ = np.linalg.svd(block, full_matrices=False)
        block = u[:, s > 1e-10]
    return block


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Solutions after ``steps`` of MINRES for each column of ``right``; ``product`` is symmetric for each column."""
    beta = np.linalg.norm(right, axis=0)
    start = np.where(beta > 0, beta, 1.0)
    v, v_old, found = right / start, np.zeros_like(right), np.zeros_like(right)
    d_old, d_older = np.zeros_like(right), np.zeros_like(right)
    eta, b = beta, np.zeros_like(beta)
    c = c_old = np.ones_like(beta)
    s = s_old = np.zeros_like(beta)
    for _ in range(steps):
        w = product(v) - b * v_old
        a = np.einsum("ij,ij->j", v, w)
        w = w - a * v
        b_next = np.linalg.norm(w, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third removes its last entry.
        delta = c * a - c_old * s * b
        gamma, epsilon = s * a + c_old * c * b, s_old * b
        rho = np.hypot(delta, b_next)
        safe = np.where(rho > 1e-300, rho, 1.0)
        c_old, s_old = c, s
        c, s = np.where(rho > 1e-300, delta / safe, 1.0), b_next / safe
        d = (v - gamma * d_old - epsilon * d_older) / safe
        found = found + np.where(rho > 1e-300, c * eta, 0.0) * d
        eta = -s * eta
        d_older, d_old = d_old, d
        v_old, v, b = v, w / np.where(b_next > 1e-300, b_next, 1.0), b_next
    return found


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors of a symmetric positive semi-definite matrix.

    ``product`` multiplies the matrix with the columns it gets.
    """
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(11).standard_normal((size, count)), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, values_now = basis @ turn[:, :count], values[:count]
        residuals = images @ turn[:, :count] - ritz * values_now
        rounding = (100 + size) * np.finfo(float).eps * max(values[0], 0.0)
        open_pairs = np.linalg.norm(residuals, axis=0) > rounding
        if not open_pairs.any() or basis.shape[1] == size:
            return values_now, ritz

        def projected(block, shifts=values_now[open_pairs], ritz=ritz):
            block = block - ritz @ (ritz.T @ block)
            block = product(block) - block * shifts
            return block - ritz @ (ritz.T @ block)

        corrections = minres(projected, -residuals[:, open_pairs], INNER_STEPS)
        if basis.shape[1] + corrections.shape[1] > max(SUBSPACES * count, count + 20):
            basis, images = basis @ turn[:, :2 * count], images @ turn[:, :2 * count]
        added = _orthonormal(corrections, basis)
        if not added.shape[1]:  # the residuals themselves are rounding errors of the products
            return values_now, ritz
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])
    raise RuntimeError(f"the eigenvectors did not reach double precision in {MOST_ROUNDS} rounds")


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors of ``rows`` (``vector``), or null without a usable vector.

    Vectors that ``usable`` rejects are left out, and so are those whose length is
    not the most frequent one (of equally frequent ones, the greatest). Entries lie
    within a trillion of zero. Directions without any variance have no component, so
    there can be fewer than asked for. Extra columns are ignored.
    """
    rows = rows.select("vector").where(usable(F.col("vector")))
    length = F.size("vector").alias("size")
    common = rows.groupBy(length).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    blocks = vector_blocks(rows.where(F.size("vector") == size), size)
    n, *sums = (int(x) for x in total(blocks, size, lambda x: np.append(len(x), x.sum(0)), "long"))
    sums = np.array(sums, dtype=np.int64)
    # Rows are moved by a whole number near the mean first, so that centring loses no digits.
    near = sums // n
    rest = (sums - n * near) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x):
            centred = (x - near) - rest
            return centred.T @ (centred @ block)

        return total(blocks, size, part).reshape(block.shape) / n

    trace = total(blocks, size, lambda x: np.square((x - near) - rest).sum(keepdims=True))[0] / n
    values, vectors = leading_eigenpairs(product, size, components)
    real = values > size * np.finfo(float).eps * trace
    values, vectors = values[real], vectors[:, real]
    error = 0.0
    if len(values):
        def spread(x):
            white = ((x - near) - rest) @ vectors / np.sqrt(values)
            return white.T @ white

        error = float(np.abs(total(blocks, size, spread).reshape(len(values), -1) / n - np.eye(len(values))).max())
    return Whitening(n, sums, vectors, values, values / trace if trace else values, error)


def whiten(rows: DataFrame, fitted: Whitening | None) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry for each component) of every usable row.

    ``deviation`` is the exact sum of the squares of n * x - (sum of all x) over the
    dimensions, and null where it passes 64 bits. Repeated rows each give a row, null
    ids stay null. Without a fitted vector there are no rows.
    """
    schema = "vec_id long, deviation long, whitened array<double>"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    size = len(fitted.sums)
    rows = rows.select(F.col("vec_id").cast("long"), "vector").where(usable(F.col("vector")) & (F.size("vector") == size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = fitted.sums // fitted.n
        rest = fitted.sums - fitted.n * near
        for batch in batches:
            moved = _grid(batch.column(1), size) - near
            white = (moved - rest / fitted.n) @ fitted.vectors / np.sqrt(fitted.values)
            # 64-bit sums wrap around, so a result that fits is exact.
            exact = np.square(fitted.n * moved - rest).sum(1)
            about = np.square(fitted.n * moved.astype(float) - rest).sum(1)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.record_batch([
                batch.column(0), pa.array(exact, mask=about > 9.2e18), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
            ], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(run, schema)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of every embedding on its leading components, one row for each."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    fitted = fit_whitening(rows)
    explained = F.array(*(F.lit(float(x)) for x in fitted.explained)) if fitted else F.lit(None).cast("array<double>")
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )
