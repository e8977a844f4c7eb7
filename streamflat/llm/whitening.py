"""Principal components of embeddings, for whitening them, by shifted Cholesky QR.

Centred rows are too many to factor at once, but the Gram matrix of their columns is
small and adds up over tasks.  Its Cholesky factor R makes the rows nearly
orthonormal by a triangular solve.  The first factor is shifted, since rounding may
leave the Gram matrix indefinite; two more passes over the rows remove what the
shift and rounding left.  The product of the factors has the singular values and
right singular vectors of all centred rows.

Embeddings are first scaled to whole numbers, so sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.tables import keep, read_corpus

SCALE = 256
COMPONENTS = 4
PASSES = 3
LARGEST = 2.0 ** 63
NO_VARIANCE = 1e-13  # of the whole variance; less is rounding


class Components(NamedTuple):
    n: int                 # distinct vectors they were fitted to
    sums: list[int]        # of the scaled entries, per dimension
    axes: np.ndarray       # one unit eigenvector per row
    variances: np.ndarray  # along each axis
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # of the whitened vectors' covariance


def scaled(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id column and `x`: each vector's entries times SCALE, rounded down to whole
    numbers.  Vectors that are null or empty, or hold an entry that is null, not
    finite or too large for 64 bits, give no row.  Other columns are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            entries = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
            fits = np.abs(entries) < LARGEST
            sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            unfit, ends = np.append(0, np.cumsum(~fits)), np.cumsum(sizes)
            whole = (sizes > 0) & (unfit[ends] == unfit[ends - sizes])
            offsets = np.append(0, np.cumsum(sizes[whole])).astype(np.int32)
            x = pa.ListArray.from_arrays(offsets, entries[np.repeat(whole, sizes)].astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(whole)), x], names=[id_col, "x"])

    return df.select(id_col, vector_col).mapInArrow(run, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, x array<long>")


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """Rows of a batch of vectors of equal length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def exact_sums(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of rows of `x`, and exact sums per dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(dims, np.int64), np.zeros(dims, np.int64)
        for batch in batches:
            x = matrix(batch.column(0), dims)
            n, high, low = n + len(x), high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(np.full(dims, n)), pa.array(high), pa.array(low)],
                                         names=["i", "n", "high", "low"])

    sums = fit.select("x").mapInArrow(run, "i long, n long, high long, low long").groupBy("i").agg(F.sum("n"), F.sum("high"), F.sum("low"))
    rows = sorted(sums.collect())
    return rows[0][1], [(high << 32) + low for _, _, high, low in rows]


def gram(fit: DataFrame, dims: int, transformed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of outer products of all rows of `x` after a transformation of each batch.

    Every task sends one matrix, entry by entry, so their sum isn't left to one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = transformed(matrix(batch.column(0), dims))
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"])

    partial = fit.select("x").mapInArrow(run, "i long, row array<double>").select("i", F.posexplode("row").alias("j", "v"))
    entries = partial.groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas().sort_values(["i", "j"])
    size = int(entries["i"].max()) + 1
    return entries["v"].to_numpy().reshape(size, size)


def cholesky(products: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = `products`, shifted by as little as it takes."""
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:  # rows that don't span all dimensions
            shift = max(10 * shift, len(products) * np.finfo(float).eps * max(np.trace(products), np.finfo(float).tiny))


def fit_components(vectors: DataFrame, components: int = COMPONENTS) -> Components | None:
    """Principal components of the distinct vectors in `x`, as `scaled` returns them.

    Vectors have as many dimensions as most of the distinct ones; others are left
    out.  Directions without variance are no components.  None without any vector.
    """
    fit = keep(vectors.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if sizes is None:
        return None
    dims = sizes.dims
    fit = fit.where(F.size("x") == dims)
    n, sums = exact_sums(fit, dims)
    mean = np.array([total / n for total in sums])

    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        def solved(x: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            rows = (x - mean).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return rows.T

        products = gram(fit, dims, solved)
        if not products.any():  # all vectors are equal
            return Components(n, sums, np.empty((0, dims)), np.empty(0), np.empty(0), 0.0)
        shift = 0.0 if factors else 11 * dims * (n + dims + 1) * np.finfo(float).eps / 2 * np.linalg.norm(products, 2)
        factors.append(cholesky(products, shift))
    _, singular, axes = np.linalg.svd(np.linalg.multi_dot(factors[::-1]))
    variances = singular ** 2 / n
    explained = variances / max(variances.sum(), np.finfo(float).tiny)
    chosen = np.flatnonzero(explained > NO_VARIANCE)[:components]
    axes, variances, explained = axes[chosen], variances[chosen], explained[chosen]
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    covariance = gram(fit, dims, lambda x: (x - mean) @ axes.T / np.sqrt(variances)) / n
    return Components(n, sums, axes, variances, explained, float(np.abs(covariance - np.eye(len(axes))).max()))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Exact sum over dimensions of (n * x - sum) squared, for every row."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if largest ** 2 * len(sums) < 2 ** 63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    return [sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist()]


def whiten(vectors: DataFrame, fitted: Components | None, id_col: str = "vec_id") -> DataFrame:
    """One row for each vector in `x` and component: the id column, `component` (from
    1), `n`, `deviation` (null if it exceeds 64 bits), `whitened`, `explained` and
    `identity_error`.  Vectors of other dimensions than the components give no
    row."""
    schema = (f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if fitted is None or not len(fitted.axes):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, axes, variances, explained, error = fitted
    mean, k = np.array([total / n for total in sums]), len(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), len(sums))
            deviation = [d if d < 2 ** 63 else None for d in deviations(x, n, sums)]
            white = (x - mean) @ axes.T / np.sqrt(variances)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)), pa.array(deviation, pa.int64()).take(pa.array(rows)), pa.array(white.ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.size("x") == len(sums)).select(id_col, "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their first principal components, scaled to unit variance."""
    vectors = scaled(read_corpus(spark, base, "embeddings"))
    return whiten(vectors, fit_components(vectors))
