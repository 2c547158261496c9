"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Entries are taken in fixed point, so that sums over any number of rows are exact.
Spark sums the centred outer products; the matrix that comes to the driver has one
row per dimension, whatever the number of vectors.  Its pivoted Cholesky factor is
rotated by one-sided Jacobi steps until its columns are orthogonal: their squared
norms are the eigenvalues of the covariance and their directions the components.
The covariance itself is never rotated, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.common import read_table

#: An entry c becomes floor(64 c) + 1000000.
SCALE, OFFSET = 64, 1_000_000
MAX_COMPONENTS = 32
#: Entries from here on count as damaged, like those that aren't finite.
LARGEST_ENTRY = 2.0**40
#: What a dimension must add to the others, against the largest variance, to count.
RANK_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Number of vectors, and the exact sum of every dimension."""

    n: int
    sums: np.ndarray


def fixed_point(vectors: pa.ListArray, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of whole numbers) of the usable vectors, by length or of one length only."""
    if len(vectors) == 0:
        return
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    # Nulls inside a vector read as NaN.
    with np.errstate(invalid="ignore"):
        bad = np.concatenate(([0], np.cumsum(~(np.abs(values) < LARGEST_ENTRY))))
    usable = (lengths > 0) & (bad[starts + lengths] == bad[starts])
    for size in np.unique(lengths[usable]) if length is None else [length]:
        rows = np.flatnonzero(usable & (lengths == size))
        if len(rows):
            matrix = values[starts[rows][:, None] + np.arange(size)]
            yield rows, np.floor(matrix * SCALE).astype(np.int64) + OFFSET


def centred(x: np.ndarray, moments: Moments) -> np.ndarray:
    """``x`` less its mean: the whole part exactly, then the fraction."""
    whole, rest = np.divmod(moments.sums, moments.n)
    return (x - whole) - rest / moments.n


def deviations(x: np.ndarray, moments: Moments) -> np.ma.MaskedArray:
    """Per row the exact sum of (n x - sum)^2; masked where that exceeds a long."""
    whole, rest = np.divmod(moments.sums, moments.n)
    size = ((centred(x, moments) * moments.n) ** 2).sum(axis=1)
    with np.errstate(over="ignore"):
        apart = (x - whole) * moments.n - rest
        return np.ma.masked_array((apart * apart).sum(axis=1), mask=size >= 2.0**63 * (1 - 1e-9))


def moments_of(vectors: DataFrame, column: str) -> Moments | None:
    """Count and sums over the usable vectors of the most frequent length (the shorter on a tie)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, x in fixed_point(batch.column(0)):
                n, sums = found.get(x.shape[1], (0, 0))
                found[x.shape[1]] = (n + len(x), sums + x.sum(axis=0))
        for size, (n, sums) in found.items():
            yield pa.record_batch([[size] * size, range(size), [n] * size, sums], names=["size", "i", "n", "total"])

    parts = vectors.select(column).mapInArrow(partial, "size bigint, i bigint, n bigint, total bigint")
    sums = parts.groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).cache()
    try:
        top = sums.where("i = 0").orderBy(F.desc("n"), "size").first()
        if top is None:
            return None
        rows = sums.where(F.col("size") == top["size"]).orderBy("i").collect()
    finally:
        sums.unpersist()
    return Moments(top["n"], np.array([r["total"] for r in rows], dtype=np.int64))


def mean_products(vectors: DataFrame, column: str, moments: Moments, weights: np.ndarray) -> np.ndarray:
    """The covariance matrix of the centred vectors times ``weights``, divisor n."""
    length, size = weights.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, x in fixed_point(batch.column(0), length):
                y = centred(x, moments) @ weights
                total += y.T @ y
        yield pa.record_batch([range(size), pa.array(list(total))], names=["i", "products"])

    parts = vectors.select(column).mapInArrow(partial, "i bigint, products array<double>")
    cells = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product"))
    out = np.zeros((size, size))
    for i, j, product in cells.toPandas().itertuples(index=False):
        out[int(i), int(j)] = product
    return out / moments.n


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = RANK_TOLERANCE) -> np.ndarray:
    """G with G G' = ``matrix``; one column per independent dimension, largest remainder first."""
    left, columns = matrix.copy(), []
    least = tolerance * max(np.diag(matrix).max(initial=0.0), 0.0)
    while len(columns) < len(matrix):
        at = int(np.argmax(np.diag(left)))
        if left[at, at] <= least:
            break
        column = left[:, at] / np.sqrt(left[at, at])
        left -= np.outer(column, column)
        # What is settled leaves no rounding errors behind.
        left[at, :] = left[:, at] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` rotated from the right until its columns are orthogonal (one-sided Jacobi).

    A sweep meets every pair of columns once, disjoint pairs at the same time.
    """
    count = factor.shape[1]
    g = np.hstack([factor, np.zeros((len(factor), count % 2))])
    order = np.arange(g.shape[1])
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            a, b = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            p, q = g[:, a], g[:, b]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            apart = np.abs(pq) > 1e-15 * np.sqrt(pp * qq)
            if apart.any():
                turned = True
                ratio = (qq - pp) / np.where(apart, 2 * pq, 1.0)
                t = np.where(apart, np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio)), 0.0)
                c = 1 / np.hypot(1.0, t)
                g[:, a], g[:, b] = c * p - c * t * q, c * t * p + c * q
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if not turned:
            break
    return g


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns; directions without variance are left out."""
    g = orthogonal_columns(pivoted_cholesky(covariance))
    values = (g * g).sum(axis=0)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 0]
    return values[order], g[:, order] / np.sqrt(values[order])


def whiten(vectors: DataFrame, column: str = "embedding", max_components: int = MAX_COMPONENTS) -> DataFrame:
    """Every usable row's place on the first components, one row each.

    Adds to the columns of ``vectors``, without ``column``: component (from 1), n,
    deviation, whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of all whitened values is from the
    identity).  Columns of these names in ``vectors`` are replaced.

    Left out are null and empty vectors, those with entries that are null, not
    finite or beyond ``LARGEST_ENTRY``, and those of another length than most.
    Repeated rows count and stay.  Without any variance (one row, say, or none)
    there are no components and so no rows.  deviation is null beyond a long.
    """
    added = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    moments = moments_of(vectors, column)
    others = [c for c in vectors.columns if c != column and c not in added]
    values = np.zeros(0)
    if moments:
        covariance = mean_products(vectors, column, moments, np.eye(len(moments.sums)))
        values, directions = principal_components(covariance)
    if not len(values):
        return vectors.select(*others, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).limit(0)
    shares = (values / np.trace(covariance))[:max_components]
    weights = (directions / np.sqrt(values))[:, :max_components]
    error = float(np.abs(mean_products(vectors, column, moments, weights) - np.eye(weights.shape[1])).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in fixed_point(batch.column(batch.num_columns - 1), len(weights)):
                apart = deviations(x, moments)
                kept = batch.select(range(batch.num_columns - 1)).take(pa.array(rows))
                columns = [*kept.columns, pa.array(apart.data, mask=np.ma.getmaskarray(apart)), pa.array(list(centred(x, moments) @ weights))]
                yield pa.record_batch(columns, names=[*others, "deviation", "places"])

    kept = vectors.select(*others, column)
    schema = kept.drop(column).schema.add("deviation", T.LongType()).add("places", T.ArrayType(T.DoubleType()))
    placed = kept.mapInArrow(project, schema)
    share = F.array(*[F.lit(float(s)) for s in shares])
    return placed.select(*others, "deviation", F.posexplode("places").alias("at", "whitened")).select(
        *others,
        (F.col("at") + 1).alias("component"),
        F.lit(moments.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        share[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored embeddings on their first 32 whitened components."""
    return whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
