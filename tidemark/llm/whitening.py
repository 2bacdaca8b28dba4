"""Whitening of embeddings: their leading principal components at unit variance.

The covariance matrix is never formed. Its leading eigenvectors come from the
Jacobi-Davidson method, which needs only products of the matrix with a few
vectors, and each product is one pass of Spark over the centred embeddings. The
estimates are improved by solving a correction equation, projected away from what
is already known, with a few steps of MINRES; the corrections widen a subspace in
which the best estimates are found anew. An eigenvector is locked once its
residual is down to the rounding errors of doubles. All wanted components are
corrected side by side, so that a pass serves every one of them.

Entries are first brought to whole numbers, ``floor(256 * entry)``, and each
distinct vector counts once in the statistics, so copies carry no extra weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidemark.sources.tables import new_run_dir, table_scan

COMPONENTS = 4
#: Vectors that are stored together, as one matrix.
BLOCK_ROWS = 4096
#: Steps of MINRES for a correction; each is a pass over the data.
INNER_STEPS = 6
#: A residual up to this share of the largest eigenvalue is rounding error.
PRECISION = 1e-13
#: Corrections after which something must be wrong with the data.
MAX_CORRECTIONS = 200

Product = Callable[[np.ndarray], np.ndarray]


def _without(known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` less their parts along the orthonormal columns of ``known``."""
    for _ in range(2):  # the second time removes what rounding has left
        vectors = vectors - known @ (known.T @ vectors)
    return vectors


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``."""
    size = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny
    v, v_old = right / np.maximum(size, tiny), np.zeros_like(right)
    w, w_old, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = size.copy(), np.zeros_like(size)
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(0)
        image = image - alpha * v - beta * v_old
        beta_next = np.linalg.norm(image, axis=0)
        turned = cos * alpha - cos_old * sin * beta
        pivot = np.maximum(np.hypot(turned, beta_next), tiny)
        w, w_old = (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / pivot, w
        cos, cos_old, sin, sin_old = turned / pivot, cos, beta_next / pivot, sin
        solution += cos * left * w
        left = -sin * left
        v, v_old, beta = image / np.maximum(beta_next, tiny), v, beta_next
    return solution


def leading_eigenpairs(product: Product, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and eigenvectors of a positive semidefinite matrix.

    ``product`` multiplies the matrix with the columns it is given. Eigenvalues
    that are zero but for rounding errors are left out.
    """
    wanted, widest = min(wanted, dims), 8 * wanted
    draw = np.random.default_rng(1)
    basis = np.linalg.qr(draw.standard_normal((dims, min(dims, 2 * wanted))))[0]
    image = product(basis)
    locked, values, largest = np.zeros((dims, 0)), np.zeros(0), 0.0
    for _ in range(MAX_CORRECTIONS):
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, theta[0])
        residuals = _without(locked, image - basis * theta)
        whole = locked.shape[1] + basis.shape[1] == dims  # nothing is left that could correct the estimates
        done = (np.linalg.norm(residuals, axis=0) <= PRECISION * largest) | whole
        n = min(int(np.argmin(done)) if not done.all() else len(done), wanted - len(values))
        locked, values = np.hstack((locked, basis[:, :n])), np.concatenate((values, theta[:n]))
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            order = order[values[order] > dims * PRECISION * largest]
            return values[order], locked[:, order]
        basis, image, theta, residuals = basis[:, n:], image[:, n:], theta[n:], residuals[:, n:]
        goal = wanted - len(values)
        best, shift = basis[:, :goal], theta[:goal]
        known = np.hstack((locked, best))
        corrections = minres(
            lambda v: _without(known, product(v) - v * shift), -_without(known, residuals[:, :goal]), INNER_STEPS
        )
        if basis.shape[1] + goal > widest:
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]
        size = np.linalg.norm(corrections, axis=0)
        corrections = corrections[:, size > 0] / size[size > 0]
        grown = np.linalg.qr(np.hstack((locked, basis, corrections, draw.standard_normal((dims, 1)))))[0]
        fresh = grown[:, locked.shape[1] + basis.shape[1] : dims]
        fresh = _without(np.hstack((locked, basis)), fresh)
        fresh = np.linalg.qr(fresh)[0] if fresh.size else fresh
        if fresh.size:
            basis, image = np.hstack((basis, fresh)), np.hstack((image, product(fresh)))
    raise ArithmeticError("the components don't converge")


def whole_entries(vector: Column) -> Column:
    """``floor(256 * entry)`` of a vector; NULL if it or an entry is NULL, or an entry isn't finite."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * 256)))


def _store_fit_list(x: DataFrame, dims: int, path: str) -> DataFrame:
    """Each distinct ``x`` once, many to a row as the bytes of a matrix."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["x"].to_list()
            parts = [rows[at : at + BLOCK_ROWS] for at in range(0, len(rows), BLOCK_ROWS)]
            yield pd.DataFrame({"matrix": [np.array(part, np.int64).tobytes() for part in parts]}, dtype=object)

    x.distinct().mapInPandas(packed, "matrix binary").write.parquet(path)
    return x.sparkSession.read.parquet(path)


def _matrices(batches: Iterator[pd.DataFrame], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for matrix in batch["matrix"]:
            yield np.frombuffer(matrix, np.int64).reshape(-1, dims)


def _totals(fit: DataFrame, dims: int) -> tuple[int, np.ndarray, int]:
    """(Number of vectors, exact sum of each entry, exact sum of all squares)."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in _matrices(batches, dims):
            values = [len(x), *x.sum(0).tolist(), int((x * x).sum())]
            yield pd.DataFrame({"place": range(dims + 2), "value": values})

    sums = fit.mapInPandas(partial, "place int, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(28,0)")))
    found = [int(value) for _, value in sorted(sums.collect())]
    return found[0], np.array(found[1:-1], dtype=object), found[-1]


def covariance_product(fit: DataFrame, mean: np.ndarray, n: int) -> Product:
    """Multiplies the covariance matrix of the fit list with vectors, in one pass over it."""
    dims = len(mean)

    def product(vectors: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(vectors.shape)
            for x in _matrices(batches, dims):
                centred = x - mean
                total += centred.T @ (centred @ vectors)
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

        sums = fit.mapInPandas(partial, "place int, value double").groupBy("place").agg(F.sum("value"))
        return np.array([value for _, value in sorted(sums.collect())]).reshape(vectors.shape) / n

    return product


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of every vector, a row for each.

    Returns ``id_col``; ``component``, from 1 by falling variance; ``n``, the
    number of distinct vectors behind the statistics; ``deviation``, the exact sum
    over the entries x of ``(n * x - S)^2`` with their sums S; ``whitened``, the
    component's value at unit variance; ``explained``, its share of the whole
    variance; and ``identity_error``, the largest distance of an entry of the
    whitened components' covariance matrix from the identity.

    Vectors that are NULL or hold NULL or non-finite entries are left out, and so
    are those shorter or longer than most (of lengths equally common, the greater
    counts). Repeated rows and rows with a NULL id are returned each.
    Components without variance are left out: with fewer than two distinct
    vectors there is none, and the result is empty.
    """
    spark = vectors.sparkSession
    result = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(f"`{id_col}`").alias("id"), whole_entries(F.col(f"`{vector_col}`")).alias("x")).filter("size(x) > 0")
    lengths = rows.groupBy(F.size("x").alias("dims")).agg(F.count("*").alias("n")).agg(F.max(F.struct("n", "dims")).alias("most"))
    most = lengths.first()["most"]
    empty = spark.createDataFrame([], result)
    nothing = rows.filter("false").select(F.col("id").alias(id_col)).join(empty, F.lit(False))
    if most is None:
        return nothing
    dims = most["dims"]
    rows = rows.filter(F.size("x") == dims)
    fit = _store_fit_list(rows.select("x"), dims, f"{new_run_dir(spark, 'whitening')}/vectors")
    n, sums, squares = _totals(fit, dims)
    variance = (n * squares - int((sums * sums).sum())) / n**2
    if not variance:
        return nothing
    mean = (sums / n).astype(float)
    product = covariance_product(fit, mean, n)
    values, axes = leading_eigenpairs(product, dims, components)
    axes = axes / np.sqrt(values)
    error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())

    @F.pandas_udf(ArrayType(DoubleType()))
    def projected(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.array(x.to_list(), float).reshape(-1, dims) - mean) @ axes), dtype=object)

    def total(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0).cast("long"), lambda a, b: a + b).cast("decimal(38,0)")

    def exact(number: int) -> Column:
        return F.lit(str(number)).cast("decimal(38,0)")

    sums_literal = F.array(*(F.lit(int(s)).cast("long") for s in sums))
    own, crossed = total(F.transform("x", lambda a: a * a)), total(F.zip_with("x", sums_literal, lambda a, s: a * s))
    deviation = exact(n * n) * own - exact(2 * n) * crossed + exact(int((sums * sums).sum()))
    shares = F.array(*(F.lit(float(v / variance)) for v in values))
    found = rows.select("id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode(projected("x")).alias("place", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of all embeddings."""
    found = whiten(table_scan(spark, source_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
