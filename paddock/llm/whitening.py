"""Whitening of embeddings, with components found by spectral divide and conquer.

The covariance is shifted and its polar factor found by the QDWH iteration (QR-based,
dynamically weighted Halley).  The factor's eigenvalues are +1 above the shift and -1
below it, which gives projectors on two invariant subspaces; the covariance is split
into them again and again until each holds one component.

Only sums leave the executors: one per dimension, then one matrix with a row and a
column for each dimension.  The fitted weights go back to the executors as a broadcast
of the same size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.vectors import matrix

SMALLEST_SHARE = 1e-11   # of the variance; a component with less has nothing to scale up
SEED = 17
_EPS = np.finfo(np.float64).eps


def _polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    x, low, one = a / np.linalg.norm(a), _EPS, np.eye(len(a))
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        top = (weight - 1) ** 2 / 4
        bottom = weight + top - 1
        q = np.linalg.qr(np.vstack([np.sqrt(bottom) * x, one]))[0]
        new = top / bottom * x + (weight - top / bottom) / np.sqrt(bottom) * q[:len(a)] @ q[len(a):].T
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        low = min(low * (weight + top * square) / (1 + bottom * square), 1 - _EPS)
        if change < 1e-15 * len(a) or (change < 1e-5 and low > 0.9):
            break
    return x


def eigenvectors(a: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix as columns, by falling eigenvalue."""
    size, one = len(a), np.eye(len(a))
    draw = np.random.Generator(np.random.PCG64(SEED)).standard_normal((size, size))

    def split(part: np.ndarray) -> np.ndarray:
        middle, n = np.trace(part) / len(part), len(part)
        spread = np.linalg.norm(part - middle * one[:n, :n])
        if n == 1 or spread <= 4 * _EPS * scale:   # one eigenvalue: any basis will do
            return one[:n, :n]
        # The mean lies inside the spectrum; a shift that hits an eigenvalue gives no clean factor.
        for step in (np.median(np.diag(part)) - middle, 0, *(spread / n * np.array([1e-3, -1e-3, 0.03, -0.03, 0.3, -0.3]))):
            factor = _polar(part - (middle + step) * one[:n, :n])
            high = (factor + one[:n, :n]) / 2
            rank = round(np.trace(high))
            if 0 < rank < n and np.linalg.norm(high @ high - high) < 1e-10 * n:
                break
        else:
            return one[:n, :n]
        basis = draw[:n, :n]
        for _ in range(2):
            basis = np.linalg.qr(np.hstack([high @ basis[:, :rank], basis[:, rank:] - high @ basis[:, rank:]]))[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        return np.hstack([upper @ split(upper.T @ part @ upper), lower @ split(lower.T @ part @ lower)])

    scale = np.linalg.norm(a)
    found = split((a + a.T) / 2)
    return found[:, np.argsort(-np.einsum("ij,ij->j", found, a @ found), kind="stable")]


def complete(vector: Column) -> Column:
    """True for a vector that has entries, all of them finite."""
    number = lambda x: x.cast("double")
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf"))), F.lit(False))


@dataclass
class Whitening:
    """What is needed to whiten vectors of one length.

    ``n`` and ``sums`` are the number of vectors learned from and their sum per
    dimension, exact for whole numbers.  ``components`` holds unit vectors as columns,
    ``variances`` the variance along each, ``explained`` its share of the whole, and
    ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """
    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, column: pa.Array) -> np.ndarray:
        """Vectors less their mean, of which the whole part goes first so that no digits are lost."""
        whole = [s // self.n for s in self.sums]
        rest = [(s - w * self.n) / self.n for s, w in zip(self.sums, whole)]
        return matrix(column) - np.array(whole, np.float64) - np.array(rest, np.float64)

    def __call__(self, column: pa.Array) -> np.ndarray:
        return self.centred(column) @ (self.components / np.sqrt(self.variances))


def _covariance(rows: DataFrame, n: int, values) -> np.ndarray:
    """The mean product of every two values of a vector, added up on the executors."""
    def products(batches):
        total = 0
        for batch in batches:
            x = values(batch.column("vector"))
            total = total + x.T @ x
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"row": np.arange(len(total)), "products": list(total)})

    def add(batches):
        total = {}
        for batch in batches:
            for row, x in zip(batch.column("row").to_pylist(), matrix(batch.column("products"))):
                total[row] = total[row] + x if row in total else x
        if total:
            yield pa.record_batch({"row": np.array([*total]), "products": [*total.values()]})

    schema = "row long, products array<double>"
    found = rows.select("vector").mapInArrow(products, schema).repartition("row").mapInArrow(add, schema).toArrow()
    return matrix(found.column("products"))[np.argsort(found.column("row").to_numpy())] / n


def _sums(rows: DataFrame, length: int) -> tuple[int, list]:
    """The number of vectors and their sum per dimension; whole numbers are summed exactly."""
    entry = rows.schema["vector"].dataType.elementType
    exact = isinstance(entry, T.IntegralType)

    def add(batches):
        n, total = 0, np.zeros(length, np.int64 if exact else np.float64)
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            n, total = n + batch.num_rows, total + flat.reshape(-1, length).sum(axis=0, dtype=total.dtype)
        yield pa.record_batch({"n": [n], "sums": [total]})

    parts = rows.mapInArrow(add, f"n long, sums array<{'long' if exact else 'double'}>")
    return parts.agg(F.sum("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(length)])).first()


def _length(rows: DataFrame) -> int:
    found = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def fit_whitening(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening | None:
    """Learn from every vector of ``column`` that is complete (see :func:`complete`).

    Should lengths differ, the most frequent one is learned (of equally frequent ones
    the greatest).  Components without variance are left out, so equal vectors have
    none.  Without any vector the result is None.
    """
    rows = vectors.where(complete(F.col(column))).select(F.col(column).alias("vector"))
    length = _length(rows)
    if not length:
        return None
    rows = rows.where(F.size("vector") == length)
    n, sums = _sums(rows, length)
    model = Whitening(n, sums, np.eye(length), np.ones(length), np.ones(length))
    covariance = _covariance(rows, n, model.centred)
    found = eigenvectors(covariance)
    variances, whole = np.einsum("ij,ij->j", found, covariance @ found), np.trace(covariance)
    used = np.flatnonzero(variances > SMALLEST_SHARE * whole)[:components]
    model = Whitening(n, sums, found[:, used], variances[used], variances[used] / whole if len(used) else variances[used])
    if len(used):
        model.identity_error = float(np.abs(_covariance(rows, n, model) - np.eye(len(used))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None, *keep_columns: str, column: str = "embedding") -> DataFrame:
    """The columns named in ``keep_columns`` and ``whitened``, one value per component.

    Vectors that are not complete, or not of the model's length, are left out.
    """
    length = len(model.sums) if model else 0
    rows = vectors.where(complete(F.col(column)) & (F.size(column) == length)).select(*keep_columns, F.col(column).alias("vector"))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                values = shared.value(batch.column("vector"))
                out = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * values.shape[1], values.ravel())
                yield pa.record_batch([*(batch.column(c) for c in keep_columns), out], [*keep_columns, "whitened"])

    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep_columns), "whitened array<double>"])
    return rows.mapInArrow(run, schema)
