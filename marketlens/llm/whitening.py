"""Whitening of vectors: principal components from distributed, shifted Cholesky QR passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Passes over the vectors. Each multiplies how far the columns are from orthogonal by about the rounding error of a double.
PASSES = 3
#: Components whose share of the largest deviation is below this are rounding noise.
NOISE = 1e-10
#: Sums that one row of a partial matrix product carries.
_TILE = 32


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` rows, their ``sums`` by dimension, unit ``components`` as rows, and the ``variances`` along them.

    ``total`` is the variance over all dimensions. Sums of whole numbers are exact.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean, without losing the digits that a large common offset takes up."""
        base = [s // self.n for s in self.sums]
        rest = [float(s - self.n * b) / self.n for s, b in zip(self.sums, base)]
        return (vectors - np.array(base, vectors.dtype)).astype(np.float64) - np.array(rest)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    bad = F.exists(vector_col, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~bad)


def _matrices(column: pa.Array, width: int, rows: int = 20_000) -> Iterator[np.ndarray]:
    for lo in range(0, len(column), rows):
        part = column.slice(lo, rows)
        values = part.flatten()
        if len(values) != width * len(part):
            raise ValueError(f"all vectors must have {width} dimensions")
        yield values.to_numpy(zero_copy_only=False).reshape(-1, width)


def _gram(vectors: DataFrame, vector_col: str, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the outer product of ``change``'s result with itself.

    Each task adds up its own rows. Spark adds those sums by place in the matrix, so only the matrix reaches the driver.
    """
    tiles = -(-width // _TILE)
    names = [f"s{i}" for i in range(_TILE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, tiles * _TILE))
        for batch in batches:
            for part in _matrices(batch.column(0), width):
                q = change(part)
                total[:, :width] += q.T @ q
        parts = total.reshape(-1, _TILE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), *(pa.array(np.ascontiguousarray(c)) for c in parts.T)], ["at", *names])

    sums = vectors.select(vector_col).mapInArrow(run, ", ".join(["at long", *(f"{c} double" for c in names)])).groupBy("at").agg(*[F.sum(c).alias(c) for c in names])
    out = np.zeros((width * tiles, _TILE))
    for row in sums.collect():
        out[row[0]] = row[1:]
    return out.reshape(width, -1)[:, :width]


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor."""
    return np.linalg.solve(factor.T, rows.T).T


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor. Later passes need no shift, unless columns depend on each other."""
    width = len(gram)
    shift = 11 * width * (width + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding") -> Whitening | None:
    """Principal components of all vectors, to the precision of a double; None without rows.

    Vectors are arrays of whole numbers or of doubles, all of the same length and as ``usable`` leaves them.

    The centred rows A are never decomposed themselves. A pass computes the matrix AᵀA in parallel and takes its Cholesky
    factor, after a small shift that keeps the factor defined when columns depend on each other. Solving the rows against
    the factor makes their columns nearly orthogonal; repeating that on the result removes what rounding left. The
    product of the factors is the R of a QR decomposition of A, whose small singular value decomposition gives the
    components. Unlike an eigenvalue decomposition of AᵀA, this keeps the small components precise.
    """
    whole = isinstance(vectors.schema[vector_col].dataType.elementType, T.IntegralType)
    number = "decimal(38,0)" if whole else "double"
    sums = vectors.select(F.posexplode(vector_col).alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast(number)).alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, width = sums[0]["n"], len(sums)
    if any(r["n"] != n for r in sums):
        raise ValueError("all vectors must have the same number of dimensions")
    mean = Whitening(n, [int(r["s"]) if whole else r["s"] for r in sums], np.zeros((0, width)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def rows(part: np.ndarray) -> np.ndarray:
        q = mean.centred(part)
        for factor in factors:
            q = _solved(q, factor)
        return q

    total = 0.0
    for _ in range(PASSES):
        gram = _gram(vectors, vector_col, width, rows)
        total = total or float(np.trace(gram)) / n
        if not total:
            return Whitening(n, mean.sums, np.zeros((0, width)), np.zeros(0), 0.0)
        factors.append(_factor(gram, shifted=not factors))
    r = np.eye(width)
    for factor in factors:
        r = factor @ r
    _, size, components = np.linalg.svd(r)
    some = size > NOISE * size[0]
    return Whitening(n, mean.sums, components[some], size[some] ** 2 / n, total)


def whiten(vectors: DataFrame, fitted: Whitening, most: int | None = None, vector_col: str = "embedding", whitened_col: str = "whitened") -> DataFrame:
    """Append each vector's place along the first ``most`` components, in standard deviations.

    All rows and columns stay; a column named like ``whitened_col`` is replaced. Over the rows that the transform was
    fitted on, the new values have mean 0, variance 1 and no correlation.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(fitted)
    kept = [F.col(f"`{c}`") for c in vectors.columns if c != whitened_col]
    width = len(fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        turn = (own.components[:most] / np.sqrt(own.variances[:most])[:, None]).T
        for batch in batches:
            parts = [np.zeros((0, turn.shape[1])), *(own.centred(x) @ turn for x in _matrices(batch.column(batch.num_columns - 1), width))]
            values = np.concatenate(parts)
            at = np.arange(len(values) + 1, dtype=np.int32) * turn.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(at.astype(np.int32), values.reshape(-1))], [*batch.schema.names[:-1], whitened_col])

    schema = vectors.select(*kept, F.expr("cast(null as array<double>)").alias(whitened_col)).schema
    return vectors.select(*kept, F.col(vector_col).alias("__vector")).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, whitened_col: str = "whitened") -> float:
    """How far the covariance of whitened rows is from the identity: its largest absolute difference in any place."""
    first = whitened.select(F.size(whitened_col)).first()
    if first is None or first[0] < 1:
        return 0.0
    k = first[0]
    # A column of ones gives the sums along with the products.
    gram = _gram(whitened.select(F.concat(F.array(F.lit(1.0)), whitened_col).alias("v")), "v", k + 1, lambda x: x)
    n, mean = gram[0, 0], gram[0, 1:] / gram[0, 0]
    return float(np.abs(gram[1:, 1:] / n - np.outer(mean, mean) - np.eye(k)).max())
