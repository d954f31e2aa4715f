"""Whitened embeddings: uncorrelated components of unit variance, fitted on all different vectors.

Spark adds up the scatter matrix, whose size depends on the vectors' length alone. The eigenvectors
then come from two small steps: a Cholesky factor of the scatter matrix, taking the largest
remaining diagonal entry first, and rotations of pairs of the factor's columns until all are
orthogonal. A column's squared length is then an eigenvalue, and its direction the component. Small
eigenvalues come out as exactly as large ones, since the factor is never multiplied out again.

Vectors are quantized to whole numbers, so sums are exact and don't depend on how Spark deals rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import scratch_root

#: Sums of products stay exact in a double up to this size.
_EXACT = 1 << 53
#: Columns whose cosine is below this count as orthogonal.
_ORTHOGONAL = 1e-15


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor L with L @ L.T == ``matrix`` (symmetric, no negative eigenvalues); its rank is the number of columns.

    The rows of L are in the matrix's order, so L is triangular once they follow the pivots.
    """
    rest = np.array(matrix, dtype=np.float64)
    n = len(rest)
    factor = np.zeros((n, n))
    least = n * np.finfo(np.float64).eps * max(np.diag(rest), default=0.0)
    left = np.ones(n, dtype=bool)
    for k in range(n):
        pivot = int(np.argmax(np.where(left, np.diag(rest), -np.inf)))
        if rest[pivot, pivot] <= least:
            return factor[:, :k]
        column = np.where(left, rest[:, pivot], 0.0) / np.sqrt(rest[pivot, pivot])
        factor[:, k] = column
        rest -= np.outer(column, column)
        left[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first (one-sided Jacobi).

    A sweep rotates every pair of columns once, in rounds of pairs that have no column in common.
    """
    work = np.array(factor.T)
    n = len(work)
    if n % 2:
        work = np.vstack([work, np.zeros(work.shape[1])])
    seats = np.arange(len(work))
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(work) - 1):
            a, b = seats[: len(work) // 2], seats[len(work) // 2 :][::-1]
            x, y = work[a], work[b]
            xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
            scale = np.sqrt(xx * yy)
            cosine = np.divide(np.abs(xy), scale, out=np.zeros_like(xy), where=scale > 0)
            worst = max(worst, cosine.max())
            turn = cosine > _ORTHOGONAL
            slope = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cos = 1 / np.hypot(1.0, tangent)
            sin = cos * tangent
            work[a] = cos[:, None] * x - sin[:, None] * y
            work[b] = sin[:, None] * x + cos[:, None] * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= _ORTHOGONAL * max(factor.shape):
            break
    order = np.argsort(-np.einsum("ij,ij->i", work, work), kind="stable")[:n]
    return work[order].T


class _Sums:
    """For each task, the sum of its vectors less ``centre``, or of their outer products, by matrix row."""

    schema = "at int, high array<long>, low array<long>"

    def __init__(self, centre: np.ndarray | None = None):
        self.centre = centre

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            column = batch.column("x")
            if batch.num_rows:
                x = column.flatten().to_numpy().reshape(batch.num_rows, -1)
                own = self._sums(x)
                total = own if total is None else total + own
        if total is not None:
            # In two parts, as 64 bits don't hold every sum.
            halves = {"high": total >> 32, "low": total & 0xFFFFFFFF}
            lists = {name: pa.array(half.tolist(), pa.list_(pa.int64())) for name, half in halves.items()}
            yield pa.record_batch({"at": np.arange(len(total), dtype=np.int32)} | lists)

    def _sums(self, x: np.ndarray) -> np.ndarray:
        if self.centre is None:
            return x.astype(object).sum(axis=0)[None] if np.abs(x).max(initial=0) >= _EXACT // len(x) else x.sum(axis=0).astype(object)[None]
        x = x - self.centre
        largest = int(np.abs(x).max(initial=0))
        if largest * largest * len(x) < _EXACT:
            y = x.astype(np.float64)
            return (y.T @ y).astype(np.int64).astype(object)
        y = x.astype(object)
        return y.T @ y


def _total(parts: DataFrame) -> dict[int, dict[str, np.ndarray]]:
    """The arrays of each matrix row ``at``, added up over all tasks."""

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({name: rows[name][:1] if name == "at" else [np.sum(np.stack(rows[name]), axis=0)] for name in rows})

    totals = parts.groupBy("at").applyInPandas(added, parts.schema).collect()  # as many rows as the matrix has
    return {row["at"]: {name: np.array(row[name]) for name in parts.columns[1:]} for row in totals}


def _added(vectors: DataFrame, centre: np.ndarray | None = None) -> np.ndarray:
    """The tasks' sums added up, as a matrix of Python integers."""
    totals = _total(vectors.select("x").mapInArrow(_Sums(centre), _Sums.schema))
    return np.array([(halves["high"].astype(object) << 32) + halves["low"] for _, halves in sorted(totals.items())], dtype=object)


class Whitening(NamedTuple):
    """What ``fit`` found in ``n`` different vectors of sum ``sums``, both exact.

    ``components`` has a unit column for each eigenvalue in ``variances``, which fall; ``total`` is
    the sum of all eigenvalues.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def quantized(vectors: DataFrame, scale: int, shift: int) -> DataFrame:
    """``vectors(vec_id, embedding)`` with ``x``: floor(scale * component) + shift for each component.

    Null vectors and those with a null or non-finite component are left out, and so are empty ones
    and all that aren't as long as most are (of equally frequent lengths, the longest counts).
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(sound & (F.size("embedding") > 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.first()
    rows = rows.where(F.size("embedding") == (usual["length"] if usual else 0))
    return rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c * scale) + shift).alias("x"))


def fit(vectors: DataFrame, most: int = 16) -> Whitening:
    """The first ``most`` components of the different vectors in ``vectors(x)``.

    There are fewer where the vectors vary in fewer directions, and none for less than two vectors.
    """
    n = vectors.count()
    if n < 2:
        sums = _added(vectors)[0].tolist() if n else []
        return Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    sums = _added(vectors)[0]
    centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    # Around the whole numbers next to the means; the small rest is taken off exactly.
    rest = sums - n * centre.astype(object)
    scatter = n * _added(vectors, centre) - np.outer(rest, rest)
    covariance = np.array([[float(Fraction(v, n * n)) for v in row] for row in scatter])
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :most]
    variances = np.einsum("ij,ij->j", columns, columns)
    return Whitening(n, sums.tolist(), columns / np.sqrt(variances), variances, float(np.trace(covariance)))


class _Whitened:
    """Vectors projected on the components, with unit variance; ``deviation`` as in ``whitened``."""

    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"

    def __init__(self, fitted: Whitening):
        self.fitted = fitted

    def project(self, x: np.ndarray) -> np.ndarray:
        n, sums = self.fitted.n, self.fitted.sums
        centre = [round(Fraction(s, n)) for s in sums]
        rest = np.array([float(Fraction(s, n) - c) for s, c in zip(sums, centre, strict=True)])
        y = (x - np.array(centre, dtype=np.int64)).astype(np.float64) - rest
        return y @ self.fitted.components / np.sqrt(self.fitted.variances)

    def deviation(self, x: np.ndarray) -> list[int]:
        n, sums = self.fitted.n, np.array(self.fitted.sums, dtype=object)
        centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
        rest = (n * centre.astype(object) - sums).astype(object)  # within n / 2 of 0
        y = x - centre
        if n * (int(np.abs(y).max(initial=0)) + 1) < (1 << 31) // max(1, int(np.sqrt(x.shape[1])) + 1):
            far = n * y + rest.astype(np.int64)
            return (far * far).sum(axis=1).tolist()
        far = n * y.astype(object) + rest
        return (far * far).sum(axis=1).tolist()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.record_batch(
                    {
                        "vec_id": batch.column("vec_id"),
                        "deviation": pa.array([d if d < 10**38 else None for d in self.deviation(x)], pa.decimal128(38, 0)),
                        "whitened": pa.array(self.project(x).tolist(), pa.list_(pa.float64())),
                    }
                )


class _Correlations(_Whitened):
    """For each task, the sum of its whitened vectors and of their outer products."""

    schema = "at int, total array<double>"

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(self.fitted.variances)
        total = np.zeros((k + 1, k))
        for batch in batches:
            if batch.num_rows:
                z = self.project(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1))
                total += np.vstack([z.T @ z, z.sum(axis=0)])
        yield pa.record_batch({"at": np.arange(k + 1, dtype=np.int32), "total": pa.array(total.tolist(), pa.list_(pa.float64()))})


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened ``vectors(x)`` is from the identity, at its worst entry."""
    k = len(fitted.variances)
    if not k:
        return 0.0
    totals = _total(vectors.select("x").mapInArrow(_Correlations(fitted), _Correlations.schema))
    matrix = np.array([totals[at]["total"] for at in range(k + 1)]) / fitted.n
    return float(np.abs(matrix[:k] - np.outer(matrix[k], matrix[k]) - np.eye(k)).max())


def whitened(vectors: DataFrame, most: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for ``vectors(vec_id, embedding)``.

    Every row that ``quantized`` keeps comes back once for each component; repeated vectors are
    fitted once but all come back, with their vec_id or without. ``deviation`` is the squared
    distance from the mean, times n squared, null beyond 38 digits; ``explained`` the component's
    share of all variance. Scaled components may reach 2^53; directions with less than some 1e-15 of
    the largest variance count as having none.
    Other columns are ignored. Vectors without any variance have no components, so no rows.
    """
    scratch_root(vectors.sparkSession)
    rows = quantized(vectors, scale, shift)
    different = rows.select("x").distinct().checkpoint()
    fitted = fit(different, most)
    error = identity_error(different, fitted)
    explained = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances)).cast("array<double>")
    found = rows.mapInArrow(_Whitened(fitted), _Whitened.schema)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
