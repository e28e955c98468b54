"""Whitening of embeddings: directions of the covariance, scaled to unit variance.

The eigenvectors are first found in single precision and then corrected by matrix multiplications in higher precision, each
of which squares the error. Eigenvalues that lie too close together for that are separated by a small problem of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.staging import staged, work_dir
from churnforge.llm.vectors import matrix, summed, whole_entries

#: Entries become whole numbers of 1/64, shifted to be positive.
SCALE, SHIFT = 64, 1_000_000
_WIDE = np.longdouble


def _orthonormal(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthonormal columns made orthonormal; each step squares the error."""
    for _ in range(3):
        vectors = vectors + vectors @ (np.eye(vectors.shape[1], dtype=_WIDE) - vectors.T @ vectors) / 2
    return vectors


def _split_cluster(cov: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Rotate the approximate eigenvectors of close eigenvalues among themselves.

    Their common part is taken off before the small problem is rounded to double precision, so that only their differences
    count."""
    basis = _orthonormal(near)
    inner = basis.T @ cov @ basis
    inner -= np.eye(len(inner), dtype=_WIDE) * np.trace(inner) / len(inner)
    size = np.abs(inner).max()
    return _orthonormal(basis @ np.linalg.eigh((inner / size).astype(float))[1].astype(_WIDE)) if size else basis


def eigenvectors(cov: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, correct to double precision."""
    cov = cov.astype(_WIDE)
    scale = np.abs(cov).max() or _WIDE(1)
    cov = cov / scale
    vectors = np.linalg.eigh(cov.astype(np.float32))[1].astype(_WIDE)
    norm, one = np.sqrt((cov**2).sum()), np.eye(len(cov), dtype=_WIDE)
    for _ in range(rounds):
        for split in (True, False):
            lost, inner = one - vectors.T @ vectors, vectors.T @ cov @ vectors
            lost, inner = (lost + lost.T) / 2, (inner + inner.T) / 2  # rounding would grow where gaps are small
            values = np.diag(inner) / (1 - np.diag(lost))
            off = inner - np.diag(values)
            close = 2 * (np.sqrt((off**2).sum()) + norm * np.sqrt((lost**2).sum()))
            if not split:
                break
            order = np.argsort(values)
            for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1):
                if len(cluster) > 1:
                    vectors[:, cluster] = _split_cluster(cov, vectors[:, cluster])
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        change = np.where(apart, (inner + values[None, :] * lost) / np.where(apart, gaps, 1), lost / 2)
        vectors = vectors + vectors @ change
        if np.abs(change).max() < 1e-17:
            break
    vectors = _orthonormal(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass
class Whitening:
    """What is learned from ``n`` vectors with the per-dimension ``sums``; a column of ``vectors`` for each component."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance to the mean, exact."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.vectors / np.sqrt(self.values)


def fit_whitening(rows: DataFrame, entries: str, dimensions: int, components: int = 32) -> Whitening:
    """Learn from all ``rows``, whose column ``entries`` holds whole numbers.

    Products are formed from whole numbers centred on the nearest whole number to the mean, so their sums are exact and do
    not depend on the order of tasks; what is left of the mean, less than one half, is taken off exactly. Components
    without variance are left out."""
    totals = summed(rows, lambda b: np.append(matrix(b.column(entries)).sum(axis=0), b.num_rows), (dimensions + 1,))
    n, sums = int(totals[-1]), totals[:-1]
    centre = (2 * sums + n) // (2 * n)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = (matrix(batch.column(entries)) - centre).astype(float)
        return np.rint(x.T @ x).astype(np.int64)

    exact, rest = summed(rows.select(entries), products, (dimensions, dimensions)).astype(object), (sums - n * centre).astype(object)
    cov = (n * exact - np.outer(rest, rest)).astype(_WIDE) / _WIDE(n) ** 2
    values, vectors = eigenvectors(cov)
    some = np.flatnonzero(values > dimensions * 1e-15 * max(values[0], 0))[:components]
    return Whitening(n, sums, vectors[:, some].astype(float), values[some].astype(float), (values[some] / np.trace(cov)).astype(float))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is the squared distance of the vector from the mean times n squared, in whole units of 1/64, exact; null
    where it exceeds a long. ``identity_error`` is how far the covariance of all whitened rows is from the identity.

    Vectors that are null or hold null, NaN or infinite entries are left out; the others must have one length. Repeated rows
    count and are returned each; a null id is kept. With no variance at all, as with one vector, and for an empty table the
    result is empty. Other columns are ignored. The driver holds one matrix of dimensions x dimensions.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select(F.col(key).alias("vec_id"), whole_entries(F.col(vector), SCALE, SHIFT).alias("x")).where("x IS NOT NULL"),
                  f"{work_dir(spark, 'whitening')}/rows")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    first = rows.select(F.size("x").alias("n")).first()
    model = fit_whitening(rows, "x", first["n"], components) if first and first["n"] else None
    if model is None or not len(model.values):
        return spark.createDataFrame([], schema)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        found = np.column_stack([model.whitened(matrix(batch.column("x"))), np.ones(batch.num_rows)])
        return found.T @ found

    k = len(model.values)
    sums = summed(rows.select("x"), products, (k + 1, k + 1), float) / model.n
    error = float(np.abs(sums[:k, :k] - np.outer(sums[:k, k], sums[:k, k]) - np.eye(k)).max())

    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                x = matrix(part.column("x"))
                far = model.centred(x)
                fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**62
                columns = {
                    "vec_id": part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(x) * k, model.n)),
                    "deviation": pa.array(np.repeat((far * far).sum(axis=1), k), mask=np.repeat(~fits, k)),
                    "whitened": pa.array(model.whitened(x).ravel()),
                    "explained": pa.array(np.tile(model.explained, len(x))),
                    "identity_error": pa.array(np.full(len(x) * k, error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema)
