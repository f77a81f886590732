"""Whitening of embeddings: principal components of unit variance.

Sums and cross products are added up in the tasks; only their totals, whose size depends
on the number of dimensions alone, reach the driver.  There the covariance is split by
spectral divide and conquer: the polar factor of the covariance less a shift has the
eigenvalues 1 and -1, which gives projectors onto the components above and below the
shift, and each side is split again.  The components are sent to the tasks that whiten
the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64  # steps per unit of an embedding's entry
OFFSET = 1_000_000
COMPONENTS = 32
NO_SPREAD = 1e-13  # share of the total variance below which a component counts as constant


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps."""
    n = len(a)
    x, least = a / np.linalg.norm(a), np.finfo(float).eps
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(n))))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * (q[:n] @ q[n:].T)
        new = (new + new.T) / 2
        moved = np.abs(new - x).max()
        x, least = new, min(1.0, least * (wa + wb * square) / (1 + wc * square))
        if moved < 1e-15 * n or least >= 1 and moved < 1e-9:
            break
    return x


def _basis(projector: np.ndarray, size: int) -> np.ndarray:
    """Orthonormal basis of a projector's range."""
    start = np.random.default_rng(len(projector)).standard_normal((len(projector), size))
    q, _ = np.linalg.qr(projector @ start)
    q, _ = np.linalg.qr(projector @ q)
    return q


def components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    rounding = np.finfo(float).eps * max(np.linalg.norm(v), np.finfo(float).tiny)
    values, vectors, open_parts = [], [], [(v, np.eye(len(v)))]
    while open_parts:
        part, basis = open_parts.pop()
        n = len(part)
        diagonal = np.diag(part)
        rest = part - np.diag(diagonal)
        if n == 1 or np.abs(rest).max() <= rounding:
            values += diagonal.tolist()
            vectors += list(basis.T)
            continue
        for upper in _splits(part, diagonal):
            size = round(np.trace(upper))
            sides = [(upper, size), (np.eye(n) - upper, n - size)]
            for projector, k in sides:
                q = _basis(projector, k)
                inner = q.T @ part @ q
                open_parts.append(((inner + inner.T) / 2, basis @ q))
            break
        else:
            raise ArithmeticError("no shift separates the components")
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).T[:, order]


def _splits(part: np.ndarray, diagonal: np.ndarray) -> Iterator[np.ndarray]:
    """Projectors onto the components above a shift, for shifts that separate some.

    The median and mean of the diagonal come first.  A shift that meets an eigenvalue
    gives no projector; further ones are then drawn from the range of the eigenvalues.
    """
    n = len(part)
    reach = np.linalg.norm(part - np.eye(n) * diagonal.mean())
    draw = np.random.default_rng(n)
    tries = [np.median(diagonal), diagonal.mean(), *(diagonal.mean() + reach * draw.uniform(-1, 1, 200) * 0.5 ** (np.arange(200) % 40))]
    for shift in tries:
        u = polar_factor(part - shift * np.eye(n))
        if np.abs(u @ u - np.eye(n)).max() < 1e-12 * n and -n < round(np.trace(u)) < n:
            yield (u + np.eye(n)) / 2


@dataclass
class Whitener:
    """What whitening needs: row count, exact sums, and the components."""

    rows: int
    sums: np.ndarray  # of the whole numbers, per dimension
    values: np.ndarray  # variance of each component, falling
    vectors: np.ndarray  # unit vectors as columns
    total: float  # variance of all dimensions together

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole numbers to whitened values; a component without spread gives nan."""
        spread = np.where(self.values > NO_SPREAD * self.total, self.values, np.nan)
        return centred(x, self.rows, self.sums) @ self.vectors / np.sqrt(spread)


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Rows less the mean, subtracting its whole part exactly first."""
    whole = sums // rows
    return (x - whole) - (sums - whole * rows) / rows


def whole_numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Entries as whole numbers, one row per vector."""
    column = batch.column(name)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * flat) + OFFSET).astype(np.int64).reshape(len(column), -1)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has finite entries only."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return vectors.where(F.col(column).isNotNull() & ~F.exists(column, bad) & (F.size(column) > 0))


def _total(vectors: DataFrame, column: str, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of what ``add`` makes of a batch; None without rows.

    Each task sends its own total, entry by entry, and Spark adds them up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = add(whole_numbers(batch, column))
                if total is not None and part.shape != total.shape:
                    raise ValueError("vectors differ in length")
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    rows = vectors.select(column).mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)]) if rows else None


def fit(vectors: DataFrame, column: str = "embedding", keep: int = COMPONENTS) -> Whitener | None:
    """Components of the usable rows of ``vectors``; None if there are none.

    The covariance divides by the number of rows and is centred before multiplying.
    """
    vectors = usable(vectors, column)
    sums = _total(vectors, column, "bigint", lambda x: np.append(x.sum(0), len(x)))
    if sums is None:
        return None
    sums, n = sums[:-1], int(sums[-1])

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)
        return c.T @ c

    v = _total(vectors, column, "double", products).reshape(len(sums), len(sums)) / n
    values, axes = components((v + v.T) / 2)
    return Whitener(n, sums, values[:keep], axes[:, :keep], float(np.trace(v)))


def identity_error(vectors: DataFrame, model: Whitener, column: str = "embedding") -> float:
    """Largest difference of the whitened rows' covariance from the identity.

    Components without spread are left out.
    """

    def products(x: np.ndarray) -> np.ndarray:
        w = model.whiten(x)
        return w.T @ w

    size = len(model.values)
    cov = _total(usable(vectors, column), column, "double", products).reshape(size, size) / model.rows
    return float(np.nanmax(np.append(np.abs(cov - np.eye(size)), 0.0)))


def whitened(vectors: DataFrame, model: Whitener, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each usable row with its whitened vector and its squared deviation from the mean.

    Returns the key, ``whitened`` (one value per component; null without spread) and
    ``deviation``, the exact sum over dimensions of (rows * x - sum)^2.  A deviation
    beyond 64 bits raises an error.  Repeated rows are whitened like all others.
    """
    size = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = whole_numbers(batch, column)
            off = model.rows * x - model.sums
            if (off.astype(float) ** 2).sum(1).max() > 2.0**63 - 2.0**20:
                raise OverflowError("the exact deviation exceeds 64 bits")
            w = model.whiten(x).ravel()
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * size, pa.array(w, mask=np.isnan(w)))
            yield pa.record_batch({"key": batch.column(key), "whitened": lists, "deviation": (off * off).sum(1)})

    kind = vectors.schema[key].dataType.simpleString()
    rows = usable(vectors, column).select(key, column).mapInArrow(run, f"key {kind}, whitened array<double>, deviation bigint")
    return rows.withColumnRenamed("key", key)
