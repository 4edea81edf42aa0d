"""Whiten embeddings: project them on their main directions, each with variance one.

Every task reduces its centred rows to a triangular factor by QR, and factors are stacked
and reduced again until one is left.  It has the singular values and right singular vectors
of all rows, found without forming their covariance, which would square the condition
number: Householder reflections make it bidiagonal, the shifted quotient-difference
algorithm (dqds) finds the singular values, and twisted factorisations the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.session import cut_lineage

#: Triangular factors that are stacked and reduced together.
STACKED = 32
EPS = np.finfo(float).eps


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and the matrix ``v`` with r = u b v' for some orthogonal u."""
    b, n = r.astype(float).copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n):
        w = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(w, w @ b[k:, k:])
        if k < n - 1:
            w = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return b.diagonal().copy(), b.diagonal(1).copy(), v


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of the bidiagonal matrix with diagonals ``a`` and ``b``, falling."""
    q, e = list(a * a), list(b * b)
    found, total = [], 0.0
    while q:
        n = len(q)
        if n == 1 or e[-1] <= (100 * EPS) ** 2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:n - 2]
            continue
        # The smallest eigenvalue of the last two rows is close to that of all; if the
        # shift is larger, a quotient turns negative and a smaller one is tried.
        corner = q[-2] + q[-1] + e[-1]
        shift = 2 * q[-2] * q[-1] / (corner + np.sqrt(max(corner * corner - 4 * q[-2] * q[-1], 0.0)))
        shift = 0.0 if shift <= EPS * total else shift * (1 - 8 * EPS)
        while True:
            new_q, new_e, d = [], [], q[0] - shift
            for k in range(n - 1):
                if d < 0:
                    break
                new_q.append(d + e[k])
                ratio = q[k + 1] / new_q[k]
                new_e.append(e[k] * ratio)
                d = d * ratio - shift
            if d >= 0 or shift == 0:
                break
            late = len(new_q) == n - 1  # then the last quotient says by how much it was too large
            shift = max((shift + d) * (1 - 8 * EPS) if late else shift / 4, 0.0)
            shift = 0.0 if shift <= EPS * total else shift
        q, e, total = new_q + [d], new_e, total + shift
    return np.sort(found)[::-1]


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for a squared singular value.

    The factorisation from the top and the one from the bottom meet where the rest is
    smallest; from there the vector follows without cancellation.
    """
    n, q, ratio = len(a), a * a, b / a[:-1]
    tiny = EPS * EPS * max(q.max(), value)
    down, s = np.zeros(n), np.full(n, -value)
    for k in range(n - 1):
        pivot = q[k] + s[k]
        down[k] = q[k] * ratio[k] / (pivot if abs(pivot) > tiny else tiny)
        s[k + 1] = down[k] * ratio[k] * s[k] - value
    up, p = np.zeros(n), np.full(n, q[-1] - value)
    for k in range(n - 2, -1, -1):
        pivot = q[k] * ratio[k] ** 2 + p[k + 1]
        quotient = q[k] / (pivot if abs(pivot) > tiny else tiny)
        up[k] = ratio[k] * quotient
        p[k] = p[k + 1] * quotient - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def main_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r``, falling, and its first ``count`` right singular
    vectors as columns.  Vectors of equal values are made orthogonal; directions without
    any variance are left out."""
    size = np.abs(r).max()
    if not size > 0:
        return np.zeros(r.shape[1]), np.zeros((r.shape[1], 0))
    a, b, v = bidiagonalise(r / size)
    a = np.where(np.abs(a) < 1e-140, 1e-140, a)  # a quotient needs a divisor
    values = squared_singular_values(a, b)
    random = np.random.default_rng(0)
    chosen = np.zeros((len(a), 0))
    for value in values[:count]:
        if value <= (len(a) * EPS) ** 2 * values[0]:
            break
        z = twisted_vector(a, b, value)
        rest = z - chosen @ (chosen.T @ z)
        if np.linalg.norm(rest) < 0.999:  # a value that occurred before: solve for its other vectors
            tri = np.diag(a * a + np.r_[0, b * b] - value * (1 + 4 * EPS)) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
            rest = random.normal(size=len(a))
            for _ in range(4):
                rest -= chosen @ (chosen.T @ rest)
                rest = np.linalg.solve(tri, rest / np.linalg.norm(rest))
        rest -= chosen @ (chosen.T @ rest)
        chosen = np.column_stack([chosen, rest / np.linalg.norm(rest)])
    return values * size * size, v @ chosen


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column without nulls, all of the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def triangular_factor(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of a QR factorisation of the centred rows of ``x``: one factor a task, then one for
    each ``STACKED`` of these, until few are left."""
    width = len(mean)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            if batch.num_rows:
                r = np.linalg.qr(np.vstack([r, matrix(batch.column("x")) - mean]), "r")
        if len(r):
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()]), "r": pa.array([r.ravel()], pa.list_(pa.float64()))})

    def stack(group: pa.Table) -> pa.Table:
        rows = np.concatenate([r.values.to_numpy() for r in group.column("r")]).reshape(-1, width)
        return pa.table({"part": group.column("part").slice(0, 1), "r": pa.array([np.linalg.qr(rows, "r").ravel()], pa.list_(pa.float64()))})

    factors = cut_lineage(vectors.mapInArrow(reduce_rows, "part long, r array<double>"))
    while (left := factors.count()) > STACKED:
        factors = cut_lineage(factors.groupBy((F.col("part") % (-(-left // STACKED))).alias("stack")).applyInArrow(stack, "part long, r array<double>"))
    rows = [np.array(f.r).reshape(-1, width) for f in factors.collect()]
    r = np.linalg.qr(np.vstack(rows), "r")
    return np.vstack([r, np.zeros((width - len(r), width))])


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates: (id, component, n, deviation, whitened, explained, identity_error).

    Entries are first rounded down to whole multiples of 1 / ``scale``.  The directions are
    fitted on the ``n`` distinct vectors.  For each row and component, ``whitened`` is the
    coordinate with variance one, and ``explained`` the component's share of all variance.
    ``deviation`` is the squared distance from the mean, times n squared, in whole numbers; it
    fails if it passes 64 bits.  ``identity_error`` is the largest error of the covariance of the
    whitened vectors, measured on them.

    Rows are left out whose vector is null, empty, or has a null, infinite or NaN entry,
    or another length than most.  Repeated rows are all returned.  Directions without
    variance are no components, so equal vectors give no rows, as an empty table does.
    """
    spark = embeddings.sparkSession
    entries = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale))
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.filter(finite).select(F.col(id_col).alias("id"), entries.alias("x"))
    vectors = cut_lineage(rows.select("x").distinct())
    kind = rows.schema["id"].dataType.simpleString()
    result = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = vectors.filter(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    width, n = usual
    vectors, rows = (df.filter(F.size("x") == width) for df in (vectors, rows))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((matrix(batch.column("x")).sum(0) for batch in batches if batch.num_rows), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(width)), "total": pa.array(sums)})

    sums = vectors.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.array([r.total for r in sums.orderBy("place").collect()], np.int64)
    mean = total / n
    values, directions = main_directions(triangular_factor(vectors, mean), min(components, width))
    count = directions.shape[1]
    if not count:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    projection = directions / np.sqrt(values[:count] / n)
    explained = values[:count] / values.sum()

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, count))
        for batch in batches:
            if batch.num_rows:
                z = (matrix(batch.column("x")) - mean) @ projection
                sums += z.T @ z
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(count * count)), "total": pa.array(sums.ravel())})

    sums = vectors.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    covariance = np.array([r.total for r in sums.orderBy("place").collect()]).reshape(count, count) / n
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            far = n * x.astype(float) - total
            if (far * far).sum(1).max() >= 2.0 ** 63:
                raise OverflowError("the squared distance from the mean passes 64 bits")
            deviation = ((n * x - total) ** 2).sum(1)
            z = (x - mean) @ projection
            repeat = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(repeat)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(repeat), n)), pa.array(deviation[repeat]), pa.array(z.ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(repeat), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, result).withColumnRenamed("id", id_col)


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their four main directions."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
