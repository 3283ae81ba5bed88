"""Whitening vectors with principal components from Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix A. Each step multiplies A with a short
vector v and A's transpose with the tall result u, in one pass of Spark tasks over the
rows. Step by step this turns A into a small bidiagonal matrix, whose singular values and
vectors are those of A. All u are combinations of A's columns, so only their short
coefficients are kept, never a tall vector, and both u and v are reorthogonalised in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.tables import keep

COMPONENTS, GRID = 32, 64
OUT_ROWS = 1 << 16
_TINY = 1e-13
_SCHEMA = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """Whitened coordinates of each vector on the leading components.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Entries are rounded
    down to multiples of 1 / ``grid`` and counted in these, so that sums are exact and do not
    depend on how rows are spread. Vectors that are null, empty, hold null or non-finite
    entries, or have another length than most are left out.

    One row per vector and component (from 1, by falling variance): vec_id, component; n, the
    number of vectors; deviation, the squared distance from the mean times n squared, exact;
    whitened, the coordinate along the component divided by its standard deviation; explained,
    the component's share of the total variance; identity_error, the largest difference
    between the covariance of all whitened vectors and the identity matrix. There are fewer
    components, or none, where the vectors vary in fewer directions.
    """
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    counted = F.transform("embedding", lambda c: F.floor(c.cast("double") * grid))
    points = keep(vectors.where(~bad & (F.size("embedding") > 0)).select("vec_id", counted.alias("x"), F.size("embedding").alias("length")), "whitening-points")
    most = points.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if not most:
        return vectors.sparkSession.createDataFrame([], _SCHEMA)
    points, n = points.where(F.col("length") == most["length"]).select("vec_id", "x"), most["count"]
    sums = _totals(points, lambda x: x.sum(axis=0), most["length"], "bigint")
    vectors_t, variances, total = principal_components(_products(points, sums, n), most["length"], n, components)
    scaled = vectors_t.T / np.sqrt(variances)
    shares, count = variances / total if total else variances, len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = _centred(x, sums, n) @ scaled
        return np.concatenate((white.sum(axis=0), (white.T @ white).ravel()))

    moments = _totals(points, moments, count + count**2, "double") / n
    covariance = moments[count:].reshape(count, count) - np.outer(moments[:count], moments[:count])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, OUT_ROWS // max(1, count))
        for batch in batches:
            for part in (batch.slice(start, rows) for start in range(0, batch.num_rows if count else 0, rows)):
                x = _matrix(part.column("x"))
                size, white = len(x), _centred(x, sums, n) @ scaled
                every = pa.array(np.repeat(np.arange(size), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id").take(every),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                        pa.array(np.full(size * count, n)),
                        _deviations(x * n - sums).take(every),
                        pa.array(white.ravel()),
                        pa.array(np.tile(shares, size)),
                        pa.array(np.full(size * count, error)),
                    ],
                    names=[part.split()[0] for part in _SCHEMA.split(", ")],
                )

    return points.mapInArrow(run, _SCHEMA)


def principal_components(product: Callable[[np.ndarray], tuple[np.ndarray, float]], length: int, n: int, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Leading components (rows), their variances, and the total variance of n centred rows A.

    ``product(w)`` gives A'Aw and the sum of A's squares. The steps end when the components
    are exact to rounding and what no step has explained is less than the last of them, so
    that none can have been missed; at the latest after ``length`` steps.
    """
    rng = np.random.default_rng(0)
    right, left, images = np.zeros((0, length)), np.zeros((0, length)), np.zeros((0, length))
    alphas, betas = [], []
    v, beta = _orthogonal(rng.standard_normal(length), right), 0.0
    while True:
        right = np.vstack((right, v))
        w = v - beta * left[-1] if beta else v
        z, total = product(w)
        scale = np.sqrt(total)
        for _ in range(2):  # u = Aw against all earlier u, by their coefficients
            shares = left @ z
            w, z = w - shares @ left, z - shares @ images
        alpha = np.sqrt(max(0.0, w @ z))
        if alpha <= _TINY * scale:
            alpha, w, z = 0.0, np.zeros(length), np.zeros(length)
        else:
            w, z = w / alpha, z / alpha
        left, images = np.vstack((left, w)), np.vstack((images, z))
        alphas.append(alpha)
        rest = z - alpha * v
        for _ in range(2):
            rest -= (right @ rest) @ right
        beta = float(np.linalg.norm(rest))
        small = np.diag(alphas) + np.diag(betas, 1)
        u, deviations, v_small = np.linalg.svd(small)
        found = int((deviations[:components] > 1e-10 * scale).sum()) if total else 0
        if len(alphas) == length or not total:
            break
        missed = total - (deviations**2).sum()
        if found == components and beta * np.abs(u[-1, :found]).max() <= _TINY * deviations[0] and missed < deviations[found - 1] ** 2:
            break
        if beta <= _TINY * scale:  # the rows do not mix these directions with others: go on with a new one
            rest, beta = rng.standard_normal(length), 0.0
        v = _orthogonal(rest, right)
        betas.append(beta)
    return v_small[:found] @ right, deviations[:found] ** 2 / n, total / n


def _orthogonal(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v / np.linalg.norm(v)
        v = v - (others @ v) @ others
    return v / np.linalg.norm(v)


def _products(points: DataFrame, sums: np.ndarray, n: int) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            rows = _centred(x, sums, n)
            return np.append((rows @ w) @ rows, (rows * rows).sum())

        got = _totals(points, part, len(w) + 1, "double")
        return got[:-1], float(got[-1])

    return product


def _totals(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Sum over all rows of what ``part`` gives for some of them: ``size`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column("x"))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "value"])

    table = points.select("x").mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size, dtype=np.int64 if kind == "bigint" else np.float64)
    totals[table.column("place").to_numpy()] = table.column("value").to_numpy()
    return totals


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    return (x * n - sums) / n  # whole numbers until the division


def _deviations(apart: np.ndarray) -> pa.Array:
    kind = pa.decimal128(38, 0)
    if np.abs(apart).max(initial=0) < np.sqrt(2**62 / apart.shape[1]):
        return pa.array((apart**2).sum(axis=1)).cast(kind)
    return pa.array([Decimal(sum(int(c) ** 2 for c in row)) for row in apart], kind)
