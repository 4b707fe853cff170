"""Whitening of embeddings: uncorrelated components of unit variance.

The mean and the covariance are those of the distinct vectors.  The covariance matrix is never
formed, since squaring loses half of the digits: a QR step reduces the centred rows block by
block to one small triangle R, and the singular values and vectors of R are the deviations and
directions of the components (see ``bidiagonal``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.bidiagonal import principal_axes
from paysentry.llm.vectors import matrix
from paysentry.scratch import Scratch

#: So many triangles are reduced to one at a time.
FAN_IN = 32
#: Components with a smaller share of the variance than this are rounding errors.
_LEAST_SHARE = 1e-20


class _Centre:
    """Exact differences of whole-number vectors from their mean, ``sums / n``."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self._whole = np.array([s // n for s in sums], np.int64)
        self._rest = np.array([s % n for s in sums], np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self._whole).astype(float) - self._rest / self.n

    def deviation(self, x: np.ndarray) -> list[int]:
        """The sum of squares of ``n * x - sums`` for every row."""
        apart = x - self._whole
        most = (float(np.abs(apart).max(initial=0)) + 1) * self.n
        kind = np.int64 if most * most * x.shape[1] < 2.0**62 else object
        scaled = apart.astype(kind) * self.n - self._rest.astype(kind)
        return (scaled * scaled).sum(axis=1).tolist()


def _triangle(rows: np.ndarray) -> np.ndarray:
    """A square R with the same products ``R.T @ R`` as the rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.pad(r, ((0, max(0, r.shape[1] - len(r))), (0, 0)))


def _as_row(r: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"r": pa.array([r.ravel()], pa.list_(pa.float64()))})


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 16) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for every row of
    ``vectors`` (``vec_id``; ``terms``, ``array<long>``) and each of the first ``components``.

    The fit uses each distinct vector once; ``n`` is their number.  ``whitened`` is the row's
    distance from their mean along the component, in standard deviations (divisor ``n``), and
    ``explained`` the component's share of the variance.  ``deviation`` is the sum over all
    dimensions of ``(n * x - sum) ** 2``, exact.  ``identity_error`` says how far the covariance
    of the whitened distinct vectors is from the identity, at most.

    Rows with null terms are left out, and repeated rows stay.  Missing ends count as zeros.
    There are fewer components if the variance has fewer, and none without two different vectors.
    """
    scratch = Scratch(spark)
    columns = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = scratch.save(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "terms").where("terms is not null"))
    fit = scratch.save(vectors.select("terms").distinct())
    dims = fit.agg(F.max(F.size("terms"))).first()[0] or 0

    def values(terms: pa.Array) -> np.ndarray:
        x = matrix(terms)
        return np.pad(x, ((0, 0), (0, dims - x.shape[1])))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = values(batch.column(0))
            sums = (x >> 20).sum(axis=0), (x & ((1 << 20) - 1)).sum(axis=0)
            yield pa.RecordBatch.from_pydict(
                {"k": np.arange(dims + 1), "high": np.r_[sums[0], 0], "low": np.r_[sums[1], len(x)]}
            )

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    sums = {k: (int(high) << 20) + int(low) for k, high, low in fit.mapInArrow(add, "k long, high long, low long").groupBy("k").agg(*exact).collect()}
    n = sums.pop(dims, 0)
    if n < 2 or not dims:
        return spark.createDataFrame([], columns)
    centre = _Centre(n, [sums[k] for k in range(dims)])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            rows = centre(values(batch.column(0)))
            r = _triangle(rows if r is None else np.r_[r, rows])
        if r is not None:
            yield _as_row(r)

    def stacked(triangles: pa.ChunkedArray) -> np.ndarray:
        return _triangle(matrix(triangles).reshape(-1, dims))

    triangles = scratch.save(fit.mapInArrow(reduce_rows, "r array<double>"))
    while (left := triangles.count()) > FAN_IN:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-left // FAN_IN)))
        reduced = triangles.groupBy(group).applyInArrow(lambda part: pa.Table.from_batches([_as_row(stacked(part["r"]))]), "r array<double>")
        triangles = scratch.save(reduced)
    variance, axes = principal_axes(stacked(triangles.toArrow()["r"]), min(components, dims))
    whole = float(variance.sum())
    kept = int((variance[: axes.shape[1]] > _LEAST_SHARE * whole).sum())
    if not kept:
        return spark.createDataFrame([], columns)
    scaled, shares = axes[:, :kept] / np.sqrt(variance[:kept] / n), (variance[:kept] / whole).tolist()

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = centre(values(batch.column(0))) @ scaled
            yield pa.RecordBatch.from_pydict({"k": np.arange(kept * kept), "product": (w.T @ w).ravel()})

    covariance = fit.mapInArrow(products, "k long, product double").groupBy("k").agg(F.sum("product") / n)
    error = max(abs(v - (k // kept == k % kept)) for k, v in covariance.collect())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = values(batch.column(1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * kept, pa.int32()), pa.array((centre(x) @ scaled).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(str, centre.deviation(x)), pa.string()), lists], ["vec_id", "deviation", "w"])

    rows = vectors.mapInArrow(project, "vec_id long, deviation string, w array<double>")
    return rows.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("w").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares)), F.col("place") + 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
