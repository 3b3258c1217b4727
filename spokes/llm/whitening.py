"""Whitened vectors: their strongest principal axes, each scaled to variance one.

The axes are the top eigenvectors of the vectors' covariance.  A block of
candidate axes is improved in rounds.  In each, a Chebyshev polynomial of the
covariance blows up the strongest directions of the block and damps the
others; QR makes the block orthonormal again, and a Rayleigh-Ritz step turns
it into estimates with a residual each.  The rounds end once the residuals
certify the wanted axes.  The covariance itself is never formed: each step of
the polynomial is one pass over the vectors that multiplies their centred
table, transposed, by its product with the block.  The driver only sees the
block, a number for each dimension and candidate axis.

Entries become integers first, so counts, sums and distances are exact.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import work_dir
from spokes.sources.writers import write_and_read

#: Entries are stored as ``floor(SCALE * entry) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Candidate axes beside the wanted ones; more of them take fewer passes.
SPARE_AXES = 24
#: Passes over the vectors in each round.
DEGREE = 12
#: An axis is certified when its residual is at most this share of the largest variance.
TOLERANCE = 1e-13
MAX_ROUNDS = 60


class Moments(NamedTuple):
    """Number of vectors, and for each dimension the whole part and the remainder of its sum over that number."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n


class Axes(NamedTuple):
    """Orthonormal axes, one a column, with their variances in falling order."""

    directions: np.ndarray
    variances: np.ndarray


def fixed_point(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the integer vector ``x`` of every row whose vector is whole.

    Null vectors and vectors with null, NaN or infinite entries are left out.
    Vectors shorter than the longest are filled up with zeros.
    """
    entry_is_good = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    good = embeddings.select(F.col("vec_id"), F.col(vector).cast("array<double>").alias("v")).where(F.coalesce(F.forall("v", entry_is_good), F.lit(False)))
    size = good.agg(F.max(F.size("v"))).first()[0] or 0
    whole = F.transform("v", lambda c: F.floor(c * SCALE) + OFFSET)
    return good.select("vec_id", F.concat(whole, F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(size) - F.size("v"))).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if len(batch):
            yield batch, batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, totals, squares = 0, 0, 0
    for _, x in _matrices(batches):
        n += len(x)
        # Python's integers where 64 bits might not hold a batch's sum of squares
        x = x if np.abs(x).max(initial=0) < 2**24 else x.astype(object)
        totals, squares = totals + x.sum(0).astype(object), squares + (x * x).sum(0).astype(object)
    if n:
        sums = [pa.array([str(v) for v in column]) for column in (totals, squares)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array([n] * len(totals), pa.int64()), *sums], ["i", "n", "total", "squares"])


def moments(vectors: DataFrame) -> Moments | None:
    """Exact counts and sums of integer vectors; None if there are no entries."""
    parts = vectors.select("x").mapInArrow(_add_up, "i int, n long, total string, squares string")
    sums = parts.groupBy("i").agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "squares")])
    rows = sorted(sums.collect())
    if not rows:
        return None
    n = rows[0].n
    parted = [divmod(int(r.total), n) for r in rows]
    variance = sum(n * int(r.squares) - int(r.total) ** 2 for r in rows) / n**2
    return Moments(n, np.array([p[0] for p in parted]), np.array([p[1] for p in parted]), variance)


def _rows(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(len(matrix)), pa.int32()), pa.array(list(matrix), pa.list_(pa.float64()))], ["i", "v"])


def _sum_of(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a small matrix that ``part`` makes of every batch of vectors."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield _rows(total)

    parts = vectors.select("x").mapInArrow(summed, "i int, v array<double>")
    i, j, v = parts.select("i", F.posexplode("v").alias("j", "v")).groupBy("i", "j").agg(F.sum("v")).toArrow().columns
    return v.to_numpy()[np.lexsort((j.to_numpy(), i.to_numpy()))].reshape(-1, pc.max(j).as_py() + 1)


def covariance_times(vectors: DataFrame, about: Moments, block: np.ndarray) -> np.ndarray:
    """The covariance of ``vectors`` times ``block``, in one pass."""

    def part(x: np.ndarray) -> np.ndarray:
        centred = about.centred(x)
        return centred.T @ (centred @ block)

    return _sum_of(vectors, part) / about.n


def _amplified(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, top: float, unwanted: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, times ``block``.

    It stays within one where variances lie between zero and ``unwanted``,
    and grows fast above.  It's kept at size one for variance ``top``, so
    that nothing overflows.  ``product`` is the covariance times ``block``.
    """
    half = unwanted / 2
    at_top = half / (top - half)
    ratio = at_top
    before, now = block, (product - half * block) * (ratio / half)
    for _ in range(degree - 1):
        following = 1 / (2 / at_top - ratio)
        before, now = now, (times(now) - half * now) * (2 * following / half) - before * (ratio * following)
        ratio = following
    return now


def principal_axes(vectors: DataFrame, about: Moments, components: int = 8) -> Axes:
    """The ``components`` directions of most variance; fewer if the vectors vary in fewer.

    The spare candidates look for directions that the wanted ones miss.
    Raises an error if the residuals don't fall far enough.
    """
    size = len(about.whole)
    times = functools.partial(covariance_times, vectors, about)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, components + SPARE_AXES))))[0]
    for _ in range(MAX_ROUNDS):
        product = times(block)
        projected = block.T @ product
        variances, turn = np.linalg.eigh((projected + projected.T) / 2)
        variances, turn = variances[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * variances, axis=0)[:components]
        if (residuals <= TOLERANCE * max(variances[0], 0)).all() or block.shape[1] == size:
            varies = variances[:components] > 1e-12 * variances[0] if variances[0] > 0 else np.zeros(0, bool)
            wanted = int(varies.sum())
            return Axes(block[:, :wanted], variances[:wanted])
        block = np.linalg.qr(_amplified(times, block, product, variances[0], max(variances[-1], 1e-9 * variances[0]), DEGREE))[0]
    raise RuntimeError(f"principal axes not certified after {MAX_ROUNDS} rounds: residuals {residuals}")


def _project(batches: Iterator[pa.RecordBatch], about: Moments, scaled: np.ndarray) -> Iterator[pa.RecordBatch]:
    n, rest, axes = about.n, about.rest, scaled.shape[1]
    rest_squared = sum(int(r) ** 2 for r in rest)
    for batch, x in _matrices(batches):
        near = x - about.whole
        # the sum of (n * near - rest) ** 2, with its large factors taken out
        sums = zip((near * near).sum(1).tolist(), (near @ rest).tolist(), strict=True)
        away = [n * n * squares - 2 * n * mixed + rest_squared for squares, mixed in sums]
        rows = np.repeat(np.arange(len(x)), axes)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, axes + 1, dtype=np.int32), len(x))),
                pa.array(away, pa.int64()).take(pa.array(rows)),
                pa.array((about.centred(x) @ scaled).ravel()),
            ],
            ["vec_id", "component", "deviation", "whitened"],
        )


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 8) -> DataFrame:
    """Every whole vector's position on each of the strongest principal axes.

    Returns ``vec_id``, ``component`` from 1, the number ``n`` of vectors,
    ``deviation`` (exact squared distance from the mean, times ``n`` squared;
    an error if 64 bits don't hold it), ``whitened``, ``explained`` (the
    axis's share of all variance) and ``identity_error``, how far the
    covariance of ``whitened`` is from the identity at most.  Repeated rows
    each count.  There are fewer components where the vectors vary in fewer
    directions, and no rows if they don't vary at all.
    """
    spark = embeddings.sparkSession
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, deviation long, whitened double"
    vectors = fixed_point(embeddings, vector)
    vectors = write_and_read(vectors, work_dir(spark, "whitening"))
    about = moments(vectors)
    axes = principal_axes(vectors, about, components) if about else None
    if axes is None or not len(axes.variances):
        return spark.createDataFrame([], f"{schema}, n long, explained double, identity_error double").select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    scaled = axes.directions / np.sqrt(axes.variances)

    def second_moments(x: np.ndarray) -> np.ndarray:
        z = about.centred(x) @ scaled
        return np.vstack([z.T @ z, z.sum(0)])

    sums = _sum_of(vectors, second_moments) / about.n
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(sums) - 1)).max())
    shares = F.array(*[F.lit(float(v / about.total_variance)) for v in axes.variances])
    out = vectors.mapInArrow(functools.partial(_project, about=about, scaled=scaled), schema)
    return out.select("vec_id", "component", F.lit(about.n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("component") - 1].alias("explained"), F.lit(error).alias("identity_error"))
