"""Whitened embeddings: leading principal directions by Chebyshev-filtered subspace iteration.

Vectors are held on a fixed grid of whole numbers, so counts, sums and deviations
are exact. The covariance matrix is never formed: a block of directions Q is
multiplied by it in passes over the centred vectors, X'(XQ), whose partial sums the
tasks add up. A polynomial of such passes damps the unwanted part of the spectrum;
QR and a Rayleigh-Ritz step then sharpen the directions until their residuals
certify them. (Zhou, Saad, Tiago and Chelikowsky, 2006.)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import acosh, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import scratch_path
from contrail.sources.tables import table_path

# The grid: an entry c becomes the whole number floor(STEPS * c) + ZERO.
STEPS = 64
ZERO = 1_000_000

# Entries of this size or more do not fit the grid.
LARGEST = float(1 << 24)

# Vectors of a packed block, and partial sums that the driver adds up at most.
BLOCK = 4096
PARTS = 64

# Residuals, as shares of the largest eigenvalue: what certifies the directions, what
# counts as reached where rounding forbids more, and the share below which an eigenvalue is zero.
CERTIFIED, REACHED, NOTHING = 1e-14, 1e-11, 1e-12
ROUNDS = 200

# What one filter may raise the leading direction by before rounding hides the others.
GAIN = 1e10


@dataclass
class Whitening:
    """What whitening needs: count and sums of the grid vectors, and one column of ``basis`` per component."""
    n: int
    sums: np.ndarray
    basis: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers on the grid."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False))


def _usual_length(vectors: DataFrame) -> int:
    """The most frequent length, the greatest on ties; 0 without vectors."""
    counts = vectors.groupBy(F.size("v").alias("d")).count()
    top = counts.orderBy(F.desc("count"), F.desc("d")).first()
    return top["d"] if top else 0


def _grid(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers, less ``ZERO``."""
    flat = np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return flat.astype(np.int64).reshape(len(vectors), -1)


def _pack(vectors: DataFrame) -> DataFrame:
    """The vectors in binary blocks, written once so that each later pass reads plain numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = _grid(batch.column(0).slice(start, BLOCK)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    path = scratch_path(vectors.sparkSession, "vectors")
    vectors.mapInArrow(pack, "block binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _total(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work(vectors)`` over all blocks.

    Tasks add up their own blocks; where there are many tasks, a second stage adds
    up their sums, so the driver gets a bounded number of them.
    """
    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(work(np.frombuffer(b.as_py(), np.int32).reshape(-1, width)) for t in batches for b in t.column(0))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(b.as_py(), kind).copy() for t in batches for b in t.column(0))

    sample = work(np.zeros((0, width), np.int32))
    kind = sample.dtype
    sums = blocks.mapInArrow(first, "part binary")
    if blocks.rdd.getNumPartitions() > PARTS:
        sums = sums.repartition(PARTS).mapInArrow(again, "part binary")
    return sum((np.frombuffer(r.part, kind) for r in sums.collect()), np.zeros(sample.size, kind)).reshape(sample.shape)


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix and their unit eigenvectors.

    The matrix is known by ``multiply`` alone. Half as many directions again as
    wanted are carried along, which keeps the damped part of the spectrum apart.
    """
    width = min(size, wanted + max(8, wanted // 2))
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    best = np.inf
    for _ in range(ROUNDS):
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = max(values[0], 0.0)
        left = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if width == size or left <= CERTIFIED * top or (left <= REACHED * top and left > best / 2):
            break
        best = min(best, left)
        # Eigenvalues from 0 to ``edge`` are damped; the others grow with their distance from it.
        # It is the last carried one, or a little below the last wanted one where these are equal.
        edge = max(min(values[-1], 0.97 * values[min(wanted, width) - 1]), 1e-9 * top)
        middle = edge / 2
        degree = int(np.clip(log(2 * GAIN) / acosh(max(top / middle - 1, 1 + 1e-6)), 2, 30))
        before, now = block, (image - middle * block) / middle
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - middle * now) / middle - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    else:
        raise RuntimeError("the leading directions did not settle")
    return values[:wanted], block[:, :wanted]


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on every usable vector of ``df``; None where no two vectors differ.

    Missing vectors and those with missing, non-finite or oversized entries are
    left out, as are vectors of another length than the most frequent one. There
    are fewer components where the vectors span fewer dimensions.
    """
    vectors = df.select(F.col(vector).cast("array<double>").alias("v")).filter(usable(F.col("v")))
    width = _usual_length(vectors)
    if not width:
        return None
    blocks = _pack(vectors.filter(F.size("v") == width))
    counts = _total(blocks, width, lambda x: np.append(x.sum(axis=0, dtype=np.int64), len(x)))
    n, sums = int(counts[-1]), counts[:-1]
    mean = sums / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return _total(blocks, width, work) / n

    values, basis = leading_directions(multiply, width, min(components, width))
    real = values > NOTHING * max(values[0], 0.0)
    values, basis = values[real], basis[:, real]
    if not len(values):
        return None
    scaled = basis / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        white = centred @ scaled
        return np.append((white.T @ white).ravel(), (centred * centred).sum())

    checked = _total(blocks, width, spread) / n
    error = np.abs(checked[:-1].reshape(len(values), -1) - np.eye(len(values))).max()
    return Whitening(n, sums, basis, values, float(checked[-1]), float(error))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows whose vector the model can take, with ``whitened`` and ``deviation`` added.

    ``whitened`` has one value per component. ``deviation`` is the squared distance
    from the mean times n squared, exact, and NULL where a long cannot hold it.
    Columns of these names are replaced.
    """
    kept = [c for c in df.columns if c not in ("whitened", "deviation", "_vector")]
    n, sums, width = model.n, model.sums, len(model.sums)
    mean, scaled = sums / n, model.basis / np.sqrt(model.values)
    source = df.select(*kept, F.col(vector).cast("array<double>").alias("_vector"))
    source = source.filter(usable(F.col("_vector")) & (F.size("_vector") == width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _grid(batch.column(len(kept)))
            white = (x - mean) @ scaled
            apart = n * x - sums
            rough = (apart.astype(np.float64) ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            exact = pa.array((apart * apart).sum(axis=1), mask=rough > 9.2e18)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, exact], [*kept, "whitened", "deviation"])

    schema = source.select(*kept, F.col("_vector").alias("whitened"), F.lit(0).cast("long").alias("deviation")).schema
    for field in schema:
        field.nullable = True
    return source.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding by component: its whitened value, and how well the fit holds."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "value"))
    return rows.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       F.col("value").alias("whitened"), shares[F.col("i")].alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))
