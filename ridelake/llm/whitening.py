"""Whitening of embeddings by shifted Cholesky QR.

The covariance of many long vectors is found without multiplying the vectors
by themselves at full spread, which would lose the small components.  A first
pass sums the Gram matrix of the centred rows and factors it by Cholesky, with
a small multiple of the identity added so that it can't fail.  The next passes
divide the rows by the factors found so far (triangular solves) and factor the
Gram matrix of what comes out, which is ever closer to the identity.  The
product of all factors is the R of a QR decomposition, and its singular values
and vectors are those of the centred rows.

Only sums of the width of one vector squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.texts import kind_of
from ridelake.llm.vectors import fixed_point, usable

#: Entries of one block of rows held by a task.
BLOCK_ENTRIES = 1 << 20
#: Components whose spread is below this share of the largest count as none.
LEAST_SPREAD = 1e-10


class Whitening(NamedTuple):
    """What ``fit`` learns; ``sums`` and ``n`` are exact."""

    scale: int
    n: int
    sums: np.ndarray
    #: One column per component: unit vectors by falling variance.
    components: np.ndarray
    variances: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray
    #: Largest entry by which the whitened rows' covariance misses the identity.
    identity_error: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times each row's difference from the mean, in whole numbers."""
        return self.n * rows - self.sums

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.deviations(rows) / self.n @ self.components / np.sqrt(self.variances)


def _blocks(batches: Iterable[pa.RecordBatch], column: int, scale: int, width: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        longest = max(width, 1, len(batch.column(column).flatten()) // max(len(batch), 1))
        step = max(1, BLOCK_ENTRIES // longest)
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            yield part, fixed_point(part.column(column), scale, width)


def _sums(vectors: DataFrame, scale: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(0, np.int64)
        for _, rows in _blocks(batches, 0, scale):
            sums = np.pad(sums, (0, max(0, rows.shape[1] - len(sums))))
            sums[: rows.shape[1]] += rows.sum(axis=0)
            n += len(rows)
        yield pa.record_batch([pa.array(range(-1, len(sums))), pa.array([n, *sums.tolist()])], ["at", "total"])

    rows = vectors.mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total")).orderBy("at").collect()
    totals = [total for _, total in rows]
    return (totals[0], np.array(totals[1:], np.int64)) if totals else (0, np.zeros(0, np.int64))


def _gram(vectors: DataFrame, scale: int, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the outer product of what ``change`` makes of each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = 0
        for _, rows in _blocks(batches, 0, scale, width):
            rows = change(rows)
            gram = gram + rows.T @ rows
        if isinstance(gram, np.ndarray):
            above = np.flatnonzero(np.triu(np.ones(gram.shape, bool)))
            yield pa.record_batch([pa.array(above), pa.array(gram.ravel()[above])], ["at", "total"])

    rows = vectors.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    size = int(round(np.sqrt(rows["at"].max() + 1)))
    gram = np.zeros(size * size)
    gram[rows["at"].to_numpy(np.int64)] = rows["total"]
    gram = gram.reshape(size, size)
    return gram + np.triu(gram, 1).T


def upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """R with ``R.T @ R = gram + shift * identity``; the shift grows until the
    factorisation succeeds, as it must when some directions have no spread."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """X with ``X @ factor = rows`` for an upper triangular factor."""
    out = np.asfortranarray(rows, dtype=float)
    for k in range(len(factor)):
        out[:, k] = (out[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def fit(df: DataFrame, vector_col: str = "embedding", components: int = 8, scale: int = 1024, passes: int = 3) -> Whitening | None:
    """Learns the whitening of all vectors, each entry read as ``floor(scale * entry)``.

    Vectors that are null or hold null or non-finite entries are left out;
    shorter vectors end in zeros; repeated rows count each time.  There are at
    most ``components`` components, and fewer if the vectors spread in fewer
    directions.  Without any vector there is no model.
    """
    vectors = df.where(usable(vector_col)).select(vector_col)
    n, sums = _sums(vectors, scale)
    if not n:
        return None
    mean_only = Whitening(scale, n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0), 0.0)
    if not len(sums):
        return mean_only
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        rows = mean_only.deviations(rows) / n
        for factor in factors:
            rows = divided(rows, factor)
        return rows

    for k in range(passes):
        gram = _gram(vectors, scale, len(sums), orthogonalised)
        if not gram.any():
            return mean_only
        width = len(gram)
        rounding = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2
        factors.append(upper_factor(gram, min(rounding, 1e-3) * np.trace(gram) if k == 0 else 0.0))
    whole = np.linalg.multi_dot(factors[::-1]) if len(factors) > 1 else factors[0]
    _, spreads, directions = np.linalg.svd(whole)
    kept = min(components, int((spreads > LEAST_SPREAD * spreads[0]).sum()))
    found = directions[:kept].T
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(kept)])
    variances = spreads**2 / n
    model = mean_only._replace(components=found, variances=variances[:kept], explained=variances[:kept] / variances.sum())
    covariance = _gram(vectors, scale, len(sums), model.whitened) / n
    return model._replace(identity_error=float(np.abs(covariance - np.eye(kept)).max()))


def whiten(spark: SparkSession, df: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each usable vector on the model's components: ``id_col``, ``deviation``
    and ``whitened`` (array of double).

    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared; it is null where it exceeds 64 bits.  Other columns aren't read.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, rows in _blocks(batches, 1, model.scale, len(model.sums)):
            apart = model.deviations(rows)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = model.whitened(rows)
            ends = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            columns = [part.column(0), pa.array((apart**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
            yield pa.record_batch(columns, [id_col, "deviation", "whitened"])

    rows = df.where(usable(vector_col)).select(id_col, vector_col)
    return rows.mapInArrow(run, f"`{id_col}` {kind_of(df, id_col)}, deviation long, whitened array<double>")


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first eight whitened components, one row each,
    with the model's figures beside them.

    A constant added to all entries would change none of these values."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    model = fit(vectors)
    if model is None:
        model = Whitening(1, 0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whiten(spark, vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
