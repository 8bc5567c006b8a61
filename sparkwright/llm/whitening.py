"""Whitening of vectors: projected on their principal components and scaled to variance 1.

Equal vectors are grouped first. Their number of copies is their weight in the covariance, and each distinct vector
is whitened once, then joined back to its rows. Vectors hold whole numbers, so that sums and means are exact however
far the values lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.tables import stored

_ENTRY = T.StructType([T.StructField("width", T.IntegerType()), T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("value", T.DoubleType())])
_SUM = "width int, i int, n long, total long"
_DEVIATION = pa.decimal128(38, 0)


def whole_numbers(vector: Column | str, steps: int, shift: int = 0) -> Column:
    """floor(steps * c) + shift of each entry c; null for a vector that is null or holds null or non-finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + shift))


def by_width(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The vectors of a batch as one matrix for each length that occurs, with their rows."""
    widths = np.diff(batch[column].offsets.to_numpy())
    for width in np.unique(widths):
        rows = batch.take(pa.array(np.flatnonzero(widths == width)))
        yield rows[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, width), rows


def sums(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors of each length, and their exact sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, rows in by_width(batch):
                weight = rows["weight"].to_numpy()
                if float(np.abs(x).max()) * float(weight.sum()) >= 2**62:
                    raise ValueError("entries are too large to be added exactly")
                i, width = np.arange(x.shape[1], dtype=np.int32), np.full(x.shape[1], x.shape[1], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(width), pa.array(i), pa.array(np.full(len(i), weight.sum())), pa.array(weight @ x)], ["width", "i", "n", "total"])

    parts = distinct.select("x", "weight").mapInArrow(add, _SUM)
    found: dict[int, tuple[int, list[int]]] = {}
    for r in parts.groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).orderBy("width", "i").collect():
        found.setdefault(r["width"], (r["n"], []))[1].append(int(r["total"]))
    return found


def centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """n times the vectors' distance from their mean, exactly; whole numbers."""
    if max(float(np.abs(x).max(initial=0)) * n, float(np.abs(total).max())) >= 2**62:
        return x.astype(object) * n - total.astype(object)
    return x * n - total


def covariance(distinct: DataFrame, means: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance, divisor n, of the vectors of each length; ``means`` holds n and the vectors' sum."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for x, rows in by_width(batch):
                n, total = means[x.shape[1]]
                away = (centred(x, n, total) if x.dtype == np.int64 else x * n - total).astype(np.float64) / n
                held[x.shape[1]] = held.get(x.shape[1], 0) + (away * rows["weight"].to_numpy()[:, None]).T @ away
        for width, matrix in held.items():
            i, j = np.indices(matrix.shape, np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), width, np.int32)), pa.array(i), pa.array(j), pa.array(matrix.reshape(-1))], _ENTRY.names)

    entries = distinct.select("x", "weight").mapInArrow(multiply, _ENTRY).groupBy("width", "i", "j").agg(F.sum("value").alias("value")).toArrow()
    width, i, j, value = (entries[c].to_numpy() for c in _ENTRY.names)
    found = {int(w): np.zeros((w, w)) for w in np.unique(width)}
    for w, matrix in found.items():
        matrix[i[width == w], j[width == w]] = value[width == w] / means[w][0]
    return found


def principal(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """A covariance's largest ``most`` shares of variance, and the matrix that projects and scales to variance 1.

    Directions without variance can't be scaled; their columns are NaN.
    """
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    trace = np.trace(matrix)
    flat = values <= trace * len(matrix) * np.finfo(float).eps
    scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, values)))
    return np.where(flat, 0, values / (trace or 1)), vectors * scale


def whiten(rows: DataFrame, vector: str, row_id: str, components: int = 32, copies_count: bool = True) -> DataFrame:
    """Whiten vectors of whole numbers (``array<long>``, see ``whole_numbers``).

    The fit takes every vector as often as it occurs, or once with ``copies_count=False``. Returns for each row:
    ``row_id``, n (weight of all vectors in the fit), deviation (sum of the squares of n * x - sum of all x, exact),
    whitened and explained (one entry per component, by falling variance; explained is the share of variance) and
    identity_error (largest entry of whitened's covariance minus the identity).

    Rows with a null or empty vector are left out. Vectors of each length are fitted apart. In directions in which
    the vectors don't vary, whitened is null and explained 0; identity_error leaves these out and is 0 where nothing
    varies. Ids may repeat or be null. An empty table gives an empty result.
    """
    given = rows.select(F.col(row_id).alias("id"), F.col(vector).cast("array<long>").alias("x")).where(F.size("x") > 0)
    weight = F.count(F.lit(1)) if copies_count else F.lit(1).cast("long")
    distinct = stored(given.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    totals = {w: (n, np.array(total)) for w, (n, total) in sums(distinct).items()}
    fits = {w: principal(matrix, components) for w, matrix in covariance(distinct, totals).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, part in by_width(batch):
                away = centred(x, *totals[x.shape[1]])
                if float(np.abs(away).max()) ** 2 * x.shape[1] < 2**62:
                    deviation = pa.array((away.astype(np.int64) ** 2).sum(1)).cast(_DEVIATION)
                else:
                    deviation = pa.array([Decimal(sum(d * d for d in row)) for row in away.tolist()], _DEVIATION)
                y = away.astype(np.float64) / totals[x.shape[1]][0] @ fits[x.shape[1]][1]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32)), pa.array(y.reshape(-1)))
                yield pa.RecordBatch.from_arrays([part["x"], part["weight"], deviation, lists], ["x", "weight", "deviation", "y"])

    whitened = stored(distinct.mapInArrow(project, "x array<long>, weight long, deviation decimal(38,0), y array<double>"), "whitened-vectors")
    facts = [(w, totals[w][0], share.tolist(), _identity_error(whitened.where(F.size("x") == w), totals[w][0])) for w, (share, _) in fits.items()]
    about = rows.sparkSession.createDataFrame(facts, "width int, n long, explained array<double>, identity_error double")
    found = whitened.withColumn("width", F.size("x")).join(F.broadcast(about), "width").drop("weight", "width")  # one row per length
    known = F.transform("y", lambda v: F.when(~F.isnan(v), v)).alias("whitened")
    return given.join(found, "x").select(F.col("id").alias(row_id), "n", "deviation", known, "explained", "identity_error")


def _identity_error(whitened: DataFrame, n: int) -> float:
    """Largest entry of the whitened vectors' own covariance minus the identity."""
    varying = whitened.select(F.filter("y", lambda v: ~F.isnan(v)).alias("x"), "weight").where(F.size("x") > 0)
    total = varying.select(F.posexplode("x"), "weight").groupBy("pos").agg(F.sum(F.col("col") * F.col("weight")).alias("total")).orderBy("pos").collect()
    if not total:
        return 0.0
    matrix = covariance(varying, {len(total): (n, np.array([r["total"] for r in total]))})[len(total)]
    return float(np.abs(matrix - np.eye(len(total))).max())
