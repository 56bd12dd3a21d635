"""Whiten embeddings: uncorrelated components of variance one, largest first.

The covariance is gathered in two passes, the mean first, so that large offsets
cost no digits.  Its eigenvalues are then found by slicing the spectrum: the
signs in an LDL' factorisation of the covariance less a shift tell how many
eigenvalues lie below that shift.  Halving isolates each leading eigenvalue,
Rayleigh quotient iteration closes in on it, and the same counts prove that
none was missed or taken twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from moteflow.llm.batches import read_table

COMPONENTS = 32
# Eigenvalues below this share of the largest count as zero.
NEGLIGIBLE = 1e-12
PANEL = 32


def _negative_pivots(block: np.ndarray, least: float) -> int:
    block, found = block.copy(), 0
    for i in range(len(block)):
        pivot = block[i, i] if abs(block[i, i]) > least else least
        found += pivot < 0
        block[i + 1:, i + 1:] -= np.outer(block[i + 1:, i], block[i, i + 1:] / pivot)
    return int(found)


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``, by the signs of its LDL' pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * (abs(shift) + np.abs(matrix).max())
    found = 0
    while len(rest):
        head, side = rest[:PANEL, :PANEL], rest[PANEL:, :PANEL]
        found += _negative_pivots(head, least)
        rest = rest[PANEL:, PANEL:]
        if len(rest):
            rest = rest - side @ np.linalg.solve(head + least * np.eye(len(head)), side.T)
    return found


def _converged(matrix: np.ndarray, shift: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, at right angles to the vectors already ``found``."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value = shift
    for step in range(40):
        vector = np.linalg.solve(matrix - (value + tiny) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - quotient * vector) <= 8 * tiny * len(matrix) ** 0.5:
            return quotient, vector
        # The first steps keep the shift, which settles on the eigenvalue nearest to it.
        value = quotient if step >= 2 else shift
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows; negligible ones are left out."""
    size = len(matrix)
    top = np.abs(matrix).sum(axis=1).max()
    tiny = np.finfo(float).eps * top
    values, vectors = np.zeros(0), np.zeros((0, size))
    # How many eigenvalues lie at or above each shift tried so far.
    above = {0.0: size, 2 * top: 0}
    while top > 0 and len(values) < min(count, size):
        number = len(values) + 1
        while True:
            low = max(s for s, n in above.items() if n >= number)
            high = min(s for s, n in above.items() if n < number)
            close = high - low <= 16 * tiny
            if close or (above[low] == number and above[high] == number - 1):
                value, vector = _converged(matrix, (low + high) / 2, vectors, tiny)
                if close or low - tiny <= value <= high + tiny:
                    break
            middle = (low + high) / 2
            above[middle] = size - eigenvalues_below(matrix, middle)
        if value <= NEGLIGIBLE * max(top, value):
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def covariance(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Covariance of an array column with divisor n; ``centre``, its mean up to rounding, is taken off first."""
    size = len(centre)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([_rows(batch.column(0)) - centre, np.ones((batch.num_rows, 1))]) if batch.num_rows else np.zeros((0, size + 1))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1)), pa.array(list(total))], ["row", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), _rows(batch.column(1))):
                total[row] = total.get(row, 0) + sums
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(list(total.values()))], ["row", "sums"])

    schema = "row bigint, sums array<double>"
    parts = vectors.select(column).mapInArrow(products, schema).repartition("row").mapInArrow(added, schema)
    # As many rows as a vector has entries.
    total = np.array([row["sums"] for row in sorted(parts.collect(), key=lambda r: r["row"])])
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)


class Whitening(NamedTuple):
    """A fitted whitening: rows, sum of each entry, eigenvalues and unit vectors by falling eigenvalue, total variance."""

    n: int
    sums: list
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def apply(self, vectors: DataFrame, column: str, name: str = "whitened") -> DataFrame:
        """Add ``name``, the components of each row's vector."""
        mean = np.array([s / self.n for s in self.sums])
        weights = self.vectors.T / np.sqrt(self.values)
        kept = vectors.drop(name)
        names = kept.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    made = (_rows(batch.column(column)) - mean) @ weights
                    edges = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c) for c in names], pa.ListArray.from_arrays(edges, pa.array(made.ravel()))], [*names, name])

        return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(name, ArrayType(DoubleType()))]))


def finite_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or empty, has only finite entries and the most common length (ties: the longer)."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    sizes = kept.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return kept.where(F.size(column) == (sizes["size"] if sizes else 0))


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows; ``column`` holds arrays of one length without nulls.  None for an empty table.

    Sums of whole numbers are exact.  Equal vectors all have no variance and
    so no components.
    """
    totals = vectors.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], [row["sum"] for row in totals]
    spread = covariance(vectors, column, np.array([s / n for s in sums]))
    return Whitening(n, sums, *leading_eigenpairs(spread, components), float(np.trace(spread)))


def identity_error(model: Whitening, vectors: DataFrame, column: str) -> float:
    """Largest difference between the whitened vectors' covariance and the identity matrix."""
    whitened = model.apply(vectors.select(column), column).select("whitened")
    return float(np.abs(covariance(whitened, "whitened", np.zeros(len(model.values))) - np.eye(len(model.values))).max())


RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, in steps of 1/64, with the fit's figures.

    ``deviation`` is the squared distance from the mean, times the number of
    vectors squared, in whole numbers.
    """
    usable = finite_vectors(read_table(spark, folder, "embeddings"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("bigint") + 1_000_000)
    vectors = usable.select("vec_id", steps.alias("x"))
    model = fit_whitening(vectors, "x")
    if model is None or not len(model.values):
        return spark.createDataFrame([], RESULT)
    error = identity_error(model, vectors, "x")
    sums = F.array(*[F.lit(s).cast("bigint") for s in model.sums])
    off = F.zip_with("x", sums, lambda x, s: x * model.n - s)
    explained = F.array(*[F.lit(float(v / model.variance)) for v in model.values])
    return (model.apply(vectors.withColumn("deviation", F.aggregate(off, F.lit(0).cast("bigint"), lambda a, d: a + d * d)), "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))
