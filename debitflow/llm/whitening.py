"""Whitened embeddings: leading principal components, scaled to unit variance, from exact sums.

Entries are rounded down to a grid of whole numbers, so that sums do not depend
on the order in which tasks add them up.  Two passes over the table gather the
sums and the centred products; each task sends one small array per matrix row.
Only the covariance, whose size is the vectors' length squared, reaches Spark's
driver, where its spectrum is sliced (see ``spectrum``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.llm.spectrum import leading_eigenpairs

#: A vector's entry c becomes floor(SCALE * c) + SHIFT.
SCALE = 1024
SHIFT = 100_000
#: Larger entries are cut to this size on the grid, so that whole-number sums cannot overflow.
LARGEST = 1 << 40
COMPONENTS = 8
FILLED = "vector is not null and forall(vector, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"


@dataclass
class Whitening:
    """What ``fit`` learned: ``n`` vectors with per-dimension ``sums``, and one row of ``vectors`` per component."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def middle(self) -> np.ndarray:
        """Per-dimension mean, rounded down."""
        return self.sums // max(self.n, 1)

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors."""
        centred = (grid - self.middle) - (self.sums - self.n * self.middle) / max(self.n, 1)
        return centred @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _grid(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = np.asarray(pc.list_flatten(vectors).cast(pa.float64()))
    whole = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    return whole.reshape(len(vectors), -1)


def _add_up(rows: DataFrame, arrays: Callable[[np.ndarray], np.ndarray], kind: T.DataType) -> np.ndarray:
    """Sum over all vectors of the matrix that ``arrays`` gives for a batch: rows are added up by tasks of their own."""
    schema = T.StructType([T.StructField("row", T.IntegerType()), T.StructField("part", T.ArrayType(kind))])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = arrays(_grid(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "part"])

    def per_row(parts: pa.Table) -> pa.Table:
        part = parts.column("part").combine_chunks()
        total = np.asarray(pc.list_flatten(part)).reshape(len(part), -1).sum(axis=0)
        return pa.table({"row": parts.column("row")[:1], "part": pa.array([total])})

    sums = rows.select("vector").mapInArrow(per_task, schema).groupBy("row").applyInArrow(per_row, schema).collect()
    return np.array([r.part for r in sorted(sums)])


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` with their vector as doubles; rows with a null, empty or non-finite one are gone."""
    rows = vectors.withColumn("vector", F.col(vector_col).cast("array<double>"))
    return rows.where(FILLED).where(F.size("vector") > 0)


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[int, Whitening]:
    """Length of the vectors, and what whitens them.

    Vectors with null or non-finite entries do not count.  All others should
    have one length; if not, those of the most frequent length count (the
    shortest such).  There are fewer components if the vectors span fewer
    dimensions, and none if all are equal or there are none.
    """
    rows = _usable(vectors, vector_col).select("vector")
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").head()
    if usual is None:
        return 0, Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    length, n = usual
    rows = rows.where(F.size("vector") == length)
    sums = _add_up(rows, lambda grid: grid.sum(axis=0)[None, :], T.LongType())[0]
    found = Whitening(n, sums, np.zeros(0), np.zeros((0, length)), 0.0)
    middle, rest = found.middle, (sums - n * found.middle) / n

    def products(grid: np.ndarray) -> np.ndarray:
        centred = (grid - middle).astype(np.float64)
        return centred.T @ centred

    covariance = _add_up(rows, products, T.DoubleType()) / n - np.outer(rest, rest)
    covariance = (covariance + covariance.T) / 2
    found.total = float(np.trace(covariance))
    found.values, found.vectors = leading_eigenpairs(covariance, components)
    if len(found.values):
        def whitened_products(grid: np.ndarray) -> np.ndarray:
            white = np.column_stack([np.ones(len(grid)), found.project(grid)])
            return white.T @ white

        moments = _add_up(rows, whitened_products, T.DoubleType()) / n
        white = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        found.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return length, found


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``vectors`` with the columns whitened (array<double>) and deviation (long), and the fitted ``Whitening``.

    The deviation is n squared times the squared distance from the mean on the
    grid, exact, or null where it does not fit into a long.  Rows that ``fit``
    does not count are left out.  Equal vectors get equal results; other
    columns pass through, except those named like the new ones.
    """
    length, found = fit(vectors, vector_col, components)
    rows = vectors.drop("whitened", "deviation")
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    rows = _usable(rows.select(own.alias("row"), F.col(vector_col).alias("vector")), "vector").where(F.size("vector") == length)
    schema = T.StructType([rows.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                grid = _grid(batch.column(1))
                off = found.n * (grid - found.middle) - (found.sums - found.n * found.middle)
                fits = (off.astype(np.float64) ** 2).sum(axis=1) < 9e18
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(list(found.project(grid)), pa.list_(pa.float64())),
                     pa.array((off ** 2).sum(axis=1), mask=~fits)], ["row", "whitened", "deviation"])

    return rows.mapInArrow(project, schema).select("row.*", "whitened", "deviation"), found
