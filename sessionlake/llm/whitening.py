"""Whitened embeddings: centred, turned onto their principal axes and scaled to variance one.

Vectors hold whole numbers, as quantised embeddings do, so their mean and their distance
from it are exact.  The scatter matrix is summed over all tasks.  A Cholesky factorisation
with pivots takes it apart, and Jacobi rotations of the factor's columns make those
orthogonal: their lengths then give the eigenvalues, their directions the components.
Working on the factor keeps small eigenvalues precise, as nothing is squared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.scratch import Scratch

PARTS = 64  # tasks that add up the rows of scatter matrices


class Basis(NamedTuple):
    """What the distinct vectors of one length have in common; ``axes`` has a column per component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    error: float


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``g`` with ``g @ g.T == a``, as many columns as ``a`` has rank; the rows keep their places."""
    a, columns = a.copy(), []
    least = len(a) * np.finfo(float).eps * a.diagonal().max(initial=0)
    for _ in range(len(a)):
        k = a.diagonal().argmax()
        if a[k, k] <= least:
            break
        columns.append(a[:, k] / np.sqrt(a[k, k]))
        a -= np.outer(columns[-1], columns[-1])
        a[k], a[:, k] = 0, 0
    return np.array(columns).reshape(-1, len(a)).T


def orthogonal_columns(g: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; half of them meet the other half at once."""
    rank = g.shape[1]
    g = np.pad(g, ((0, 0), (0, rank % 2)))
    order = np.arange(g.shape[1])
    for _ in range(sweeps if rank > 1 else 0):
        worst = 0.0
        for _ in range(len(order) - 1):
            left, right = np.split(order, 2)
            p, q = g[:, left], g[:, right[::-1]]
            pp, qq, pq = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            size = np.sqrt(pp * qq)
            slant = np.divide(np.abs(pq), size, out=np.zeros_like(pq), where=size > 0)
            turn = slant > np.finfo(float).eps
            worst = max(worst, slant.max())
            half = np.divide(qq - pp, 2 * pq, out=np.zeros_like(pq), where=turn)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            g[:, left], g[:, right[::-1]] = cosine * (p - tangent * q), cosine * (q + tangent * p)
            order[1:] = np.roll(order[1:], 1)
        if worst < 1e-15 * len(g):
            break
    return g[:, np.argsort(-(g * g).sum(0), kind="stable")[:rank]]


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each length in a column of lists."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def _projected(x: np.ndarray, basis: Basis) -> np.ndarray:
    """Vectors less their mean on the axes of ``basis``; without axes, as they are."""
    centred = (basis.n * x - basis.sums) / basis.n
    return centred if basis.axes is None else centred @ basis.axes / np.sqrt(basis.values)


def _scatter(batches, bases: dict[int, Basis]):
    """This task's sum of outer products, a row of the matrix in each row."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _by_length(batch.column(0)):
            y = _projected(x, bases[x.shape[1]])
            total[x.shape[1]] = total.get(x.shape[1], 0) + y.T @ y
    for length, matrix in total.items():
        yield _rows_of([(length, k, row) for k, row in enumerate(matrix)])


def _rows_of(rows: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    kinds = pa.int32(), pa.int32(), pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], ["length", "place", "entries"])


def _added(batches):
    """The sums of rows with equal length and place, which all come to one task."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for length, place, entries in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
            total[length, place] = total.get((length, place), 0) + np.array(entries)
    yield _rows_of([(*key, row) for key, row in total.items()])


def scatter(fit: DataFrame, bases: dict[int, Basis]) -> dict[int, np.ndarray]:
    """For each length, the scatter matrix of the projected vectors in ``fit``."""
    schema = "length int, place int, entries array<double>"
    rows = fit.mapInArrow(partial(_scatter, bases=bases), schema).repartition(PARTS, "length", "place").mapInArrow(_added, schema)
    found: dict[int, list] = {}
    for length, place, entries in sorted(rows.collect()):
        found.setdefault(length, []).append(entries)
    return {length: np.array(matrix) for length, matrix in found.items()}


def find_bases(fit: DataFrame, components: int) -> dict[int, Basis]:
    """The basis of each length among the distinct vectors ``fit``."""
    sums = fit.select(F.size("x").alias("length"), F.posexplode("x").alias("place", "entry"))
    sums = sums.groupBy("length", "place").agg(F.sum("entry").alias("sum"), F.count("*").alias("n")).collect()
    means: dict[int, list] = {}
    for length, _, total, n in sorted(sums):
        means.setdefault(length, []).append((total, n))
    bases = {length: Basis(found[0][1], np.array([s for s, _ in found]), None, None, None, 0.0) for length, found in means.items()}
    for length, matrix in scatter(fit, bases).items():
        columns = orthogonal_columns(pivoted_cholesky(matrix))[:, :components]
        squares = (columns * columns).sum(0)
        axes = columns / np.sqrt(squares)
        axes *= np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1, 1) if axes.size else 1
        bases[length] = bases[length]._replace(axes=axes, values=squares / bases[length].n, explained=squares / max(matrix.trace(), 1e-300))
    for length, matrix in scatter(fit, bases).items():
        error = np.abs(matrix / bases[length].n - np.eye(len(matrix))).max(initial=0)
        bases[length] = bases[length]._replace(error=float(error))
    return bases


def _whitened(batches, bases: dict[int, Basis]):
    for batch in batches:
        for rows, x in _by_length(batch.column(1)):
            basis = bases[x.shape[1]]
            many, off = basis.axes.shape[1], basis.n * x - basis.sums
            fits = (off.astype(float) ** 2).sum(1) < 9.2e18
            values = {
                "component": np.tile(np.arange(1, many + 1, dtype=np.int32), len(rows)),
                "n": np.full(len(rows) * many, basis.n),
                "deviation": pa.array(np.repeat((off * off).sum(1), many), mask=np.repeat(~fits, many)),
                "whitened": _projected(x, basis).ravel(),
                "explained": np.tile(basis.explained, len(rows)),
                "identity_error": np.full(len(rows) * many, basis.error),
            }
            ids = batch.column(0).take(pa.array(np.repeat(rows, many)))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values.values())], [batch.schema.names[0], *values])


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``components`` whitened coordinates of each vector of whole numbers.

    The mean and the components come from all distinct vectors, each counted once.
    Components go by falling variance, and the largest entry of each is positive.

    Returns a row for each row of ``vectors`` and component: id, component (from 1), n
    (distinct vectors), deviation (the sum over dimensions of ``(n * x - sum)²``, exact;
    null if too large for a long), whitened, explained (the component's share of the
    variance), identity_error (the largest entry by which the covariance of the whitened
    distinct vectors differs from the identity).

    Null and empty vectors are left out.  Vectors of different lengths are whitened apart.  There are
    no more components than the rank of the covariance, so equal vectors alone give no rows.
    Rows that repeat, also under one id or none, each get their own.
    """
    scratch = Scratch(vectors.sparkSession, "whiten")
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast("array<bigint>").alias("x")).where("size(x) > 0")
    bases = find_bases(scratch.store(rows.select("x").distinct()), components)
    scratch.clear()
    kind = dict(vectors.dtypes)[id_col]
    return rows.mapInArrow(
        partial(_whitened, bases=bases),
        f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
