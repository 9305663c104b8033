"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are put on an integer grid, so that their number and sums are exact.  A first pass adds
those up.  A second pass centres every vector and adds up the products of its entries, one partial
covariance per task.  Only the finished covariance, as large as the dimension squared, reaches the
driver, which finds the leading components; the projection goes back to all tasks as a broadcast.
No vector is ever shuffled.

A vector that is NULL, empty, or holds a NULL, non-finite or (over ``LARGEST``) unstorable entry is
left out, and so are vectors that are not as long as most.  Repeated rows count each time.  A component
without variance has ``whitened`` NULL.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.symmetric_eigen import EPS, leading_eigenpairs

COMPONENTS = 32
GRID, OFFSET = 64, 1_000_000
LARGEST = 2.0 ** 50
SLICE = 4096


def grid_slices(batches, size: int | None = None):
    """Yield ``(ids, x)`` of the usable vectors: their entries as whole steps of 1 / ``GRID``, plus ``OFFSET``.

    With ``size``, only vectors of that length; otherwise one slice per length.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            part = part.filter(part.column("embedding").is_valid())
            lists = part.column("embedding")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
            begins = np.cumsum(lengths) - lengths
            for length in np.unique(lengths[lengths > 0]) if size is None else [size]:
                own = np.flatnonzero(lengths == length)
                c = values[begins[own][:, None] + np.arange(length)]
                good = (np.abs(c) <= LARGEST).all(axis=1)  # false for NaN, which stands for NULL too
                if good.any():
                    yield (part.column("vec_id").take(pa.array(own[good])),
                           np.floor(GRID * c[good]).astype(np.int64) + OFFSET)


def _totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of usable vectors of the most common length, and their exact sums by dimension."""
    def add(batches):
        counts, sums = {}, {}
        for _, x in grid_slices(batches):
            size = x.shape[1]
            counts[size] = counts.get(size, 0) + len(x)
            low, high = (x & 0xFFFFFFFF).sum(axis=0), (x >> 32).sum(axis=0)  # neither sum can overflow
            had = sums.get(size, (0, 0))
            sums[size] = (had[0] + low, had[1] + high)
        for size, n in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, n)),
                 pa.array(sums[size][0]), pa.array(sums[size][1])], ["size", "i", "n", "low", "high"])

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("low", "high")]
    rows = (vectors.select("vec_id", "embedding").mapInArrow(add, "size long, i long, n long, low long, high long")
            .groupBy("size", "i").agg(F.sum("n").alias("n"), *exact))
    most = rows.filter("i = 0").orderBy(F.desc("n"), F.desc("size")).select("size", "n").first()
    if most is None:
        return 0, []
    rows = rows.filter(F.col("size") == most["size"]).orderBy("i").collect()
    return most["n"], [int(r["low"]) + (int(r["high"]) << 32) for r in rows]


def _spread(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exactly; Python integers where 64 bits might not do."""
    small = n * max(int(np.abs(x).max()), 1) < 1 << 62
    return (x if small else x.astype(object)) * n - np.array(sums, dtype=np.int64 if small else object)


def _squares(spread: np.ndarray) -> list[int]:
    """Exact sums of squares by row."""
    largest = int(np.abs(spread).max())
    if largest * largest * spread.shape[1] >= 1 << 63:
        spread = spread.astype(object)
    return (spread * spread).sum(axis=1).tolist()


def _covariance(vectors: DataFrame, n: int, sums: list[int], project: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the centred vectors, or of their projection, from one partial matrix per task."""
    size = len(sums)
    width = size if project is None else project.shape[1]
    rows, columns = np.triu_indices(width)

    def add(batches):
        products, total = np.zeros((width, width)), np.zeros(width)
        for _, x in grid_slices(batches, size):
            centred = (_spread(x, n, sums) / n).astype(float)
            centred = centred if project is None else centred @ project
            products += centred.T @ centred
            total += centred.sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((rows, np.full(width, -1)))), pa.array(np.concatenate((columns, np.arange(width)))),
             pa.array(np.concatenate((products[rows, columns], total)))], ["i", "j", "part"])

    found = (vectors.select("vec_id", "embedding").mapInArrow(add, "i long, j long, part double")
             .groupBy("i", "j").agg(F.sum("part").alias("part")).toArrow())
    i, j, part = (found.column(c).to_numpy() for c in ("i", "j", "part"))
    mean, out = np.zeros(width), np.zeros((width, width))
    mean[j[i < 0]] = part[i < 0] / n  # what rounding left of zero
    out[i[i >= 0], j[i >= 0]] = out[j[i >= 0], i[i >= 0]] = part[i >= 0] / n
    return out - np.outer(mean, mean)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and leading component.

    ``vec_id, component`` (from 1), ``n``, ``deviation`` (sum over dimensions of (n * x - sum)^2, exact),
    ``whitened`` (the centred vector along the component, in standard deviations), ``explained`` (the
    component's share of all variance; NULL if there is none) and ``identity_error`` (largest entry by
    which the covariance of ``whitened`` departs from the identity).  ``vectors`` needs ``vec_id`` and
    ``embedding``; other columns are not read.  Without a usable vector the result is empty.
    """
    n, sums = _totals(vectors)
    size = len(sums)
    count = min(components, size)
    scale, explained, error = np.zeros((size, count)), [None] * count, None
    if n:
        covariance = _covariance(vectors, n, sums)
        trace = float(np.trace(covariance))
        values, directions = leading_eigenpairs(covariance, count)
        varied = values > size * EPS * max(values[0], 0.0)
        scale = np.divide(directions, np.sqrt(np.where(varied, values, 1.0)), where=varied, out=scale)
        if trace > 0:
            explained = [float(v) / trace for v in np.where(varied, values, 0.0)]
        if varied.any():
            away = _covariance(vectors, n, sums, scale[:, varied]) - np.eye(int(varied.sum()))
            error = float(np.abs(away).max())
    shared = vectors.sparkSession.sparkContext.broadcast((scale, sums))

    def project(batches):
        scale, sums = shared.value
        for ids, x in grid_slices(batches, size) if n else ():
            spread = _spread(x, n, sums)
            whitened = (spread / n).astype(float) @ scale
            for at in range(0, len(x), 512):
                rows = min(512, len(x) - at)
                owner = pa.array(np.repeat(np.arange(at, at + rows), count))
                flat = whitened[at:at + rows].reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(owner), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                     pa.array(np.full(rows * count, n)),
                     pa.array(_squares(spread[at:at + rows]), pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(rows), count))),
                     pa.array(flat, mask=np.tile(~scale.any(axis=0), rows)),
                     pa.array(explained * rows, pa.float64()), pa.array([error] * (rows * count), pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {dict(vectors.dtypes)['vec_id']}, component int, n long, deviation decimal(38,0), "
                 "whitened double, explained double, identity_error double")
