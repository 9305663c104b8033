"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Vectors are linked when their cosine, in double precision, is at least ``COSINE``.  A
k-means fit on a bounded sample gives unit centroids; every vector belongs to the cell of
its closest one.  Cells are stored in blocks of about ``BLOCK`` vectors, and every block
meets every other one once.  Of two blocks, only the vectors are multiplied that can have a
link in the other one.  With angle ``a`` between a vector and the other cell's centroid,
``r`` the largest angle in that block and ``t = acos(COSINE)``, that needs ``a <= r + t``;
and as the block's vectors are closer to their centroid than to the vector's own, it also
needs the vector to lie within ``t`` of the plane between the two.  Other vectors have no
link there, so skipping them loses nothing.

Blocks meet in a Cartesian product that reads them from the stored table.  No vector is
copied for the blocks it is compared with, so disk grows with the number of vectors, though
the products grow with its square where vectors have no clusters.  Each product returns
counts and a spanning set of links, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.components import connected_components
from seastate.plans.io import publish_new

COSINE = 0.9
BLOCK = 4096
SAMPLE = 16_384
MOST_CELLS = 1024


def _normalised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = np.where(np.isfinite(x).all(axis=1, keepdims=True), x, 0.0)
    largest = np.abs(x).max(axis=1, keepdims=True, initial=0.0)
    x = np.divide(x, largest, out=np.zeros_like(x), where=largest > 0)  # keeps squares in range
    norm = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0), (norm > 0)[:, 0]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of rows whose vector is not NULL, empty, zero or partly NULL or non-finite."""
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")).cast(kind))
    return (vectors.select("vec_id", "embedding").filter("size(embedding) > 0")
            .filter(~F.exists("embedding", bad) & F.exists("embedding", lambda v: v != 0)))


def _matrix(column) -> np.ndarray:
    """Unit vectors of a column of lists of one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return _normalised(column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1))[0]


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Unit centroids of the rows of ``x``."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        unit, good = _normalised(sums)
        centres = np.where(good[:, None], unit, centres)
    return centres


def _spanning_links(ids: np.ndarray, hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest id that each place of ``ids`` reaches by the given links."""
    label, top, moved = ids.copy(), np.iinfo(np.int64).max, bool(hits)
    while moved:
        moved = False
        for a, b, hit in hits:
            low = np.minimum(label[a], np.where(hit, label[b][None, :], top).min(axis=1))
            back = np.minimum(label[b], np.where(hit, low[:, None], top).min(axis=0))
            moved |= bool((low < label[a]).any() or (back < label[b]).any())
            label[a], label[b] = low, back
    return label


def _product(ids: np.ndarray, x: np.ndarray, rows: np.ndarray, cols: np.ndarray, cosine: float) -> pa.RecordBatch:
    """Link counts and spanning links between the vectors at ``rows`` and at ``cols``, or within them if both are the same."""
    counts = np.zeros(len(ids), dtype=np.int64)
    margin = max(1e-5, x.shape[1] * 1.2e-7)
    left, right = x[rows].astype(np.float32), x[cols].astype(np.float32)
    hits = []
    for at in range(0, len(rows), 512):
        own = rows[at:at + 512]
        near = left[at:at + 512] @ right.T
        hit = near >= cosine - margin
        some = np.flatnonzero(hit.any(axis=1))
        if not len(some):
            continue
        other = np.flatnonzero(hit[some].any(axis=0))
        a, b, near, hit = own[some], cols[other], near[np.ix_(some, other)], hit[np.ix_(some, other)]
        i, j = np.nonzero(hit & (near < cosine + margin))  # too close to call in single precision
        for part in range(0, len(i), 65_536):
            k, m = i[part:part + 65_536], j[part:part + 65_536]
            hit[k, m] = np.einsum("ij,ij->i", x[a[k]], x[b[m]]) >= cosine
        hit &= ids[a][:, None] != ids[b][None, :]
        hits.append((a, b, hit))
        counts[a] += hit.sum(axis=1)
        if rows is not cols:
            counts[b] += hit.sum(axis=0)
    label = _spanning_links(ids, hits)
    found = np.flatnonzero((counts > 0) | (label != ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(counts[found]), pa.array(label[found])], ["vec_id", "links", "other"])


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK, sample: int = SAMPLE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, and ``kept`` marks that vector.  Vectors that are NULL, zero
    or hold a NULL or non-finite component link with nothing, and vectors of different
    lengths never link.  The fit reads at most ``sample`` vectors, the ones with the smallest id
    hashes; the search covers all.
    """
    spark = vectors.sparkSession
    good = usable(vectors)
    widths = [r[0] for r in good.select(F.size("embedding")).distinct().collect()]
    found = None
    for width in widths:
        one = _linked_of_width(good.filter(F.size("embedding") == width), cosine, block, sample)
        found = one if found is None else found.unionByName(one)
    ids = vectors.select("vec_id")
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = publish_new(spark, "vector_links", found)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (ids.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def _linked_of_width(vectors: DataFrame, cosine: float, block: int, sample: int) -> DataFrame:
    spark = vectors.sparkSession
    total = vectors.count()
    few = vectors.select(F.xxhash64("vec_id").alias("h"), "embedding").orderBy("h").limit(sample).select("embedding").toArrow()
    centres = spherical_kmeans(_matrix(few.column("embedding")), min(MOST_CELLS, few.num_rows, max(1, total // block)))
    stored = vectors.schema["embedding"].dataType
    kind = np.dtype("f4" if stored.elementType.typeName() == "float" else "f8")
    slack = 1e-7  # above the error of arccos near 0
    reach = float(np.arccos(cosine)) + slack

    def assign(batches):
        for batch in batches:
            cell = (_matrix(batch.column("embedding")) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["vec_id", "embedding", "cell"])

    def pack(table: pa.Table) -> pa.Table:
        values = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
        cell = table.column("cell")[0].as_py()
        cosines = _matrix(table.column("embedding")) @ centres[cell]
        return pa.table({"cell": pa.array([cell], pa.int32()), "i": table.column("i")[:1],
                         "radius": [float(np.arccos(np.clip(cosines.min(), -1, 1)))],
                         "ids": [table.column("vec_id").to_numpy().astype(np.int64).tobytes()], "vectors": [values.tobytes()]})

    homes = publish_new(spark, "vector_cells", vectors.mapInArrow(assign, f"vec_id long, embedding {stored.simpleString()}, cell int"))
    parts = homes.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    placed = homes.join(F.broadcast(parts), "cell").select(
        "vec_id", "embedding", "cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("i"))
    packed = placed.groupBy("cell", "i").applyInArrow(pack, "cell int, i int, radius double, ids binary, vectors binary")
    blocks = publish_new(spark, "vector_blocks", packed)

    def can_link(x: np.ndarray, own: int, other: int, radius: float) -> np.ndarray:
        """Places of the vectors of cell ``own`` that may have a link in a block of cell ``other``."""
        if own == other:
            return np.arange(len(x))
        near = x @ centres[other]
        gap = np.linalg.norm(centres[own] - centres[other])
        plane = (x @ centres[own] - near) / gap if gap > 0 else np.zeros(len(x))
        return np.flatnonzero((np.arccos(np.clip(near, -1, 1)) <= radius + reach) & (plane <= np.sin(reach) + slack))

    def compare(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                cell, i, radius, ids, vectors, cell2, i2, radius2, ids2, vectors2 = (c[r].as_py() for c in batch.columns)
                unit = lambda raw: _normalised(np.frombuffer(raw, kind).astype(float).reshape(-1, centres.shape[1]))[0]
                a, x = np.frombuffer(ids, np.int64), unit(vectors)
                if (cell, i) == (cell2, i2):
                    rows = cols = np.arange(len(a))
                else:
                    b, y = np.frombuffer(ids2, np.int64), unit(vectors2)
                    rows, cols = can_link(x, cell, cell2, radius2), len(a) + can_link(y, cell2, cell, radius)
                    a, x = np.concatenate((a, b)), np.concatenate((x, y))
                if len(rows) and len(cols):
                    yield _product(a, x, rows, cols, cosine)

    # Each two blocks meet once; which of them comes first alternates, so that all tasks get their share.
    other = blocks.select(*[F.col(c).alias(f"{c}2") for c in blocks.columns]).hint("shuffle_replicate_nl")
    first, second = F.struct("cell", "i"), F.struct("cell2", "i2")
    even = (F.col("cell") + F.col("i") + F.col("cell2") + F.col("i2")) % 2 == 0
    once = (first == second) | ((first != second) & ((first < second) == even))
    return blocks.join(other, once).mapInArrow(compare, "vec_id long, links long, other long")
