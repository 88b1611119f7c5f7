"""Centroid clustering of vectors through a vector-approximation file.

Next to each integer vector the file keeps 4 bits per dimension that say in
which of 16 cells the component lies; one code holds two dimensions. From a
table of these codes, sums of 32 entries bound the distance to every centroid
from below and above. Only where the intervals of several centroids overlap is
the full vector compared, and only with those centroids. Results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import keep
from churnkit.spec import read_table

DIMENSIONS = 64
CELLS = 16  # per dimension
SCALE = 256  # components are stored as floor(SCALE * x)
#: Larger components count as this, so that 64 squared differences fit into a long.
LARGEST = 2**27
ROWS_AT_ONCE = 1024


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose ``embedding`` has 64 finite components."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(SCALE * v.cast("double")))).cast("int"))
    return vectors.where((F.size(x) == DIMENSIONS) & finite).select("vec_id", scaled.alias("vector"))


def cell_edges(vectors: DataFrame) -> np.ndarray | None:
    """Per dimension, the least value of each cell and, last, one above the largest value. None without vectors.

    Cells hold about equally many vectors. How many only matters for speed, so quantiles from a sketch will do.
    """
    shares = [k / CELLS for k in range(1, CELLS)]
    ends = [F.array(F.min(c), F.max(c) + 1) for c in (F.col("vector")[d] for d in range(DIMENSIONS))]
    inner = [F.percentile_approx(F.col("vector")[d], shares, 200) for d in range(DIMENSIONS)]
    row = vectors.agg(F.array(*ends).alias("ends"), F.array(*inner).alias("inner")).first()
    if row["inner"][0] is None:
        return None
    return np.array([[low, *inner, high] for (low, high), inner in zip(row["ends"], row["inner"])], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def approximated(vectors: DataFrame, edges: np.ndarray) -> DataFrame:
    """``vectors`` with ``cells``: for each pair of dimensions, the code of its two cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"], DIMENSIONS)
            cells = np.stack([np.searchsorted(edges[d, 1:-1], values[:, d], "right") for d in range(DIMENSIONS)], 1)
            codes = (cells[:, ::2] * CELLS + cells[:, 1::2]).astype(np.int16)
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            yield pa.record_batch({**{c: batch[c] for c in ("vec_id", "vector")}, "cells": pa.ListArray.from_arrays(offsets, codes.ravel())})

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, vector array<int>, cells array<short>")


def distance_bounds(edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """[pair of dimensions, code, bound]: squared distances to all centroids, the lower bounds before the upper ones."""
    low, high = edges[:, :-1, None], edges[:, 1:, None] - 1
    at = centroids.T[:, None, :]
    ends = np.stack([(low - at) ** 2, (high - at) ** 2])
    least = np.where((low <= at) & (at <= high), 0, ends.min(0))
    bounds = np.concatenate([least, ends.max(0)], 2)
    return (bounds[::2, :, None] + bounds[1::2, None]).reshape(DIMENSIONS // 2, CELLS * CELLS, -1)


def nearest(vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid, the smaller one where two are as near."""
    found = np.empty(len(vectors), np.int64)
    for at in range(0, len(vectors), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        both = sum(table[codes] for table, codes in zip(bounds, cells[part].T))
        lower, upper = np.split(both, 2, 1)
        possible = lower <= upper.min(1, keepdims=True)
        found[part] = possible.argmax(1)
        overlapping = np.flatnonzero(possible.sum(1) > 1)
        row, centroid = np.nonzero(possible[overlapping])
        exact = np.full((len(overlapping), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = ((vectors[part][overlapping[row]] - centroids[centroid]) ** 2).sum(1)
        found[at + overlapping] = exact.argmin(1)
    return found


def _first_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()], np.int64)


def moved_centroids(file: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean. Tasks send one sum per centroid."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = distance_bounds(edges, centroids)
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], DIMENSIONS).astype(np.int64)
            found = nearest(vectors, _matrix(batch["cells"], DIMENSIONS // 2), centroids, bounds)
            order = np.argsort(found, kind="stable")
            clusters, starts, sizes = np.unique(found[order], return_index=True, return_counts=True)
            if len(clusters):
                count[clusters] += sizes
                total[clusters] += np.add.reduceat(vectors[order], starts)
        used = np.flatnonzero(count)
        yield pa.record_batch({"cluster": pa.array(used), "n": pa.array(count[used]), "total": pa.array(list(total[used]), pa.list_(pa.int64()))})

    parts = file.select("vector", "cells").mapInArrow(sums, "cluster long, n long, total array<long>")
    per_cluster = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[d]) for d in range(DIMENSIONS)]).alias("total"))
    moved = centroids.copy()
    for r in per_cluster.collect():  # one row per centroid
        moved[r["cluster"]] = [t // r["n"] for t in r["total"]]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) per vector with 64 finite components.

    Components become floor(256 x). Centroids start as the ``k`` vectors with the
    smallest SHA-256 of ``2:<vec_id>`` and move ``rounds`` times to the floor of
    their vectors' mean; a centroid without vectors stays. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all
    vectors, null where a long can't hold the sum.

    Other rows are left out, and so are other columns. Repeated rows count as often
    as they occur. Rows with a null ``vec_id`` are clustered but start no centroid
    while others can. Fewer than ``k`` vectors give as many centroids. Components
    above 524,288 count as that.
    """
    spark = vectors.sparkSession
    plain = keep(integer_vectors(vectors), "integer-vectors")
    edges = cell_edges(plain)
    result = f"vec_id {plain.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if edges is None:
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")
    file = keep(approximated(plain, edges), "vector-approximations")
    centroids = _first_centroids(plain, k)
    for _ in range(rounds):
        centroids = moved_centroids(file, edges, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = distance_bounds(edges, centroids)
        for batch in batches:
            values = _matrix(batch["vector"], DIMENSIONS).astype(np.int64)
            found = nearest(values, _matrix(batch["cells"], DIMENSIONS // 2), centroids, bounds)
            distance = ((values - centroids[found]) ** 2).sum(1)
            yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(found, pa.int32()), "distance": pa.array(distance)})

    assigned = keep(file.mapInArrow(assign, result), "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    per_cluster = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.try_sum("distance").alias("inertia")).first()["inertia"]
    per_cluster = per_cluster.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(  # k rows
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256",
    )


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings table in 40 clusters."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
