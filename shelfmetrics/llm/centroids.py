"""Centroid clustering of embeddings in exact integers, with the threshold algorithm for the nearest centroid.

Every dimension has its centroids in a sorted list. From a vector's own value the lists are
walked outward on both sides, in all dimensions at once. A centroid that turns up is
measured exactly. A centroid that has not turned up yet is, in each dimension, at least as
far away as the place the walk has reached, so the walk ends when the squared distances to
those places sum up to more than the best exact distance.

Only sums by cluster leave the tasks, so a round moves k rows a task however many vectors
there are, and many equal vectors cost no more than different ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import stored

#: Components are whole numbers below this size, so that a squared distance fits 64 bits.
MOST = 1 << 27
ROWS = 4096


def whole_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and vector (``floor(scale * x)`` of each component) of the rows with ``size`` finite components."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = embeddings.where((F.size("embedding") == size) & finite).select("vec_id", values.alias("values"))
    whole = F.transform("values", lambda x: F.when(F.abs(x) * scale < MOST, F.floor(x * scale)).otherwise(F.raise_error(F.lit(f"a component times {scale} must be below {MOST}")).cast("long")))
    return kept.select("vec_id", whole.alias("vector"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one of equals, and its squared distance."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(vectors.shape[1])
    above = (lists[None] < vectors[:, None]).sum(axis=1)  # the next list places on both sides of each value
    below = above - 1
    seen, exact = np.zeros((n, k), bool), np.full((n, k), np.iinfo(np.int64).max)
    open_rows = np.arange(n)
    while len(open_rows):
        v, up, down = vectors[open_rows], above[open_rows], below[open_rows]
        far = np.iinfo(np.int64).max
        to_up = np.where(up < k, lists[np.minimum(up, k - 1), dims] - v, far)
        to_down = np.where(down >= 0, v - lists[np.maximum(down, 0), dims], far)
        rises = to_up <= to_down
        met = order[np.where(rises, np.minimum(up, k - 1), np.maximum(down, 0)), dims]
        row, at = np.nonzero(_flags(met, k) & ~seen[open_rows])
        exact[open_rows[row], at] = ((v[row] - centroids[at]) ** 2).sum(axis=1)
        seen[open_rows[row], at] = True
        above[open_rows], below[open_rows] = up + rises, down - ~rises
        frontier = (np.minimum(to_up, to_down) ** 2).sum(axis=1)
        open_rows = open_rows[(frontier <= exact[open_rows].min(axis=1)) & ~seen[open_rows].all(axis=1)]
    number = exact.argmin(axis=1)
    return number, exact[np.arange(n), number]


def _flags(met: np.ndarray, k: int) -> np.ndarray:
    """For each row, which of the k centroids are in it."""
    flags = np.zeros((len(met), k), bool)
    flags[np.arange(len(met))[:, None], met] = True
    return flags


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for k in range(0, len(batch), ROWS):
            part = batch.slice(k, ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, size)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster with vectors: how many, the sum of their distances, and their componentwise sums."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 2), np.int64)
        for _, matrix in _matrices(batches, size):
            number, distance = nearest(matrix, centroids)
            np.add.at(sums, number, np.column_stack((np.ones_like(distance), distance, matrix)))
        there = np.flatnonzero(sums[:, 0])
        if len(there):
            yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(sums[there].tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, sums array<long>")
    total = parts.groupBy("cluster").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(size + 2))).alias("sums"))
    return {r.cluster: (r.sums[0], r.sums[1], r.sums[2:]) for r in total.collect()}  # k rows at most


def clusters(embeddings: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign each vector to one of ``k`` centroids by whole-number k-means.

    ``embeddings``: vec_id and embedding; other columns play no part. Vectors count if they
    have ``size`` components, none null or non-finite; the others are not in the result. The
    first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each round
    moves every centroid to the floor of its vectors' mean; one without vectors stays. Of
    equally near centroids the smaller number wins.

    Returns for each vector vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256. Repeated rows each
    count and appear; a null vec_id is never a first centroid unless too few others are there.
    Without any vector the result is empty.
    """
    vectors = stored(whole_vectors(embeddings, size, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = np.array([r.vector for r in first], np.int64)
    for _ in range(rounds):
        for number, (count, _, sums) in cluster_sums(vectors, centroids).items():
            centroids[number] = [s // count for s in sums]
    inertia = {number: distance for number, (_, distance, _) in cluster_sums(vectors, centroids).items()}
    by_cluster = np.array([inertia.get(c, 0) for c in range(len(centroids))], np.int64)
    names = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    total = sum(inertia.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, size):
            number, distance = nearest(matrix, centroids)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance), pa.array(by_cluster[number]), pa.array(np.full(len(number), total)), names.take(pa.array(number))],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(run, result)
