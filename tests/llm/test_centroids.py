"""Clusters against plain k-means in Python integers."""

import hashlib
import math
import random

import numpy as np

from shelfmetrics.llm.centroids import clusters, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in by_hash[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    pick = lambda v: min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c))
    for _ in range(rounds):
        of = [pick(v) for _, v in kept]
        for c in range(len(centroids)):
            if own := [v for (_, v), o in zip(kept, of) if o == c]:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, pick(v), away(v, centroids[pick(v)])) for i, v in kept]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sum(y for _, x, y in found if x == c), sum(y for *_, y in found), names[c]) for i, c, d in found)


def test_nearest_equals_all_distances():
    rng = np.random.default_rng(1)
    for k, size, spread in ((1, 3, 9), (8, 64, 300), (40, 2, 4), (300, 5, 60)):  # small spreads give many ties
        vectors, centroids = rng.integers(-spread, spread, (500, size)), rng.integers(-spread, spread, (k, size))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = nearest(vectors, centroids)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_kmeans(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(150)]  # a third are equal
    rows += [(900, None), (901, [1.0] * 5), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    found = clusters(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(5), k=5, rounds=4, size=6)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 4, 6)


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.25, -0.25], 0), (1, [0.25, -0.25], 0), (None, [4.0, 4.0], 0)]
    found = clusters(spark.createDataFrame(rows, SCHEMA), k=8, rounds=2, size=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert clusters(spark.createDataFrame([], SCHEMA)).collect() == []
