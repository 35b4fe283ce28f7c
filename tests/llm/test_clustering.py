"""Clusters against plain Python arithmetic on whole numbers."""

import hashlib
import math
import random

import pytest

from ledgerlake.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, x string, dots string"


def plain_clusters(rows, k, rounds, dims, scale=64):
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    key = {i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest() for i, _ in vectors}
    centroids = [v for _, v in sorted(vectors, key=lambda r: (key[r[0]], r[1]))[:k]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in vectors]
        for n in range(len(centroids)) if turn < rounds else ():
            if own := [v for (_, v), (_, m) in zip(vectors, near) if m == n]:
                centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    inertia = [sum(d for d, m in near if m == n) for n in range(len(centroids))]
    return sorted(((i, n, d, inertia[n], sum(inertia), centroids[n]) for (i, _), (d, n) in zip(vectors, near)), key=repr)


@pytest.mark.parametrize("k", [4, 90])
def test_clusters(spark, k):
    pick = random.Random(k)
    rows = [(i, [pick.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(70)]
    rows = [(i, [round(x * 128) / 128 for x in v]) for i, v in rows]  # exact as 32-bit floats
    rows += [(100, None), (101, []), (102, [1.0] * 5), (103, [1.0] * 5 + [None]), (104, [float("nan")] * 6), (105, [float("-inf")] * 6)]
    rows += [(106 + i, [0.5] * 6) for i in range(30)] + [rows[0], rows[0], (None, [-0.0078125] * 6)]
    vectors = spark.createDataFrame([(i, v, "c", "x", "d") for i, v in rows], SCHEMA).repartition(3)
    found = cluster_vectors(vectors, k=k, dims=6)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_clusters(rows, k, 3, 6)


def test_no_usable_vectors(spark):
    vectors = spark.createDataFrame([(1, None, "c", "x", "d")], SCHEMA)
    assert cluster_vectors(vectors).collect() == []


def test_vectors_too_large_for_exact_distances(spark):
    vectors = spark.createDataFrame([(1, [3e30] * 6, "c", "x", "d")], SCHEMA)
    with pytest.raises(Exception, match="is 67108864 or more"):
        cluster_vectors(vectors, dims=6)
