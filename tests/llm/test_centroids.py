"""Clusters against a plain k-means in Python's whole numbers, on vectors made up for the test."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from sparkwell.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, _v int"


def plain_clusters(rows, clusters, rounds, dims):
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    middle = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            middle[i] = [sum(column) // len(members) for column in zip(*members)]
    final = [(key, *nearest(v)) for key, v in kept]
    inertia = {i: sum(d for _, d, j in final if i == j) for _, _, i in final}
    return sorted((key, i, d, inertia[i], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, middle[i])).encode()).hexdigest()) for key, d, i in final)


@pytest.mark.parametrize("dims", [64, 5])
def test_clusters_equal_plain_k_means(spark, dims):
    draw = random.Random(dims)
    rows = [(i, [round(draw.gauss(i % 5, 1), 2) for _ in range(dims)]) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    rows += [(7, rows[3][1]), (2000, None), (2001, []), (2002, [1.0] * (dims + 1)), (2003, [None] + [1.0] * (dims - 1)),
             (2004, [float("nan")] * dims), (2005, [float("inf")] * dims), (2006, [-0.001] * dims)]
    vectors = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    exact = [(r.vec_id, r.embedding) for r in vectors.collect()]
    found = centroids.cluster(vectors, dims=dims)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(exact, 16, 3, dims)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0], "", 1), (None, [0.0, 0.0], "", 1)], SCHEMA)
    assert {r.distance for r in centroids.cluster(vectors, dims=2).collect()} == {0}
    assert centroids.cluster(vectors.where(F.lit(False)), dims=2).collect() == []
    assert centroids.cluster(vectors, dims=3).collect() == []
