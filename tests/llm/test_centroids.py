"""Centroid clusters against a plain search over all centroids, in Python integers."""

import hashlib
import math

import numpy as np
import pytest

from tillsight.llm.centroids import Orchard, cluster_vectors


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cluster int, whole string")


def expected(rows, clusters, rounds, dimensions, scale):
    kept = {}
    for vec_id, vector in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = [math.floor(scale * float(np.float32(x))) for x in vector]
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centre)), number) for number, centre in enumerate(centroids))

    for _ in range(rounds):
        near = {i: nearest(v)[1] for i, v in kept.items()}
        centroids = [
            [sum(column) // len(own) for column in zip(*own)] if (own := [kept[i] for i in kept if near[i] == number]) else centre
            for number, centre in enumerate(centroids)
        ]
    near = {i: nearest(v) for i, v in kept.items()}
    total = sum(d for d, _ in near.values())
    return {
        (i, number, d, sum(e for e, n in near.values() if n == number), total, hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for i, (d, number) in near.items()
    }


@pytest.mark.parametrize("spread", [0.0, 0.1, 2.0])
def test_clusters_equal_a_plain_search(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 8))
    rows = [(i, (centres[i % 6] + spread * draw.standard_normal(8)).astype(np.float32).tolist()) for i in range(250)]
    found = cluster_vectors(table(spark, [(*row, 0, 5, "x") for row in rows]).repartition(5), clusters=9, dimensions=8).collect()
    assert {tuple(r) for r in found} == expected(rows, 9, 3, 8, 64)


def test_first_of_equally_near_centroids():
    grid = np.array([[0, 0], [4, 0], [4, 0], [0, 4], [4, 4]])
    best, distance = Orchard(grid).nearest(np.array([[2, 0], [4, 0], [2, 2], [5, 5], [0, 4]]))
    assert best.tolist() == [0, 1, 0, 4, 3] and distance.tolist() == [4, 0, 8, 2, 0]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [1.0] * 3), (4, [1.0, None]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (7, [0.0, 0.0]), (8, [0.5, -0.01]), (8, [0.5, -0.01]), (9, [3e38, 0.0])]
    found = cluster_vectors(table(spark, [(*row, None, None, None) for row in rows]), dimensions=2).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(7, 0), (8, 0), (8, 0)]
    empty = cluster_vectors(table(spark, []))
    assert empty.count() == 0 and empty.columns == found[0].__fields__
