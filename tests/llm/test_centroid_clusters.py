"""Clusters against plain k-means in Python integers, and the bounds against made-up moves."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from draftlens.llm.centroid_clusters import cluster_vectors, loosening

SCHEMA = "vec_id bigint, embedding array<float>"


def _plain(vectors: dict[int, list[float]], clusters: int, rounds: int) -> list[tuple]:
    scaled = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    order = sorted(scaled, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [scaled[i] for i in order[:clusters]]

    def assign():
        squared = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in scaled.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in squared.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [scaled[i] for i, (c, _) in found.items() if c == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    of = lambda k: sum(d for c, d in found.values() if c == k)
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    total = sum(d for _, d in found.values())
    return sorted((i, c, d, of(c), total, digest(c)) for i, (c, d) in found.items())


@pytest.mark.parametrize("rounds", [0, 3, 6])
def test_clusters_equal_plain_k_means(spark, rounds):
    rng = np.random.default_rng(rounds)
    centres = rng.normal(size=(6, 5)) * 2
    vectors = {i: (centres[i % 6] + rng.normal(size=5) * 0.4).tolist() for i in range(300)}
    vectors |= {300 + i: vectors[7] for i in range(100)}
    frame = spark.createDataFrame(list(vectors.items()), SCHEMA).repartition(4)
    got = cluster_vectors(frame, clusters=7, rounds=rounds, dimension=5)
    assert sorted(tuple(r) for r in got.collect()) == _plain(vectors, 7, rounds)


def test_bounds_hold_and_are_tighter_than_the_whole_move():
    rng = np.random.default_rng(3)
    saved = []
    for _ in range(200):
        old = rng.integers(-50, 50, (4, 3))
        new = old + rng.integers(-8, 9, (4, 3))
        radius = rng.uniform(0, 30, 4)
        bound = loosening(old, new, radius)
        for i in range(4):
            ways = rng.normal(size=(200, 3))
            points = old[i] + ways / np.linalg.norm(ways, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, (200, 1))
            closer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in range(4) if j != i]
            assert np.max(closer) <= bound[i] + 1e-9
            saved.append(max(np.linalg.norm(new[j] - old[j]) for j in range(4) if j != i) - bound[i])
    assert min(saved) >= -1e-9 and np.mean(saved) > 0.3


def test_unusable_vectors_and_few_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [0.5, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as vector", "1 as cluster", "2 as distance")
    got = cluster_vectors(frame, dimension=2).collect()
    assert sorted((str(r.vec_id), r.distance, r.inertia) for r in got) == [("1", 0, 0), ("1", 0, 0), ("None", 0, 0)]
    assert cluster_vectors(frame.where("false"), dimension=2).count() == 0
