"""Near-duplicate vectors against all cosines of small made-up sets."""

from __future__ import annotations

import numpy as np

from draftlens.llm import embedding_duplicates as E

SCHEMA = "vec_id bigint, embedding array<float>"


def _near(rng, centre, n, spread):
    return centre + rng.normal(size=(n, len(centre))) * spread * np.linalg.norm(centre) / np.sqrt(len(centre))


def _made_up(width=24):
    rng = np.random.default_rng(4)
    vectors = [*rng.normal(size=(150, width))]
    for i in range(12):
        vectors += [*_near(rng, vectors[i], 6, 0.2 + 0.03 * i)]
    vectors += [*_near(rng, vectors[20], 300, 0.1)]
    vectors += [vectors[3]] * 5 + [vectors[4] * 2]
    return np.array(vectors, np.float32)


def _by_all_cosines(vectors):
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    label = np.arange(len(x))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return near.sum(axis=1) - 1, label
        label = new


def _check(spark, vectors):
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    got = sorted(E.duplicate_vectors(frame).collect())
    links, label = _by_all_cosines(vectors)
    assert [r.vec_id for r in got] == list(range(len(vectors)))
    found = np.array([r.n_links for r in got])
    assert (found <= links).all()
    assert found.sum() >= 0.999 * links.sum()
    assert np.mean([r.component_id == c for r, c in zip(got, label)]) > 0.99
    assert all(r.kept == (r.component_id == r.vec_id) for r in got)


def test_links_equal_all_cosines(spark):
    _check(spark, _made_up())


def test_crowded_buckets_and_several_hashes(spark, monkeypatch):
    monkeypatch.setattr(E, "_PART_VECTORS", 20)
    monkeypatch.setattr(E, "_BUCKET_VECTORS", 8)
    _check(spark, _made_up())


def test_odd_vectors_link_with_nothing(spark):
    good = [1.0, 2.0, 3.0]
    rows = [(5, good), (3, good), (None, good), (1, None), (2, []), (4, [0.0, 0.0, 0.0]), (6, [1.0, None, 3.0]), (7, [1.0, float("nan"), 3.0])]
    rows += [(8, [float("inf"), 2.0, 3.0]), (9, [1.0, 2.0, 3.0, 0.0]), (10, [-0.0, 1.0, 0.0]), (11, [0.0, 1.0, 0.0])]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "'x' as vector", "2 as n")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in E.duplicate_vectors(frame).collect()}
    alone = {i: (0, i, True) for i in (1, 2, 4, 6, 7, 8, 9)}
    assert got == alone | {5: (2, 3, False), 3: (2, 3, True), None: (2, 3, False), 10: (1, 10, True), 11: (1, 10, False)}
    assert E.duplicate_vectors(frame.where("false")).count() == 0
