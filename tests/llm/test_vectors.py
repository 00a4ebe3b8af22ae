"""Vector operators against brute force, with vectors that take no part."""

import numpy as np
import pytest

from gaugeflow.llm import neighbours, vectors


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 16))
    x[100:200] = x[0] + 0.05 * rng.standard_normal((100, 16))
    x[200:260] = x[1]
    good = [(i, i % 2 if i >= 260 else 0, v.tolist(), "k") for i, v in enumerate(x)]
    bad = [(1000, 0, None, ""), (1001, 0, [0.0] * 16, ""), (1002, 0, [None] + [1.0] * 15, ""), (1003, 0, [float("nan")] + [1.0] * 15, ""),
           (1004, None, x[1].tolist(), ""), (1100, 1, [float("inf")] * 16, "")]
    return spark.createDataFrame(good + bad, "vec_id long, label int, embedding array<double>, key string")


def test_near_vectors(rows):
    data = [r for r in rows.collect() if r.vec_id < 600]
    x = np.array([r.embedding for r in data])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r.label for r in data])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = np.arange(600)
    while True:
        low = np.minimum(root, np.where(near, root, 10_000).min(axis=1))
        if (low == root).all():
            break
        root = low
    got = {r.vec_id: r for r in vectors.near_vectors(rows).collect()}
    assert len(got) == 606
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), root[i], root[i] == i) for i in range(600))
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003, 1004, 1100))
    assert vectors.near_vectors(rows.limit(0)).count() == 0


def test_lone_pairs_are_found(spark):
    rng = np.random.default_rng(5)
    x, y = rng.standard_normal((2, 3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.931 * x + (1 - 0.931**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(np.vstack([x, y]))], "vec_id long, label int, embedding array<double>")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for name, value in zip(before, ("60", "false")):  # many ranges, so that pairs lie across their borders
            spark.conf.set(name, value)
        got = vectors.near_vectors(rows).where("n_links = 1 and component_id = vec_id % 3000").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == 6000


def test_passes_grow_with_the_largest_label():
    agree = 1 - np.arccos(0.93) / np.pi
    for size in (1_000, 100_000, 10_000_000):
        missed = (1 - agree ** max(0, np.log2(size / vectors.WINDOW))) ** vectors.choose_passes(size, 0.93)
        assert missed <= 0.001


def test_nearest_neighbours(rows):
    data = [r for r in rows.collect() if r.vec_id < 600 or r.vec_id == 1004]
    ids, x = np.array([r.vec_id for r in data]), np.array([r.embedding for r in data])
    got = neighbours.nearest(rows, rows.where("vec_id % 100 = 0")).collect()
    assert {r.query_id for r in got} == {0, 100, 200, 300, 400, 500}
    hits = 0
    for q in (0, 100, 200, 300, 400, 500):
        away = np.linalg.norm(x - x[ids == q][0], axis=1)
        order = [i for i in np.lexsort((ids, away)) if ids[i] != q][:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [away[ids == r.vec_id][0] for r in mine])
        hits += len({r.vec_id for r in mine} & set(ids[order]))
    assert hits >= 54
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0
