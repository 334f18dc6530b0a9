"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from payrisk.llm.near_vectors import near_duplicate_vectors
from payrisk.llm.neighbours import nearest_neighbours


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a cluster of near copies, pairs, exact copies, scaled copies and odd rows."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 16))
    cluster = points[0] + 0.1 * rng.normal(size=(150, 16))
    pairs = points[1:60] + 0.15 * rng.normal(size=(59, 16))
    rows = [*points, *cluster, *pairs, *([points[5]] * 40), *(points[6:9] * 3)]
    rows = [r.astype(np.float32).tolist() for r in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    return [(7 * k + 3, v, k) for k, v in enumerate([*rows, *odd])], len(rows)


def cosines(rows: list, sound: int) -> tuple[np.ndarray, np.ndarray]:
    found = np.array([v for _, v, _ in rows[:sound]])
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    return np.array([r[0] for r in rows]), found @ found.T


def test_links_and_groups_equal_brute_force(spark, vectors):
    rows, sound = vectors
    ids, cosine = cosines(rows, sound)
    near = cosine >= 0.95
    np.fill_diagonal(near, False)
    least = ids[:sound].copy()
    for _ in range(50):
        least = np.minimum(least, np.where(near, least[None, :], ids.max()).min(axis=1))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for settings in ({}, {"part_rows": 40}):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame, 0.95, **settings).collect()}
        assert len(found) == len(rows)
        assert all(found[i] == (0, i, True) for i in ids[sound:])
        right = [found[i] == (n, c, i == c) for i, n, c in zip(ids, near.sum(axis=1), least)]
        assert np.mean(right) > 0.999
    assert near_duplicate_vectors(frame.where("false")).count() == 0


@pytest.mark.parametrize("central", [0, 400])
def test_pairs_are_found_among_vectors_with_a_common_direction(spark, central):
    """Pairs just above the threshold, in vectors with a mean cosine of 0.85; `central` more pairs lie around their mean."""
    rng = np.random.default_rng(2)

    def unit(x: np.ndarray) -> np.ndarray:
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    common = np.eye(64)[0]
    spread = np.where(np.arange(3_000 + central) < 3_000, 0.42, 0.1)[:, None]
    first = unit(common + spread * unit(rng.normal(size=(len(spread), 64)) * (common == 0)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    points = np.concatenate([first, 0.951 * first + math.sqrt(1 - 0.951**2) * aside])
    near = points @ points.T >= 0.95
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(frame, 0.95).collect()}
    assert sum(found.values()) >= 0.999 * (near.sum() - len(points))
    assert all(found[k] <= n - 1 for k, n in enumerate(near.sum(axis=1)))


def test_search_finds_the_nearest(spark, vectors):
    rows, sound = vectors
    ids, cosine = cosines(rows, sound)
    np.fill_diagonal(cosine, -2)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found: dict = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 5 = 0"), k=5, shard_rows=300, query_rows=50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    place = {i: k for k, i in enumerate(ids[:sound])}
    assert sorted(found) == [i for i in ids[:sound] if i % 5 == 0]
    hits = 0
    for query, got in found.items():
        scores = cosine[place[query]]
        assert len({v for v, _ in got}) == 5 and query not in {v for v, _ in got}
        assert np.allclose([s for _, s in got], [scores[place[v]] for v, _ in got], atol=1e-12)
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += sum(s >= np.sort(scores)[-5] - 1e-12 for _, s in got)
    assert hits / (5 * len(found)) > 0.95
    few = frame.where("vec_id < 20")
    assert nearest_neighbours(few, few, k=5).count() == 6
    assert nearest_neighbours(frame.where("false"), frame).count() == 0


def test_odd_rows_beside_usable_ones(spark):
    """A null vector under an id that has a usable one, and a query of another length than the candidates."""
    rows = [(1, [1.0, 0.0]), (1, None), (2, [1.0, 0.01]), (3, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = near_duplicate_vectors(vectors).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
    queries = spark.createDataFrame([(8, [1.0, 0.0, 0.0]), (9, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(vectors, queries, k=1).collect()} == {(9, 1, 3)}
    assert nearest_neighbours(vectors, queries.where("vec_id = 8")).count() == 0
