"""Near duplicates among vectors against all cosines. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from airtrace.llm import small_world, vector_dedup

ROWS = "vec_id long, embedding array<double>, label string, node int, vector string"


def made_up(seed=5, n=700, dims=24):
    """Lone vectors, small groups, a large group of near copies, equal and scaled vectors, and unusable ones."""
    draw = np.random.default_rng(seed)
    points = draw.standard_normal((n, dims))
    points[100:180] = points[draw.integers(0, 20, 80)] + 0.2 * draw.standard_normal((80, dims))
    points[200:420] = points[0] + 0.15 * draw.standard_normal((220, dims))
    points[430:460], points[460:470] = points[1], 3 * points[2]
    labels = [None if i % 50 == 49 else "hot" if i % 3 else f"l{i % 4}" for i in range(n)]
    rows = [(int(i), p.tolist(), label, 1, "x") for i, p, label in zip(draw.permutation(n) + 10, points, labels)]
    odd = [None, [], [0.0] * dims, [None] + [1.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [1e200] * dims, [1e-200] * dims, [1.0]]
    return rows + [(i, v, "hot", None, None) for i, v in enumerate(odd)]


def expected(rows, threshold):
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = {i: (label, unit(v)) for i, v, label, *_ in rows}
    near = {i: set() for i in units}
    ids = [i for i in units if units[i][0] is not None and units[i][1] is not None]
    for k, i in enumerate(ids):
        for j in ids[:k]:
            (x, u), (y, v) = units[i], units[j]
            if x == y and len(u) == len(v) and u @ v >= threshold:
                near[i].add(j), near[j].add(i)
    found = {}
    for i in sorted(near):
        heap = [i]
        while heap:
            j = heap.pop()
            if j not in found:
                found[j] = i
                heap += near[j]
    return sorted((i, len(near[i]), found[i], found[i] == i) for i in near)


@pytest.mark.parametrize("shard_rows", [20_000, 90])
def test_links_and_components_equal_those_of_all_cosines(spark, shard_rows):
    rows = made_up()
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, ROWS), shard_rows=shard_rows)
    assert sorted(map(tuple, got.collect())) == expected(rows, 0.93)


def test_no_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], ROWS)).count() == 0


@pytest.mark.parametrize("n", [40, 3_000])
def test_graph_finds_the_nodes_of_close_vectors(n):
    draw = np.random.default_rng(n)
    points = draw.standard_normal((n, 32))
    points[n // 2 :] = points[: n - n // 2] + 0.2 * draw.standard_normal((n - n // 2, 32))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    world = small_world.build(points, 0.97, 0.9)
    query, node = small_world.search(world, points)
    found = set(zip(query.tolist(), world.levels[0].nodes[node].tolist()))
    a, b = np.nonzero(points @ points.T >= 0.9)
    assert np.mean([(i, world.home[j]) in found for i, j in zip(a.tolist(), b.tolist())]) >= 0.99
    assert all(points[j] @ points[world.home[j]] >= 0.969 for j in range(n))
