import numpy as np
import pytest

from claimflow.llm.neighbours import CentroidGraph, fit_centroids, nearest_neighbours


def brute(rows, query, k=10):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    scores = sorted((float(np.sqrt(((vectors[i] - vectors[query]) ** 2).sum())), i) for i in vectors if i != query)
    return scores[:k]


@pytest.mark.parametrize("limits", [{}, {"most_lists": 3, "long_list": 400}])
def test_recall_and_scores(spark, limits):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(3000, 16)) + 3 * draw.integers(0, 3, (3000, 1)))]
    rows += [(5000 + i, rows[0][1]) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 100 = 0"), **limits).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for query, got in found.items():
        want = brute(rows, query)
        assert len(got) == 10 and got == sorted(got)
        hits += len({i for _, i in got} & {i for _, i in want})
    assert len(found) == 33 and hits >= 0.9 * 330
    assert [i for _, i in found[5100]] == [0, *range(5000, 5009)]


def test_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, [1.0]), (9, []), (0, [1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.filter("vec_id in (0, 3, 4)")).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(table.filter("false"), table.filter("false")).count() == 0


def test_graph_finds_the_nearest_centroids():
    points = np.random.default_rng(1).normal(size=(4000, 8))
    graph = CentroidGraph.build(fit_centroids(points, 100))
    found, distance = graph.nearest(points[:200], 5)
    exact = np.sqrt(((points[:200, None] - graph.centroids) ** 2).sum(-1)).argsort(1)[:, :5]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found, exact)]) > 4.7
    assert (np.diff(distance) >= 0).all()
