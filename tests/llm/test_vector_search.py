"""The tree search against scoring all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hypemeter.llm import vector_search
from hypemeter.llm.vector_search import NOTHING, SHRINK, BestMatches, cover_tree, place, quantized, top_inner_products


def _expected(vectors, queries, k):
    out = []
    for q, a in vectors.items():
        if q in queries:
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _clusters(count, size=6, clusters=12):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(clusters, size)) * 3
    return centers[rng.integers(0, clusters, count)] + rng.normal(size=(count, size)) * 0.1


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ENTRIES", 200)  # several passes
    points = _clusters(1500)
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(2000 + i, points[3].tolist(), 0) for i in range(300)]
    clean = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    rows += [(3000, None, 0), (3020, [1.0, None], 0), (3040, [float("nan")] * 6, 0), (3060, [float("inf")] * 6, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf int")
    frame = frame.withColumn("vector", quantized(F.col("embedding"))).repartition(5)
    found = top_inner_products(frame, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == _expected(clean, {i for i in clean if i % 20 == 0}, 5)


def test_children_are_separated_and_cover_their_parent():
    points = _clusters(2000)
    tree = cover_tree(points)
    balls = place(tree, np.arange(len(points)), points)
    assert len(tree.centers) > 12
    for at, children in enumerate(tree.children):
        for a in children:
            assert balls.radius[a] <= SHRINK * balls.radius[at] + 1e-9
            for b in children:
                apart = np.linalg.norm(tree.centers[a] - tree.centers[b])
                assert a == b or apart > SHRINK * balls.radius[at] - 1e-9


def test_clusters_are_skipped():
    points = np.floor(_clusters(20_000) * 256)
    tree = cover_tree(points[:4000])
    queries = place(tree, np.arange(1000), points[:1000])
    best = BestMatches(tree, queries, np.full(1000, NOTHING), 5)
    computed = best.search(place(tree, np.arange(20_000), points))
    assert computed < 0.3 * 1000 * 20_000
    scores = queries.vectors @ points.T
    scores[np.arange(1000), queries.ids] = -np.inf
    assert (best.scores == -np.sort(-scores, axis=1)[:, :5]).all()


def test_large_components_few_rows_and_short_vectors(spark):
    big = 2**29
    vectors = {0: [big, -big, 1], 1: [big, 1 - big, 0], 2: [5], 3: []}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    full = {i: v + [0] * (3 - len(v)) for i, v in vectors.items()}
    found = top_inner_products(frame, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == _expected(full, set(full), 5)


def test_a_repeated_id_counts_once_with_its_best_vector(spark):
    rows = [(0, [1]), (1, [2]), (1, [2]), (1, [7]), (2, [3]), (2, [3])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    found = top_inner_products(frame, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 7), (0, 2, 2, 3)]


def test_no_rows_and_no_queries(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_inner_products(empty, F.lit(True)).count() == 0
    rows = spark.createDataFrame([(1, [1])], "vec_id long, vector array<long>")
    assert top_inner_products(rows, F.lit(False)).count() == 0
