"""Largest inner products against SQL and a comparison with every vector."""

import os

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from wharf.llm import product_search


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_sql(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    got = product_search.embedding_products(spark, folder).toPandas()
    assert_same(got, duck_views(folder).execute(product_search.EMBEDDING_PRODUCTS_SQL).df())


def brute(ids, vectors, own, query, count):
    rows = sorted((-int(sum(int(a) * int(b) for a, b in zip(v, query))), int(i)) for i, v in zip(ids, vectors) if i != own)
    return [(i, -s) for s, i in rows[:count]]


@pytest.mark.parametrize("largest", [3, 200, 1 << 28])
def test_sorted_lists_are_exact(largest):
    rng = np.random.default_rng(largest)
    for size in (1, 4, 40, 3000):
        vectors = rng.integers(-largest, largest + 1, (size, 6))
        vectors[:size // 3] = vectors[0]  # copies tie
        ids = rng.permutation(size * 2)[:size]
        lists = product_search.SortedLists(ids, vectors)
        for query in (vectors[0], vectors[-1], np.zeros(6, int), np.array([0, 0, largest, 0, 0, -1])):
            got = lists.best(ids[0], query, 5)
            assert sorted(zip(got[0].tolist(), got[1].tolist())) == sorted(brute(ids, vectors, ids[0], query, 5))


def test_search_stops_early():
    # made-up vectors in which one direction decides: most vectors are never scored
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(0, 10, (20_000, 4)), rng.integers(900, 1000, (50, 4))])
    lists = product_search.SortedLists(np.arange(len(vectors)), vectors)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            scored.append(len(rows))
            return np.asarray(self)[rows]

    lists.vectors = lists.vectors.view(Counted)
    query = np.array([5, 5, 5, 5])
    assert lists.best(-1, query, 5)[1].tolist() == sorted(lists.best(-1, query, 5)[1].tolist(), reverse=True)
    assert sum(scored) < 1000


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(product_search, "SHARD", 3)
    monkeypatch.setattr(product_search, "ASKED", 2)
    # made-up vectors: copies, missing, broken, zero, shorter and too large ones
    rows = [(i, [0.5, -0.25]) for i in range(9)] + [(20, None), (21, [None, 1.0]), (22, [float("inf"), 1.0]), (23, [0.0, 0.0]), (24, [1.0, 1.0]), (25, [1.0]), (26, [1e30, 1.0]), (27, []), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows + rows[:3], "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS id", "2 AS v", "3 AS shard")
    sound = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows[:9] + rows[12:14]}
    got = {}
    for r in product_search.largest_products(frame, frame.where("vec_id in (0, 8, 23, 24, 25)")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {q: brute(sound.keys(), sound.values(), q, sound[q], 5) for q in (0, 8, 23, 24)}
    assert product_search.largest_products(frame.limit(0), frame).count() == 0
