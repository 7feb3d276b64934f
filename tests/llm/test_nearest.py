"""Neighbours found against a comparison with all vectors."""

import os

import numpy as np

from wharf.llm import nearest


def exact(rows, queries, count=5):
    sound = [(i, np.array(v, float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for q, own in sound:
        if q in queries:
            scores = [(-float((own * v).sum() / np.sqrt((own * own).sum()) / np.sqrt((v * v).sum())), i) for i, v in sound if i != q]
            out[q] = sorted((round(s, 12), i) for s, i in scores)[:count]
    return out


def test_odd_vectors_and_copies(spark):
    # made-up vectors: copies, missing, zero, broken and short ones
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(20)] + [(30, None), (31, [0.0] * 3), (32, [1.0, None, 2.0]), (33, [float("nan"), 1.0, 1.0]), (34, [-1.0, 0.5, 0.0]), (35, [2.0, 4.0, 6.5])]
    frame = spark.createDataFrame(rows + [(36, [1.0])], "vec_id bigint, embedding array<float>")
    want = exact(rows, {0, 10, 31, 34})
    got = {}
    for r in nearest.nearest_neighbours(frame, frame.where("vec_id in (0, 10, 31, 34, 36)")).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    assert {q: [i for _, i in sorted(v)] for q, v in got.items()} == {q: [i for _, i in v] for q, v in want.items()}
    assert nearest.nearest_neighbours(frame.limit(0), frame).count() == 0


def test_recall(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = exact(rows, {i for i, _ in rows if i % 50 == 0})
    got = {}
    for r in nearest.embedding_neighbours(spark, folder).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert got.keys() == want.keys() and {len(v) for v in got.values()} == {5}
    assert np.mean([i in got[q] for q, near in want.items() for _, i in near]) >= 0.9


def test_a_query_meets_a_falling_share_of_more_vectors():
    rng = np.random.default_rng(2)
    vectors, shares = rng.normal(size=(30_000, 64)), []
    for size in (1000, 6000, 30_000):
        hashing = nearest.StableHash(64, nearest.projections_for(size))
        own, asked = hashing.own(vectors[:size]), hashing.probes(vectors[:20])
        assert all(set(o) <= set(a) for o, a in zip(own, asked))
        shares.append(np.mean([np.isin(own, buckets).any(axis=1).mean() for buckets in asked]))
    assert shares[0] > shares[1] + 0.1 > shares[2] + 0.2, shares
