"""Components of chains, stars and random graphs."""

import random

from wharf.llm.components import components


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(200, 200 + i) for i in range(1, 30)] + [(1, 1)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)] + [(5, 3), (3, 5), (9, 3)]
    name = {n: n for e in edges for n in e}
    for _ in name:
        for a, b in edges:
            name[a] = name[b] = min(name[a], name[b])
    got = components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r["node"]: r["component"] for r in got.collect()} == name
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
