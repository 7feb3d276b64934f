"""Filter audit against its SQL and a document-by-document run of every order."""

import os
from itertools import permutations

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from wharf.llm import filter_audit


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    got = filter_audit.filter_interactions(spark, folder).toPandas()
    assert_same(got, duck_views(folder).execute(filter_audit.FILTER_INTERACTIONS_SQL).df())


def test_survivors_of_every_set():
    rng = np.random.default_rng(5)
    masks, counts = np.arange(32)[rng.random(32) < 0.7], rng.integers(0, 50, (32, 3))
    counts = counts[:len(masks)]
    for chosen, left in enumerate(filter_audit.survivors(masks, counts, 5)):
        assert (left == counts[(masks & chosen) == 0].sum(axis=0)).all()


def fails(text, smaller):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": text in smaller}


def test_odd_documents(spark):
    # made-up texts: missing, empty, copies in two languages, only capitals, a very long one
    varied = " ".join(f"w{i}" for i in range(120))
    texts = [(1, None, "en"), (2, "", None), (3, varied, "en"), (4, varied, "de"), (5, varied, "en"), (6, "ABC " * 200, ""), (7, varied + " #\n\tx", "de"),
             (8, "long é " * 200_000, "en"), (9, varied + "$", "en"), (10, varied.upper(), "en")]
    labels = [(3, 1, 0), (5, 1, 1), (7, None, 1), (9, 1, None), (99, 1, 1)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS mask", "'x' AS part", "2 AS quality")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(docs, marks).collect()}
    judged = [(lang or "", fails(text or "", {t or "" for i, t, _ in texts if i < doc}), doc) for doc, text, lang in texts]
    parts = {part for part, _, _ in judged}
    assert len(got) == len(parts) * 120 * 5
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for part in parts:
        for order in permutations("ABCDE"):
            left = [(f, doc) for p, f, doc in judged if p == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                gone = [doc for f, doc in left if f[name]]
                left = [(f, doc) for f, doc in left if not f[name]]
                row = got[part, "".join(order), step]
                assert (row["kept"], row["removed"], row["good_lost"], row["toxic_lost"]) == (len(left), len(gone), len(good & set(gone)), len(toxic & set(gone)))
                assert row["redundant"] == sum(f[name] for f, _ in everything) - len(gone)
                assert row["unique_fails"] == sum(f[name] and sum(f.values()) == 1 for f, _ in everything)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
