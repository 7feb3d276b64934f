"""Ranked search against SQL and a score for every document."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from wharf.llm import ranked_search


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    got = ranked_search.benchmark_matches(spark, folder).toPandas()
    assert_same(got, duck_views(folder).execute(ranked_search.BENCHMARK_MATCHES_SQL).df())


def terms_of(text):
    return re.findall(ranked_search.TERM, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, query, count=10):
    counted = {doc: Counter(terms_of(text)) for doc, text in docs if terms_of(text)}
    documents, words = len(counted), sum(map(Counter.total, counted.values()))
    scores = Counter()
    for term in set(terms_of(query)):
        having = [doc for doc, terms in counted.items() if term in terms]
        weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(having) + 1)))
        for doc in having:
            scores[doc] += weight * (10 ** 9 * counted[doc][term] // (1000 * counted[doc][term] + 8 * (10 + 90 * counted[doc].total() * documents // words)))
    return sorted(((doc, score) for doc, score in scores.items() if score), key=lambda r: (-r[1], r[0]))[:count]


def test_blocks_and_lists_skip_nothing(monkeypatch):
    # made-up texts over few words of very different frequency, many of them copies, in small blocks
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(40)])
    docs = [(int(doc), " ".join(words[np.minimum(rng.geometric(0.12, rng.integers(1, 60)) - 1, 39)])) for doc in rng.permutation(900)[:500]]
    docs[100:180] = [(doc, docs[0][1]) for doc, _ in docs[100:180]]
    shard = ranked_search.Shard(0, None)
    for doc in docs:
        shard.add(*doc)
    rows = shard.rows()
    about, lists = rows.iloc[0], rows.iloc[1:]
    ids, lengths = np.frombuffer(about["ids"], np.int64), np.frombuffer(about["lengths"], np.int64)
    collection = ranked_search.Collection(int(about["found"]), int(about["words"]))
    opened = []
    unpack = ranked_search.TermList.unpack
    monkeypatch.setattr(ranked_search.TermList, "unpack", lambda self, wanted: opened.append(wanted[self.blocks].sum()) or unpack(self, wanted))
    held = 0
    for query in ("w0 w1 w2 w30", "W35 w0", "w39", "w0", "missing", " ".join(words)):
        own = [row for row in lists.itertuples() if row.term.decode() in terms_of(query)]
        weigh = lambda row: math.floor(1000 * math.log((2 * len(ids) + 2) / (2 * row.found + 1)))
        made = [ranked_search.TermList(row, weigh(row), lengths, collection) for row in own]
        held += sum(len(one.blocks) for one in made)
        places, scores = ranked_search.best_documents(made, -(-len(ids) // 4), 10)
        assert list(zip(ids[places].tolist(), scores.tolist())) == brute(docs, query)
    assert sum(opened) < held  # some blocks were never unpacked


def test_odd_documents_and_queries(spark):
    # made-up rows: missing, empty and signs only, other alphabets, a very long text, a repeated and an unnamed query
    docs = [(5, "Äpfel und Birnen, und ÄPFEL!"), (1, None), (2, ""), (3, "... !?"), (4, "und " * 1_200_000 + "ende"), (7, "日本 语 x1 日本"), (8, "Birnen"), (6, "Birnen"), (9, "x\x00y_z")]
    queries = [("a", "Birnen und äpfel"), ("b", None), ("c", "?"), ("d", "日本"), ("d", "X Y"), (None, "ENDE ÄPFEL"), ("e", "nowhere")]
    frame = spark.createDataFrame(docs + [(None, "Birnen")], "doc_id bigint, text string").selectExpr("*", "1 AS id", "2 AS term")
    asked = spark.createDataFrame(queries, "item_id string, text string").selectExpr("*", "1 AS query", "2 AS score")
    got = {}
    for r in ranked_search.rank_documents(frame, asked).orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["doc_id"], r["score"]))
    assert got == {"a": brute(docs, "Birnen und äpfel"), "d": brute(docs, "日本 x y"), None: brute(docs, "ende ÄPFEL")}
    assert ranked_search.rank_documents(frame.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(frame, asked.limit(0)).count() == 0
