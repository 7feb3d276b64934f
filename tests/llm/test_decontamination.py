"""Benchmark passages against a search that tries every window at every place."""

import hashlib
import random
import re

import pytest

from wharf.llm import decontamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(13, len(w))
        for window in {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(own)


@pytest.fixture
def tables(spark, tmp_path):
    # made-up words; few of them, so that passages overlap and repeat
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["ab", "Ab", "cé", "d1", "É", "日本"]) for _ in range(n))
    passages = [text(40), text(13), text(14), text(12), text(5), text(3), "zz", "ab " * 20, None, "", "-- !"]
    items = [(k, p) for k, p in enumerate(passages)] + [(0, passages[0]), (9, text(15)), (None, "d1")]
    texts = [None, "", "?!", "zz", "ab", "ab " * 30] + [text(rng.randrange(300)) for _ in range(40)]
    texts += [f"{text(n)}, {passages[k].upper()}; {text(n)}" for n in (0, 3, 200) for k in range(6)] + ["x " * 379 + passages[4], "x " * 9000 + passages[0]]
    docs = list(enumerate(texts)) + [(0, "zz")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, t, "own") for k, t in docs], "doc_id bigint, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), docs, [(k, p) for k, p in items if k is not None]


@pytest.mark.parametrize("table_words", [decontamination.TABLE_WORDS, 30])
def test_every_occurrence_is_found(spark, tables, monkeypatch, table_words):
    folder, docs, items = tables
    monkeypatch.setattr(decontamination, "TABLE_WORDS", table_words)
    got = sorted(map(tuple, decontamination.contamination_report(spark, folder).collect()))
    assert got == sorted((k, *expected(t, items)) for k, t in docs)


def test_contaminated_documents_go(spark, tables):
    folder, docs, items = tables
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    kept = decontamination.drop_contaminated(spark, frame, folder)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(k for k, t in docs if not expected(t, items)[-1])
    assert {r["found"] for r in kept.collect()} == {"own"}


def test_empty_benchmark(spark, tables):
    frame = spark.read.parquet(f"{tables[0]}/documents.parquet")
    found = decontamination.find_passages(frame, spark.createDataFrame([], "item_id bigint, text string"))
    assert {len(r["found"]["hits"]) for r in found.collect()} == {0}
    assert decontamination.find_passages(frame.limit(0), frame.selectExpr("doc_id item_id", "text")).count() == 0
