"""The stages on made-up documents with one case for each decision."""

import random

import corpus_pipeline


def test_every_decision_takes_effect(spark, tmp_path):
    # made-up words, labels and identifiers
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    good = {i: text(60) for i in range(60)}
    junk = {100 + i: " ".join(f"{w} %%% |" for w in text(60).split()) for i in range(20)}
    passage = text(40)
    special = {200: good[0], 201: good[1] + " more", 202: f"{text(20)} {passage} {text(20)}", 203: f"{text(30)} write to some.one@mail.example.org", 204: None, 205: ""}
    documents = good | junk | special
    rows = [(k, t, "en", "made up", len(t or ""), "own") for k, t in documents.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, _key string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100), 0) for k in [*list(good)[:40], *list(junk)[:12]]], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        assert {r["_key"] for r in docs.collect()} == {"own"}
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert kept[0].keys() == good.keys() | {200, 201, 202, 203}
    assert kept[1].keys() == good.keys() | {202, 203}
    assert kept[2].keys() == kept[3].keys() == good.keys() | {203}
    assert kept[3][203].endswith("write to <EMAIL>")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[3].keys()
