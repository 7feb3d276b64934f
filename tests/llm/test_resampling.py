"""Importance weights on made-up text, and the draw against a plain sort."""

import random

import pytest

from wharf.llm import resampling


@pytest.fixture
def tables(spark, tmp_path):
    # made-up words: good text is prose, the rest is full of signs; documents 0 to 59 are good
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(300)]
    texts = {k: " ".join(rng.choice(vocabulary) + ("" if k < 60 else " %% |") for _ in range(rng.choice((40, 80, 2000)))) for k in range(100)}
    rows = [*texts.items(), (100, None), (101, ""), (102, " \n"), (0, texts[0]), (None, texts[1])]
    spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, _key string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 60), 0) for k in range(0, 100, 2)] + [(0, 1, None), (None, 1, 0), (3, None, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_unlabelled_documents_are_told_apart(spark, tables):
    found = resampling.quality_sample(spark, tables).collect()
    assert len(found) == 105
    assert {r["doc_id"] for r in found if r["kept"]} - {None} == set(range(60))
    assert all(r["log_weight"] is None for r in found if r["doc_id"] in (100, 101, 102))
    kept = [r["sampling_key"] for r in found if r["kept"]]
    assert sorted(kept) == sorted((r["sampling_key"] for r in found if r["sampling_key"] is not None), reverse=True)[:len(kept)][::-1]


def test_stage_keeps_columns_and_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = resampling.keep_good_text(spark, docs, tables)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect() if r["doc_id"] is not None} == {tuple(r) for r in docs.where("doc_id < 60").collect()}
    assert resampling.keep_good_text(spark, docs.limit(0), tables).count() == 0


def test_draws_follow_the_weights(spark):
    # of two groups whose weights differ by the logarithm of three, the heavier has three in four of the first places
    weight = resampling.TEMPERATURE * 1.0986
    keys = spark.range(40_000).selectExpr("id", f"if(id % 2 = 0, {weight}, 0.0) w").select(
        "id", resampling.sampling_key(resampling.F.col("w"), resampling.F.col("id")).alias("key")).checkpoint()
    last = resampling.last_key(keys, 2000)
    drawn = [r["id"] % 2 for r in keys.where(f"key >= {last!r}").collect()]
    assert len(drawn) == 2000
    assert 0.70 < 1 - sum(drawn) / 2000 < 0.80
    assert resampling.last_key(keys, 0) == float("inf")
