"""Languages of held-out documents, of mixed ones and of texts without any."""

from pyspark.sql import functions as F

from wharf.llm import language


def test_held_out_accuracy(spark, data_dir):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    found = language.main_languages(spark, data_dir).collect()
    assert len(found) == len(labels)
    held_out = [r["lang_pred"] == labels[r["doc_id"]] for r in found if r["held_out"] and labels[r["doc_id"]] and r["lang_pred"] != "und"]
    assert len(held_out) > 30
    assert sum(held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_mixtures_and_texts_without_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("text is not null and lang is not null")
    model = language.fit_languages(docs)
    longest = {r["lang"]: r["text"] for r in docs.groupBy("lang").agg(F.max_by("text", F.length("text")).alias("text")).collect()}
    one, other = model.names[:2]
    both = f"{longest[one][:3000]} {longest[other][:3000]}"
    odd = [None, "", "12 + 3 = 15", "\U0001F600"]
    frame = spark.createDataFrame(list(enumerate([longest[one], both, both * 400, "a", *odd])), "id int, text string")
    got = {r["id"]: r["l"] for r in frame.select("id", language.language_shares(spark, "text", model).alias("l")).collect()}
    assert got[0][0]["lang"] == one and got[0][0]["share"] > 0.95
    for k in (1, 2):
        assert {s["lang"] for s in got[k][:2]} == {one, other}
        assert all(0.35 < s["share"] < 0.65 for s in got[k][:2])
    assert len(got[3]) == 1
    assert all(got[4 + k] == [] for k in range(len(odd)))


def test_no_examples(spark):
    frame = spark.createDataFrame([("some text", None), (None, "en")], "text string, lang string")
    model = language.fit_languages(frame)
    assert model.names == []
    assert [r[0] for r in frame.select(language.language_shares(spark, "text", model)).collect()] == [[], []]
