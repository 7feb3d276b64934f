"""Groups of similar texts against all pairs."""

import random

from pyspark.sql import functions as F

from wharf.llm import similarity
from wharf.llm.decontamination import words


def sets(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(texts):
    """{key: (group, links)} by comparing every pair."""
    own = {k: sets(t) for k, t in texts.items()}
    links = {k: {j for j in own if j != k and own[j] and len(own[k] & own[j]) >= 0.8 * len(own[k] | own[j])} for k in own}
    group = {k: k for k in own}
    changed = True
    while changed:
        changed = False
        for k in own:
            least = min([group[k], *(group[j] for j in links[k])])
            changed |= least != group[k]
            group[k] = least
    return {k: (group[k], len(links[k])) for k in own}


def check(spark, texts):
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    got = {r["doc_id"]: (r["group"], r["links"]) for r in similarity.similar_groups(frame).collect()}
    assert got == expected(texts)


def test_documents(spark, data_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    check(spark, texts | {-1: None, -2: "", -3: "...", -4: "two words", -5: "Two, words!", -6: "one two three four five"})


def test_large_bucket_of_near_copies(spark, monkeypatch):
    # made-up words; every text changes one word of the same passage, and others share only its first line
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(150)]
    texts = {i: " ".join(base[:i] + [word()] + base[i + 1:]) for i in range(150)}
    texts |= {1000 + i: " ".join(base[:12] + [word() for _ in range(40)]) for i in range(150)}
    monkeypatch.setattr(similarity, "BUCKET", 40)
    check(spark, texts)


def test_near_copies_among_texts_of_one_template(spark):
    # made-up words; texts of the template are 70 to 78 % alike, and a few of them have a near copy
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(400)]
    texts = {i: " ".join(base + [word() for _ in range(60)]) for i in range(200)}
    texts |= {1000 + i: " ".join(texts[i].split()[:-25] + [word() for _ in range(25)]) for i in range(0, 200, 40)}
    want = expected(texts)
    assert sum(links for _, links in want.values()) == 10
    check(spark, texts)


def test_chain_of_near_copies_in_a_large_bucket(spark, monkeypatch):
    # made-up words; each text is similar to its neighbours in the chain only
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(1000)]
    texts = {i: " ".join(base[4 * i:4 * i + 200]) for i in range(200)}
    monkeypatch.setattr(similarity, "BUCKET", 20)
    check(spark, texts)


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id bigint, text string, links int")
    assert similarity.similar_groups(frame).count() == 0
    assert similarity.keep_one_of_each_group(spark, frame, "").where(F.col("links") > 0).count() == 0
