"""Identifiers against the plain patterns, and discovery by context."""

import hashlib
import re

from pyspark.sql import functions as F

from wharf.llm import identifiers

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    number = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(number))]
        return 13 <= len(number) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def expected(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0]))


# made-up identifiers and near misses for the test
TEXTS = [None, "", "a@b.c_d@e.f.g@h.i..j@k.l", "é\U0001F600 x@y.zz 1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4", "4111 1111-1111 1111 4111111111111112",
         "+1 (017) 555-7713+44 20 7946 0958, +1 2", "1" * 60_000, "a" * 60_000 + "@", "1-" * 30_000, "a.b-" * 20_000 + "@c.d" * 3, "+1" * 5000, "@." * 9000]


def test_shapes_match_the_plain_patterns(spark, data_dir):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(4)
    got = identifiers.find_identifiers(frame, {}).select("id", identifiers.written(F.col("identifiers.seeds")).alias("s")).collect()
    assert {r["id"]: r["s"] for r in got} == {i: expected(t) for i, t in enumerate(texts)}


def test_contexts_reveal_unseen_identifiers(spark):
    # made-up sentences: six numbers of the known shape teach the words before them
    texts = [f"please call me at +1 (017) 555-77{i}3 today" for i in range(10, 16)] + ["so call me at 555 0199 12 or else", "we sold 555 0199 13 of the 12345678 parts"]
    texts += [f"in the end +1 (017) 555-88{i}3 came" for i in range(10, 16)] + ["in the end, in the end, in the end"] * 9 + ["in the 5550 1234"]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, identifiers int")
    patterns = identifiers.learn_patterns(frame)
    assert patterns == {"email": [], "ip": [], "card": [], "phone": ["me at"]}
    found = {r["text"]: r["identifiers"]["all"] for r in identifiers.find_identifiers(frame, patterns).collect()}
    assert [(s["kind"], s["value"]) for s in found[texts[6]]] == [("phone", "555 0199 12")]
    assert not found[texts[7]] and not found[texts[-1]]


def test_every_supported_context_is_scored(spark):
    # made-up sentences: common pairs stand before more numbers than the telling ones, which teach each other one after the other
    name = lambda i: "".join("abcdefghij"[int(c)] for c in f"{i:04}")
    number = lambda i, k: f"555 {i:04} {k:02}"
    texts = [f"{name(i)} common +1 (017) 5{i:04}{k}3, {name(i)} common, {name(i)} common" for i in range(1010) for k in range(6)]
    texts += [f"dial now +1 (018) 555-77{k}3" for k in range(10, 15)] + [f"dial now {number(0, k)}" for k in range(5)]
    texts += [f"step {name(i)} {number(i + j, k)}" for i in range(8) for j in range(2) for k in range(5)]
    patterns = identifiers.learn_patterns(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert patterns == {"email": [], "ip": [], "card": [], "phone": ["dial now", *(f"step {name(i)}" for i in range(8))]}


def test_masks(spark):
    frame = spark.createDataFrame([(1, "é a@b.cc, 10.0.0.1!", 99), (2, "none", 99), (3, None, None)], "doc_id int, text string, n_chars bigint")
    got = sorted(map(tuple, identifiers.mask_documents(spark, frame, "").collect()))
    assert got == [(1, "é <EMAIL>, <IP>!", 16), (2, "none", 99), (3, None, None)]
    assert identifiers.mask_documents(spark, frame.limit(0), "").count() == 0


def test_report(spark, data_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for r in identifiers.identifier_report(spark, data_dir).collect():
        want = expected(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r["spans"].split(","))
        assert r["n_email"] == want.count("email")
