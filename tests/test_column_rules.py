"""Card numbers in text, and the rows that break suggested rules."""

from __future__ import annotations

import json
import os
import random
import re

from wharf.operators.value_rules import column_values, references, rows_breaking, unknown_values
from wharf.plans import column_rules
from wharf.plans.masking import column_tags, tag_measures
from wharf.sources.store import TableStore


def luhn(number):
    places = [int(d) for d in reversed(number)]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(places)) % 10 == 0


def brute(text):
    """Every part of the text, checked by the definition of a card number."""
    for start in range(len(text)):
        for end in range(start + 13, min(start + 40, len(text)) + 1):
            part = text[start:end]
            digits = re.sub("[ -]", "", part)
            if (re.fullmatch("[2-6]([ -]?[0-9])+", part) and 13 <= len(digits) <= 19 and luhn(digits)
                    and not text[start - 1:start].isdigit() and not text[end:end + 1].isdigit()):
                return True
    return False


def test_card_numbers_like_brute_force(spark):
    # made-up texts around a public test number, and random digits in random groups
    rng = random.Random(4)
    texts = ["4111111111111111", "card 4111 1111 1111 1111.", "1 4111-1111-1111-1111 9", "94111111111111111", "4111  1111 1111 1111", "4111 1111 1111 1112", "", None, "1111 " * 9]
    texts += ["".join(rng.choice(["4", "5", "1", "0", "7", " ", "-", "3"]) for _ in range(rng.randint(10, 60))) for _ in range(400)]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "i int, t string, n int")
    got = {r["i"]: r["h"] for r in frame.select("i", column_rules.holds_card(frame["t"]).alias("h")).collect()}
    assert {i: bool(h) for i, h in got.items()} == {i: bool(t) and brute(t) for i, t in enumerate(texts)}
    assert 5 < sum(map(bool, got.values())) < len(texts)
    counts = {r["column_name"]: (r["checked"], r["card_values"]) for r in column_rules.card_counts(frame, "x").collect()}
    assert counts == {"i": (len(texts), 0), "t": (len(texts) - 1, sum(map(bool, got.values()))), "n": (len(texts), 0)}


def test_every_column_gets_a_compliance_rule(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rules = column_rules.card_data_compliance_rules(spark, data).collect()
    columns = {(t, c) for t in column_rules.COMPLIANCE_TABLES for c in spark.read.parquet(f"{data}/{t}.parquet").columns}
    assert {(r["table_name"], r["column_name"]) for r in rules} == columns and len(rules) == len(columns)
    for r in rules:
        assert r["standards"] == sorted(set(r["standards"])) and ("PCI" in r["standards"]) == (r["card_values"] > 0)
        spark.read.parquet(f"{data}/{r['table_name']}.parquet").createOrReplaceTempView(r["table_name"])
        found = spark.sql(r["validation_sql"]).count()
        assert found >= r["card_values"]
    assert any(r["card_values"] for r in rules)


def test_compliance_rules_read_every_table_once(spark, monkeypatch):
    plans, write = [], TableStore.overwrite

    def recorded(store, name, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(store, name, df)

    monkeypatch.setattr(TableStore, "overwrite", recorded)
    column_rules.card_data_compliance_rules(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    assert {t: "".join(plans).count(f"/{t}.parquet") for t in column_rules.COMPLIANCE_TABLES} == dict.fromkeys(column_rules.COMPLIANCE_TABLES, 1)


def test_numbers_measured_together_give_the_same_tags_and_counts(spark):
    # made-up contacts and a public test card number, missing values, a repeated row, and a table without rows
    rows = spark.createDataFrame([("a@b.c", "555 123 4567", 1), ("a@b.c", "555 123 4567", 1), (None, "4111 1111 1111 1111", None), ("", None, 2)], "mail string, t string, n int")
    for df in (rows, rows.limit(0)):
        measured = df.agg(*tag_measures(df), *column_rules.card_measures(df))
        for job in (column_tags, column_rules.card_counts):
            assert job(df, "x", measured).collect() == job(df, "x").collect()
    assert [tuple(r) for r in column_rules.card_counts(rows, "x").collect()] == [("x", "mail", 3, 0), ("x", "t", 3, 1), ("x", "n", 3, 0)]


def test_breaking_rows_are_kept_with_their_rule(spark, tmp_path):
    rules = column_rules.pattern_referential_rules(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(tmp_path)).collect()
    rejects = TableStore(spark, str(tmp_path)).read("value_rule_rejects").groupBy("rule_name", "column_name").count().collect()
    assert {(r["rule_name"], r["column_name"]): r["count"] for r in rejects} == {(r["rule_name"], r["column_name"]): r["violations"] for r in rules if r["violations"]}
    assert {r["rule_type"] for r in rules} == {"PATTERN", "REFERENTIAL"}


def test_rows_of_a_table_stay_where_they_are(spark):
    # made-up codes; joins of two large tables are planned, as for tables that are too large to send
    lines = spark.createDataFrame([(i, f" 00{i % 7} " if i % 2 else None) for i in range(100)], "i int, code string")
    codes = spark.createDataFrame([(str(i),) for i in range(1, 6)], "code string")
    values = column_values(lines, "lines").unionByName(column_values(codes, "codes"))
    rule = {"rule_name": "R", "rule_type": "REFERENTIAL", "table_name": "lines", "column_name": "code", "target": "codes.code"}
    unknown = unknown_values(values, [rule], references(values, [("codes", "code")])).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_breaking(lines, [rule], unknown)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        got = sorted((json.loads(r["record"])["i"], r["value"]) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(i, f"00{i % 7}") for i in range(100) if i % 2 and i % 7 in (0, 6)]
