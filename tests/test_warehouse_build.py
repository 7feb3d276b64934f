"""One run builds the whole warehouse, and a second one changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wharf.plans import  sellout
from wharf.sources.store import TableStore


def same(a, b):
    """Equal columns, and equal rows by their number and the sum of their hashes."""
    assert a.columns == b.columns
    rows = [df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in (a, b)]
    assert rows[0] == rows[1]


def test_new_loads_are_added_to_the_history(spark, tmp_path):
    # made-up loads; the second delivery repeats the first load and brings another, one without a number
    rows = [(1, "a"), (1, "a"), (1, "b")]
    store = TableStore(spark, str(tmp_path))
    for delivered in (rows, rows, rows + [(2, "c"), (None, "d")], rows + [(2, "c"), (None, "d")]):
        store.append_loads("history", spark.createDataFrame(delivered, "run_id int, line string"), ["run_id"])
    assert sorted(r["line"] for r in store.read("history").collect()) == ["a", "a", "b", "c", "d"]


def test_reports_get_a_new_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for text in ('say "one"', "two"):
        paths = [store.write_csv("report", spark.createDataFrame([(text,)], "t string")), store.write_json("report", spark.createDataFrame([(text,)], "t string"))]
        assert [spark.read.option("header", True).option("escape", '"').csv(paths[0]).first()["t"], spark.read.json(paths[1]).first()["t"]] == [text, text]


def test_period_overwrite_can_run_again(spark, tmp_path):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    same(sellout.period_overwrite(spark, data, str(tmp_path)), sellout.period_overwrite(spark, data, str(tmp_path)))
