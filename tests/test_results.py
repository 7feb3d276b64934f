"""Flattening of data-quality results against a plain-Python reading of the same fence and JSON rules."""

from __future__ import annotations

import json
import os
import re

import pandas as pd

from tests.conftest import data_root
from wharf.plans import results

FENCE = re.compile(r"(?:^|\n)```[^\n]*\n(.*?)(?:\n```|$)", re.S)


def _json_text(text):
    if re.search(r"(?m)^```", text):
        return FENCE.search(text).group(1)
    return text.strip()


def _text(v):
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _expected(dataset):
    df = pd.read_parquet(os.path.join(data_root(), dataset, "dq_results.parquet"))
    rows, bad = [], 0
    for t, ts, text in zip(df.table_name, df.run_ts, df.data_quality_analysis):
        obj = None
        if text is not None:
            try:
                obj = json.loads(_json_text(text))
            except ValueError:
                obj = None
        if not isinstance(obj, dict) or not all(isinstance(v, dict) for v in obj.values()):
            bad += 1
            continue
        for k, v in obj.items():
            rows.append((t, k, *[_text(v[f]) if f in v else "" for f in results.FINDING_FIELDS]))
    return sorted(rows), bad


def test_dq_results_flatten(spark):
    for dataset in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root(), dataset)
        flat, bad = results.findings(spark.read.parquet(os.path.join(data_dir, "dq_results.parquet")))
        got = sorted((r.table_name, r.column_key, r.issue, r["count"], r.query, r.fix) for r in flat.collect())
        want, want_bad = _expected(dataset)
        assert got == want
        assert bad.count() == want_bad


def test_fence_rule_examples(spark):
    # made-up model answers for the test
    rows = [("T", "2024-01-01 00:00:00", 'Here it is:\n```json\n{"A": {"issue": "x json y", "count": 3}}\n```\nthanks', None),
            ("T", "2024-01-01 00:00:00", '{"A": {"issue": "no fence"}}', '{"A": "note"}'),
            ("T", "2024-01-01 00:00:00", '```json\n{"A": {"issue": "cut', '{"A": {"x": 1}}'),
            ("T", "2024-01-01 00:00:00", None, "   ")]
    df = spark.createDataFrame(rows, "table_name string, run_ts string, data_quality_analysis string, semantic_analysis string")
    flat, bad = results.findings(df)
    got = sorted((r.column_key, r.issue, r["count"], r.fix) for r in flat.collect())
    assert got == [("A", "no fence", "", ""), ("A", "x json y", "3", "")]
    assert bad.count() == 2
    notes, nbad = results.semantic_notes(df)
    assert [(r.column_key, r.description) for r in notes.collect()] == [("A", "note")]
    assert nbad.count() == 1


def test_wide_report_has_a_column_per_key(spark, tmp_path):
    # made-up analyses: two spellings of a key, a line break in a cell, plain text, a repeated row
    import json

    from wharf.plans import results
    one = {"Age": {"issue": 'says "x",\nthen y', "count": 2}, "name": {"issue": "é"}}
    rows = [("T", "2024-01-01 00:00:00", f"```json\n{json.dumps(one)}\n```", "note"), ("T", "2024-01-02 00:00:00", json.dumps({"AGE": {"issue": "z"}}), None),
            ("U", "2024-01-02 00:00:00", "no, findings", None), ("V", "2024-01-03 00:00:00", "{}", None)]
    spark.createDataFrame(rows + rows[:1], "table_name string, run_ts string, data_quality_analysis string, semantic_analysis string").write.parquet(f"{tmp_path}/dq_results.parquet")
    report = results.findings_wide_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert report.columns == [*results.REPORT_COLUMNS, "quality_AGE", "quality_name"]
    got = {(r["table_name"], r["run_ts"][:10]): r for r in report.collect()}
    assert len(got) == report.count() == 4
    assert json.loads(got["T", "2024-01-01"]["quality_AGE"]) == one["Age"] and json.loads(got["T", "2024-01-01"]["quality_name"]) == one["name"]
    assert json.loads(got["T", "2024-01-02"]["quality_AGE"]) == {"issue": "z"} and got["T", "2024-01-02"]["quality_name"] is None
    assert got["U", "2024-01-02"]["data_quality_analysis"] == "no, findings" and got["V", "2024-01-03"]["data_quality_analysis"] is None


def test_findings_come_go_and_return(spark, tmp_path):
    # made-up analyses of one table, one broken and one with an impossible time among them
    import datetime as dt

    from wharf.plans import results
    runs = ['{"a": {}, "b": {}}', '{"a": {}}', "broken {", "{}", '{"a": {}}', '{"a": {}, "b": {"issue": "other"}}']
    rows = [("T", f"2024-01-0{i} 08:00:00", text) for i, text in enumerate(runs, 1)] + [("T", "2024-02-30 08:00:00", '{"a": {}}'), ("T", "2024-01-06 08:00:00", '{"c": {}}')]
    spark.createDataFrame(rows + rows[:2], "table_name string, run_ts string, data_quality_analysis string").write.parquet(f"{tmp_path}/dq_results.parquet")
    day = lambda n: n and dt.datetime(2024, 1, n, 8)
    got = sorted(map(tuple, results.dq_findings_history(spark, str(tmp_path)).collect()))
    assert got == [("T", "a", 1, day(1), day(2), 2, day(4)), ("T", "a", 2, day(5), day(6), 2, None),
                   ("T", "b", 1, day(1), day(1), 1, day(2)), ("T", "b", 2, day(6), day(6), 1, None), ("T", "c", 1, day(6), day(6), 1, None)]
