"""Quality counts of landed loads: one pass over the lines, also where codes and run numbers are missing."""

from __future__ import annotations

import datetime

from wharf.streaming import loads


def _line(run, line, qty="1", outlet="O1", file="a.csv"):
    return (file, "D1", "I1", line, "01/02/2024", None, outlet, "P1", qty, "5.00", None, None, None, "USD", None, run, datetime.datetime(2024, 2, 3))


def _frame(spark, rows):
    return spark.createDataFrame(rows, loads.SELLOUT_RAW_SCHEMA)


# made-up lines: a repeated one, one with an unreadable quantity, one without outlet, and lines of no load
FIRST = [_line(1, 1), _line(1, 1), _line(1, None), _line(1, None), _line(1, 2, qty="x"), _line(2, 1, outlet=None, file="b.csv"), _line(None, 1, qty="x", file=None)]
LATER = [_line(2, 1, file="b.csv"), _line(3, 1, qty=None, file=None), _line(None, 7, outlet=None, file=None)]


def test_lines_are_read_once(spark, tmp_path):
    _frame(spark, FIRST).write.parquet(f"{tmp_path}/lines")
    counts = loads.load_quality_counts(spark.read.parquet(f"{tmp_path}/lines"))
    assert counts._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert sorted(map(tuple, counts.collect()), key=str) == [(1, "a.csv", 5, 1, 2, 0), (2, "b.csv", 1, 1, 0, 1), (None, None, 1, 0, 0, 0)]


def test_a_later_batch_replaces_loads_and_reads_its_files_once(spark, tmp_path):
    read = []
    for rows in (FIRST, LATER):
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        query = loads.sellout_quality_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        read += [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    got = loads.final_table(spark, f"{tmp_path}/tables", "sellout_load_quality", loads.QUALITY_SCHEMA)
    # lines without a run number belong to no known load, so those of each batch stay
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "a.csv", 5, 1, 2, 0), (2, "b.csv", 1, 0, 0, 0), (3, None, 1, 1, 0, 0), (None, None, 1, 0, 0, 0), (None, None, 1, 0, 0, 1)]
    assert read == [len(FIRST), len(LATER)]
