"""Report aggregates against hand-computed totals."""

from __future__ import annotations

from wharf.operators.reports import sales_totals, score_summary


def test_score_summary(spark):
    # made-up results of three swimmers; one has two records, one no scores
    rows = [(7, "Ilse", [100, 60]), (7, "Ilse", [90, 82]), (8, "Bo", [59, 71, 80]), (9, "Uma", [])]
    df = spark.createDataFrame(rows, "id int, name string, scores array<int>")
    averages, class_average, grades = score_summary(df, "id", "name", "scores")
    assert sorted((r.name, r.average, r.is_top) for r in averages.collect()) == [("Bo", 70.0, False), ("Ilse", 80.0, False), ("Ilse", 86.0, True)]
    assert abs(class_average.first()[0] - 542 / 7) < 1e-9
    assert {r.grade: r.scores for r in grades.collect()} == {"A": 2, "B": 2, "C": 1, "D": 1, "F": 1}


def test_sales_totals(spark):
    # made-up lines: one exactly at the threshold, one return, one without a price
    df = spark.createDataFrame([(4, 25.0), (7, 30.0), (-2, 10.0), (6, None)], "quantity int, price double")
    r = sales_totals(df, "quantity", "price", 100).first()
    assert (r.total_records, r.high_value_records, r.total_value) == (4, 1, 290.0)
