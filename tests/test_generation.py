"""Generated rows obey the table's laws; injected defects are found by the admissions checks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from wharf.plans import generation
from wharf.plans.admissions import admission_rule_failures


def _data():
    return os.path.join(data_root(), "sf0.01")


def test_generated_outlets_follow_the_table(spark):
    real = spark.read.parquet(os.path.join(_data(), "outlet_loads.parquet"))
    rows = generation.test_data_generation(spark, _data(), n=200, seed=7)
    again = generation.generate_outlets(spark, real, 200, 7)
    assert rows.schema == real.schema
    assert rows.count() == 200
    assert rows.exceptAll(again).count() == 0
    assert rows.select("load_date", "acct_key", "acct_type_key").distinct().count() == 200
    for c in ("load_date", "outlet_code", "outlet_name", "banner", "grade"):
        assert rows.where(F.col(c).isNull()).count() == 0
    longest = real.agg(*[F.max(F.length(c)).alias(c) for c in real.columns if c != "load_date"]).first()
    got = rows.agg(*[F.max(F.length(c)).alias(c) for c in real.columns if c != "load_date"]).first()
    assert all(got[c] <= longest[c] for c in got.asDict())
    assert rows.where(F.size(F.split("email", "@")) != 2).count() == 0


def test_defects_are_labelled_and_detected(spark):
    rows = generation.defect_injection(spark, _data(), n=3000, seed=11, rate=0.05).cache()
    by_defect = {r.defect: r["count"] for r in rows.groupBy("defect").count().collect()}
    assert set(by_defect) == {"none", *generation.DEFECTS}
    checks = rows.withColumn("patient_name", F.lit("x")).withColumn("blood_type", F.lit("O+")).withColumn(
        "email", F.lit("a@b.io"))
    failing = admission_rule_failures(checks.drop("defect").dropDuplicates(["admission_id"]))
    clean_ids = rows.where("defect = 'none'").select("admission_id")
    assert failing.join(clean_ids, "admission_id", "left_semi").count() == 0
    assert rows.where("defect = 'negative_value' AND billing_amount >= 0").count() == 0
    assert rows.where("defect = 'date_order' AND NOT discharged_on < admitted_on").count() == 0
    assert rows.where("defect = 'missing_value' AND admitted_on IS NOT NULL").count() == 0
    assert rows.where("defect = 'invalid_value' AND age BETWEEN 0 AND 120").count() == 0
    dup = rows.where("defect = 'duplicate_key'").select("admission_id").distinct().collect()
    assert [r.admission_id for r in dup] == [1]


def test_a_typed_load_rejects_exactly_the_broken_rows(spark, tmp_path):
    rows = generation.invalid_data_files(spark, _data(), out_dir=str(tmp_path)).toPandas()
    assert ((rows.status == "rejected") == (rows.defect != "none")).all()
    assert (rows.column_name.isna() == (rows.defect == "none")).all()
    for name, own in rows.groupby("table_name"):
        table = spark.read.parquet(f"{_data()}/{name}.parquet")
        assert sorted(own.row_no) == list(range(1, table.count() + 1))
        assert set(own.defect[:10]) <= {"none", "invalid_date", "not_a_number", "missing_required"}
        assert {"none", "invalid_date", "missing_required"} | ({"not_a_number"} if name != "outlet_loads" else set()) == set(own.defect)
        assert 0.4 < (own.defect != "none").mean() <= 0.5


def test_all_values_can_be_drawn(spark):
    values = spark.range(3000).selectExpr("CAST(id AS STRING) AS v")
    drawn = generation._drawn(spark.range(30_000), values, 7)
    assert drawn.count() == drawn.where("v is not null").count() == 30_000
    assert drawn.select("v").distinct().count() > 2990
