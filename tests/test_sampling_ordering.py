"""Samples, global positions and chunk ids against brute-force versions on small made-up rows."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_root
from wharf.operators.ordering import global_positions
from wharf.plans import admissions, sellout


def test_global_positions_match_a_sort(spark):
    # made-up rows for the test, with repeated keys and NULLs
    rows = [(i % 7, None if i % 11 == 0 else f"k{i % 5}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    got = global_positions(df, ["a", "b", "c"], partitions=5).toPandas().sort_values("_pos")
    want = pd.DataFrame(rows, columns=["a", "b", "c"]).sort_values(["a", "b", "c"], na_position="first")
    assert list(got["_pos"]) == list(range(1, 501))
    assert list(got["c"]) == list(want["c"])


def test_chunk_ids_are_consecutive(spark):
    data = os.path.join(data_root(), "sf0.01")
    chunks = sellout.row_chunk_ids(spark, data)
    sizes = [r["count"] for r in chunks.groupBy("chunk_id").count().orderBy("chunk_id").collect()]
    assert all(s == 5000 for s in sizes[:-1]) and 0 < sizes[-1] <= 5000
    assert sum(sizes) == spark.read.parquet(os.path.join(data, "sellout_lines.parquet")).count()


def test_uniform_sample_size_and_repeatability(spark):
    data = os.path.join(data_root(), "sf0.01")
    a = admissions.uniform_sample(spark, data)
    n = spark.read.parquet(os.path.join(data, "admissions.parquet")).count()
    assert a.count() == min(int(0.05 * n), 1000)
    assert a.exceptAll(admissions.uniform_sample(spark, data)).count() == 0
    full = spark.read.parquet(os.path.join(data, "admissions.parquet"))
    assert a.exceptAll(full).count() == 0


def test_stratified_sample_allocation(spark):
    data = os.path.join(data_root(), "sf0.01")
    full = spark.read.parquet(os.path.join(data, "admissions.parquet")).toPandas()
    got = admissions.stratified_sample(spark, data)
    n_total = len(full)
    n = min(1000, n_total)
    counts = {}
    for v in full["medical_condition"]:
        key = None if v is None or v != v else v
        counts[key] = counts.get(key, 0) + 1
    base = {k: (c * n) // n_total for k, c in counts.items()}
    frac = {k: c * n / n_total - base[k] for k, c in counts.items()}
    order = sorted(counts, key=lambda k: (-frac[k], k is not None, k or ""))
    for k in order[: n - sum(base.values())]:
        base[k] += 1
    want = {k: v for k, v in base.items() if v > 0}
    have = {r["stratum"]: r["count"] for r in got.groupBy("stratum").count().collect()}
    assert have == want
    assert got.drop("stratum").exceptAll(spark.createDataFrame(full)).count() == 0
    assert got.where(~F.col("stratum").eqNullSafe(F.col("medical_condition"))).count() == 0


def test_dummy_strata_shares(spark):
    from wharf.operators.sampling import dummy_strata
    df = spark.range(20000).withColumnRenamed("id", "k")
    got = {r.stratum: r["count"] for r in dummy_strata(df, 42).groupBy("stratum").count().collect()}
    assert set(got) == {"A", "B", "C"}
    assert abs(got["A"] / 20000 - 0.4) < 0.02 and abs(got["B"] / 20000 - 0.3) < 0.02
