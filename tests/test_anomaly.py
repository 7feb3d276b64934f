"""Detectors against plain-numpy versions on small made-up points (including repeats and ties)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from wharf.operators.anomaly import neighbours
from wharf.operators.anomaly.covariance import _cuts, _det, _packed, fit_mcd
from wharf.operators.anomaly.forest import quantile_cut
from wharf.operators.anomaly.neighbours import local_outlier_factor, near_neighbours, nearest_neighbours


def _points(n=400, seed=3):
    # made-up points for the test: a blob, exact repeats, a few far outliers
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x[10:20] = x[5]
    x[-3:] = [[9, 9, 0, 0], [-8, 0, 7, 0], [0, 0, 0, 12]]
    return x


def _frame(spark, x):
    pdf = pd.DataFrame(x, columns=["a", "b", "c", "d"])
    pdf.insert(0, "admission_id", np.arange(1, len(x) + 1))
    return spark.createDataFrame(pdf)


def _brute_lof(x, ids, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    nb = []
    for i in range(len(x)):
        order = np.lexsort((ids, d[i]))[:k]
        nb.append(order)
    nb = np.array(nb)
    kdist = np.array([d[i, nb[i, -1]] for i in range(len(x))])
    reach = np.array([[max(kdist[j], d[i, j]) for j in nb[i]] for i in range(len(x))])
    lrd = 1.0 / (reach.mean(axis=1) + 1e-10)
    return np.array([lrd[nb[i]].mean() / lrd[i] for i in range(len(x))]), nb


def test_neighbours_and_lof_are_exact(spark):
    x = _points()
    ids = np.arange(1, len(x) + 1)
    want_lof, want_nb = _brute_lof(x, ids, 20)
    nb = nearest_neighbours(_frame(spark, x), "admission_id", ["a", "b", "c", "d"], 20, block_rows=60)
    got_nb = nb.toPandas().sort_values(["qid", "rank"])
    for q, grp in got_nb.groupby("qid"):
        assert list(grp["nid"]) == list(ids[want_nb[q - 1]])
    lof = local_outlier_factor(nb).toPandas().set_index("qid").sort_index()
    assert np.allclose(lof["lof"].to_numpy(), want_lof, rtol=1e-6)


def test_mcd_beats_random_subsets(spark):
    x = _points()
    mu, cov, h = fit_mcd(_frame(spark, x), ["a", "b", "c", "d"], seed=42, starts=200)
    assert h == (len(x) + 4 + 1) // 2
    rng = np.random.default_rng(0)
    for _ in range(200):
        idx = rng.choice(len(x), size=h, replace=False)
        assert _det(cov) <= _det(np.cov(x[idx], rowvar=False, bias=True)) + 1e-9


def test_half_of_all_rows_lies_within_the_cut_of_each_fit(spark):
    # made-up points, a third of them copies of one
    x = np.random.default_rng(9).normal(size=(30_000, 4))
    x[:10_000] = x[0]
    models = [(np.zeros(4), np.eye(4)), (x[0], np.eye(4)), (np.ones(4), np.eye(4) + 0.5)]
    cuts = _cuts(_packed(_frame(spark, x), ["a", "b", "c", "d"]), models, 15_001)
    for cut, (mu, precision) in zip(cuts, models):
        exact = np.sort(np.einsum("ij,jk,ik->i", x - mu, precision, x - mu))[15_000]
        assert exact * (1 - 1e-12) <= cut <= exact * (1 + 2 ** -18)


def test_quantile_cut_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2, 4, 4]], "s double")
    assert abs(quantile_cut(df, "s", 0.1) - np.quantile([5, 1, 3, 2, 4, 4], 0.1)) < 1e-12


def test_quantile_cut_is_exact_at_high_ranks(spark):
    # 60,000 distinct scores, each a seventh; the cut lies at rank 15,000
    df = spark.range(60_000).selectExpr("if(id = 5, null, (id * 7919 % 60000) / 7d) s")
    values = [i * 7919 % 60000 / 7 for i in range(60_000) if i != 5]
    assert abs(quantile_cut(df, "s", 0.25) - np.quantile(values, 0.25)) < 1e-9
    assert quantile_cut(df.limit(0), "s", 0.25) is None


def test_neighbours_with_a_hot_group_of_copies(spark):
    # made-up points for the test: one feature vector held by 60 rows, k = 5
    rng = np.random.default_rng(8)
    x = rng.normal(size=(150, 4))
    x[20:80] = x[3]
    ids = np.arange(1, len(x) + 1)
    want_lof, want_nb = _brute_lof(x, ids, 5)
    nb = nearest_neighbours(_frame(spark, x), "admission_id", ["a", "b", "c", "d"], 5, block_rows=40)
    got_nb = nb.toPandas().sort_values(["qid", "rank"])
    assert len(got_nb) == len(x) * 5
    for q, grp in got_nb.groupby("qid"):
        assert list(grp["nid"]) == list(ids[want_nb[q - 1]])
    lof = local_outlier_factor(nb).toPandas().set_index("qid").sort_index()
    assert np.allclose(lof["lof"].to_numpy(), want_lof, rtol=1e-6)


def test_tree_neighbours_give_the_exact_factor_for_nearly_all_rows(spark, monkeypatch):
    # made-up points: dense and sparse spots, copies, far outliers; tasks and leaves small enough for many cuts
    monkeypatch.setattr(neighbours, "TASK_ROWS", 1500)
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(5000, 4)), rng.normal(3, 0.1, size=(1500, 4)), rng.normal(0, 20, size=(60, 4))])
    x[100:400] = x[7]
    columns = ["a", "b", "c", "d"]
    want = local_outlier_factor(nearest_neighbours(_frame(spark, x), "admission_id", columns, 20)).toPandas().set_index("qid")["lof"].sort_index()
    got = local_outlier_factor(near_neighbours(_frame(spark, x), "admission_id", columns, 20)).toPandas().set_index("qid")["lof"].sort_index()
    assert len(got) == len(x) and (np.abs(got / want - 1) <= 0.05).mean() >= 0.99


def test_lists_of_neighbours_are_packed_small_and_merged_as_found():
    # made-up points
    x, ids = np.random.default_rng(2).normal(size=(1000, 4)), np.arange(1000) + 5_000_000
    lists = neighbours._nearest_in_part(ids, x, 20, np.random.default_rng(0))
    merged = neighbours._nearest_of_lists(pd.concat([lists, lists]), 20)
    want_lof, want = _brute_lof(x, ids, 20)
    assert (merged["nid"].to_numpy().reshape(-1, 20) == ids[want]).all()
    packed = pa.Codec("lz4_raw").compress(b"".join(lists["near"]), asbytes=True)
    assert len(packed) < 0.7 * 16 * 20 * 1000


def test_more_points_give_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 200)
    x = np.random.default_rng(6).normal(size=(3000, 4))
    found = near_neighbours(_frame(spark, x), "admission_id", ["a", "b", "c", "d"], 5)
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 3000 * 5 and max(per_task) < 3000 * 5 / 10
