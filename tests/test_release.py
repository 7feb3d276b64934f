"""The release against a search over all choices in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import product

import pytest

from wharf.plans import release


def forms(r):
    band = None if r["age"] is None else f"{r['age'] // 10 * 10}-{r['age'] // 10 * 10 + 9}" if 0 <= r["age"] <= 120 else "invalid"
    day = r["admitted_on"].isoformat() if r["admitted_on"] else None
    cut = lambda n: day and day[:n]
    return [[None if r["age"] is None else str(r["age"]), band, "*"], [r["gender"], "*"], [r["blood_type"], "*"], [r["hospital"], "*"], [day, cut(7), cut(4), "*"]]


def brute(rows):
    best = None
    for levels in product(range(3), range(2), range(2), range(2), range(4)):
        patients, shown = defaultdict(set), []
        for r in rows:
            values = tuple(f[level] for f, level in zip(forms(r), levels))
            patients[values].add(r["patient_name"].strip(" ").lower())
            shown.append((values, r))
        kept = [(*values, *[r[c] for c in release.RELEASED]) for values, r in shown if len(patients[values]) >= 5]
        key = (sum(levels), len(rows) - len(kept), levels)
        if (len(rows) - len(kept)) * 100 <= 5 * len(rows) and (best is None or key < best[0]):
            best = (key, kept)
    return best[1] if best else []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_same_release_as_a_full_search(spark, tables):
    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/admissions.parquet").collect()]
    got = release.admissions_safe_release(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(brute(rows)) and got


def test_too_few_patients_release_nothing(spark, tmp_path):
    one = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/admissions.parquet").limit(3)
    one.write.parquet(f"{tmp_path}/admissions.parquet")
    assert release.admissions_safe_release(spark, str(tmp_path)).count() == 0
