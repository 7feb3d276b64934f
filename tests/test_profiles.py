"""Sketch-based profile within its stated error of the exact profile."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from tests.conftest import data_root
from wharf.plans import profiling


def test_approx_profile_within_error(spark):
    data = os.path.join(data_root(), "sf0.01")
    got = profiling.approx_column_profile(spark, data).toPandas()
    for table in ("sellout_lines", "admissions"):
        pdf = pd.read_parquet(os.path.join(data, f"{table}.parquet"))
        for c in pdf.columns:
            row = got[(got.table_name == table) & (got.column_name == c)].iloc[0]
            values = pdf[c].dropna()
            assert row["rows"] == len(pdf) and row["nulls"] == len(pdf) - len(values)
            exact = values.nunique()
            assert abs(row["approx_distinct"] - exact) <= 0.05 * exact + 1
            if pd.api.types.is_numeric_dtype(values) and len(values):
                v = np.sort(values.to_numpy(dtype=float))
                for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                    lo, hi = np.searchsorted(v, row[col], "left"), np.searchsorted(v, row[col], "right")
                    target = q * len(v)
                    assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v)
            else:
                assert pd.isna(row["q50"])
