"""Stored tables over repeated runs into one folder."""

from __future__ import annotations

import os

import pytest

from wharf.plans import admissions, planning, sellout


@pytest.mark.parametrize("job", [sellout.sellout_itg_upsert, sellout.sellout_file_reload, sellout.sellout_rolling_reload,
                                 admissions.retention_purge_by_param, planning.snapshot_append_window])
def test_second_run_leaves_the_table_unchanged(spark, tmp_path, job):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    first = job(spark, data, out_dir=str(tmp_path))
    kept = [c for c in first.columns if c != "load_ts"]
    rows = sorted(map(repr, first.select(kept).collect()))
    assert sorted(map(repr, job(spark, data, out_dir=str(tmp_path)).select(kept).collect())) == rows
