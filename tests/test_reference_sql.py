"""Each job that has reference SQL must return the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import wharf.plans
from tests.compare import assert_same
from tests.conftest import data_root, duck_views


def _cases():
    for info in pkgutil.iter_modules(wharf.plans.__path__):
        module = importlib.import_module(f"wharf.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    yield pytest.param(name, fn, getattr(module, attr), id=name)


DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,fn,sql", list(_cases()))
def test_matches_reference_sql(spark, dataset, name, fn, sql):
    data_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    got = fn(spark, data_dir).toPandas()
    con = duck_views(data_dir)
    want = con.execute(sql).df()
    want.columns = [c for c in want.columns]
    assert_same(got, want, name)
