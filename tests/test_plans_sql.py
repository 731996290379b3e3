"""Every job that has check SQL beside it, compared with DuckDB over the
same tables at sf0.01 and on the small table copy with nulls and repeats."""

import importlib
import os

import pytest

from compare import duck, rows_of_duck, rows_of_spark

MODULES = ["copies", "search", "folders", "shards", "batches", "squares", "blocks", "streams"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"textloom.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((m, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", _cases())
def test_job_matches_sql(spark, data_root, module, name, folder):
    mod = importlib.import_module(f"textloom.plans.{module}")
    path = os.path.join(data_root, folder)
    got = rows_of_spark(getattr(mod, name)(spark, path))
    want = rows_of_duck(duck(path), getattr(mod, name.upper() + "_SQL"))
    assert got == want
