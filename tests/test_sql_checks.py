"""Every job that has a DuckDB check (a `<NAME>_SQL` constant beside it) must
return the same rows as that SQL over the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import errorscope.plans as plans_pkg

from .conftest import assert_frames_match


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"errorscope.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job) and getattr(job, "__module__", "") == mod.__name__:
                    out.append(pytest.param(job, getattr(mod, attr), id=job.__name__))
    return out


@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, data_dir, duck_db, job, sql):
    actual = job(spark, data_dir).toPandas()
    expected = duck_db.sql(sql).df()
    assert_frames_match(actual, expected[list(actual.columns)], list(actual.columns))
