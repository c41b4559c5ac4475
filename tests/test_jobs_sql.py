"""Every job with reference SQL returns the rows that SQL states."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

import pytest

import epiframe.jobs as jobs
from tests.conftest import data_dir
from tests.sqlcheck import compare


def _jobs():
    found = []
    for info in pkgutil.iter_modules(jobs.__path__):
        mod = import_module(f"epiframe.jobs.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if jobs.reference_sql(name) is not None:
                    found.append((name, fn))
    return sorted(found)


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_job_matches_reference_sql(spark, sf001, name, job):
    df = job(spark, sf001)
    msg = compare(df, jobs.reference_sql(name), sf001)
    assert msg is None, f"{name}: {msg}"


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_job_matches_reference_sql_on_odd_rows(spark, name, job):
    # The odd copy of the tables holds nulls, repeated rows and repeated keys.
    location = data_dir("odd")
    msg = compare(job(spark, location), jobs.reference_sql(name), location)
    assert msg is None, f"{name}: {msg}"
