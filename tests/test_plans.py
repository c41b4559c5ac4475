"""Physical-plan shape: Python only where Spark has no function, pushed filters, bounded scans."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

import pytest

import epiframe.jobs as jobs
from epiframe.plans import comparison
from epiframe.sources.tables import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_jobs():
    found = []
    for info in pkgutil.iter_modules(jobs.__path__):
        mod = import_module(f"epiframe.jobs.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and info.name not in ("storage", "streams", "common")):
                found.append((name, fn))
    return sorted(found)


@pytest.mark.parametrize("name,job", _all_jobs(), ids=[n for n, _ in _all_jobs()])
def test_python_only_where_spark_has_no_function(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    python_ops = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    if name in ("predict_infections", "forecast_backtest", "dashboard_refresh", "wave_breaks", "lagged_neighbours"):
        assert "FlatMapGroupsInPandas" in plan
    elif name == "notice_search":
        assert plan.count("ArrowEvalPython") > 0  # composes accented letters
    else:
        assert not any(op in plan for op in python_ops), name


def test_date_range_reaches_the_scan(spark, sf001):
    s = Sources(spark, sf001)
    from epiframe.plans import reports
    df = reports.county_summary(s.rki_counties, "2021-01-01", "2021-06-30", row_cap=None)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(last_update_date), GreaterThanOrEqual(last_update_date" in plan


def test_scan_count_does_not_grow_with_the_country_list(spark, sf001):
    s = Sources(spark, sf001)
    args = (s.case_series, s.ecdc_global, s.who_reports, s.vaccinations, s.travel_restrictions)

    def scans(names):
        plan = _plan(comparison.source_comparison_detail(*args, names, "2020-01-01", "2023-12-31"))
        return plan.count("FileScan parquet")

    assert scans(["Germany"]) == scans([f"Country {i}" for i in range(40)] + ["Germany"])
