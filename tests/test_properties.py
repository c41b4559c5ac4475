"""Properties of the counter operators, checked on generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epiframe.plans import cases
from epiframe.schemas import CASE_SERIES

values = st.lists(st.one_of(st.none(), st.integers(0, 10_000)), min_size=1, max_size=25)


def _frame(spark, vals, rising=False):
    ts = dt.datetime(2021, 1, 1)
    rows = [("P", None, dt.date(2021, 1, 1) + dt.timedelta(days=i), "Deaths", v, ts)
            for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, CASE_SERIES)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(vals=values)
def test_increments_never_negative_and_ignore_partitioning(spark, vals):
    df = _frame(spark, vals)
    a = cases.case_increments(df)
    b = cases.case_increments(df.repartition(5).orderBy("cases"))
    rows_a = sorted(tuple(r) for r in a.collect())
    assert all(r[4] >= 0 for r in rows_a)
    assert rows_a == sorted(tuple(r) for r in b.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(steps=st.lists(st.integers(0, 500), min_size=1, max_size=20))
def test_rising_series_sums_to_last_minus_first(spark, steps):
    vals, total = [], 0
    for s in steps:
        total += s
        vals.append(total)
    df = _frame(spark, vals)
    got = cases.daily_deaths(df, ["P"], 2021).groupBy().sum("deaths").first()[0]
    assert got == vals[-1] - vals[0]
