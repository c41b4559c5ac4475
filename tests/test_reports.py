"""Composite reports: every section's JSON records round-trip to the analysis they came from."""

from __future__ import annotations

import json

from epiframe.jobs import composite
from epiframe.jobs.common import FIRST_DAY, LAST_DAY, YEAR
from epiframe.plans import cases, forecast, reports
from epiframe.sources.tables import Sources


def _records(df, section):
    return [json.loads(r.record) for r in df.filter(df.section == section).collect()]


def _rows(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in d.items()})
    return out


def _key(d):
    return json.dumps(d, sort_keys=True, default=str)


def _same(a, b):
    return sorted(map(_key, a)) == sorted(map(_key, b))


def test_comprehensive_report_sections_round_trip(spark, sf001):
    s = Sources(spark, sf001)
    rep = composite.comprehensive_report(spark, sf001)
    assert _same(_records(rep.filter(rep.source == "who"), "country_summary"),
                 _rows(reports.who_country_summary(s.who_reports, FIRST_DAY, LAST_DAY, None)))
    assert _same(_records(rep, "transmission_counts"),
                 _rows(reports.who_transmission_counts(s.who_reports, FIRST_DAY, LAST_DAY, None)))
    assert _same(_records(rep, "top_counties"),
                 _rows(reports.top_counties(s.rki_counties, FIRST_DAY, LAST_DAY, 10, None)))
    plan = rep._jdf.queryExecution().executedPlan().toString()
    assert [plan.count(f"/{name}.parquet]") for name in ("case_series", "who_reports", "travel_restrictions", "ecdc_global")] == [1] * 4
    assert "/vaccinations.parquet]" not in plan
    positions = [r.position for r in rep.filter(rep.section == "recent_reports").collect()]
    assert sorted(positions) == list(range(1, 21))


def test_dashboard_sections_match_the_analyses(spark, sf001):
    s = Sources(spark, sf001)
    dash = composite.dashboard_refresh(spark, sf001)
    assert "case_series" not in dash._jdf.queryExecution().executedPlan().toString()
    request = cases.group_request(s.country_groups, "all")
    assert _same(_records(dash, "mortality"),
                 _rows(cases.mortality_by_country(s.case_series, s.country_stats, YEAR, request)))
    assert _same(_records(dash, "forecast"),
                 _rows(forecast.predict_infections(s.case_series, request, 7)))
    assert _same(_records(dash, "infection_rate"),
                 _rows(cases.infection_rate(s.case_series, s.country_stats, request, YEAR, FIRST_DAY, LAST_DAY)))
    bands = _records(dash, "gdp_bands")
    assert [b["band_order"] for b in sorted(bands, key=lambda b: b["band_order"])] == [1, 2, 3]
    totals = _records(dash, "period_totals")
    assert len(totals) == request.count()
    assert all(t["date_from"] == FIRST_DAY.isoformat() for t in totals)
    assert all(t["date_to"] == LAST_DAY.isoformat() for t in totals)
