"""The five-source comparison on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from epiframe.jobs import comparison as jobs
from epiframe.plans import comparison
from epiframe.schemas import TABLES

D = dt.date
NOON = dt.datetime(2021, 6, 1, 12)
NAN = float("nan")


@pytest.fixture
def sources(spark):
    rows = {
        "case_series": [("Aland", None, D(2021, 1, 1), "Confirmed", 70, NOON), ("ALAND", None, D(2021, 1, 2), "confirmed", 90, NOON),
                        ("Aland", None, D(2021, 1, 2), "Deaths", 500, NOON), ("Aland ", None, D(2021, 1, 3), "Confirmed", 999, NOON)],
        "ecdc_global": [("aland", D(2021, 1, 1), 80, 3, 5, 0, 1000), ("Aland", D(2021, 1, 2), 60, 4, 6, 0, None),
                        ("Borduria", D(2019, 1, 1), 7, 7, 7, 7, 7)],
        "who_reports": [("Aland", D(2021, 1, 1), 100, 10, 2, 0, None, None), ("Aland", D(2021, 1, 1), 100, 10, 2, 0, None, None)],
        "vaccinations": [("Aland", D(2021, 1, d), 50, None, None, None, None, None, r, None, None) for d, r in ((1, 12.5), (2, NAN))],
        "travel_restrictions": [(" Syldavia", None, "Closed", D(2021, 1, 5), None, None, None)],
    }
    return [spark.createDataFrame(r, TABLES[t]) for t, r in rows.items()]


def detail(sources, countries):
    rows = comparison.source_comparison_detail(*sources, countries, "2021-01-01", "2021-12-31").collect()
    return {r.country: r for r in rows}


def test_every_stored_name_is_compared_without_a_list(sources):
    got = detail(sources, None)
    assert set(got) == {"Aland", "Borduria", "Syldavia"}
    a = got["Aland"]
    assert (a.jhu_max_cases, a.ecdc_total_cases, a.ecdc_total_deaths, a.ecdc_population) == (90, 80, 4, 1000)
    assert (a.ecdc_new_cases_period, a.who_new_cases_period, a.who_reports_count) == (11, 20, 2)
    assert (a.vaccination_fully_vaccinated_rate, a.vaccination_last_vaccination_report) == (12.5, D(2021, 1, 2))
    # Rows out of range and names stored with a stray blank give a name, but no figures.
    for name in ("Borduria", "Syldavia"):
        assert set(got[name][1:]) == {None, 0}


def test_a_list_keeps_its_spelling_and_its_unknown_names(sources):
    got = detail(sources, [" aLAND", "Nowhere", "ALAND"])
    assert {c: (r.jhu_max_cases, r.who_reports_count) for c, r in got.items()} == {"aLAND": (90, 2), "Nowhere": (None, 0)}


def test_coverage_counts_requested_countries(sources):
    def covered(countries):
        rows = comparison.source_quality(*sources, countries, "2021-01-01", "2021-12-31").collect()
        return {r.source: (r.countries_with_data, r.coverage_percentage) for r in rows}

    assert covered(None) == {s: (1, 33.33) for s in ("jhu", "ecdc", "who", "vaccination")} | {"restrictions": (0, 0.0)}
    assert set(covered([]).values()) == {(0, 0.0)}


def test_each_table_is_scanned_once(spark, sf001):
    for job in (jobs.source_comparison_detail, jobs.source_quality, jobs.source_reliability):
        assert job(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 5
