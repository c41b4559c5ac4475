"""Reports, comparisons and timelines over a few made-up rows, with every figure worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest

from epiframe.plans import cases, comparison, correlation, interventions, reports, timeline
from epiframe.plans.forecast import predict_infections
from epiframe.schemas import TABLES
from epiframe.sources.documents import load_country_stats
from epiframe.sources.health import column_completeness_of

START, END = dt.date(2020, 12, 31), dt.date(2021, 1, 31)
NOON = dt.datetime(2024, 1, 1, 12)
DEC31, JAN1, JAN2, JAN3, JAN20 = START, *[dt.date(2021, 1, d) for d in (1, 2, 3, 20)]


@pytest.fixture(scope="module")
def t(spark):
    def notice(country, airline, day):
        return (country, airline, "Closed", day, None, float("nan"), 1.0)

    def vaccinated(country, day, total, fully, rate):
        return (country, day, total, None, fully, None, None, None, rate, None, "P, M")

    rows = {
        "who_reports": [("A", JAN1, 10, 10, 1, 1, "Community", 0), ("A", JAN2, 30, 20, 3, 2, "Community", 0),
                        ("B", JAN2, 5, 5, None, None, None, 0), ("B", JAN3, None, None, None, None, "Clusters", 0)],
        "travel_restrictions": [notice("A", "X", JAN1), notice("A", "X", JAN2), notice("A", None, JAN20), notice("B", "Y", JAN2)],
        "rki_counties": [("LK a", 100, 2, 1.0, 2.0, 9, JAN1), ("LK b", 50, None, 1.0, None, 9, JAN2), ("SK c", None, 7, 1.0, 9.0, 9, JAN2)],
        "ecdc_global": [("A", DEC31, 90, 1, 90, 0, 900), ("A", JAN1, 100, 1, 100, 1, 1000), ("A", JAN2, 150, 4, 50, 3, None),
                        ("B", JAN1, 10, 0, -5, None, 2000), ("C", JAN1, 0, 2, None, None, 1000)],
        "vaccinations": [vaccinated("A", JAN1, 10, 2, 20.0), vaccinated("A", JAN2, 20, 4, 40.0),
                         vaccinated("B", JAN1, 5, None, 10.0), vaccinated("C", JAN1, None, None, 25.0)],
        "case_series": [("A", None, d, kind, n, NOON) for d, kind, n in ((JAN1, "Confirmed", 7), (JAN2, "Confirmed", 9), (JAN2, "Deaths", 3))],
        "milestones": [(JAN2, "Later", None), (JAN1, "First", "vaccine")],
    }
    return SimpleNamespace(**{name: spark.createDataFrame(r, TABLES[name]) for name, r in rows.items()})


def values(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_county_reports(t):
    assert values(reports.county_summary(t.rki_counties, START, END)) == [(2, 150, 2, 2.0)]
    assert values(reports.top_counties(t.rki_counties, START, END), "rank", "county", "cases") == [(1, "LK a", 100), (2, "LK b", 50)]


def test_who_reports(t):
    recent = reports.who_recent_reports(t.who_reports, START, END)
    assert values(recent, "position", "country", "date", "total_records") == [(1, "B", JAN3, 4), (2, "A", JAN2, 4), (3, "B", JAN2, 4), (4, "A", JAN1, 4)]
    assert values(reports.who_country_summary(t.who_reports, START, END)) == [("A", 30, 3, 30, 3), ("B", 5, 0, 5, 0)]
    assert sorted(values(reports.who_transmission_counts(t.who_reports, START, END))) == [("Clusters", 1), ("Community", 2)]


def test_notice_reports(t):
    recent = reports.recent_restrictions(t.travel_restrictions, START, END)
    assert values(recent, "position", "country", "published", "lat", "total_restrictions") == [
        (1, "A", JAN20, None, 4), (2, "A", JAN2, None, 4), (3, "B", JAN2, None, 4), (4, "A", JAN1, None, 4)]
    assert values(reports.most_restricted_countries(t.travel_restrictions, START, END)) == [("A", 3), ("B", 1)]
    assert values(reports.most_affected_airlines(t.travel_restrictions, START, END)) == [("X", 2, 4, 2), ("Y", 1, 4, 2)]


def test_ecdc_summary_takes_the_newest_population(t):
    assert values(reports.ecdc_country_summary(t.ecdc_global, START, END)) == [
        ("A", 150, 4, 240, 4, 1000, 15000.0, 400.0), ("B", 10, 0, -5, 0, 2000, 500.0, None), ("C", 0, 2, 0, 0, 1000, None, 200.0)]


def test_vaccination_reports(t):
    top = reports.top_vaccinated(t.vaccinations)
    assert values(top, "rank", "country_region", "people_fully_vaccinated_per_hundred") == [(1, "A", 40.0), (2, "C", 25.0), (3, "B", 10.0)]
    assert values(reports.vaccination_progress(t.vaccinations)) == [(4, 20, 3)]


def test_reports_from_grouped_figures(t):
    who, notices = reports.who_groups(t.who_reports), reports.travel_groups(t.travel_restrictions)
    assert values(reports.who_countries_of(who)) == [("A", 30, 3, 30, 3), ("B", 5, 0, 5, 0)]
    assert sorted(values(reports.who_classes_of(who))) == [("Clusters", 1), ("Community", 2)]
    assert values(reports.restricted_countries_of(notices)) == [("A", 3), ("B", 1)]
    assert values(reports.affected_airlines_of(notices)) == [("X", 2, 4, 2), ("Y", 1, 4, 2)]
    doses = reports.vaccination_groups(t.vaccinations)
    assert sorted(values(reports.vaccination_latest_of(doses), "country_region", "date")) == [("A", JAN2), ("B", JAN1), ("C", JAN1)]
    assert values(reports.vaccine_usage_of(doses)) == [("M", 4), ("P", 4)]
    assert values(reports.vaccination_progress_of(doses)) == [(4, 20, 3)]
    assert values(reports.with_slice_size(who.limit(1), who.where("false"), "size"), "size") == [(0,)]


def test_totals_of_two_counters_from_one_pass(t):
    got = cases.period_summaries(t.case_series, ["a", "Nowhere"], START, END, ["confirmed", "deaths"])
    assert sorted(values(got, "country", "case_type", "value")) == [
        ("Nowhere", "confirmed", 0), ("Nowhere", "deaths", 0), ("a", "confirmed", 2), ("a", "deaths", 0)]


def test_vaccination_beside_mortality(t):
    rows = interventions.vaccination_mortality_by_country(t.vaccinations, t.ecdc_global, None, START, END)
    assert sorted(values(rows)) == [("A", 40.0, 400.0, 1000), ("B", 10.0, 0.0, 2000), ("C", 25.0, 200.0, 1000)]
    [(n, r, slope, strength, direction)] = values(interventions.vaccination_vs_mortality(t.vaccinations, t.ecdc_global, None, START, END))
    assert (n, round(r, 9), round(slope, 9), strength, direction) == (3, 1.0, round(40 / 3, 9), "very strong", "positive")


def test_notices_beside_new_cases(t):
    args = (t.travel_restrictions, t.who_reports, START, END)
    assert sorted(values(interventions.restrictions_by_country(*args))) == [
        ("A", 3, JAN1, JAN20, 30, 15.0, JAN2), ("B", 1, JAN2, JAN2, 5, 5.0, JAN2)]
    [(n, r, *rest)] = values(interventions.restrictions_impact(*args))
    assert (n, round(r, 9), rest) == (2, 1.0, [2.0, 4, 35, True, True])
    assert sorted(values(interventions.restrictions_leaders(*args))) == [
        ("highest_cases", 1, "A", 3, 30), ("highest_cases", 2, "B", 1, 5), ("most_restrictions", 1, "A", 3, 30), ("most_restrictions", 2, "B", 1, 5)]


def test_notices_and_cases_of_different_countries(t):
    notices, cases_of_b = t.travel_restrictions.where("country = 'A'"), t.who_reports.where("country = 'B'")
    assert values(interventions.restrictions_impact(notices, cases_of_b, START, END)) == [(0, None, None, 0, 0, True, True)]
    assert values(interventions.restrictions_impact(notices.where("false"), cases_of_b, START, END)) == [(0, None, None, 0, 0, False, True)]


def test_timeline(t):
    assert values(timeline.timeline(t.ecdc_global, t.vaccinations, None, START, END)) == [
        ("A", DEC31, 90, 1, 90, 0, None, None, None), ("A", JAN1, 100, 1, 100, 1, 10, 2, None), ("B", JAN1, 10, 0, -5, 0, 5, None, None),
        ("C", JAN1, 0, 2, 0, 0, None, None, None), ("A", JAN2, 150, 4, 50, 3, 20, 4, None)]
    [(*counts, events)] = values(timeline.timeline_summary(t.ecdc_global, t.vaccinations, t.milestones, None, START, END))
    assert counts == [31, 3, 5, 5, 3]
    assert json.loads(events) == [{"date": "2021-01-01", "event": "First", "type": "vaccine"}, {"date": "2021-01-02", "event": "Later", "type": None}]


def test_country_metrics(t):
    got = {r[0]: r[1:] for r in values(correlation.country_metrics(t.ecdc_global, t.vaccinations, t.travel_restrictions, None, START, END))}
    assert got["A"][:10] == (150, 4, 1000, 240, 4, 40.0, 20, 3, 15000.0, 400.0) and round(got["A"][10], 6) == round(400 / 150, 6)
    assert got["B"] == (10, 0, 2000, -5, 0, 10.0, 5, 1, 500.0, 0.0, 0.0)
    assert got["C"] == (0, 2, 1000, 0, 0, 25.0, None, 0, 0.0, 200.0, 0.0)


def test_comparison_summary(t):
    rows = comparison.source_comparison_summary(t.case_series, t.ecdc_global, t.who_reports, t.vaccinations, t.travel_restrictions, ["A"], START, END)
    assert values(rows, "country", "jhu_max_cases", "ecdc_total_cases", "who_total_cases", "vaccination_rate", "total_restrictions") == [
        ("A", 9, 150, 30, 40.0, 3)]


def test_mortality_against_wealth_and_group_totals(spark):
    # Land i has 10 * i deaths per 100,000 people and a GDP of 5,000 * i.
    rows = [(f"Land {i}", None, d, "Deaths", n, NOON) for i in (1, 2, 3) for d, n in ((JAN1, 0), (JAN2, 10 * i))]
    series = spark.createDataFrame(rows, TABLES["case_series"])
    stats = spark.createDataFrame([(f"Land {i}", 5000.0 * i, 100_000, NOON) for i in (1, 2, 3)], TABLES["country_stats"])
    [(year, n, r, slope)] = values(cases.mortality_vs_gdp(series, stats, 2021))
    assert (year, n, round(r, 9), round(slope, 9)) == (2021, 3, 1.0, 2.0)
    groups = spark.createDataFrame([("asia", "LAND 2"), ("asia", "Nowhere"), ("europe", "Land 3")], TABLES["country_groups"])
    assert sorted(values(cases.group_period_summary(groups, series, "asia", START, END), "country", "value")) == [("LAND 2", 20), ("Nowhere", 0)]
    with pytest.raises(ValueError):
        cases.group_request(groups, "africa")


def test_documents_read_from_json_text(spark, tmp_path):
    lines = [{"country": "X", "gdp_per_capita": "12.5", "population": "many"}, {"country": "Y ", "gdp_per_capita": "NaN", "population": 7}]
    (tmp_path / "stats.json").write_text("\n".join(map(json.dumps, lines)))
    assert sorted(values(load_country_stats(spark, f"{tmp_path}/stats.json", "json"))) == [("X", 12.5, None), ("Y ", None, 7)]


def test_completeness_counts_usable_values(t):
    got = {r.column_name: (r["rows"], r.non_null, r.completeness_pct) for r in column_completeness_of(t.travel_restrictions, "x").collect()}
    assert (got["airline"], got["lat"], got["long"]) == ((4, 3, 75.0), (4, 0, 0.0), (4, 4, 100.0))


def test_forecast_counts_never_fall_below_zero(spark):
    totals = [3, 400, 2, 300, 1, 500, 4, 200, 3, 450, 2, 100, 1, 0]
    rows = [("A", None, dt.date(2021, 3, d), "Confirmed", n, NOON) for d, n in enumerate(totals, 1)]
    got = predict_infections(spark.createDataFrame(rows, TABLES["case_series"]), None, 7).collect()
    assert len(got) == 7 and min(r.confidence_lower for r in got) == 0 and all(r.predicted_cases >= 0 for r in got)
