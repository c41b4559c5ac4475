"""The country and day table, series checks, back-tested forecasts and the live board, by hand."""

from __future__ import annotations

import datetime as dt
import os
import random

from epiframe.plans.anomalies import series_anomalies
from epiframe.plans.forecast import forecast_backtest
from epiframe.plans.panel import country_day_panel
from epiframe.plans.reports import ecdc_daily
from epiframe.schemas import TABLES
from epiframe.streaming.jobs import stream_case_increments, stream_latest_figures

D = dt.date
NOON = dt.datetime(2021, 6, 1, 12)


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name])


def case(country, day, kind, cases, province=None, updated=NOON):
    return (country, province, D(2021, 1, day), kind, cases, updated)


def ecdc(country, day, cases, deaths, population=None):
    return (country, D(2021, 1, day), cases, deaths, None, None, population)


def who(country, day, cases, deaths):
    return (country, D(2021, 1, day), cases, None, deaths, None, None, None)


def vaccinated(country, day, total, fully):
    return (country, D(2021, 1, day), total, None, fully, None, None, None, None, None, None)


def notice(country, day):
    return (country, None, "Closed", D(2021, 1, day), None, None, None)


def test_panel_has_one_row_per_country_and_day(spark):
    got = country_day_panel(
        table(spark, "case_series", [case("Aland ", 1, "Confirmed", 5, "North"), case("ALAND", 1, "Confirmed", 6, "South"),
                                     case("Aland", 1, "Deaths", 1), case("Aland", 2, "Confirmed", None)]),
        table(spark, "ecdc_global", [ecdc("aland", 1, 9, 2, 100), ecdc("Aland", 1, 10, None, None)]),
        table(spark, "who_reports", [who("Aland", 3, None, None)]),
        table(spark, "vaccinations", [vaccinated("Aland", 1, 7, 3)]),
        table(spark, "travel_restrictions", [notice("Aland", 4), notice("Aland", 4), notice("Borduria", 1)])).collect()
    assert len(got) == 5
    days = {(r.country, r.date.day): tuple(r[2:]) for r in got}
    assert days["ALAND", 1] == (11, 1, None, 10, 2, 100, None, None, 7, None, 3, 0)
    nothing = (None,) * 11
    assert days["ALAND", 2] == days["ALAND", 3] == (*nothing, 0)
    assert days["ALAND", 4] == (*nothing, 2) and days["BORDURIA", 1] == (*nothing, 1)


def test_anomalies_of_running_totals(spark):
    rows = [case("A", 1, "Deaths", 5), case("A", 1, "deaths", 5), case("A", 2, "Deaths", None), case("A", 4, "Deaths", 3),
            case("A", 4, "Deaths", 4), case("A", 5, "Deaths", 1, "North"), case("A", 5, "Active", 9), case("A", 9, "Active", 1)]
    got = series_anomalies(table(spark, "case_series", rows),
                           table(spark, "ecdc_global", [ecdc("A", 1, 5, 5), ecdc("A", 2, 4, 5)]),
                           table(spark, "who_reports", [who("A", 1, 1, 1), who("A", 3, 1, None)])).collect()
    jan = lambda day: D(2021, 1, day)
    first = ("case_series", "A", None, "DEATHS", jan(4))
    assert {tuple(r) for r in got} == {
        *[(*first, issue, 4, jan(1), 5) for issue in ("conflict", "fall", "gap")],
        ("ecdc_global", "A", None, "cases", jan(2), "fall", 4, jan(1), 5),
        ("who_reports", "A", None, "total_cases", jan(3), "gap", 1, jan(1), 1)}
    assert len(got) == 5


def test_held_out_values_do_not_reach_the_forecast(spark):
    rng = random.Random(3)
    total, past = 1000, []
    for day in range(1, 21):
        total += rng.randrange(50, 90)
        past.append(case("Aland", day, "Confirmed", total))
    short = [case("Borduria", day, "Confirmed", day) for day in range(1, 13)]

    def tested(held):
        rows = past + short + [case("Aland", day, "Confirmed", n) for day, n in held]
        return forecast_backtest(table(spark, "case_series", rows), 3).orderBy("date").collect()

    one, other = tested([(21, 1), (22, 2), (24, 3)]), tested([(21, 2500), (22, 2500), (24, 9000)])
    assert [(r.country, r.date.day, r.cutoff_date.day, r.naive_cases, r.actual_cases) for r in one] == [
        ("ALAND", 21, 20, total, 1), ("ALAND", 22, 20, total, 2)]
    assert [r.predicted_cases for r in one] == [r.predicted_cases for r in other]
    for r in one + other:
        assert r.absolute_error == abs(r.predicted_cases - r.actual_cases)
        assert r.within_interval == (r.confidence_lower <= r.actual_cases <= r.confidence_upper)
    assert not any(r.within_interval for r in one)


def arrive(spark, place, name, rows):
    """Add one file to a table that is stored as a folder."""
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(os.path.join(place, f"{name}.parquet"))


def test_the_board_keeps_the_newest_figures(spark, tmp_path):
    place = f"{tmp_path}/in"
    arrive(spark, place, "case_series", [case("Aland ", 3, "Deaths", 5), case("ALAND", 3, "deaths", 7, "North")])
    arrive(spark, place, "ecdc_global", [ecdc("Aland", 2, 4, None)])
    arrive(spark, place, "who_reports", [who("Aland", 2, None, None)])
    arrive(spark, place, "vaccinations", [vaccinated("Aland", 2, 8, 3)])

    def board():
        rows = stream_latest_figures(spark, place, f"{tmp_path}/board", f"{tmp_path}/state", max_files_per_trigger=1).collect()
        assert {r.country for r in rows} == {"ALAND"}
        return {(r.table_name, r.measure): (r.date.day, r.value) for r in rows}

    first = {("case_series", "DEATHS"): (3, 7), ("ecdc_global", "CASES"): (2, 4),
             ("vaccinations", "TOTAL_VACCINATIONS"): (2, 8), ("vaccinations", "PEOPLE_FULLY_VACCINATED"): (2, 3)}
    assert board() == first
    arrive(spark, place, "case_series", [case("Aland", 2, "Deaths", 99), case("Aland", 3, "Deaths", 6)])
    arrive(spark, place, "ecdc_global", [ecdc("Aland", 3, None, 1), ecdc("Aland", 2, 5, None)])
    assert board() == first | {("ecdc_global", "CASES"): (2, 5), ("ecdc_global", "DEATHS"): (3, 1)} == board()


def test_increments_after_many_small_batches(spark, tmp_path):
    place = f"{tmp_path}/in"
    for day, cases in ((1, 10), (5, 50), (3, 20), (3, 30), (9, None)):
        arrive(spark, place, "case_series", [case("Aland", day, "Deaths", cases)])
    got = stream_case_increments(spark, place, f"{tmp_path}/out", f"{tmp_path}/maxima", f"{tmp_path}/state",
                                 buckets=2, max_files_per_trigger=1).collect()
    assert sorted((r.date.day, r.cumulative, r.increment) for r in got) == [(1, 10, 0), (3, 30, 20), (5, 50, 20)]


def test_an_empty_list_restricts_nothing_where_a_list_is_optional(spark):
    rows = table(spark, "ecdc_global", [ecdc("Aland", 1, 9, 2, 100), ecdc("Borduria", 1, 4, 1, 100)])
    for countries, size in ((None, 2), ([], 2), (["aland"], 1), (["Nowhere"], 0)):
        assert ecdc_daily(rows, D(2021, 1, 1), D(2021, 1, 2), countries).count() == size


def test_panel_shuffles_case_rows_as_plain_columns(spark, tmp_path):
    table(spark, "case_series", [case("Aland", 1, "Deaths", 5, "North")]).write.parquet(f"{tmp_path}/cases")
    none = [table(spark, t, []) for t in ("ecdc_global", "who_reports", "vaccinations", "travel_restrictions")]
    panel = country_day_panel(spark.read.parquet(f"{tmp_path}/cases"), *none)
    below = panel._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1].split("FileScan")[0]
    assert "last_updated_date" in below and "struct(" not in below
