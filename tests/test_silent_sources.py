"""Alerts for countries that stop reporting, over files that arrive one after another."""

from __future__ import annotations

import datetime as dt

from epiframe.jobs.streams import silent_source_alerts
from epiframe.streaming.jobs import stream_silent_sources
from tests.test_country_days import arrive, case, ecdc, vaccinated, who


def test_alerts_come_and_go(spark, tmp_path):
    place = f"{tmp_path}/in"
    arrive(spark, place, "case_series", [case("Aland ", 3, "Deaths", 5), case("Borduria", 30, "Deaths", 7), case("ALAND", 29, "Deaths", None)])
    arrive(spark, place, "ecdc_global", [ecdc("Aland", 1, 4, None), ecdc("Borduria", 15, 4, None)])
    arrive(spark, place, "who_reports", [who("Aland", 2, None, 3)])
    arrive(spark, place, "vaccinations", [vaccinated("Aland", 2, 8, 3), vaccinated("Borduria", 17, 8, 3)])

    def alerts():
        rows = stream_silent_sources(spark, place, f"{tmp_path}/alerts", f"{tmp_path}/state", max_files_per_trigger=1).collect()
        return sorted((r.table_name, r.country, r.last_report.day, r.source_latest.day, r.days_silent) for r in rows)

    vaccines = ("vaccinations", "ALAND", 2, 17, 15)
    assert alerts() == [("case_series", "ALAND", 3, 30, 27), vaccines]
    arrive(spark, place, "case_series", [case("aland", 20, "Deaths", 9), case("aland", 4, "Deaths", 6)])
    arrive(spark, place, "ecdc_global", [ecdc("Borduria", 16, 4, None)] * 2)
    assert alerts() == [("ecdc_global", "ALAND", 1, 16, 15), vaccines] == alerts()


def test_alerts_of_the_stored_tables(spark, sf001):
    latest = {}
    for table, name, total in (("case_series", "country_region", "cases"), ("ecdc_global", "country_region", "cases"),
                               ("who_reports", "country", "total_cases"), ("vaccinations", "country_region", "total_vaccinations")):
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").where(f"{total} is not null").select(name, "date").distinct().collect():
            key = (table, r[0].strip().upper())
            latest[key] = max(r.date, latest.get(key, dt.date.min))
    newest = {t: max(d for (x, _), d in latest.items() if x == t) for t, _ in latest}
    expected = [(*k, d, newest[k[0]], (newest[k[0]] - d).days) for k, d in latest.items() if (newest[k[0]] - d).days > 14]
    assert sorted(map(tuple, silent_source_alerts(spark, sf001).collect())) == sorted(expected)
