"""Queries over long series hold no whole file's rows in memory."""

from __future__ import annotations

import datetime as dt

import pytest

from epiframe.operators import series
from epiframe.plans.anomalies import series_anomalies
from epiframe.plans.cases import national_case_totals
from epiframe.plans.consensus import consensus_series
from epiframe.plans.history import figures_as_known
from epiframe.plans.panel import country_day_panel
from epiframe.schemas import CASE_SERIES, ECDC_GLOBAL, TRAVEL_RESTRICTIONS, VACCINATIONS, WHO_REPORTS

QUERIES = {
    "series_anomalies": lambda cases, ecdc, who, *_: series_anomalies(cases, ecdc, who),
    "figures_as_known": lambda cases, *_: figures_as_known(cases),
    "national_case_totals": lambda cases, *_: national_case_totals(cases),
    "country_day_panel": lambda *tables: country_day_panel(*tables),
    "consensus_series": lambda *tables: consensus_series(country_day_panel(*tables)),
}


@pytest.mark.parametrize("name", QUERIES)
def test_counter_rows_are_dealt_out_before_they_are_grouped(spark, tmp_path, name):
    row = ("Aland", "North", dt.date(2021, 1, 1), "Confirmed", 5, dt.datetime(2021, 1, 2))
    spark.createDataFrame([row], CASE_SERIES).write.parquet(f"{tmp_path}/cases")
    tables = [spark.read.parquet(f"{tmp_path}/cases"), *[
        spark.createDataFrame([], schema) for schema in (ECDC_GLOBAL, WHO_REPORTS, VACCINATIONS, TRAVEL_RESTRICTIONS)]]
    plan = QUERIES[name](*tables)._jdf.queryExecution().executedPlan().toString().split("\n")
    # Follow the scan with the update times or counts upwards to the first exchange.
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "cases" in line and "IsNotNull(cases)" in line]
    assert scans
    for i in scans:
        below = []
        while "Exchange" not in plan[i]:
            below.append(plan[i])
            i -= 1
        assert not [line for line in below if "Aggregate" in line or "Sort" in line or "Window" in line]
        assert "REPARTITION_BY_NUM" in plan[i]


@pytest.mark.parametrize("name", QUERIES)
def test_longer_tables_are_dealt_out_to_more_partitions(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(series, "ROWS_A_PARTITION", 10)
    rows = [("Aland", f"Place {i}", dt.date(2021, 1, 1), "Confirmed", i, dt.datetime(2021, 1, 2)) for i in range(205)]
    spark.createDataFrame(rows, CASE_SERIES).write.parquet(f"{tmp_path}/cases")
    tables = [spark.read.parquet(f"{tmp_path}/cases"), *[
        spark.createDataFrame([], schema) for schema in (ECDC_GLOBAL, WHO_REPORTS, VACCINATIONS, TRAVEL_RESTRICTIONS)]]
    plan = QUERIES[name](*tables)._jdf.queryExecution().executedPlan().toString()
    assert ", 21), REPARTITION_BY_NUM" in plan
