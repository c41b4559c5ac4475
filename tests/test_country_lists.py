"""Blank names in country lists, and mortality and infection rates worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from epiframe.operators.requests import every_name, requested_names
from epiframe.plans import cases
from epiframe.schemas import TABLES

NOON = dt.datetime(2024, 1, 1, 12)


@pytest.fixture(scope="module")
def tables(spark):
    """Country i of twelve has 10 * i deaths and 100 * i cases in a population of 100,000."""
    names = [f"Land {i:02d}" for i in range(1, 13)]
    rows = [(n, None, dt.date(2021, 1, day), kind, size * i * (day - 1), NOON) for i, n in enumerate(names, 1)
            for day in (1, 2) for kind, size in (("Deaths", 10), ("confirmed", 100))]
    stats = [(n, 5000.0 * i, 100_000, NOON) for i, n in enumerate(names, 1)]
    return spark.createDataFrame(rows, TABLES["case_series"]), spark.createDataFrame(stats, TABLES["country_stats"])


def places(df):
    return [(r.position, r.country, r.deaths_per_100k) for r in sorted(df.collect())]


def test_a_list_without_names_gives_the_ten_highest_rates(spark, tables):
    best = [(k, f"Land {13 - k:02d}", 10.0 * (13 - k)) for k in range(1, 11)]
    blank = spark.createDataFrame([(" ", 1)], "country string, position int")
    for countries in (None, [], [" "], ["", None], blank):
        assert places(cases.mortality_by_country(*tables, 2021, countries)) == best
    bands = cases.mortality_by_gdp_band(*tables, 2021, [" "]).collect()
    assert [(r.band_order, r.countries, r.avg_deaths_per_100k) for r in bands] == [(1, 0, None), (2, 3, 40.0), (3, 7, 90.0)]


def test_blank_names_take_no_place(spark, tables):
    assert places(cases.mortality_by_country(*tables, 2021, [" ", "land 03", "Land 01", "LAND 03"])) == [
        (2, "Land 01", 10.0), (3, "Land 03", 30.0)]
    groups = spark.createDataFrame([("all", c) for c in ("Land 05", " ", "Land 02")], TABLES["country_groups"])
    assert places(cases.group_mortality(groups, *tables, "all", 2021)) == [(1, "Land 02", 20.0), (2, "Land 05", 50.0)]


def test_infection_rate_of_a_list_and_of_all_names(spark, tables):
    args = (2021, dt.date(2021, 1, 1), dt.date(2021, 12, 31))
    some = cases.infection_rate(*tables, ["land 02 ", "Land 07", "Nowhere"], *args)
    assert sorted(map(tuple, some.collect())) == [("Land 07", 700, 100_000, 700.0), ("land 02", 200, 100_000, 200.0)]
    request = every_name(requested_names(spark, cases.every_country((tables[0], "country_region"))))
    assert sorted(r.confirmed for r in cases.infection_rate(*tables, request, *args).collect()) == [100 * i for i in range(1, 13)]


def test_infection_rate_scans_each_table_once(spark, sf001):
    from epiframe.jobs.cases import infection_rate
    assert infection_rate(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
