"""National totals and the name audit on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from epiframe.plans.cases import national_case_totals
from epiframe.schemas import TABLES
from epiframe.sources.health import country_name_audit

NOON = dt.datetime(2024, 1, 1, 12)


def test_national_totals(spark):
    day = [dt.date(2021, 1, d) for d in range(1, 6)]
    later = NOON + dt.timedelta(days=1)
    rows = [("a ", "P", day[0], "deaths", 5, NOON), ("A", "p", day[0], "Deaths", 3, later),  # a late correction
            ("A", "Q", day[1], "Deaths", 10, NOON), ("A", "P", day[2], "Deaths", 4, NOON), ("A", None, day[2], "Deaths", 9, NOON),
            ("A", " ", day[3], "Deaths", 20, NOON), ("A", "Q", day[4], "Deaths", None, NOON), ("A", "Q", day[4], "Other", 1, NOON)]
    got = national_case_totals(spark.createDataFrame(rows + rows, TABLES["case_series"])).orderBy("case_type", "date").collect()
    assert [tuple(r) for r in got] == [
        ("A", "DEATHS", day[0], 3, None, 3), ("A", "DEATHS", day[1], 13, None, 13), ("A", "DEATHS", day[2], 14, 9, 14),
        ("A", "DEATHS", day[3], 20, 20, 14), ("A", "OTHER", day[4], 1, None, 1)]


def test_national_totals_of_odd_rows(spark):
    day, later = dt.date(2021, 1, 1), NOON + dt.timedelta(days=1)
    rows = [(None, "P", day, "Deaths", 5, NOON), ("A", "P", None, "Deaths", 2, NOON), ("A", "P", None, "Deaths", 1, later),
            ("A", "P", day, None, 7, NOON), ("A", "P", day, "Deaths", 9, None), ("A", "P", day, "Deaths", 4, NOON), ("A", "P", day, "Deaths", 6, NOON)]
    got = national_case_totals(spark.createDataFrame(rows, TABLES["case_series"])).collect()
    assert {tuple(r) for r in got} == {
        (None, "DEATHS", day, 5, None, 5), ("A", "DEATHS", None, 1, None, 1), ("A", None, day, 7, None, 7), ("A", "DEATHS", day, 6, None, 6)}
    assert len(got) == 4
    assert national_case_totals(spark.createDataFrame([], TABLES["case_series"])).collect() == []


def test_case_rows_are_shuffled_as_plain_columns(spark, tmp_path):
    spark.createDataFrame([("A", "P", dt.date(2021, 1, 1), "Deaths", 5, NOON)], TABLES["case_series"]).write.parquet(f"{tmp_path}/cases")
    plan = national_case_totals(spark.read.parquet(f"{tmp_path}/cases"))._jdf.queryExecution().executedPlan().toString()
    assert "struct(" in plan.split("REPARTITION_BY_NUM")[0]
    assert "struct(" not in plan.split("REPARTITION_BY_NUM")[1]


def test_name_audit(spark):
    frame = lambda *names: spark.createDataFrame([(n,) for n in names], "country string")
    stats = spark.createDataFrame([(n, 1.0, 1, NOON) for n in ("Aland", "ALAND", "Bora")], TABLES["country_stats"])
    got = country_name_audit({"x": frame("Aland", "Aland", "aland "), "y": frame("Aland", "Cora")}, stats).collect()
    assert sorted(tuple(r) for r in got) == [
        ("x", "Aland", 2, "exact", "Aland", 2, 2), ("x", "aland ", 1, "alike", "ALAND", 1, 2),
        ("y", "Aland", 1, "exact", "Aland", 2, 2), ("y", "Cora", 1, "none", None, 1, 1)]
