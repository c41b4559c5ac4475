"""Restarts, damaged tables, new dates and empty ranges, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from epiframe.functions.columns import interpret_correlation
from epiframe.jobs.common import FIRST_DAY, LAST_DAY
from epiframe.operators.aggregates import correlation_matrix, describe_columns
from epiframe.plans.cases import infection_rate, period_summary
from epiframe.schemas import ANNOTATIONS, TABLES
from epiframe.sources.annotations import start_log
from epiframe.sources.documents import update_counts
from epiframe.sources.health import source_row_counts
from epiframe.sources.loaders import split_rows

NOON = dt.datetime(2024, 1, 1, 12)


def note(i: int):
    return (f"{i:024x}", "covid_dashboard", "a", "t", None, NOON)


def case(country: str, day: dt.date, kind: str, cases: int):
    return (country, None, day, kind, cases, NOON)


def test_an_interrupted_start_of_the_note_log_is_completed(spark, tmp_path):
    log = f"{tmp_path}/log"
    notes = spark.createDataFrame([note(i) for i in range(5)], ANNOTATIONS)
    os.makedirs(f"{log}/_temporary/0")
    start_log(notes, log)
    spark.createDataFrame([note(9)], ANNOTATIONS).write.mode("append").parquet(log)
    start_log(notes, log)
    assert sorted(r.id for r in spark.read.parquet(log).collect()) == [note(i)[0] for i in (0, 1, 2, 3, 4, 9)]


def test_a_damaged_table_does_not_hide_the_others(spark, tmp_path):
    good = spark.createDataFrame([case("A", dt.date(2021, 1, 1), "Deaths", 1)] * 3, TABLES["case_series"])
    good.write.parquet(f"{tmp_path}/case_series.parquet")
    (tmp_path / "ecdc_global.parquet").write_bytes(b"no table at all")
    rows = source_row_counts(spark, str(tmp_path), ["case_series", "ecdc_global", "who_reports"]).collect()
    assert [(r.source, r.available, r.row_count, r.error is None) for r in rows] == [
        ("case_series", True, 3, True), ("ecdc_global", False, None, False), ("who_reports", False, None, False)]


def test_new_days_count(spark):
    df = spark.createDataFrame([case("A", dt.date(2021, 1, 1), "Deaths", 1), case("A", dt.date(2031, 1, 1), "Deaths", 8)],
                               TABLES["case_series"])
    assert period_summary(df, ["A"], FIRST_DAY, LAST_DAY, "deaths").first()["value"] == 7


def test_one_infection_rate_for_two_spellings(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    df = spark.createDataFrame([case(c, d, k, 10 * i) for c in ("Aland", "ALAND") for i, d in enumerate(days)
                                for k in ("Deaths", "Confirmed")], TABLES["case_series"])
    stats = spark.createDataFrame([("Aland", 5.0, 1000, NOON), ("ALAND", 5.0, 500, NOON)], TABLES["country_stats"])
    rows = infection_rate(df, stats, ["Aland"], 2021, FIRST_DAY, LAST_DAY).collect()
    assert [(r.country, r.confirmed, r.population) for r in rows] == [("Aland", 10, 500)]


def test_statistics_of_nothing_still_name_every_metric(spark):
    empty = spark.createDataFrame([], "a double, b double, c double")
    pairs = correlation_matrix(empty, ["a", "b", "c"]).collect()
    assert {(r.metric1, r.metric2) for r in pairs} == {(x, y) for x in "abc" for y in "abc"}
    assert {r.correlation for r in pairs} == {None}
    assert sorted((r.metric, r["count"]) for r in describe_columns(empty, ["a", "b"]).collect()) == [("a", 0), ("b", 0)]


def test_a_negative_link_is_not_called_a_positive_one(spark):
    row = spark.range(1).select(*[interpret_correlation(F.lit("total_cases"), F.lit("total_deaths"), F.lit(r)).alias(n)
                                  for n, r in (("up", 0.9), ("down", -0.9))]).first()
    assert "also tend to report more deaths" in row.up and "also tend" not in row.down


def test_updates_are_counted_one_at_a_time(spark):
    stored = spark.createDataFrame([("X", 1.0, 10, NOON), ("Y", None, 5, NOON)], TABLES["country_stats"])
    nan = float("nan")
    queued = [(1, "X", 1.0, 10), (2, "X", 2.0, 10), (2, "X", 2.0, 10), (3, "X", 1.0, 10), (4, "X ", nan, 1),
              (5, "X ", nan, 1), (6, "Y", None, 5)]
    updates = spark.createDataFrame([(*q, NOON) for q in queued], TABLES["country_stat_updates"])
    assert tuple(update_counts(stored, updates).first()) == (5, 2, 1)
    assert tuple(update_counts(stored, updates.limit(0)).first()) == (0, 0, 0)


def test_key_tests_reach_the_scan(spark, tmp_path):
    path = f"{tmp_path}/case_series"
    spark.createDataFrame([case("A", dt.date(2021, 1, 1), "Deaths", 1)], TABLES["case_series"]).write.parquet(path)
    for part, test in zip(split_rows(spark.read.parquet(path), ("country_region", "date")),
                          ("PushedFilters: [IsNotNull(", "PushedFilters: [Or(IsNull("), strict=True):
        assert test in part._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
