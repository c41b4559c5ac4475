"""Edge semantics on small hand-built inputs, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiframe.functions import columns as X
from epiframe.operators import aggregates as G
from epiframe.operators.ranking import cap_rows, slice_order
from epiframe.plans import cases, comparison, reports
from epiframe.schemas import (CASE_SERIES, COUNTRY_STATS, ECDC_GLOBAL, TRAVEL_RESTRICTIONS,
                              VACCINATIONS, WHO_REPORTS)

D = dt.date


def _cases(spark, rows):
    ts = dt.datetime(2021, 6, 1)
    return spark.createDataFrame([(c, None, d, t, v, ts) for c, d, t, v in rows], CASE_SERIES)


@pytest.fixture
def counter(spark):
    # One country's death counter around New Year 2021, with a repeat, a
    # revision, an all-null day and a gap.
    rows = [("Aland", D(2020, 12, 31), "Deaths", 90),
            ("Aland", D(2021, 1, 1), "Deaths", 100), ("Aland", D(2021, 1, 1), "Deaths", 40),
            ("Aland", D(2021, 1, 2), "Deaths", 110), ("Aland", D(2021, 1, 3), "Deaths", 105),
            ("Aland", D(2021, 1, 4), "Deaths", None), ("Aland", D(2021, 1, 5), "deaths", 120),
            ("Aland", D(2021, 1, 8), "DEATHS", 126)]
    return _cases(spark, rows)


def test_daily_deaths_counter_semantics(spark, counter):
    rows = cases.daily_deaths(counter, ["aland"], 2021).orderBy("date").collect()
    assert [(r.date.day, r.deaths) for r in rows] == [(1, 0), (2, 10), (3, 0), (5, 15), (8, 6)]
    totals = cases.daily_deaths_totals(counter, [" Aland ", "ALAND", "", "Nowhere"], 2021)
    got = {r.country: (r.days, r.total_deaths) for r in totals.collect()}
    assert got == {"Aland": (5, 31), "Nowhere": (0, 0)}


def test_mortality_base_keeps_null_days(spark, counter):
    stats = spark.createDataFrame([("Aland", 1000.0, 100000, None)], COUNTRY_STATS)
    base = cases.mortality_base(counter, stats, 2021).collect()
    assert [(r.country, r.deaths) for r in base] == [("Aland", 16)]
    assert base[0].deaths_per_100k == pytest.approx(16.0)


def test_period_summary_pools_case_variants_and_rejects_unknown_type(spark):
    rows = [("Aland", D(2021, 1, 1), "Confirmed", 10), ("ALAND", D(2021, 1, 2), "Confirmed", 30),
            ("Aland ", D(2021, 1, 3), "Confirmed", 99), ("Aland", D(2021, 1, 3), "Confirmed", 35)]
    df = _cases(spark, rows)
    out = cases.period_summary(df, ["aland"], "2021-01-01", "2021-01-31", "confirmed").collect()
    assert [(r.country, r.value) for r in out] == [("aland", 25)]
    zero = cases.period_summary(df, ["Aland"], "2021-01-01", "2021-01-31", "cases").collect()
    assert zero[0].value == 0
    with pytest.raises(ValueError):
        cases.period_summary(df, ["Aland"], "2021-01-01", "2021-01-31", "active")


def test_pearson_and_slope_over_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (None, 9.0), (3.0, 5.0), (4.0, 4.0)],
                               "x double, y double")
    r = df.agg(G.pearson("x", "y", 3).alias("r"), G.ols_slope("x", "y", 3).alias("s")).first()
    assert r.r == pytest.approx(0.7857, abs=1e-4)
    assert r.s == pytest.approx(0.7857, abs=1e-4)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    c = const.agg(G.pearson("x", "y", 2).alias("r")).select(
        "r", X.correlation_strength("r").alias("s")).first()
    assert c.r is None and c.s == "undefined"


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    r = G.describe_columns(df, ["v"]).first()
    assert r["mean"] == 3.75 and round(r["std"], 2) == 3.10
    assert (r.p25, r.p50, r.p75) == (1.75, 3.0, 5.0)


def test_first_positive_and_peak(spark):
    df = spark.createDataFrame([(D(2021, 1, i), v) for i, v in enumerate([0, 7, -2, 9, 9], 1)],
                               "date date, v long")
    peak, peak_date = G.peak("v", "date")
    r = df.agg(G.first_positive_date("v", "date").alias("f"), peak.alias("p"),
               peak_date.alias("pd")).first()
    assert (r.f.day, r.p, r.pd.day) == (2, 9, 4)


def test_token_counts(spark):
    df = spark.createDataFrame([("A, B",), ("B",), ("",), (None,), ("A,,B",)], "vaccines string")
    got = {r.vaccine: r.mentions for r in G.token_counts(df, "vaccines", "vaccine").collect()}
    assert got == {"B": 3, "A": 2, "": 1}


def test_slice_cap_puts_nulls_first(spark):
    df = spark.createDataFrame([("X", D(2021, 1, 1), 5, None, None, None, None, None),
                                ("Y", D(2021, 1, 1), None, None, None, None, None, None),
                                ("Z", D(2021, 1, 1), 9, None, None, None, None, None)],
                               WHO_REPORTS)
    s = cap_rows(df, slice_order(df, ["date", "total_cases"]), 2).collect()
    assert [r.country for r in s] == ["Y", "Z"]


def test_latest_row_keeps_nulls(spark):
    rows = [("Aland", D(2021, 1, 1)) + (None,) * 6 + (40.0, None, "VaxA"),
            ("Aland", D(2021, 1, 2)) + (None,) * 6 + (None, None, "VaxA")]
    df = spark.createDataFrame(rows, VACCINATIONS)
    latest = reports.vaccination_latest(df, row_cap=None).collect()
    assert [r.date.day for r in latest] == [2]
    assert reports.top_vaccinated(df, row_cap=None).count() == 0


def _detail_inputs(spark, jhu, ecdc, who):
    ts = dt.datetime(2021, 6, 1)
    c = spark.createDataFrame([("Aland", None, D(2021, 1, 1), "Confirmed", jhu, ts)], CASE_SERIES)
    e = spark.createDataFrame([("Aland", D(2021, 1, 1), ecdc, 1, 0, 0, 1000)], ECDC_GLOBAL)
    w = spark.createDataFrame([("Aland", D(2021, 1, 1), who, 0, 0, 0, None, 0)], WHO_REPORTS)
    v = spark.createDataFrame([], VACCINATIONS)
    t = spark.createDataFrame([], TRAVEL_RESTRICTIONS)
    return c, e, w, v, t


def test_cross_validation_and_reliability(spark):
    args = (*_detail_inputs(spark, 100, 110, 180), ["Aland"], "2021-01-01", "2021-12-31")
    cv = comparison.cross_validation(*args).first()
    assert (cv.mean, cv.std_deviation, cv.coefficient_of_variation) == (130.0, 35.59, 27.38)
    assert cv.consistency_rating == "moderately_consistent"
    assert comparison.source_discrepancies(*args).count() == 1
    rel = {r.source: (r.average_deviation_percent, r.reliability_rating)
           for r in comparison.source_reliability(*args).collect()}
    assert rel == {"jhu": (23.08, "reliable"), "ecdc": (15.38, "reliable"),
                   "who": (38.46, "moderately_reliable")}


def test_cross_validation_needs_two_positive_values(spark):
    c, e, w, v, t = _detail_inputs(spark, 100, 0, None)
    assert comparison.cross_validation(c, e, w, v, t, ["Aland"], "2021-01-01",
                                       "2021-12-31").count() == 0
    with pytest.raises(ValueError):
        comparison.cross_validation(c, e, w, v, t, ["Aland"], "2021-01-01", "2021-12-31",
                                    metric="recovered")


@pytest.mark.parametrize("pct,rating", [(90, "excellent"), (89.999, "good"), (80, "good"),
                                        (60, "fair"), (40, "poor"), (39.99, "very_poor")])
def test_quality_rating_edges(spark, pct, rating):
    r = spark.range(1).select(X.quality_rating(F.lit(pct)).alias("r")).first().r
    assert r == rating


@pytest.mark.parametrize("fn,value,label", [
    (X.consistency_rating, 5, "very_consistent"), (X.consistency_rating, 15, "consistent"),
    (X.consistency_rating, 30, "moderately_consistent"), (X.consistency_rating, 30.01, "inconsistent"),
    (X.reliability_rating, 10, "highly_reliable"), (X.reliability_rating, 25, "reliable"),
    (X.reliability_rating, 50, "moderately_reliable"), (X.reliability_rating, 50.5, "unreliable"),
    (X.correlation_strength, -0.1, "weak"), (X.correlation_strength, 0.7, "very strong"),
    (X.correlation_strength, 0.0999, "negligible")])
def test_label_edges(spark, fn, value, label):
    assert spark.range(1).select(fn(F.lit(value)).alias("r")).first().r == label


def test_coverage_advice_rounds_half_even_first(spark):
    r = spark.range(1).select(X.coverage_advice(F.lit("who"), F.lit(6.25)).alias("a")).first().a
    assert r.startswith("Low coverage for WHO data source (6.2%)")


def test_round_half_even(spark):
    r = spark.range(1).select(X.round_half_even(F.lit(0.125), 2).alias("a"),
                              X.round_half_even(F.lit(2.5), 0).alias("b")).first()
    assert (r.a, r.b) == (0.12, 2.0)


def test_relative_age(spark):
    now = dt.datetime(2024, 1, 2, 0, 0, 0)
    ages = [59, 60, 3599, 3600, 86400, -5]
    df = spark.createDataFrame([(now - dt.timedelta(seconds=s),) for s in ages],
                               "ts timestamp_ntz")
    got = [r.a for r in df.select(X.relative_age("ts", now).alias("a")).collect()]
    assert got == ["just now", "1m ago", "59m ago", "1h ago", "1d ago", "just now"]


def test_trim_removes_unicode_spaces(spark):
    # Made-up names padded with a tab, a no-break space and an ideographic space.
    df = spark.createDataFrame([("\t Aland　 ",)], "n string")
    assert df.select(X.trim_ws("n").alias("t")).first().t == "Aland"


def test_finite_or_null(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-float("inf"),), (1.5,)],
                               "v double")
    assert [r.v for r in df.select(X.finite_or_null("v").alias("v")).collect()] == [
        None, None, None, 1.5]


def test_gdp_band_keeps_empty_band(spark):
    rows = [("A", D(2021, 1, 1), "Deaths", 0), ("A", D(2021, 1, 2), "Deaths", 2),
            ("B", D(2021, 1, 1), "Deaths", 0), ("B", D(2021, 1, 2), "Deaths", 4),
            ("C", D(2021, 1, 1), "Deaths", 0), ("C", D(2021, 1, 2), "Deaths", 8)]
    stats = spark.createDataFrame([("A", 9999.0, 100000, None), ("B", 30000.0, 100000, None),
                                   ("C", 50000.0, 100000, None)], COUNTRY_STATS)
    out = cases.mortality_by_gdp_band(_cases(spark, rows), stats, 2021).collect()
    assert [(r.band_order, r.countries, r.avg_deaths_per_100k) for r in out] == [
        (1, 1, 2.0), (2, 0, None), (3, 2, 6.0)]


def test_case_variants_join_only_ignoring_case(spark):
    rows = [("Aland", D(2021, 1, 1), "Deaths", 0), ("Aland", D(2021, 1, 2), "Deaths", 5)]
    stats = spark.createDataFrame([("aland", 1000.0, 100000, None)], COUNTRY_STATS)
    assert cases.mortality_base(_cases(spark, rows), stats, 2021).count() == 0


def test_source_quality_ratings_and_count_empty(spark):
    names = ["A", "B", "C", "D", "E"]
    ts = dt.datetime(2021, 6, 1)
    c = spark.createDataFrame([(n, None, D(2021, 1, 1), "Confirmed", 5, ts) for n in names],
                              CASE_SERIES)
    e = spark.createDataFrame([(n, D(2021, 1, 1), 1, 1, 1, 1, 100) for n in names[:4]],
                              ECDC_GLOBAL)
    w = spark.createDataFrame([(n, D(2021, 1, 1), 1, 1, 1, 1, None, 0) for n in names[:3]],
                              WHO_REPORTS)
    v = spark.createDataFrame([(n, D(2021, 1, 1)) + (1,) * 4 + (1.0,) * 4 + ("V",)
                               for n in names[:2]], VACCINATIONS)
    t = spark.createDataFrame([], TRAVEL_RESTRICTIONS)
    args = (c, e, w, v, t, names, "2021-01-01", "2021-12-31")
    q = {r.source: (r.coverage_percentage, r.quality_rating)
         for r in comparison.source_quality(*args).collect()}
    assert q == {"jhu": (100.0, "excellent"), "ecdc": (80.0, "good"), "who": (60.0, "fair"),
                 "vaccination": (40.0, "poor"), "restrictions": (0.0, "very_poor")}
    o = comparison.overall_quality(*args).first()
    assert (o.average_coverage, o.rating, o.data_completeness) == (56.0, "poor", "low")
    o = comparison.overall_quality(*args, count_empty=True).first()
    assert (o.average_coverage, o.rating, o.data_completeness) == (84.0, "good", "high")
