"""Per-country metrics from three sources and the correlations between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import (correlation_strength, finite_or_null,
                                        interpret_correlation, round_half_even, safe_rate)
from epiframe.operators.aggregates import correlation_matrix, describe_columns, sum_or_zero
from epiframe.operators.filters import filter_date_range
from epiframe.operators.requests import Countries, optional_names, restrict

METRICS = [
    "total_cases", "total_deaths", "population", "new_cases_period", "new_deaths_period",
    "vaccination_rate", "total_vaccinations", "restrictions_count", "cases_per_100k",
    "deaths_per_100k", "case_fatality_rate",
]


def country_metrics(ecdc: DataFrame, vacc: DataFrame, travel: DataFrame,
                    countries: Countries = None, start=None, end=None) -> DataFrame:
    """Eleven metrics per exact ECDC country name, unrounded.

    Each source is aggregated per exact name before joining; the vaccination
    and notice sides join on the upper-cased name, so case variants on those
    sides each give a row.  Undefined ratios are 0.
    """
    request = optional_names(ecdc.sparkSession, countries)

    def rows(df, column, date):
        return restrict(filter_date_range(df, date, start, end), column, request)

    e = rows(ecdc, "country_region", "date").groupBy(
        F.col("country_region").alias("country")).agg(
        F.max("cases").alias("total_cases"), F.max("deaths").alias("total_deaths"),
        F.max("population").alias("population"),
        sum_or_zero("cases_since_prev_day").alias("new_cases_period"),
        sum_or_zero("deaths_since_prev_day").alias("new_deaths_period"))
    v = rows(vacc, "country_region", "date").groupBy("country_region").agg(
        F.max(finite_or_null("people_fully_vaccinated_per_hundred")).alias("vaccination_rate"),
        F.max("total_vaccinations").alias("total_vaccinations"))
    n = rows(travel, "country", "published").groupBy(
        F.col("country").alias("notice_country")).agg(F.count("*").alias("restrictions_count"))
    j = (e.join(v, F.upper(e["country"]) == F.upper(v["country_region"]), "left")
          .join(n, F.upper(e["country"]) == F.upper(n["notice_country"]), "left"))
    return j.select(
        "country", "total_cases", "total_deaths", "population", "new_cases_period",
        "new_deaths_period", "vaccination_rate", "total_vaccinations",
        F.coalesce("restrictions_count", F.lit(0)).cast("long").alias("restrictions_count"),
        safe_rate("total_cases", "population", 100000.0, 0.0).alias("cases_per_100k"),
        safe_rate("total_deaths", "population", 100000.0, 0.0).alias("deaths_per_100k"),
        safe_rate("total_deaths", "total_cases", 100.0, 0.0).alias("case_fatality_rate"))


def _matrix(metrics: DataFrame) -> DataFrame:
    m = correlation_matrix(metrics, METRICS, min_rows=2)
    return m.withColumn("_r", F.col("correlation")).withColumn(
        "correlation", round_half_even("_r", 4))


def metric_correlations(ecdc: DataFrame, vacc: DataFrame, travel: DataFrame,
                        countries: Countries = None, start=None, end=None) -> DataFrame:
    """All 121 ordered pairs of the metrics, rounded to 4 places, with strength labels."""
    metrics = country_metrics(ecdc, vacc, travel, countries, start, end)
    return _matrix(metrics).select(
        "metric1", "metric2", "correlation",
        correlation_strength("correlation").alias("strength"), F.col("rows").alias("sample_size"))


def strong_correlations(ecdc: DataFrame, vacc: DataFrame, travel: DataFrame,
                        countries: Countries = None, start=None, end=None) -> DataFrame:
    """Up to ten pairs above the diagonal with unrounded |r| > 0.5, strongest first."""
    metrics = country_metrics(ecdc, vacc, travel, countries, start, end)
    m = _matrix(metrics).filter((F.col("i1") < F.col("i2")) & (F.abs("_r") > 0.5))
    order = [F.abs("correlation").desc(), F.col("i1").asc(), F.col("i2").asc()]
    top = m.orderBy(*order).limit(10).withColumn(
        "position", F.row_number().over(Window.orderBy(*order)))
    return top.select(
        "position", "metric1", "metric2", "correlation",
        correlation_strength("correlation").alias("strength"),
        interpret_correlation("metric1", "metric2", "correlation").alias("interpretation"))


def metric_summary(ecdc: DataFrame, vacc: DataFrame, travel: DataFrame,
                   countries: Countries = None, start=None, end=None) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each metric, 2 places."""
    metrics = country_metrics(ecdc, vacc, travel, countries, start, end)
    d = describe_columns(metrics, METRICS, name="metric")
    return d.select("metric", F.col("count").cast("long").alias("count"),
                    *[round_half_even(c, 2).alias(c)
                      for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])
