"""Vaccination against mortality, and travel notices against case counts.

Each side is aggregated per exact country name before the two meet, so the
join sees one row per country on each side and the statistics run over the
joined per-country rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import (correlation_direction, correlation_strength,
                                        finite_or_null, safe_rate)
from epiframe.operators.aggregates import ols_slope, pearson
from epiframe.operators.filters import filter_date_range
from epiframe.operators.joins import join_aggregates
from epiframe.operators.requests import Countries, optional_names, restrict


def _in_range(df: DataFrame, column: str, date: str, countries: Countries, start, end):
    rows = filter_date_range(df, date, start, end)
    return restrict(rows, column, optional_names(df.sparkSession, countries))


def vaccination_mortality_by_country(vacc: DataFrame, ecdc: DataFrame,
                                     countries: Countries = None, start=None,
                                     end=None) -> DataFrame:
    """Per country: highest full-vaccination rate beside deaths per 100,000."""
    v = (_in_range(vacc, "country_region", "date", countries, start, end)
         .groupBy(F.col("country_region").alias("country"))
         .agg(F.max(finite_or_null("people_fully_vaccinated_per_hundred"))
              .alias("vaccination_rate")))
    e = (_in_range(ecdc, "country_region", "date", countries, start, end)
         .filter(F.col("deaths").isNotNull())
         .groupBy(F.col("country_region").alias("country"))
         .agg(F.max("deaths").alias("deaths"), F.max("population").alias("population")))
    j = join_aggregates(v, e, "country")
    j = j.withColumn("deaths_per_100k", safe_rate("deaths", "population", 100000.0))
    return (j.filter(F.col("vaccination_rate").isNotNull()
                     & F.col("deaths_per_100k").isNotNull())
             .select("country", "vaccination_rate", "deaths_per_100k", "population"))


def vaccination_vs_mortality(vacc: DataFrame, ecdc: DataFrame, countries: Countries = None,
                             start=None, end=None) -> DataFrame:
    """Correlation and slope of death rate on vaccination rate, with labels."""
    rows = vaccination_mortality_by_country(vacc, ecdc, countries, start, end)
    r = pearson("vaccination_rate", "deaths_per_100k", min_rows=3)
    slope = ols_slope("vaccination_rate", "deaths_per_100k", min_rows=3)
    stats = rows.agg(F.count("*").alias("countries_analyzed"),
                     r.alias("correlation_coefficient"),
                     F.when(r.isNotNull(), slope).alias("slope"))
    return stats.select("countries_analyzed", "correlation_coefficient", "slope",
                        correlation_strength("correlation_coefficient").alias(
                            "correlation_strength"),
                        correlation_direction("correlation_coefficient").alias("relationship"))


def _notices(travel: DataFrame, countries: Countries, start, end) -> DataFrame:
    return _in_range(travel, "country", "published", countries, start, end)


def _who_new_cases(who: DataFrame, countries: Countries, start, end) -> DataFrame:
    return _in_range(who, "country", "date", countries, start, end).filter(
        F.col("cases_new").isNotNull())


def _notices_and_cases(travel: DataFrame, who: DataFrame, start, end,
                       countries: Countries) -> tuple[DataFrame, DataFrame]:
    n = (_notices(travel, countries, start, end).groupBy("country").agg(
        F.count("*").alias("restrictions_count"),
        F.min("published").alias("first_restriction_date"),
        F.max("published").alias("last_restriction_date")))
    w = (_who_new_cases(who, countries, start, end).groupBy("country").agg(
        F.sum("cases_new").cast("long").alias("total_new_cases"),
        F.avg("cases_new").alias("avg_daily_cases"),
        F.max("date").alias("last_report_date")))
    return n, w


def restrictions_by_country(travel: DataFrame, who: DataFrame, start, end,
                            countries: Countries = None) -> DataFrame:
    """Per country: notice count and span beside WHO new-case totals."""
    n, w = _notices_and_cases(travel, who, start, end, countries)
    return join_aggregates(n, w, "country").select(
        "country", "restrictions_count", "first_restriction_date", "last_restriction_date",
        "total_new_cases", "avg_daily_cases", "last_report_date")


def restrictions_impact(travel: DataFrame, who: DataFrame, start, end,
                        countries: Countries = None) -> DataFrame:
    """Correlation of notice counts with mean daily cases, totals and availability.

    Only countries with both count in the figures.  The others are kept by the
    join to tell whether a source has any rows at all, without a second scan.
    """
    n, w = _notices_and_cases(travel, who, start, end, countries)
    both = F.col("restrictions_count").isNotNull() & F.col("total_new_cases").isNotNull()
    notices = F.when(both, F.col("restrictions_count"))
    return n.join(w, "country", "full").agg(
        F.count_if(both).alias("countries_analyzed"),
        pearson("restrictions_count", "avg_daily_cases", min_rows=2).alias("correlation"),
        F.avg(notices).alias("avg_restrictions_per_country"),
        F.coalesce(F.sum(notices), F.lit(0)).cast("long").alias("total_restrictions"),
        F.coalesce(F.sum(F.when(both, F.col("total_new_cases"))), F.lit(0)).cast("long").alias("total_new_cases"),
        (F.count("restrictions_count") > 0).alias("restrictions_data_available"),
        (F.count("total_new_cases") > 0).alias("cases_data_available"))


def restrictions_leaders(travel: DataFrame, who: DataFrame, start, end,
                         countries: Countries = None) -> DataFrame:
    """Top five countries by notices and top five by new cases."""
    rows = restrictions_by_country(travel, who, start, end, countries).select(
        "country", "restrictions_count", "total_new_cases")
    out = None
    for ranking, by in (("most_restrictions", "restrictions_count"),
                        ("highest_cases", "total_new_cases")):
        order = [F.col(by).desc(), F.col("country").asc()]
        top = rows.orderBy(*order).limit(5)
        top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
        top = top.select(F.lit(ranking).alias("ranking"), "position", "country",
                         "restrictions_count", "total_new_cases")
        out = top if out is None else out.unionByName(top)
    return out
