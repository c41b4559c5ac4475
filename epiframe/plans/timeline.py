"""Daily timeline of ECDC figures with same-day vaccinations, and its key moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.aggregates import first_positive_date, peak
from epiframe.operators.filters import as_date, filter_date_range
from epiframe.operators.joins import align_by_day, beside
from epiframe.operators.requests import Countries, optional_names, restrict


def timeline(ecdc: DataFrame, vacc: DataFrame, countries: Countries = None, start=None,
             end=None, ordered: bool = True) -> DataFrame:
    """Every ECDC day in range with that day's vaccination figures.

    Changes are kept as reported (negative corrections stay), null changes
    become 0; repeated rows on either side stay, so a day with several
    vaccination rows gives one row each.  The join is on exact country and
    date, shuffled on both keys, so no single country lands in one task.
    """
    request = optional_names(ecdc.sparkSession, countries)
    e = restrict(filter_date_range(ecdc, "date", start, end), "country_region", request)
    v = restrict(filter_date_range(vacc, "date", start, end), "country_region", request)
    e = e.select(F.col("country_region").alias("country"), "date", "cases", "deaths",
                 F.coalesce("cases_since_prev_day", F.lit(0)).cast("long").alias("new_cases"),
                 F.coalesce("deaths_since_prev_day", F.lit(0)).cast("long").alias("new_deaths"))
    v = v.select(F.col("country_region").alias("country"), "date", "total_vaccinations",
                 "people_fully_vaccinated", "daily_vaccinations")
    out = align_by_day(e, v, ["country", "date"]).select(
        "country", "date", "cases", "deaths", "new_cases", "new_deaths", "total_vaccinations",
        "people_fully_vaccinated", "daily_vaccinations")
    return out.orderBy("date", "country") if ordered else out


def timeline_key_moments(ecdc: DataFrame, vacc: DataFrame, countries: Countries = None,
                         start=None, end=None) -> DataFrame:
    """Per country: first case, death and vaccination dates and daily peaks."""
    t = timeline(ecdc, vacc, countries, start, end, ordered=False)
    peak_cases, peak_cases_date = peak("new_cases", "date")
    peak_deaths, peak_deaths_date = peak("new_deaths", "date")
    return t.groupBy("country").agg(
        first_positive_date("cases", "date").alias("first_case_date"),
        peak_cases.alias("peak_daily_cases"),
        peak_cases_date.alias("peak_daily_cases_date"),
        first_positive_date("deaths", "date").alias("first_death_date"),
        peak_deaths.alias("peak_daily_deaths"),
        peak_deaths_date.alias("peak_daily_deaths_date"),
        first_positive_date("total_vaccinations", "date").alias("first_vaccination_date"))


def milestone_json(milestones: DataFrame) -> DataFrame:
    """One row holding every milestone as a JSON array ordered by date, then event.

    The milestone list is a small fixed parameter table, so collecting it
    into one array is bounded.
    """
    items = F.sort_array(F.collect_list(F.struct(
        F.col("date").alias("date"), F.col("event").alias("event"), F.col("type").alias("type"))))
    return milestones.agg(F.to_json(items, {"ignoreNullFields": "false"}).alias(
        "milestone_events"))


def timeline_summary(ecdc: DataFrame, vacc: DataFrame, milestones: DataFrame,
                     countries: Countries = None, start=None, end=None) -> DataFrame:
    """Size and completeness of a timeline request, with milestones echoed."""
    t = timeline(ecdc, vacc, countries, start, end, ordered=False)
    days = (as_date(end) - as_date(start)).days if start and end else None
    counts = t.agg(F.count_distinct("country").alias("countries_with_data"),
                   F.count("cases").alias("cases_data"),
                   F.count("deaths").alias("deaths_data"),
                   F.count("total_vaccinations").alias("vaccination_data"))
    out = beside(counts, milestone_json(milestones))
    return out.select(F.lit(days).cast("int").alias("total_days_analyzed"),
                      "countries_with_data", "cases_data", "deaths_data", "vaccination_data",
                      "milestone_events")

