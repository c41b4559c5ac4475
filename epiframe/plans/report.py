"""Multi-section reports: each section's rows as JSON records in one long table.

A report is the union of its sections, each row ``(source, section,
position, record)`` with ``record`` the row's JSON.  Sections are built by
the analyses themselves, so the report adds no work of its own beyond the
``to_json`` of each row.  Sections over one source share a table of grouped
figures, which a caller may have written once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.requests import Countries, requested_names
from epiframe.plans import cases, reports
from epiframe.plans.forecast import predict_infections
from epiframe.sources.export import clean_for_json

REPORT_SCHEMA = "source string, section string, position int, record string"


def as_section(df: DataFrame, source: str, section: str | Column, order: list | None = None) -> DataFrame:
    """Rows of ``df`` as report records; ``position`` follows ``order`` or a given column.

    Give ``order`` only for sections of a few rows: one task counts them.  A
    section with a row per country has no positions.
    """
    clean = clean_for_json(df)
    record = F.to_json(F.struct(*[F.col(c) for c in clean.columns]),
                       {"ignoreNullFields": "false"})
    if "position" in df.columns:
        pos = F.col("position").cast("int")
    elif "rank" in df.columns:
        pos = F.col("rank").cast("int")
    else:
        pos = F.row_number().over(Window.orderBy(*order)) if order else F.lit(None).cast("int")
    return clean.select(F.lit(source).alias("source"), (F.lit(section) if isinstance(section, str) else section).alias("section"),
                        pos.alias("position"), record.alias("record"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def comprehensive_report(case_series: DataFrame, who: DataFrame, travel: DataFrame,
                         ecdc: DataFrame, vacc: DataFrame, rki: DataFrame,
                         countries: Countries, start, end,
                         row_caps: dict[str, int | None] | None = None,
                         germany_requested: bool | None = None,
                         keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Case totals per requested country and every source's summary sections.

    County sections are added when Germany is among the requested names
    (ignoring case), unless ``germany_requested`` forces the choice.  ``row_caps`` overrides each report slice's cap
    (keys ``county``, ``who``, ``travel``, ``ecdc``, ``vaccination``);
    ``None`` keeps whole slices.

    ``keep(df, name)`` gets the grouped figures of each source, which several
    sections read.  If it writes them and returns the stored table, every source
    is read at most twice: for its figures and for its first rows.
    """
    caps = {"county": 100, "who": 100, "travel": 100, "ecdc": 200, "vaccination": 300}
    caps.update(row_caps or {})
    request = requested_names(case_series.sparkSession, countries)
    totals = cases.period_summaries(case_series, request, start, end, ["confirmed", "deaths"])
    reported = keep(reports.who_groups(reports.who_slice(who, start, end, caps["who"])[0]), "who")
    notices = keep(reports.travel_groups(reports.travel_slice(travel, start, end, caps["travel"])[0]), "travel")
    daily = keep(reports.ecdc_groups(reports.ecdc_slice(ecdc, start, end, request, caps["ecdc"])[0]), "ecdc")
    doses = keep(reports.vaccination_groups(
        reports.vaccination_slice(vacc, request, start, end, caps["vaccination"])[0]), "vaccination")
    parts = [
        as_section(totals, "jhu", F.when(F.col("case_type") == "deaths", "death_totals").otherwise("confirmed_totals")),
        as_section(reports.who_recent_reports(who, start, end, caps["who"], reported), "who", "recent_reports"),
        as_section(reports.who_countries_of(reported), "who", "country_summary", [F.col("country")]),
        as_section(reports.who_classes_of(reported), "who", "transmission_counts",
                   [F.col("reports").desc(), F.col("transmission_classification")]),
        as_section(reports.recent_restrictions(travel, start, end, caps["travel"], notices),
                   "travel", "recent_restrictions"),
        as_section(reports.restricted_countries_of(notices), "travel", "most_restricted_countries",
                   [F.col("restrictions_count").desc(), F.col("country")]),
        as_section(reports.affected_airlines_of(notices), "travel", "most_affected_airlines",
                   [F.col("restrictions_count").desc(), F.col("airline")]),
        as_section(reports.ecdc_daily(ecdc, start, end, request, caps["ecdc"], daily), "ecdc", "daily"),
        as_section(reports.ecdc_countries_of(daily), "ecdc", "country_summary"),
        as_section(reports.vaccination_latest_of(doses), "vaccination", "latest"),
        as_section(reports.top_vaccinated_of(doses), "vaccination", "top_vaccinated"),
        as_section(reports.vaccine_usage_of(doses), "vaccination", "vaccine_usage",
                   [F.col("mentions").desc(), F.col("vaccine")]),
        as_section(reports.vaccination_progress_of(doses), "vaccination", "progress"),
    ]
    county = [
        as_section(reports.county_summary(rki, start, end, caps["county"]),
                   "rki", "county_summary"),
        as_section(reports.top_counties(rki, start, end, 10, caps["county"]),
                   "rki", "top_counties"),
    ]
    if germany_requested is None:
        # Decided inside the plan: the county rows survive a semi-join with
        # the request's Germany row, so no action runs on the driver.
        germany = (request.filter(F.col("name_key") == "GERMANY")
                          .select(F.lit(1).alias("_one")).limit(1))
        county = [c.withColumn("_one", F.lit(1)).join(germany, "_one", "left_semi").drop("_one")
                  for c in county]
        parts += county
    elif germany_requested:
        parts += county
    return _union(parts)


def dashboard_refresh(country_groups: DataFrame, case_series: DataFrame,
                      country_stats: DataFrame, group_name: str, year: int, start, end,
                      case_type: str = "deaths", days_ahead: int = 7) -> DataFrame:
    """Everything the dashboard shows for a named group, as report sections.

    Mortality and GDP per country, the GDP bands, infection rates, period
    totals and a forecast for every country of the group, computed in one
    plan from the group's request frame.
    """
    request = cases.group_request(country_groups, group_name)
    request = requested_names(case_series.sparkSession, request)
    parts = [
        as_section(cases.mortality_by_country(case_series, country_stats, year, request),
                   "dashboard", "mortality"),
        as_section(cases.mortality_vs_gdp(case_series, country_stats, year, request),
                   "dashboard", "mortality_vs_gdp"),
        as_section(cases.mortality_by_gdp_band(case_series, country_stats, year, request),
                   "dashboard", "gdp_bands", [F.col("band_order")]),
        as_section(cases.infection_rate(case_series, country_stats, request, year, start, end),
                   "dashboard", "infection_rate"),
        as_section(cases.period_summary(case_series, request, start, end, case_type),
                   "dashboard", "period_totals"),
        as_section(predict_infections(case_series, request, days_ahead),
                   "dashboard", "forecast"),
    ]
    return _union(parts)
