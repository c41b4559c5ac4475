"""Jobs composed of many analyses: the forecast, the full report and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.jobs.common import FIRST_DAY, LAST_DAY, YEAR, all_countries
from epiframe.plans import cases, forecast, report
from epiframe.session import location_key, work_dir
from epiframe.sources.tables import Sources


def _written(df: DataFrame, location: str, name: str) -> DataFrame:
    """``df`` as a table of its own, for plans that read it many times."""
    path = work_dir(df.sparkSession, name, location_key(location))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def predict_infections(spark: SparkSession, location: str) -> DataFrame:
    """Seven-day forecasts of cumulative confirmed cases for every series."""
    return forecast.predict_infections(Sources(spark, location).case_series, None, 7)


def forecast_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Seven-day forecasts of every series' own last week, beside what was reported."""
    return forecast.forecast_backtest(Sources(spark, location).case_series)


def comprehensive_report(spark: SparkSession, location: str) -> DataFrame:
    """Every report section for every country, over whole slices.

    The requested list holds every country the sources name, so the county
    sections are included when the data names Germany.  The list and each
    source's grouped figures are written once, for the sections that share them.
    """
    s = Sources(spark, location)
    request = all_countries((s.case_series, "country_region"), (s.ecdc_global, "country_region"),
                            (s.who_reports, "country"), (s.vaccinations, "country_region"),
                            (s.travel_restrictions, "country"))
    request = _written(request, location, "requests")
    caps = {k: None for k in ("county", "who", "travel", "ecdc", "vaccination")}
    return report.comprehensive_report(s.case_series, s.who_reports, s.travel_restrictions,
                                       s.ecdc_global, s.vaccinations, s.rki_counties, request,
                                       FIRST_DAY, LAST_DAY, caps,
                                       keep=lambda df, name: _written(df, location, f"report-{name}"))


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard for the ``all`` group over the whole period.

    All sections work on day maxima, which are taken from the case series in
    one pass.
    """
    s = Sources(spark, location)
    group = cases.group_request(s.country_groups, "all")
    series = _written(cases.day_maxima(s.case_series, group), location, "dashboard")
    return report.dashboard_refresh(s.country_groups, series, s.country_stats, "all",
                                    YEAR, FIRST_DAY, LAST_DAY)
