"""Jobs over the cumulative case series and the country documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.jobs.common import FIRST_DAY, LAST_DAY, YEAR, all_countries
from epiframe.plans import cases
from epiframe.sources.tables import Sources


def case_increments(spark: SparkSession, location: str) -> DataFrame:
    """Daily increments of every counter series in the table."""
    return cases.case_increments(Sources(spark, location).case_series)


def daily_deaths(spark: SparkSession, location: str) -> DataFrame:
    """Daily new deaths in ``YEAR`` for every country the case series names."""
    s = Sources(spark, location)
    return cases.daily_deaths(s.case_series, all_countries((s.case_series, "country_region")), YEAR)


def daily_deaths_totals(spark: SparkSession, location: str) -> DataFrame:
    """Reported days and total new deaths in ``YEAR`` for every named country."""
    s = Sources(spark, location)
    return cases.daily_deaths_totals(
        s.case_series, all_countries((s.case_series, "country_region")), YEAR)


def period_summary(spark: SparkSession, location: str) -> DataFrame:
    """New deaths over the whole reporting period for every named country."""
    s = Sources(spark, location)
    return cases.period_summary(s.case_series, all_countries((s.case_series, "country_region")),
                                FIRST_DAY, LAST_DAY, "deaths")


def mortality_base(spark: SparkSession, location: str) -> DataFrame:
    """Yearly deaths per 100,000 beside GDP per head for ``YEAR``."""
    s = Sources(spark, location)
    return cases.mortality_base(s.case_series, s.country_stats, YEAR)


def mortality_by_country(spark: SparkSession, location: str) -> DataFrame:
    """The ten countries with the highest death rate in ``YEAR``."""
    s = Sources(spark, location)
    return cases.mortality_by_country(s.case_series, s.country_stats, YEAR)


def mortality_vs_gdp(spark: SparkSession, location: str) -> DataFrame:
    """Correlation and slope of death rate on GDP per head across all countries."""
    s = Sources(spark, location)
    return cases.mortality_vs_gdp(s.case_series, s.country_stats, YEAR)


def infection_rate(spark: SparkSession, location: str) -> DataFrame:
    """Confirmed cases per 100,000 over the whole period for every named country."""
    s = Sources(spark, location)
    return cases.infection_rate(s.case_series, s.country_stats,
                                all_countries((s.case_series, "country_region")),
                                YEAR, FIRST_DAY, LAST_DAY)


def mortality_by_gdp_band(spark: SparkSession, location: str) -> DataFrame:
    """Mean death rate of every country in three GDP-per-head bands."""
    s = Sources(spark, location)
    return cases.mortality_by_gdp_band(s.case_series, s.country_stats, YEAR,
                                       all_countries((s.case_series, "country_region")))


def group_period_summary(spark: SparkSession, location: str) -> DataFrame:
    """New deaths over the whole period for every country of the ``all`` group."""
    s = Sources(spark, location)
    return cases.group_period_summary(s.country_groups, s.case_series, "all",
                                      FIRST_DAY, LAST_DAY, "deaths")


def group_mortality(spark: SparkSession, location: str) -> DataFrame:
    """Death rates in ``YEAR`` for the countries of the ``all`` group."""
    s = Sources(spark, location)
    return cases.group_mortality(s.country_groups, s.case_series, s.country_stats, "all", YEAR)


def national_case_totals(spark: SparkSession, location: str) -> DataFrame:
    """National running totals of every counter, late corrections applied."""
    return cases.national_case_totals(Sources(spark, location).case_series)
