"""Jobs over the per-source report slices, uncapped and over every date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.jobs.common import FIRST_DAY, LAST_DAY
from epiframe.plans import reports
from epiframe.sources.tables import Sources


def county_summary(spark: SparkSession, location: str) -> DataFrame:
    """Totals and mean death rate over every county snapshot."""
    return reports.county_summary(Sources(spark, location).rki_counties, FIRST_DAY, LAST_DAY,
                                  row_cap=None)


def top_counties(spark: SparkSession, location: str) -> DataFrame:
    """The ten county snapshots with the most cases."""
    return reports.top_counties(Sources(spark, location).rki_counties, FIRST_DAY, LAST_DAY,
                                top_n=10, row_cap=None)


def who_recent_reports(spark: SparkSession, location: str) -> DataFrame:
    """The 20 most recent WHO rows and the number of WHO rows."""
    return reports.who_recent_reports(Sources(spark, location).who_reports, FIRST_DAY,
                                      LAST_DAY, row_cap=None)


def who_country_summary(spark: SparkSession, location: str) -> DataFrame:
    """WHO totals of the first ten countries by name."""
    return reports.who_country_summary(Sources(spark, location).who_reports, FIRST_DAY,
                                       LAST_DAY, row_cap=None)


def who_transmission_counts(spark: SparkSession, location: str) -> DataFrame:
    """WHO rows per transmission class."""
    return reports.who_transmission_counts(Sources(spark, location).who_reports, FIRST_DAY,
                                           LAST_DAY, row_cap=None)


def recent_restrictions(spark: SparkSession, location: str) -> DataFrame:
    """The 15 newest travel notices and the number of notices."""
    return reports.recent_restrictions(Sources(spark, location).travel_restrictions,
                                       FIRST_DAY, LAST_DAY, row_cap=None)


def most_restricted_countries(spark: SparkSession, location: str) -> DataFrame:
    """The ten countries with most travel notices."""
    return reports.most_restricted_countries(Sources(spark, location).travel_restrictions,
                                             FIRST_DAY, LAST_DAY, row_cap=None)


def most_affected_airlines(spark: SparkSession, location: str) -> DataFrame:
    """The ten airlines with most travel notices, with notice totals."""
    return reports.most_affected_airlines(Sources(spark, location).travel_restrictions,
                                          FIRST_DAY, LAST_DAY, top_n=10, row_cap=None)


def ecdc_daily(spark: SparkSession, location: str) -> DataFrame:
    """The 50 most recent ECDC rows and the number of ECDC rows."""
    return reports.ecdc_daily(Sources(spark, location).ecdc_global, FIRST_DAY, LAST_DAY,
                              row_cap=None)


def ecdc_country_summary(spark: SparkSession, location: str) -> DataFrame:
    """ECDC totals and rates per 100,000 for every country."""
    return reports.ecdc_country_summary(Sources(spark, location).ecdc_global, FIRST_DAY,
                                        LAST_DAY, row_cap=None)


def vaccination_latest(spark: SparkSession, location: str) -> DataFrame:
    """Every country's newest vaccination row."""
    return reports.vaccination_latest(Sources(spark, location).vaccinations, row_cap=None)


def top_vaccinated(spark: SparkSession, location: str) -> DataFrame:
    """The 15 countries with the highest full-vaccination rate on their newest row."""
    return reports.top_vaccinated(Sources(spark, location).vaccinations, limit=15,
                                  row_cap=None)


def vaccine_usage(spark: SparkSession, location: str) -> DataFrame:
    """The ten most mentioned vaccine products over every vaccination row."""
    return reports.vaccine_usage(Sources(spark, location).vaccinations, row_cap=None)


def vaccination_progress(spark: SparkSession, location: str) -> DataFrame:
    """Row count, largest country total and countries with vaccination data."""
    return reports.vaccination_progress(Sources(spark, location).vaccinations, row_cap=None)
