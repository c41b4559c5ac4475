"""Jobs on the course of epidemics: case curves, travel notices beside them, counties, and corrected counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.plans import consensus, curves, history, notices
from epiframe.sources.tables import Sources


def figures_as_known(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every reported count with the time it held."""
    return history.figures_as_known(Sources(spark, location).case_series)


def notice_case_asof(spark: SparkSession, location: str) -> DataFrame:
    """All travel notices with the latest case figures by their day of publication."""
    s = Sources(spark, location)
    return notices.notice_case_asof(s.travel_restrictions, s.who_reports)


def restriction_spells(spark: SparkSession, location: str) -> DataFrame:
    """Periods of continued restrictions with new cases during and before them."""
    s = Sources(spark, location)
    return notices.restriction_spells(s.travel_restrictions, s.who_reports)


def notice_search(spark: SparkSession, location: str) -> DataFrame:
    """The twenty notices that fit "proof of vaccination" best."""
    return notices.notice_search(Sources(spark, location).travel_restrictions)


def county_incidence(spark: SparkSession, location: str) -> DataFrame:
    """Seven-day incidence of every German county and update."""
    return consensus.county_incidence(Sources(spark, location).rki_counties)


def reproduction_rate(spark: SparkSession, location: str) -> DataFrame:
    """Daily reproduction numbers of every country."""
    return curves.reproduction_rate(Sources(spark, location).case_series)


def wave_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Phases of growth and decline of every country."""
    return curves.wave_breaks(Sources(spark, location).case_series)


def lagged_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The countries whose case curves run ahead of each country's own."""
    return curves.lagged_neighbours(Sources(spark, location).case_series)
