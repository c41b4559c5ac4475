"""Jobs relating vaccinations, travel notices and ECDC figures across every country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.jobs.common import FIRST_DAY, LAST_DAY
from epiframe.plans import correlation, interventions
from epiframe.plans import timeline as timeline_plan
from epiframe.sources.tables import Sources


def vaccination_mortality_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Highest vaccination rate beside deaths per 100,000, every country."""
    s = Sources(spark, location)
    return interventions.vaccination_mortality_by_country(
        s.vaccinations, s.ecdc_global, None, FIRST_DAY, LAST_DAY)


def vaccination_vs_mortality(spark: SparkSession, location: str) -> DataFrame:
    """Correlation of death rate with vaccination rate across countries."""
    s = Sources(spark, location)
    return interventions.vaccination_vs_mortality(s.vaccinations, s.ecdc_global, None,
                                                  FIRST_DAY, LAST_DAY)


def restrictions_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Notice counts beside WHO new-case totals, every country."""
    s = Sources(spark, location)
    return interventions.restrictions_by_country(s.travel_restrictions, s.who_reports,
                                                 FIRST_DAY, LAST_DAY)


def restrictions_impact(spark: SparkSession, location: str) -> DataFrame:
    """Correlation of notice counts with daily cases across countries."""
    s = Sources(spark, location)
    return interventions.restrictions_impact(s.travel_restrictions, s.who_reports,
                                             FIRST_DAY, LAST_DAY)


def restrictions_leaders(spark: SparkSession, location: str) -> DataFrame:
    """Top five countries by notices and by new cases."""
    s = Sources(spark, location)
    return interventions.restrictions_leaders(s.travel_restrictions, s.who_reports,
                                              FIRST_DAY, LAST_DAY)


def timeline(spark: SparkSession, location: str) -> DataFrame:
    """Every ECDC day with same-day vaccination figures."""
    s = Sources(spark, location)
    return timeline_plan.timeline(s.ecdc_global, s.vaccinations, None, FIRST_DAY, LAST_DAY)


def timeline_key_moments(spark: SparkSession, location: str) -> DataFrame:
    """First dates and daily peaks per country."""
    s = Sources(spark, location)
    return timeline_plan.timeline_key_moments(s.ecdc_global, s.vaccinations, None,
                                              FIRST_DAY, LAST_DAY)


def timeline_summary(spark: SparkSession, location: str) -> DataFrame:
    """Size and completeness from the first reported day to the last, with milestones."""
    s = Sources(spark, location)
    first, last = s.ecdc_global.agg(F.min("date"), F.max("date")).first()
    return timeline_plan.timeline_summary(s.ecdc_global, s.vaccinations, s.milestones, None,
                                          first or FIRST_DAY, last or FIRST_DAY)


def country_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Eleven metrics per ECDC country."""
    s = Sources(spark, location)
    return correlation.country_metrics(s.ecdc_global, s.vaccinations, s.travel_restrictions,
                                       None, FIRST_DAY, LAST_DAY)


def metric_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Correlation matrix of the eleven country metrics."""
    s = Sources(spark, location)
    return correlation.metric_correlations(s.ecdc_global, s.vaccinations,
                                           s.travel_restrictions, None, FIRST_DAY, LAST_DAY)


def strong_correlations(spark: SparkSession, location: str) -> DataFrame:
    """The strongest metric pairs with an interpretation."""
    s = Sources(spark, location)
    return correlation.strong_correlations(s.ecdc_global, s.vaccinations,
                                           s.travel_restrictions, None, FIRST_DAY, LAST_DAY)


def metric_summary(spark: SparkSession, location: str) -> DataFrame:
    """Descriptive statistics of the eleven country metrics."""
    s = Sources(spark, location)
    return correlation.metric_summary(s.ecdc_global, s.vaccinations, s.travel_restrictions,
                                      None, FIRST_DAY, LAST_DAY)
