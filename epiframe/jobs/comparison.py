"""Jobs comparing the five sources for every country any of them names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.jobs.common import FIRST_DAY, LAST_DAY
from epiframe.plans import comparison
from epiframe.sources.tables import Sources


def _args(spark: SparkSession, location: str):
    s = Sources(spark, location)
    return (s.case_series, s.ecdc_global, s.who_reports, s.vaccinations,
            s.travel_restrictions, None, FIRST_DAY, LAST_DAY)


def source_comparison_detail(spark: SparkSession, location: str) -> DataFrame:
    """Aggregates from all five sources for every named country."""
    return comparison.source_comparison_detail(*_args(spark, location))


def source_comparison_summary(spark: SparkSession, location: str) -> DataFrame:
    """Headline figures from all five sources for every named country."""
    return comparison.source_comparison_summary(*_args(spark, location))


def source_availability(spark: SparkSession, location: str) -> DataFrame:
    """Named countries covered by each source."""
    return comparison.source_availability(*_args(spark, location))


def source_quality(spark: SparkSession, location: str) -> DataFrame:
    """Coverage, rating and advice per source over every named country."""
    return comparison.source_quality(*_args(spark, location))


def overall_quality(spark: SparkSession, location: str) -> DataFrame:
    """Average coverage of the five sources over every named country."""
    return comparison.overall_quality(*_args(spark, location))


def cross_validation(spark: SparkSession, location: str) -> DataFrame:
    """Agreement of the sources on every named country's case total."""
    return comparison.cross_validation(*_args(spark, location), metric="cases")


def source_discrepancies(spark: SparkSession, location: str) -> DataFrame:
    """Countries whose sources disagree strongly on the case total."""
    return comparison.source_discrepancies(*_args(spark, location), metric="cases")


def source_reliability(spark: SparkSession, location: str) -> DataFrame:
    """Each source's mean distance from consensus on case totals."""
    return comparison.source_reliability(*_args(spark, location), metric="cases")
