"""Streaming jobs over the input tables; state and output live in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.session import location_key, work_dir
from epiframe.sources.annotations import start_log
from epiframe.sources.tables import Sources
from epiframe.streaming import jobs


def _dir(spark: SparkSession, location: str, name: str, *parts: str) -> str:
    return work_dir(spark, "streams", location_key(location), name, *parts)


def stream_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Running row counts of the six fact tables."""
    return jobs.stream_row_counts(spark, location,
                                  _dir(spark, location, "row_counts", "output"),
                                  _dir(spark, location, "row_counts", "checkpoint"))


def stream_case_increments(spark: SparkSession, location: str) -> DataFrame:
    """Current daily increments of every counter series, kept by a stream."""
    return jobs.stream_case_increments(
        spark, location, _dir(spark, location, "daily_increments", "output"),
        _dir(spark, location, "daily_increments", "maxima"),
        _dir(spark, location, "daily_increments", "checkpoint"))


def stream_annotations(spark: SparkSession, location: str) -> DataFrame:
    """Posted notes appended to a note log by a stream, exactly once."""
    log = _dir(spark, location, "posted_notes", "log")
    start_log(Sources(spark, location).annotations, log)
    return jobs.stream_annotations(spark, location, log,
                                   _dir(spark, location, "posted_notes", "accepted"),
                                   _dir(spark, location, "posted_notes", "checkpoint"))


def stream_latest_figures(spark: SparkSession, location: str) -> DataFrame:
    """A board of every country's newest figures from four sources, kept by a stream."""
    return jobs.stream_latest_figures(spark, location, _dir(spark, location, "latest_figures", "board"),
                                      _dir(spark, location, "latest_figures", "checkpoint"))


def silent_source_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Countries that stopped reporting to a source others still report to, kept by a stream."""
    return jobs.stream_silent_sources(spark, location, _dir(spark, location, "silent_sources", "alerts"),
                                      _dir(spark, location, "silent_sources", "checkpoint"))
