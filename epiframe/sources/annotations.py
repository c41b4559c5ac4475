"""The note log: validating and appending posted notes, and reading a dashboard's notes.

A posted note gets an id derived from its submission id, so the same
submission always gets the same id.  Appending writes only notes whose id
is not yet in the log (a left-anti join on the id), which makes a rerun,
a redelivered submission or a replayed stream batch append nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import ntz_literal, relative_age, trim_ws
from epiframe.operators.ranking import check_range
from epiframe.schemas import ANNOTATIONS
from epiframe.session import path_exists

DEFAULT_DASHBOARD = "covid_dashboard"
LOG_COLUMNS = ["id", "dashboard_id", "author", "text", "tags", "created_at"]
ACCEPTED_COLUMNS = ["submission_id", *LOG_COLUMNS]


def note_id(submission_id: Column) -> Column:
    """A 24-digit hex id, stable for a submission: the head of its SHA-256."""
    return F.substring(F.sha2(F.concat(F.lit("annotation-submission:"),
                                       submission_id.cast("string")), 256), 1, 24)


def validate_submissions(submissions: DataFrame, created_default: Column) -> DataFrame:
    """Accepted notes, one per submission id, trimmed and with defaults filled.

    Author and text must be non-empty after trimming white space (Unicode
    spaces included); a missing dashboard becomes ``covid_dashboard`` and a
    missing ``created_at`` becomes ``created_default``.
    """
    s = submissions.dropDuplicates(["submission_id"])
    s = s.withColumn("author", trim_ws("author")).withColumn("text", trim_ws("text"))
    s = s.filter(F.col("submission_id").isNotNull()
                 & (F.coalesce(F.length("author"), F.lit(0)) > 0)
                 & (F.coalesce(F.length("text"), F.lit(0)) > 0))
    return s.select(
        "submission_id",
        note_id(F.col("submission_id")).alias("id"),
        F.coalesce("dashboard_id", F.lit(DEFAULT_DASHBOARD)).alias("dashboard_id"),
        "author", "text", "tags",
        F.coalesce(F.col("created_at").cast("timestamp_ntz"), created_default).alias("created_at"))


def accept_submissions(submissions: DataFrame, now) -> DataFrame:
    """Validate posted notes; a missing ``created_at`` becomes ``now``."""
    return validate_submissions(submissions, ntz_literal(now))


def start_log(notes: DataFrame, log_path: str) -> None:
    """Make sure the log at ``log_path`` holds every earlier note.

    Notes are added by id, so a start that was interrupted is completed by the
    next one and a finished start changes nothing.
    """
    spark = notes.sparkSession
    if path_exists(spark, log_path):
        log = spark.read.schema(ANNOTATIONS).parquet(log_path)
        notes = notes.join(log.select("id"), "id", "left_anti")
    notes.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)


def append_new(notes: DataFrame, log: DataFrame, log_path: str) -> DataFrame:
    """Append to the log at ``log_path`` the notes whose id it does not hold yet.

    ``log`` is the current log as read from ``log_path``; only new ids are
    written, in append mode, so the operation is idempotent.
    """
    fresh = notes.join(log.select("id"), "id", "left_anti").select(*LOG_COLUMNS)
    fresh.write.mode("append").parquet(log_path)
    return fresh


def list_annotations(log: DataFrame, dashboard_id: str = DEFAULT_DASHBOARD,
                     limit: int = 100) -> DataFrame:
    """One dashboard's notes, newest first (ties by id), numbered from 1."""
    limit = check_range("limit", limit, 1, 1000)
    order = [F.col("created_at").desc(), F.col("id").asc()]
    rows = log.filter(F.col("dashboard_id") == dashboard_id)
    top = rows.orderBy(*order).limit(limit)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return top.select("position", *LOG_COLUMNS)


def annotation_feed(log: DataFrame, now, dashboard_id: str = DEFAULT_DASHBOARD,
                    limit: int = 100) -> DataFrame:
    """``list_annotations`` with a human-readable age of each note at ``now``."""
    rows = list_annotations(log, dashboard_id, limit)
    return rows.select("position", "id", "author", "text", "created_at",
                       relative_age("created_at", now).alias("age"))
