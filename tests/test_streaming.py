"""Streams resume from their checkpoints: late rows update earlier dates, nothing repeats."""

from __future__ import annotations

import datetime as dt
import os

from epiframe.plans import cases
from epiframe.schemas import ANNOTATION_SUBMISSIONS, ANNOTATIONS, CASE_SERIES
from epiframe.streaming import jobs

D = dt.date
TS = dt.datetime(2021, 2, 1)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_increments_stream_takes_late_corrections(spark, scratch):
    src = os.path.join(scratch, "src")
    first = [("Aland", "P1", D(2021, 1, 1), "Deaths", 10, TS),
             ("Aland", "P2", D(2021, 1, 1), "Deaths", 12, TS),
             ("Aland", None, D(2021, 1, 2), "Deaths", 20, TS),
             ("Aland", None, D(2021, 1, 4), "Deaths", 25, TS),
             ("Bora", None, D(2021, 1, 1), "confirmed", 5, TS)]
    # A late, higher copy of 2 January changes that day and the day after it.
    late = [("Aland", None, D(2021, 1, 2), "DEATHS", 30, TS + dt.timedelta(days=3)),
            ("Aland", None, D(2021, 1, 3), "Deaths", None, TS),
            ("Bora", None, D(2021, 1, 2), "Confirmed", 4, TS)]
    spark.createDataFrame(first, CASE_SERIES).write.parquet(f"{src}/case_series.parquet")
    paths = [os.path.join(scratch, p) for p in ("out", "state", "ckpt")]
    jobs.stream_case_increments(spark, src, *paths, buckets=4)
    spark.createDataFrame(late, CASE_SERIES).write.mode("append").parquet(
        f"{src}/case_series.parquet")
    got = jobs.stream_case_increments(spark, src, *paths, buckets=4)
    everything = spark.read.parquet(f"{src}/case_series.parquet")
    assert _sorted(got) == _sorted(cases.case_increments(everything))
    again = jobs.stream_case_increments(spark, src, *paths, buckets=4)
    assert _sorted(again) == _sorted(got)
    aland = {(r.date.day, r.increment) for r in got.collect() if r.country_region == "Aland"}
    assert aland == {(1, 0), (2, 18), (4, 0)}


def test_note_stream_appends_each_submission_once(spark, scratch):
    # Made-up notes; submission 2 is redelivered in the second file.
    src = os.path.join(scratch, "src")
    t = dt.datetime(2025, 3, 1, 9, 0, 0)
    first = [(1, None, "ann", "one", None, None, t), (2, "d", " bob ", "two", ["x"], t, t),
             (3, "d", "  ", "blank author", None, None, t)]
    second = [(2, "d", " bob ", "two", ["x"], t, t),
              (4, None, "cy", "late note", None, t - dt.timedelta(days=9), t)]
    spark.createDataFrame(first, ANNOTATION_SUBMISSIONS).write.parquet(
        f"{src}/annotation_submissions.parquet")
    log = os.path.join(scratch, "log")
    spark.createDataFrame([], ANNOTATIONS).write.parquet(log)
    args = (log, os.path.join(scratch, "accepted"), os.path.join(scratch, "ckpt"))
    jobs.stream_annotations(spark, src, *args)
    spark.createDataFrame(second, ANNOTATION_SUBMISSIONS).write.mode("append").parquet(
        f"{src}/annotation_submissions.parquet")
    out = jobs.stream_annotations(spark, src, *args)
    rows = {r.submission_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].created_at == t and rows[1].dashboard_id == "covid_dashboard"
    assert rows[2].author == "bob"
    assert spark.read.parquet(log).count() == 3


def test_row_count_stream_counts_every_row_once(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = [("Aland", None, D(2021, 1, 1), "Deaths", 1, TS)] * 3
    spark.createDataFrame(rows, CASE_SERIES).write.parquet(f"{src}/case_series.parquet")
    args = (os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    jobs.stream_row_counts(spark, src, *args, tables=["case_series"])
    spark.createDataFrame(rows[:2], CASE_SERIES).write.mode("append").parquet(
        f"{src}/case_series.parquet")
    jobs.stream_row_counts(spark, src, *args, tables=["case_series"])
    got = jobs.stream_row_counts(spark, src, *args, tables=["case_series"]).collect()
    assert [(r.source, r.available, r.row_count) for r in got] == [("case_series", True, 5)]
