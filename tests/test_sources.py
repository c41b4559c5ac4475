"""Loads, upserts, the note log and the JSON sink, each on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from epiframe.schemas import ANNOTATIONS, ANNOTATION_SUBMISSIONS, COUNTRY_STAT_UPDATES, COUNTRY_STATS, VACCINATIONS
from epiframe.sources import annotations, documents, export, loaders


def test_load_quarantines_rows_without_keys_and_reruns_idempotently(spark, scratch):
    src = os.path.join(scratch, "in")
    rows = [("Aland", dt.date(2021, 1, 1)) + (1,) * 4 + (float("nan"), 1.0, float("inf"), 2.0, "V"),
            (None, dt.date(2021, 1, 1)) + (1,) * 4 + (1.0,) * 4 + ("V",),
            ("Aland", None) + (1,) * 4 + (1.0,) * 4 + ("V",),
            ("Aland", dt.date(2021, 1, 1)) + (1,) * 4 + (float("nan"), 1.0, float("inf"), 2.0, "V")]
    spark.createDataFrame(rows, VACCINATIONS).write.parquet(f"{src}/vaccinations.parquet")
    target = os.path.join(scratch, "out")
    for _ in range(2):
        res = loaders.load_table(spark, "vaccinations", src, target)
        assert res.table.count() == 2
        assert res.quarantine.count() == 2
    t = res.table.first()
    assert t.total_vaccinations_per_hundred is None and t.people_fully_vaccinated_per_hundred is None
    reasons = sorted(r.reason for r in res.quarantine.collect())
    assert reasons == ["missing country_region", "missing date"]


def test_upsert_counts_and_is_idempotent(spark):
    ts = dt.datetime(2024, 1, 1)
    current = spark.createDataFrame([("A", 1.0, 10, ts), ("B", 2.0, 20, ts), ("D", 4.0, 40, ts)],
                                    COUNTRY_STATS)
    updates = spark.createDataFrame([(1, "A", 1.0, 10, ts), (2, "B", 3.0, 20, ts),
                                     (2, "B", 3.0, 20, ts), (3, "C", 4.0, 40, ts),
                                     (4, "A ", 9.0, 90, ts)], COUNTRY_STAT_UPDATES)
    merged = documents.upsert_country_stats(current, updates)
    got = {r.country: r.action for r in merged.collect()}
    assert got == {"A": "matched", "B": "modified", "C": "inserted", "D": "untouched",
                   "A ": "inserted"}
    c = documents.update_counts(current, updates).first()
    assert (c.matched, c.modified, c.inserted) == (2, 1, 2)
    again = documents.upsert_country_stats(merged.drop("action"), updates)
    assert {r.action for r in again.collect()} <= {"matched", "untouched"}


def test_snapshot_never_overwrites_its_source(spark, scratch):
    ts = dt.datetime(2024, 1, 1)
    merged = documents.upsert_country_stats(
        spark.createDataFrame([("A", 1.0, 10, ts)], COUNTRY_STATS),
        spark.createDataFrame([], COUNTRY_STAT_UPDATES))
    with pytest.raises(ValueError):
        documents.write_snapshot(merged, f"{scratch}/s", source=f"{scratch}/s/")


def test_append_annotations_rejects_blanks_and_appends_once(spark, scratch):
    # Made-up notes; the blank and whitespace-only ones must be rejected.
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    subs = spark.createDataFrame([
        (1, None, " ann ", "  first note\n", ["x"], None, t),
        (1, None, " ann ", "  first note\n", ["x"], None, t),
        (2, "other", "bob", "\t　 ", None, t, t),
        (3, "other", None, "text", None, t, t),
        (4, "covid_dashboard", "cy", "fine", None, t - dt.timedelta(days=3), t)],
        ANNOTATION_SUBMISSIONS)
    log_path = f"{scratch}/log"
    spark.createDataFrame([], ANNOTATIONS).write.parquet(log_path)
    now = dt.datetime(2025, 2, 1)
    accepted = annotations.accept_submissions(subs, now)
    rows = {r.submission_id: r for r in accepted.collect()}
    assert sorted(rows) == [1, 4]
    assert (rows[1].author, rows[1].text, rows[1].dashboard_id) == ("ann", "first note",
                                                                  "covid_dashboard")
    assert rows[1].created_at == now and len(rows[1].id) == 24
    for _ in range(2):
        log = spark.read.schema(ANNOTATIONS).parquet(log_path)
        annotations.append_new(accepted, log, log_path)
    assert spark.read.parquet(log_path).count() == 2


def test_list_annotations_orders_and_limits(spark):
    t = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame([("b", "d", "u", "x", None, t), ("a", "d", "u", "y", None, t),
                                 ("c", "d", "u", "z", None, t - dt.timedelta(hours=1)),
                                 ("e", "other", "u", "w", None, t)], ANNOTATIONS)
    out = annotations.list_annotations(log, "d", 2).collect()
    assert [(r.position, r.id) for r in out] == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        annotations.list_annotations(log, "d", 0)


def test_json_export_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [("A", dt.date(2021, 1, 2), float("nan"), [1.0, float("inf")], {"k": -float("inf")},
          (float("nan"), 2.0))],
        "c string, d date, x double, xs array<double>, m map<string,double>, "
        "s struct<a: double, b: double>")
    out = export.export_json(df, f"{scratch}/json")
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert lines == [{"c": "A", "d": "2021-01-02", "x": None, "xs": [1.0, None],
                      "m": {"k": None}, "s": {"a": None, "b": 2.0}}]
