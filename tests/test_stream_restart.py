"""A note stream that was stopped during its first write resumes without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

from epiframe.plans.cases import case_increments
from epiframe.schemas import ANNOTATIONS, TABLES
from epiframe.streaming.jobs import stream_annotations, stream_case_increments, stream_row_counts


def forget_last_commit(state: str) -> None:
    """Leave a stream's checkpoint as if its last batch had been interrupted at its very end."""
    last = max((f for f in os.listdir(f"{state}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{state}/commits/{name}")


def test_increments_after_many_small_batches(spark, tmp_path):
    noon, place = dt.datetime(2024, 1, 1, 12), f"{tmp_path}/in"
    table = f"{place}/case_series.parquet"
    paths = [f"{tmp_path}/{p}" for p in ("out", "maxima", "state")]
    for i in range(7):
        # Each file brings a new day, and a correction of the day before it.
        rows = [(c, None, dt.date(2021, 1, 1 + d), "Deaths", 10 * d + i, noon) for c in "ABC" for d in (i, max(i - 1, 0))]
        spark.createDataFrame(rows, TABLES["case_series"]).coalesce(1).write.mode("append").parquet(table)
        if i in (3, 6):
            got = stream_case_increments(spark, place, *paths, buckets=2, max_files_per_trigger=1)
    want = sorted(map(tuple, case_increments(spark.read.parquet(table)).collect()))
    assert sorted(map(tuple, got.collect())) == want
    copies = spark.read.parquet(paths[1])
    assert copies.inputFiles() and len(copies.inputFiles()) <= 2 * 2
    forget_last_commit(paths[2])
    assert sorted(map(tuple, stream_case_increments(spark, place, *paths, buckets=2).collect())) == want


def test_notes_of_a_repeated_batch(spark, tmp_path):
    # Made-up notes; number 1 is delivered again in the second file.
    noon, place = dt.datetime(2024, 1, 1, 12), f"{tmp_path}/in"
    spark.createDataFrame([], ANNOTATIONS).write.parquet(f"{tmp_path}/log")
    paths = [f"{tmp_path}/{p}" for p in ("log", "accepted", "state")]
    for ids in ([0, 1], [1, 2]):
        spark.createDataFrame([(i, None, "a", f"text {i}", None, None, noon) for i in ids], TABLES["annotation_submissions"]).coalesce(
            1).write.mode("append").parquet(f"{place}/annotation_submissions.parquet")
        stream_annotations(spark, place, *paths)
    forget_last_commit(paths[2])
    got = stream_annotations(spark, place, *paths)
    assert sorted(r.submission_id for r in got.collect()) == [0, 1, 2]
    assert sorted(r.text for r in spark.read.parquet(paths[0]).collect()) == ["text 0", "text 1", "text 2"]


def test_a_stop_in_the_first_write(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    place = f"{tmp_path}/in"
    spark.createDataFrame([(i, None, "a", f"text {i}", None, None, noon) for i in range(4)],
                          TABLES["annotation_submissions"]).coalesce(1).write.parquet(f"{place}/annotation_submissions.parquet")
    spark.createDataFrame([], ANNOTATIONS).write.parquet(f"{tmp_path}/log")
    os.makedirs(f"{tmp_path}/accepted/_temporary/0")
    for _ in range(2):
        got = stream_annotations(spark, place, f"{tmp_path}/log", f"{tmp_path}/accepted", f"{tmp_path}/state")
        assert sorted(r.submission_id for r in got.collect()) == [0, 1, 2, 3]
        assert spark.read.parquet(f"{tmp_path}/log").count() == 4


def test_an_empty_table_has_a_count(spark, tmp_path):
    noon = dt.datetime(2024, 1, 1, 12)
    spark.createDataFrame([("A", None, dt.date(2021, 1, 1), "Deaths", 1, noon)],
                          TABLES["case_series"]).coalesce(1).write.parquet(f"{tmp_path}/in/case_series.parquet")
    spark.createDataFrame([], TABLES["who_reports"]).write.parquet(f"{tmp_path}/in/who_reports.parquet")
    got = stream_row_counts(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state", ["case_series", "who_reports"])
    assert sorted((r.source, r.row_count) for r in got.collect()) == [("case_series", 1), ("who_reports", 0)]
