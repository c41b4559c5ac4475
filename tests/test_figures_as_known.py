"""Versions of counts on rows worked out by hand, and how their rows are dealt out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiframe.plans.history import figures_as_known
from epiframe.schemas import CASE_SERIES

NOON = dt.datetime(2024, 1, 1, 12)


def test_months_of_a_place_stay_together(spark, tmp_path):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(731)]
    spark.createDataFrame([("A", "P", d, "Deaths", 5, NOON) for d in days], CASE_SERIES).write.parquet(f"{tmp_path}/cases")
    got = figures_as_known(spark.read.parquet(f"{tmp_path}/cases")).select("date", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.date for r in got) == days
    months = {(r.date.year, r.date.month, r.part) for r in got}
    assert len(months) == 24
    assert len({part for *_, part in months}) > 1


def test_versions_of_odd_rows(spark):
    day, hours = dt.date(2021, 1, 31), [NOON + dt.timedelta(hours=h) for h in range(3)]
    rows = [("a ", " ", day, "deaths", 5, hours[0]), ("A", None, day, "Deaths", 5, hours[1]), ("A", None, day, "Deaths", 4, hours[2]),
            ("A", "P", None, "Deaths", 1, hours[0]), ("A", "P", None, "Deaths", 2, hours[1]), (None, "P", day, None, 3, hours[0]),
            ("A", "P", day, "Deaths", None, hours[0]), ("A", "P", day, "Deaths", 7, None), ("A", "P", day, "Deaths", 8, hours[0]),
            ("A", "P", day, "Deaths", 6, hours[0])]
    got = figures_as_known(spark.createDataFrame(rows + rows, CASE_SERIES)).collect()
    assert len(got) == 7
    assert {tuple(r) for r in got} == {
        ("A", None, "DEATHS", day, 1, 5, hours[0], hours[2], None), ("A", None, "DEATHS", day, 2, 4, hours[2], None, -1),
        ("A", "P", "DEATHS", None, 1, 1, hours[0], hours[1], None), ("A", "P", "DEATHS", None, 2, 2, hours[1], None, 1),
        (None, "P", None, day, 1, 3, hours[0], None, None),
        ("A", "P", "DEATHS", day, 1, 7, None, hours[0], None), ("A", "P", "DEATHS", day, 2, 8, hours[0], None, 1)}
