"""Every version of every reported count, with the time during which it was the known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import trim_ws
from epiframe.operators.series import deal_out, latest_per_key


def figures_as_known(case_series: DataFrame) -> DataFrame:
    """Versions of each place's count for a counter and date, from ``known_from`` until ``known_until``.

    To read totals as they stood at some moment, keep the rows with
    ``known_from <= moment`` whose ``known_until`` is later or null.  Of rows
    updated at the same time the largest count holds; a row that repeats the
    count known at its time makes no version.  A figure's few updates meet in
    one partition, which is sorted once.  Whole months of a place go there
    together: such neighbouring rows are alike and shrink more when shuffled,
    while the years of a place with many rows still spread out.
    """
    name = lambda c: F.upper(trim_ws(c))
    figure = ["country", "province", "case_type", "date"]
    updates = case_series.where("cases is not null").select(
        name("country_region").alias("country"), F.nullif(name("province_state"), F.lit("")).alias("province"),
        name("case_type").alias("case_type"), "date", F.trunc("date", "month").alias("_month"),
        F.col("last_updated_date").alias("known_from"), "cases")
    dealt = deal_out(updates, "country", "province", "case_type", "_month")
    latest = latest_per_key(dealt, [*figure, "_month", "known_from"], [F.desc("cases")])
    order = Window.partitionBy(*figure, "_month").orderBy("known_from")
    changes = latest.withColumn("_before", F.lag("cases").over(order)).where("_before is null or _before <> cases")
    return changes.select(
        *figure, F.row_number().over(order).alias("version"), "cases", "known_from",
        F.lead("known_from").over(order).alias("known_until"), (F.col("cases") - F.lag("cases").over(order)).alias("revision"))
