"""Days on which a source's running totals contradict themselves, fall or skip dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.series import deal_out


def _measures(df: DataFrame, table: str, country: str, columns: Mapping[str, str]) -> DataFrame:
    """One row per stored row and measure of a table that keeps each total in its own column."""
    return df.select(
        F.lit(table).alias("table_name"), F.col(country).alias("country"),
        F.lit(None).cast("string").alias("province_state"), "date",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("value"))
                           for m, c in columns.items()])))


def series_anomalies(case_series: DataFrame, ecdc: DataFrame, who: DataFrame) -> DataFrame:
    """One row per series, date and issue: ``conflict``, ``fall`` or ``gap``.

    A series is one measure of one exact stored place in one table.  A date
    conflicts if its rows hold different values; its largest value is then
    compared with the nearest earlier date that has one.  Active cases are not
    a running total and are left out.  A series' rows are sorted once, for its
    dates and for their comparison.
    """
    counters = case_series.select(
        F.lit("case_series").alias("table_name"), F.col("country_region").alias("country"),
        "province_state", "date", F.upper("case_type").alias("measure"),
        F.col("cases").alias("value")).filter(F.col("measure") != "ACTIVE")
    rows = counters.unionByName(_measures(ecdc, "ecdc_global", "country_region", {"cases": "cases", "deaths": "deaths"})
                                ).unionByName(_measures(who, "who_reports", "country", {"total_cases": "total_cases", "deaths": "deaths"}))
    series = ["table_name", "country", "province_state", "measure"]
    date = Window.partitionBy(*series, "date").orderBy(F.desc("value"))
    least = F.min("value").over(date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    daily = deal_out(rows.filter(F.col("value").isNotNull()), *series).withColumns(
        {"_least": least, "_place": F.row_number().over(date)}).filter("_place = 1")
    before = Window.partitionBy(*series).orderBy("date")
    compared = daily.withColumns({"previous_date": F.lag("date").over(before),
                                  "previous_value": F.lag("value").over(before)})
    issues = F.array_compact(F.array(
        F.when(F.col("_least") < F.col("value"), "conflict"),
        F.when(F.col("value") < F.col("previous_value"), "fall"),
        F.when(F.datediff("date", "previous_date") > 1, "gap")))
    return compared.select(*series, "date", F.explode(issues).alias("issue"), "value",
                           "previous_date", "previous_value")
