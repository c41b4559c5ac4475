"""One agreed case and death series per country, and incidence of German counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import safe_rate

# The panel's running totals behind each measure.
SOURCES = {"cases": ("jhu_confirmed", "ecdc_cases", "who_cases"), "deaths": ("jhu_deaths", "ecdc_deaths", "who_deaths")}


def consensus_series(panel: DataFrame) -> DataFrame:
    """Median of the sources' daily changes per country and measure, from ``country_day_panel``.

    A source's change spans the days since its previous total; negative
    changes stay, so corrections cancel out.  A country's days meet in one
    window, of one row per day.
    """
    day = F.unix_date("date")
    country = Window.partitionBy("country").orderBy("date")
    before = country.rowsBetween(Window.unboundedPreceding, -1)
    everything = country.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    change = lambda c: F.col(c) - F.last(c, ignorenulls=True).over(before)
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.array(*[F.col(f"_{c}") for c in cs]).alias("changes")) for m, cs in SOURCES.items()])
    rows = panel.select("country", "date", F.last(F.when(F.col("population") > 0, F.col("population")), ignorenulls=True).over(everything).alias("population"),
                        *[change(c).alias(f"_{c}") for cs in SOURCES.values() for c in cs])
    rows = rows.select("country", "date", "population", F.inline(measures)).withColumn("changes", F.array_sort(F.filter("changes", lambda x: x.isNotNull())))
    rows = rows.withColumn("sources", F.size("changes")).where("sources > 0")
    at = lambda i: F.get("changes", i.cast("int")).cast("double")
    median = (at(F.floor((F.col("sources") - 1) / 2)) + at(F.floor(F.col("sources") / 2))) / 2
    series = Window.partitionBy("country", "measure").orderBy(day)
    return rows.withColumn("new_value", median).select(
        "country", "measure", "date", "sources", F.array_min("changes").alias("lowest"), F.array_max("changes").alias("highest"), "new_value",
        F.sum("new_value").over(series).alias("cumulative"), F.sum("new_value").over(series.rangeBetween(-6, 0)).alias("week_value"), "population").select(
        "country", "measure", "date", "sources", "lowest", "highest", "new_value", "cumulative", "week_value",
        safe_rate("week_value", "population", 100000.0).alias("week_per_100k"))


def county_incidence(rki: DataFrame) -> DataFrame:
    """New cases per week and 100,000 people for every county and update.

    Updates are irregular, so each is compared with the latest one at least
    seven days earlier and scaled to seven days.  Without a population of its
    own an update takes the county's latest earlier one.
    """
    days = rki.groupBy("county", F.unix_date("last_update_date").alias("day")).agg(
        F.max("cases").alias("total"), F.max(F.when(F.col("population") > 0, F.col("population"))).alias("population"))
    upto = lambda end: Window.partitionBy("county").orderBy("day").rangeBetween(Window.unboundedPreceding, end)
    known = F.when(F.col("total").isNotNull(), F.struct("day", "total"))
    rows = days.select("county", "day", "total", F.last(known, ignorenulls=True).over(upto(-7)).alias("then"),
                       F.last("population", ignorenulls=True).over(upto(0)).alias("population")).where("total is not null and then is not null")
    return rows.select(
        "county", F.date_from_unix_date("day").alias("date"), F.date_from_unix_date("then.day").alias("previous_date"),
        (F.col("day") - F.col("then.day")).alias("days"), F.greatest(F.col("total") - F.col("then.total"), F.lit(0)).alias("new_cases"), "population").withColumn(
        "incidence", F.col("new_cases") / F.col("days") * 7 / F.col("population") * 100000)
