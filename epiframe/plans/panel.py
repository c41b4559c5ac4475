"""The integrated table of all five sources, one row per country and day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import trim_ws
from epiframe.plans.cases import national_case_totals

COLUMNS = ("jhu_confirmed", "jhu_deaths", "jhu_recovered", "ecdc_cases", "ecdc_deaths", "population",
           "who_cases", "who_deaths", "total_vaccinations", "people_vaccinated", "people_fully_vaccinated")


def country_day_panel(case_series: DataFrame, ecdc: DataFrame, who: DataFrame, vacc: DataFrame,
                      travel: DataFrame) -> DataFrame:
    """Each country's figures of a day side by side, null where a source has none.

    Countries are linked by their trimmed, upper-cased names.  A day appears if
    any source has a row for it, even one without figures; nothing is carried
    over from other days.  The sources are stacked and grouped once, so the
    day's rows of a large country are reduced before they are shuffled.
    """
    def part(df: DataFrame, name: str, date: str = "date", **figures: str) -> DataFrame:
        return df.select(F.upper(trim_ws(name)).alias("country"), F.col(date).alias("date"),
                         *[F.expr(x).alias(c) for c, x in figures.items()])

    jhu = {f"jhu_{t}": f"if(case_type = '{t.upper()}', cumulative, null)" for t in ("confirmed", "deaths", "recovered")}
    parts = [
        part(national_case_totals(case_series), "country", **jhu),
        # The totals have a row for every day with a count; only days without one are missing.
        part(case_series.filter(F.col("cases").isNull()), "country_region"),
        part(ecdc, "country_region", ecdc_cases="cases", ecdc_deaths="deaths", population="population"),
        part(who, "country", who_cases="total_cases", who_deaths="deaths"),
        part(vacc, "country_region", **{c: c for c in COLUMNS[-3:]}),
        part(travel, "country", "published", restrictions="1L"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy("country", "date").agg(
        *[F.max(c).alias(c) for c in COLUMNS],
        F.coalesce(F.sum("restrictions"), F.lit(0)).cast("long").alias("restrictions"))
