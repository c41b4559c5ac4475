"""Daily increments of cumulative counters, period totals and mortality rates.

The case series stores running totals, several rows per country and day
(provinces, repeats, late corrections).  Every analysis here first collapses
a day to its maximum, then differences consecutive present days within a
series, clamping downward revisions to 0.  The collapse is a partial
aggregate, so a country holding a large share of the rows is reduced on the
map side; the window that follows sees one row per series and date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import finite_or_null, round_half_even, safe_rate, trim_ws
from epiframe.operators.aggregates import bucket_mean, ols_slope, pearson, sum_or_zero
from epiframe.operators.filters import as_date, filter_date_range, filter_year
from epiframe.operators.ranking import check_range
from epiframe.operators.requests import EVERY, Countries, optional_names, requested_names, restrict
from epiframe.operators.series import collapse_daily_max, cumulative_to_daily, deal_out

CASE_TYPES = ("cases", "confirmed", "deaths", "recovered")
COUNTRY_GROUPS = ("europe", "northamerica", "asia", "all")


def _spark(df: DataFrame):
    return df.sparkSession


def case_increments(case_series: DataFrame) -> DataFrame:
    """Daily increments of every counter series, for all countries and dates.

    A series is an exact stored ``country_region`` and the upper-cased
    ``case_type``.  ``cumulative`` is the day's maximum; ``increment`` the
    clamped difference from the previous present date, 0 on the first.
    """
    rows = (case_series.filter(F.col("cases").isNotNull())
            .select("country_region", F.upper("case_type").alias("case_type"), "date", "cases"))
    daily = collapse_daily_max(rows, ["country_region", "case_type"], "date", "cases",
                               alias="cumulative")
    return (cumulative_to_daily(daily, ["country_region", "case_type"], "date", "cumulative")
            .select("country_region", "case_type", "date",
                    F.col("cumulative").cast("long"), "increment"))


def day_maxima(case_series: DataFrame, countries: Countries = None) -> DataFrame:
    """The highest count per stored name, counter and day, for requested countries.

    Everything that collapses a day to its maximum gives the same result over
    these rows as over the case series.  Written once, they spare several such
    analyses a pass over the whole table each.
    """
    rows = restrict(case_series, "country_region", requested_names(_spark(case_series), countries))
    return collapse_daily_max(rows, ["country_region", F.upper("case_type").alias("case_type")], "date", "cases")


def _deaths_rows(case_series: DataFrame, year: int) -> DataFrame:
    rows = case_series.filter(F.upper(F.col("case_type")) == "DEATHS")
    return filter_year(rows, "date", year)


def daily_deaths(case_series: DataFrame, countries: Countries, year: int) -> DataFrame:
    """Daily new deaths per stored country spelling for one year.

    Stored names match a requested one after upper-casing both; they are not
    trimmed.  The first day of the year adds 0 (the filter runs before the
    difference) and a downward revision adds 0.
    """
    request = requested_names(_spark(case_series), countries)
    rows = _deaths_rows(case_series, year).filter(F.col("cases").isNotNull())
    rows = restrict(rows, "country_region", request)
    daily = collapse_daily_max(rows, ["country_region"], "date", "cases")
    return (cumulative_to_daily(daily, ["country_region"], "date", "cases", alias="deaths")
            .select(F.col("country_region").alias("country"), "date", "deaths"))


def daily_deaths_totals(case_series: DataFrame, countries: Countries, year: int) -> DataFrame:
    """Reported days and total new deaths per requested name, 0 without data."""
    request = requested_names(_spark(case_series), countries)
    daily = daily_deaths(case_series, request, year)
    per_key = (daily.groupBy(F.upper("country").alias("name_key"))
               .agg(F.count("*").alias("days"), F.sum("deaths").alias("total_deaths")))
    return (request.join(per_key, "name_key", "left")
            .select("country", F.lit(int(year)).cast("int").alias("year"),
                    F.coalesce("days", F.lit(0)).cast("long").alias("days"),
                    F.coalesce("total_deaths", F.lit(0)).cast("long").alias("total_deaths")))


def period_summary(case_series: DataFrame, countries: Countries, start, end,
                   case_type: str = "deaths") -> DataFrame:
    """Sum of clamped daily increments per requested name over ``[start, end]``.

    Case variants of a stored name are pooled on the upper-cased name.  A
    ``case_type`` is matched literally ignoring case, so ``cases`` matches no
    stored label and totals 0.
    """
    return period_summaries(case_series, countries, start, end, [case_type])


def period_summaries(case_series: DataFrame, countries: Countries, start, end,
                     case_types: Sequence[str]) -> DataFrame:
    """``period_summary`` for several case types from one pass over the series."""
    for case_type in case_types:
        if case_type not in CASE_TYPES:
            raise ValueError(f"case_type must be one of {CASE_TYPES}, got {case_type!r}")
    request = requested_names(_spark(case_series), countries)
    rows = filter_date_range(case_series, "date", start, end)
    rows = rows.filter(F.col("cases").isNotNull()
                       & F.upper(F.col("case_type")).isin([c.upper() for c in case_types]))
    rows = restrict(rows, "country_region", request)
    series = ["name_key", "case_type"]
    rows = rows.select(F.upper("country_region").alias("name_key"), F.lower("case_type").alias("case_type"), "date", "cases")
    daily = collapse_daily_max(rows, series, "date", "cases")
    inc = cumulative_to_daily(daily, series, "date", "cases")
    totals = inc.groupBy(*series).agg(F.sum("increment").alias("value"))
    wanted = request.withColumn("case_type", F.explode(F.array(*map(F.lit, case_types))))
    return (wanted.join(totals, series, "left")
            .select("country", "case_type",
                    F.lit(as_date(start)).alias("date_from"),
                    F.lit(as_date(end)).alias("date_to"),
                    F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def country_dimension(country_stats: DataFrame) -> DataFrame:
    """Country documents as (country, gdp_per_capita, population), bad numbers null."""
    return country_stats.select(
        "country",
        finite_or_null(F.col("gdp_per_capita").cast("double")).alias("gdp_per_capita"),
        F.col("population").cast("long").alias("population"))


def mortality_base(case_series: DataFrame, country_stats: DataFrame, year: int) -> DataFrame:
    """Yearly new deaths per country beside GDP per head and population.

    Unlike ``daily_deaths`` rows with a null count are kept: an all-null day
    adds 0 and so does the day after it.  Countries join the documents on the
    exact name; rows need deaths >= 0, GDP > 0 and population > 0.
    """
    year = check_range("year", year, 2020, 2100)
    rows = _deaths_rows(case_series, year)
    daily = collapse_daily_max(rows, ["country_region"], "date", "cases")
    inc = cumulative_to_daily(daily, ["country_region"], "date", "cases", alias="deaths")
    yearly = (inc.groupBy(F.col("country_region").alias("country"))
              .agg(sum_or_zero("deaths").alias("deaths")))
    dim = country_dimension(country_stats)
    joined = yearly.join(dim, "country", "inner")
    kept = joined.filter((F.col("deaths") >= 0) & (F.col("gdp_per_capita") > 0)
                         & (F.col("population") > 0))
    return kept.select(
        "country", F.lit(year).cast("int").alias("year"), "deaths", "gdp_per_capita",
        "population",
        safe_rate("deaths", "population", 100000.0).alias("deaths_per_100k"))


def mortality_by_country(case_series: DataFrame, country_stats: DataFrame, year: int,
                         countries: Countries = None) -> DataFrame:
    """Yearly deaths per 100,000 with GDP per head, rounded to 3 places.

    With countries: every base row matching a requested name ignoring case,
    ``position`` the name's place in the list.  Without: the ten highest
    rates, ties by country.
    """
    base = mortality_base(case_series, country_stats, year)
    request = optional_names(_spark(case_series), countries)
    if request is not None and EVERY in request.columns:
        # Every name of the case series is requested: a filter, no join.
        rows = restrict(base, "country", request).withColumn(
            "position", F.lit(None).cast("int"))
    elif request is not None:
        rows = base.join(request.select("name_key", "position"),
                         F.upper(base["country"]) == F.col("name_key"), "inner")
    else:
        w = Window.orderBy(F.col("deaths_per_100k").desc(), F.col("country").asc())
        # Ten rows leave the limit; the numbering window runs over those only.
        top = base.orderBy(F.col("deaths_per_100k").desc(), F.col("country").asc()).limit(10)
        rows = top.withColumn("position", F.row_number().over(w))
    return rows.select(
        F.col("position").cast("int").alias("position"), "country", "deaths", "population",
        round_half_even("gdp_per_capita", 3).alias("gdp_per_capita"),
        round_half_even("deaths_per_100k", 3).alias("deaths_per_100k"))


def mortality_vs_gdp(case_series: DataFrame, country_stats: DataFrame, year: int,
                     countries: Countries = None) -> DataFrame:
    """Correlation and slope (per 1,000 of GDP) of death rate on GDP per head.

    Over the unrounded base; both statistics are null below 3 countries or
    when either variable is constant.
    """
    base = mortality_base(case_series, country_stats, year)
    request = optional_names(_spark(case_series), countries)
    if request is not None:
        base = restrict(base, "country", request)
    r = pearson("gdp_per_capita", "deaths_per_100k", min_rows=3)
    slope = ols_slope("gdp_per_capita", "deaths_per_100k", min_rows=3) * 1000.0
    return base.agg(
        F.count("*").alias("n_countries"),
        r.alias("pearson_corr"),
        F.when(r.isNotNull(), slope).alias("slope_per_1k_gdp"),
    ).select(F.lit(int(year)).cast("int").alias("year"), "n_countries", "pearson_corr",
             "slope_per_1k_gdp")


def infection_rate(case_series: DataFrame, country_stats: DataFrame, countries: Countries,
                   year: int, start, end) -> DataFrame:
    """Confirmed cases over ``[start, end]`` per 100,000 for requested countries.

    A name qualifies when it has a mortality row for ``year`` with a positive
    population; that row supplies the population.  Deaths belong to a stored
    spelling, as documents do, and cases to all spellings of a name: both are
    series of their own in a single pass over the table.
    """
    year = check_range("year", year, 2020, 2100)
    request = requested_names(_spark(case_series), countries)
    every = EVERY in request.columns
    kind, stored = F.upper("case_type"), F.col("country_region")
    deaths = (kind == "DEATHS") & F.col("date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))
    confirmed = (kind == "CONFIRMED") & F.col("cases").isNotNull() & F.col("date").between(as_date(start), as_date(end))
    if every:
        # The requested spelling comes from the same pass, so rows that count for nothing else stay.
        rows = case_series.withColumn("name", trim_ws(stored)).where("name <> ''")
        whole = stored == F.col("name")
        deaths, confirmed = deaths & whole, confirmed & whole
    else:
        rows = restrict(case_series.where(deaths | confirmed), "country_region", request).withColumn("name", stored)
    series = F.when(deaths, stored).otherwise(F.upper("name"))
    rows = rows.select("name", F.when(deaths, "deaths").when(confirmed, "confirmed").alias("kind"), series.alias("series"),
                       F.when(deaths | confirmed, F.col("date")).alias("date"), "cases")
    mixed = (F.col("name") != F.upper("name")) & (F.col("name") != F.lower("name"))
    daily = rows.groupBy("kind", "series", "date").agg(
        F.max("cases").alias("cases"), F.min(F.when(mixed, F.col("name"))).alias("mixed"), F.min("name").alias("name"))
    days = cumulative_to_daily(daily, ["kind", "series"], "date", "cases")
    names = days.groupBy(F.upper("series").alias("name_key")).agg(
        F.coalesce(F.min("mixed"), F.min("name")).alias("name"),
        F.collect_set(F.when(F.col("kind") == "deaths", F.col("series"))).alias("spellings"),
        F.coalesce(F.sum(F.when(F.col("kind") == "confirmed", F.col("increment"))), F.lit(0)).alias("confirmed"))
    documents = country_dimension(country_stats).where("gdp_per_capita > 0 and population > 0")
    # Of several spellings with statistics, the first in code-point order counts.
    known = names.withColumn("country", F.explode("spellings")).join(documents, "country").groupBy("name_key").agg(
        F.first("name").alias("country"), F.first("confirmed").alias("confirmed"), F.min_by("population", "country").alias("population"))
    if not every:
        known = known.drop("country").join(request.select("country", "name_key"), "name_key")
    return known.select("country", "confirmed", "population",
                        safe_rate("confirmed", "population", 100000.0).alias("infections_per_100k"))


GDP_BANDS = [(1, "GDP < $10k"), (2, "$10k–$30k"), (3, ">$30k")]


def mortality_by_gdp_band(case_series: DataFrame, country_stats: DataFrame, year: int,
                          countries: Countries = None) -> DataFrame:
    """Unweighted mean of the rounded death rate in three GDP-per-head bands."""
    rows = mortality_by_country(case_series, country_stats, year, countries)
    gdp = F.col("gdp_per_capita")
    band = (F.when(gdp < 10000, GDP_BANDS[0][1]).when(gdp < 30000, GDP_BANDS[1][1])
            .otherwise(GDP_BANDS[2][1]))
    bands = _spark(case_series).createDataFrame(GDP_BANDS, "band_order int, band string")
    return (bucket_mean(rows, bands, band, "deaths_per_100k")
            .select("band_order", "band", "countries",
                    F.col("mean").alias("avg_deaths_per_100k"))
            .orderBy("band_order"))


def group_request(country_groups: DataFrame, group_name: str) -> DataFrame:
    """The countries of a named group as a request, in ascending name order."""
    if group_name not in COUNTRY_GROUPS:
        raise ValueError(f"group_name must be one of {COUNTRY_GROUPS}, got {group_name!r}")
    members = country_groups.filter(F.col("group_name") == group_name).select("country")
    # Groups are small named lists; the window is partitioned by group.
    w = Window.partitionBy(F.lit(group_name)).orderBy("country")
    return members.withColumn("position", F.row_number().over(w))


def group_period_summary(country_groups: DataFrame, case_series: DataFrame,
                         group_name: str, start, end, case_type: str = "deaths") -> DataFrame:
    """``period_summary`` for every country of a named dashboard group."""
    request = group_request(country_groups, group_name)
    return period_summary(case_series, request, start, end, case_type)


def group_mortality(country_groups: DataFrame, case_series: DataFrame,
                    country_stats: DataFrame, group_name: str, year: int) -> DataFrame:
    """``mortality_by_country`` for a group's countries, positioned in name order."""
    request = group_request(country_groups, group_name)
    return mortality_by_country(case_series, country_stats, year, request)


def every_country(*frames: tuple[DataFrame, str]) -> DataFrame:
    """All country names stored in the given (frame, column) pairs, as a request source."""
    parts = [f.select(F.col(c).alias("country")) for f, c in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("country").isNotNull()).distinct()


__all__: Iterable[str] = [
    "case_increments", "daily_deaths", "daily_deaths_totals", "period_summary",
    "mortality_base", "mortality_by_country", "mortality_vs_gdp", "infection_rate",
    "mortality_by_gdp_band", "group_period_summary", "group_mortality", "every_country",
]


def national_case_totals(case_series: DataFrame) -> DataFrame:
    """National running totals per counter and day, provinces added up.

    Of the rows for one place, counter and day the one updated last counts.  A
    place without a row on some day keeps its earlier total.  Provinces are
    added through their changes from row to row, so no day has to be filled in
    per province.  ``cumulative`` is the larger of the nation's own total and
    the provinces' sum.
    """
    name = lambda c: F.upper(trim_ws(F.col(c)))
    rows = case_series.where("cases is not null").select(
        name("country_region").alias("country"), F.nullif(name("province_state"), F.lit("")).alias("province"),
        name("case_type").alias("case_type"), "date", "last_updated_date", "cases")
    series = ["country", "case_type", "province"]
    # Update time and count are paired only after the rows are dealt out: plain columns take less room when shuffled.
    last = deal_out(rows, *series).groupBy(*series, "date").agg(F.max(F.struct("last_updated_date", "cases"))["cases"].alias("cases"))
    place = Window.partitionBy(*series).orderBy("date")
    change = F.when(F.col("province").isNotNull(), F.col("cases") - F.coalesce(F.lag("cases").over(place), F.lit(0)))
    days = last.withColumn("_change", change).groupBy("country", "case_type", "date").agg(
        F.max(F.when(F.col("province").isNull(), F.col("cases"))).alias("_nation"), F.sum("_change").alias("_change"))
    upto = Window.partitionBy("country", "case_type").orderBy("date")
    return days.select(
        "country", "case_type", "date", F.last("_nation", ignorenulls=True).over(upto).alias("nation_value"),
        F.sum("_change").over(upto).alias("provinces_sum")).select(
        "country", "case_type", "date", F.greatest("nation_value", "provinces_sum").alias("cumulative"),
        "nation_value", "provinces_sum")
