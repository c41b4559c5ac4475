"""Per-source reports over a slice of one table.

Each report takes a *slice*: the rows of a date range, ordered newest (or
largest) first with every remaining column as a tie-break, cut to
``row_cap`` rows.  The cap is the reports' documented default; ``None``
keeps the whole range, which is the form to run at scale.  Aggregates over
an uncapped slice need no sort at all; only the "first rows" sections sort,
and those are top-k plans that keep ``k`` rows per partition.

For several reports over one slice, the ``*_groups`` functions reduce it in one
pass to a row per group.  The functions ending in ``_of`` take such groups, or
the slice itself, and give the same figures from either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import finite_or_null, round_half_even, safe_rate
from epiframe.operators.aggregates import sum_or_zero, token_counts
from epiframe.operators.filters import filter_date_range
from epiframe.operators.joins import beside
from epiframe.operators.ranking import cap_rows, check_range, first_rows, slice_order
from epiframe.operators.requests import Countries, optional_names, restrict
from epiframe.operators.series import latest_per_key


def with_slice_size(rows: DataFrame, slice_df: DataFrame, name: str) -> DataFrame:
    """Attach the slice's row count to every row of ``rows``."""
    return beside(rows, slice_df.agg(row_count(slice_df).alias(name)))


def row_count(s: DataFrame) -> Column:
    """The number of slice rows, whether ``s`` is the slice or its groups."""
    return F.coalesce(F.sum("rows"), F.lit(0)) if "rows" in s.columns else F.count("*")


# --------------------------------------------------------------------------
# German counties

def county_slice(rki: DataFrame, start, end, row_cap: int | None = 100):
    rows = filter_date_range(rki, "last_update_date", start, end)
    rows = rows.filter(F.col("cases").isNotNull())
    order = slice_order(rows, ["cases"])
    return cap_rows(rows, order, row_cap), order


def county_summary(rki: DataFrame, start, end, row_cap: int | None = 100) -> DataFrame:
    """Totals and unweighted mean death rate (2 places) over the county slice."""
    s, _ = county_slice(rki, start, end, row_cap)
    return s.agg(
        F.count("*").alias("total_records"),
        sum_or_zero("cases").alias("total_cases"),
        sum_or_zero("deaths").alias("total_deaths"),
        F.coalesce(round_half_even(F.avg(finite_or_null("death_rate")), 2),
                   F.lit(0.0)).alias("average_death_rate"))


def top_counties(rki: DataFrame, start, end, top_n: int = 10,
                 row_cap: int | None = 100) -> DataFrame:
    """The ``top_n`` slice rows with the most cases, ranked from 1."""
    top_n = check_range("top_n", top_n, 1, 50)
    s, order = county_slice(rki, start, end, row_cap)
    return first_rows(s, order, top_n, "rank").select("rank", *rki.columns)


# --------------------------------------------------------------------------
# WHO situation reports

def who_slice(who: DataFrame, start, end, row_cap: int | None = 50):
    rows = filter_date_range(who, "date", start, end)
    order = slice_order(rows, ["date", "total_cases"])
    return cap_rows(rows, order, row_cap), order


def who_recent_reports(who: DataFrame, start, end, row_cap: int | None = 50,
                       groups: DataFrame | None = None) -> DataFrame:
    """The first 20 slice rows, numbered, with the slice's size, which ``groups`` of the slice give too."""
    if row_cap is not None:
        check_range("row_cap", row_cap, 1, 200)
    s, order = who_slice(who, start, end, row_cap)
    top = first_rows(s, order, 20, "position")
    return with_slice_size(top, s if groups is None else groups, "total_records").select(
        "position", *who.columns, "total_records")


def who_groups(rows: DataFrame) -> DataFrame:
    """Figures per country and transmission class, with the number of ``rows``."""
    return rows.groupBy("country", "transmission_classification").agg(
        F.count("*").alias("rows"), F.max("total_cases").alias("total_cases"), F.max("deaths").alias("deaths"),
        F.sum("cases_new").alias("cases_new"), F.sum("deaths_new").alias("deaths_new"))


def who_country_summary(who: DataFrame, start, end, row_cap: int | None = 50) -> DataFrame:
    """Per exact country: max totals and summed new counts; first ten names."""
    return who_countries_of(who_slice(who, start, end, row_cap)[0])


def who_countries_of(s: DataFrame) -> DataFrame:
    agg = (s.filter(F.col("country").isNotNull()).groupBy("country").agg(
        F.coalesce(F.max("total_cases"), F.lit(0)).cast("long").alias("total_cases"),
        F.coalesce(F.max("deaths"), F.lit(0)).cast("long").alias("deaths"),
        sum_or_zero("cases_new").alias("cases_new"),
        sum_or_zero("deaths_new").alias("deaths_new")))
    return agg.orderBy("country").limit(10)


def who_transmission_counts(who: DataFrame, start, end, row_cap: int | None = 50) -> DataFrame:
    """Slice rows per non-null transmission class."""
    return who_classes_of(who_slice(who, start, end, row_cap)[0])


def who_classes_of(s: DataFrame) -> DataFrame:
    return (s.filter(F.col("transmission_classification").isNotNull())
             .groupBy("transmission_classification").agg(row_count(s).alias("reports")))


# --------------------------------------------------------------------------
# Airline travel notices

def travel_slice(travel: DataFrame, start, end, row_cap: int | None = 100):
    rows = filter_date_range(travel, "published", start, end)
    order = slice_order(rows, ["published"])
    return cap_rows(rows, order, row_cap), order


def travel_groups(rows: DataFrame) -> DataFrame:
    """The number of notices per country and airline."""
    return rows.groupBy("country", "airline").agg(F.count("*").alias("rows"))


def recent_restrictions(travel: DataFrame, start, end, row_cap: int | None = 100,
                        groups: DataFrame | None = None) -> DataFrame:
    """The newest 15 notices with coordinates cleaned, and the slice's size, which ``groups`` of the slice give too."""
    s, order = travel_slice(travel, start, end, row_cap)
    top = first_rows(s, order, 15, "position")
    top = (top.withColumn("lat", finite_or_null("lat"))
              .withColumn("long", finite_or_null("long")))
    return with_slice_size(top, s if groups is None else groups, "total_restrictions").select(
        "position", *travel.columns, "total_restrictions")


def most_restricted_countries(travel: DataFrame, start, end,
                              row_cap: int | None = 100) -> DataFrame:
    """The ten exact country strings with most notices in the slice."""
    return restricted_countries_of(travel_slice(travel, start, end, row_cap)[0])


def restricted_countries_of(s: DataFrame) -> DataFrame:
    counts = (s.filter(F.col("country").isNotNull()).groupBy("country")
               .agg(row_count(s).alias("restrictions_count")))
    return counts.orderBy(F.col("restrictions_count").desc(), F.col("country").asc()).limit(10)


def most_affected_airlines(travel: DataFrame, start, end, top_n: int = 10,
                           row_cap: int | None = 100) -> DataFrame:
    """The ``top_n`` airlines with most notices, with slice totals on each row."""
    return affected_airlines_of(travel_slice(travel, start, end, row_cap)[0], top_n)


def affected_airlines_of(s: DataFrame, top_n: int = 10) -> DataFrame:
    top_n = check_range("top_n", top_n, 1, 30)
    counts = (s.filter(F.col("airline").isNotNull()).groupBy("airline")
               .agg(row_count(s).alias("restrictions_count")))
    top = counts.orderBy(F.col("restrictions_count").desc(), F.col("airline").asc()).limit(top_n)
    totals = s.agg(row_count(s).alias("total_restrictions"),
                   F.count_distinct("country").alias("countries_with_restrictions"))
    return (beside(top, totals)
               .select("airline", "restrictions_count", "total_restrictions",
                       "countries_with_restrictions"))


# --------------------------------------------------------------------------
# ECDC daily figures

def ecdc_slice(ecdc: DataFrame, start, end, countries: Countries = None,
               row_cap: int | None = 200):
    rows = filter_date_range(ecdc, "date", start, end)
    rows = restrict(rows, "country_region", optional_names(ecdc.sparkSession, countries))
    order = slice_order(rows, ["date", "cases"])
    return cap_rows(rows, order, row_cap), order


def ecdc_daily(ecdc: DataFrame, start, end, countries: Countries = None,
               row_cap: int | None = 200, groups: DataFrame | None = None) -> DataFrame:
    """The first 50 slice rows, numbered, with the slice's size, which ``groups`` of the slice give too."""
    s, order = ecdc_slice(ecdc, start, end, countries, row_cap)
    top = first_rows(s, order, 50, "position")
    return with_slice_size(top, s if groups is None else groups, "total_records").select(
        "position", *ecdc.columns, "total_records")


def _ascending_slice_key(cols: list[tuple[str, str]]) -> Column:
    """A struct that sorts ascending exactly as the slice order sorts rows.

    ``cols`` lists (column, how) with how one of ``desc_nulls_first``,
    ``asc_nulls_last``; descending numbers and dates are negated so that
    ``min_by`` over the struct picks the first row of the slice.
    """
    parts = []
    for c, how in cols:
        v = F.col(c)
        if how == "desc_nulls_first":
            num = -F.unix_date(v) if c == "date" else -v
            parts += [v.isNotNull().alias(f"{c}_p"), num.alias(f"{c}_v")]
        else:
            parts += [v.isNull().alias(f"{c}_p"), v.alias(f"{c}_v")]
    return F.struct(*parts)


def ecdc_country_summary(ecdc: DataFrame, start, end, countries: Countries = None,
                         row_cap: int | None = 200) -> DataFrame:
    """Per exact country: max totals, summed changes, newest population and rates."""
    return ecdc_countries_of(ecdc_groups(ecdc_slice(ecdc, start, end, countries, row_cap)[0]))


def ecdc_groups(rows: DataFrame) -> DataFrame:
    """Figures per exact country, with the number of ``rows``.

    The population is that of the first slice row with one; it is picked by
    ``min_by`` over a key that sorts like the slice, so no per-country sort
    or window is needed.
    """
    key = _ascending_slice_key([
        ("date", "desc_nulls_first"), ("cases", "desc_nulls_first"),
        ("deaths", "asc_nulls_last"), ("cases_since_prev_day", "asc_nulls_last"),
        ("deaths_since_prev_day", "asc_nulls_last"), ("population", "asc_nulls_last")])
    return rows.groupBy("country_region").agg(
        F.coalesce(F.max("cases"), F.lit(0)).cast("long").alias("cases"),
        F.coalesce(F.max("deaths"), F.lit(0)).cast("long").alias("deaths"),
        sum_or_zero("cases_since_prev_day").alias("cases_since_prev_day"),
        sum_or_zero("deaths_since_prev_day").alias("deaths_since_prev_day"),
        F.coalesce(F.min_by("population", F.when(F.col("population").isNotNull(), key)),
                   F.lit(0)).cast("long").alias("population"),
        F.count("*").alias("rows"))


def ecdc_countries_of(groups: DataFrame) -> DataFrame:
    def rate(num: str) -> Column:
        r = round_half_even(safe_rate(num, "population", 100000.0), 2)
        return F.when((F.col("population") > 0) & (F.col(num) != 0), r)

    return (groups.filter(F.col("country_region").isNotNull()).drop("rows").select("*", rate("cases").alias("cases_per_100k"),
                       rate("deaths").alias("deaths_per_100k"))
               .orderBy(F.col("cases").desc(), F.col("country_region").asc()))


# --------------------------------------------------------------------------
# Vaccinations

def vaccination_slice(vacc: DataFrame, countries: Countries = None, start=None, end=None,
                      row_cap: int | None = 300):
    rows = filter_date_range(vacc, "date", start, end, optional=True)
    rows = restrict(rows, "country_region", optional_names(vacc.sparkSession, countries))
    order = slice_order(rows, ["date", "total_vaccinations"])
    return cap_rows(rows, order, row_cap), order


def vaccination_groups(rows: DataFrame) -> DataFrame:
    """The first slice row of each country and list of vaccines, with the number of ``rows``."""
    first = ["date", "total_vaccinations"]
    key = _ascending_slice_key([(c, "desc_nulls_first") for c in first]
                               + [(c, "asc_nulls_last") for c in rows.columns if c not in first])
    return rows.groupBy("country_region", "vaccines").agg(
        F.min_by(F.struct(*rows.columns), key).alias("row"), F.count("*").alias("rows")).select("row.*", "rows")


def vaccination_latest(vacc: DataFrame, countries: Countries = None, start=None, end=None,
                       row_cap: int | None = 300) -> DataFrame:
    """Each country's first slice row (its newest), all columns unchanged."""
    return vaccination_latest_of(vaccination_slice(vacc, countries, start, end, row_cap)[0])


def vaccination_latest_of(s: DataFrame) -> DataFrame:
    order = slice_order(s.drop("rows"), ["date", "total_vaccinations"])
    return latest_per_key(s.filter(F.col("country_region").isNotNull()), ["country_region"], order).drop("rows")


def top_vaccinated(vacc: DataFrame, countries: Countries = None, start=None, end=None,
                   limit: int = 15, row_cap: int | None = 300) -> DataFrame:
    """Countries whose newest row has the highest full-vaccination rate."""
    return top_vaccinated_of(vaccination_slice(vacc, countries, start, end, row_cap)[0], limit)


def top_vaccinated_of(s: DataFrame, limit: int = 15) -> DataFrame:
    limit = check_range("limit", limit, 1, 50)
    latest = vaccination_latest_of(s)
    rate = "people_fully_vaccinated_per_hundred"
    rows = latest.filter(F.col(rate).isNotNull())
    return first_rows(rows, [F.col(rate).desc(), F.col("country_region").asc()], limit,
                      "rank").select("rank", *latest.columns)


def vaccine_usage(vacc: DataFrame, countries: Countries = None, start=None, end=None,
                  row_cap: int | None = 300) -> DataFrame:
    """The ten most mentioned products, counted once per slice row naming them."""
    return vaccine_usage_of(vaccination_slice(vacc, countries, start, end, row_cap)[0])


def vaccine_usage_of(s: DataFrame) -> DataFrame:
    counts = token_counts(s, "vaccines", token="vaccine", alias="mentions", weight="rows" if "rows" in s.columns else None)
    return counts.orderBy(F.col("mentions").desc(), F.col("vaccine").asc()).limit(10)


def vaccination_progress(vacc: DataFrame, countries: Countries = None, start=None, end=None,
                         row_cap: int | None = 300) -> DataFrame:
    """Slice size, the largest single-country total and distinct countries.

    ``total_vaccinations_worldwide`` is the largest total among the
    countries' newest rows, not a sum.  Date and total decide which row is
    newest, so one aggregate per country gives all three figures.
    """
    return vaccination_progress_of(vaccination_slice(vacc, countries, start, end, row_cap)[0])


def vaccination_progress_of(s: DataFrame) -> DataFrame:
    key = _ascending_slice_key([("date", "desc_nulls_first"), ("total_vaccinations", "desc_nulls_first")])
    per_country = s.groupBy("country_region").agg(
        row_count(s).alias("records"), F.min_by("total_vaccinations", key).alias("newest_total"))
    newest = F.when(F.col("country_region").isNotNull(), F.col("newest_total"))
    return per_country.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
        F.coalesce(F.max(F.coalesce(newest, F.lit(0))), F.lit(0)).alias("total_vaccinations_worldwide"),
        F.count("country_region").alias("countries_with_data"))
