"""Cross-source comparison, coverage quality and agreement between sources.

All analyses rest on one row per country with the measures of five sources.
Each source is grouped once by stored name; the results are stacked, and the
case variants of a name are combined on its upper-cased form.  Every table is
scanned once, however many countries are asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions.columns import (consistency_rating, coverage_advice, quality_rating,
                                        reliability_rating, round_half_even, trim_ws)
from epiframe.operators.filters import as_date
from epiframe.operators.requests import Countries, preferred_spelling, requested_names

SOURCES = ("jhu", "ecdc", "who", "vaccination", "restrictions")
METRICS = ("cases", "deaths")

# Per source, each measure with its aggregate and what a row adds to it.  The same
# aggregate combines the results of several spellings.
MEASURES = {
    "jhu": {"jhu_max_cases": (F.max, "if(upper(case_type) = 'CONFIRMED', cases, null)")},
    "ecdc": {"ecdc_total_cases": (F.max, "cases"), "ecdc_total_deaths": (F.max, "deaths"),
             "ecdc_population": (F.max, "population"),
             "ecdc_new_cases_period": (F.sum, "cases_since_prev_day"), "_ecdc_rows": (F.sum, "1")},
    "who": {"who_total_cases": (F.max, "total_cases"), "who_total_deaths": (F.max, "deaths"),
            "who_new_cases_period": (F.sum, "cases_new"), "who_reports_count": (F.sum, "1")},
    "vaccination": {
        "vaccination_total_vaccinations": (F.max, "total_vaccinations"),
        "vaccination_fully_vaccinated_rate": (F.max, "if(abs(people_fully_vaccinated_per_hundred) < double('inf'), "
                                                     "people_fully_vaccinated_per_hundred, null)"),
        "vaccination_last_vaccination_report": (F.max, "date"), "_vaccination_rows": (F.sum, "1")},
    "restrictions": {"restrictions_total_restrictions": (F.sum, "1"),
                     "restrictions_first_restriction": (F.min, "published"),
                     "restrictions_last_restriction": (F.max, "published")},
}
COUNTS = ("_ecdc_rows", "who_reports_count", "_vaccination_rows", "restrictions_total_restrictions")
DETAIL_COLUMNS = ["country", *[c for m in MEASURES.values() for c in m if not c.startswith("_")]]


def comparison_base(case_series: DataFrame, ecdc: DataFrame, who: DataFrame,
                    vacc: DataFrame, travel: DataFrame, countries: Countries,
                    start, end) -> DataFrame:
    """Per requested name: the detail measures plus matched-row counts per source.

    With ``countries=None`` every name that any source stores is requested,
    also if all of its rows lie outside the range.  A stored name with a stray
    blank is such a name, but its figures match no request.
    """
    tables = zip(SOURCES, (case_series, ecdc, who, vacc, travel),
                 ("country_region", "country_region", "country", "country_region", "country"),
                 ("date", "date", "date", "date", "published"), strict=True)

    def by_name(source: str, df: DataFrame, name: str, date: str) -> DataFrame:
        dated = F.col(date).between(F.lit(as_date(start)), F.lit(as_date(end)))
        rows = df if countries is None else df.filter(dated)
        return rows.groupBy(F.col(name).alias("_stored")).agg(*[
            how(F.when(dated, F.expr(value))).alias(c) for c, (how, value) in MEASURES[source].items()])

    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [by_name(*t) for t in tables])
    named = stacked.withColumn("_name", trim_ws("_stored")).filter(F.col("_name") != "")
    matches = F.col("_stored") == F.col("_name")
    out = named.groupBy(F.upper("_name").alias("name_key")).agg(
        preferred_spelling("_name").alias("country"),
        *[how(F.when(matches, F.col(c))).alias(c) for m in MEASURES.values() for c, (how, _) in m.items()])
    request = requested_names(case_series.sparkSession, countries)
    if request is not None:
        out = request.select("name_key", "country").join(out.drop("country"), "name_key", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNTS})


def source_comparison_detail(case_series, ecdc, who, vacc, travel, countries: Countries,
                             start, end) -> DataFrame:
    """One row per requested country with aggregates from all five sources."""
    return comparison_base(case_series, ecdc, who, vacc, travel, countries, start,
                           end).select(*DETAIL_COLUMNS)


def source_comparison_summary(case_series, ecdc, who, vacc, travel, countries: Countries,
                              start, end) -> DataFrame:
    """Headline figures per country, with ECDC cases per 100,000 (null if undefined)."""
    d = source_comparison_detail(case_series, ecdc, who, vacc, travel, countries, start, end)
    rate = F.when((F.col("ecdc_total_cases") != 0) & (F.col("ecdc_population") != 0),
                  F.try_divide(F.col("ecdc_total_cases").cast("double") * 100000.0,
                               F.col("ecdc_population").cast("double")))
    return d.select(
        "country", "jhu_max_cases", "ecdc_total_cases", "who_total_cases",
        F.col("vaccination_fully_vaccinated_rate").alias("vaccination_rate"),
        F.col("restrictions_total_restrictions").alias("total_restrictions"),
        F.col("ecdc_population").alias("population"),
        rate.alias("cases_per_100k"))


def _coverage(base: DataFrame, count_empty: bool) -> DataFrame:
    """Per source the requested countries that it covers, beside how many there are (``_n``)."""
    every = F.count("*")
    counts = base.agg(
        every.alias("_n"),
        F.count_if(F.col("jhu_max_cases").isNotNull()).alias("jhu"),
        F.count_if(F.col("_ecdc_rows") > 0).alias("ecdc"),
        (every if count_empty else F.count_if(F.col("who_reports_count") > 0)).alias("who"),
        F.count_if(F.col("_vaccination_rows") > 0).alias("vaccination"),
        (every if count_empty else F.count_if(F.col("restrictions_total_restrictions") > 0))
        .alias("restrictions"))
    return counts.unpivot(["_n"], list(SOURCES), "source", "countries_with_data")


def source_availability(case_series, ecdc, who, vacc, travel, countries: Countries,
                        start, end, count_empty: bool = False) -> DataFrame:
    """Requested countries covered by each of the five sources (always five rows).

    A source covers a country when it has matching rows.  With
    ``count_empty=True`` the WHO and notice sources count every requested
    country, as a row count that is never missing would.
    """
    b = comparison_base(case_series, ecdc, who, vacc, travel, countries, start, end)
    return _coverage(b, count_empty).select("source", "countries_with_data")


def source_quality(case_series, ecdc, who, vacc, travel, countries: Countries,
                   start, end, count_empty: bool = False) -> DataFrame:
    """Coverage percentage, rating and advice per source."""
    b = comparison_base(case_series, ecdc, who, vacc, travel, countries, start, end)
    p = F.when(F.col("_n") > 0,
               F.col("countries_with_data").cast("double") / F.col("_n") * 100.0).otherwise(0.0)
    return _coverage(b, count_empty).withColumn("_p", p).select(
        "source", "countries_with_data",
        round_half_even("_p", 2).alias("coverage_percentage"),
        quality_rating("_p").alias("quality_rating"),
        coverage_advice("source", "_p").alias("recommendation"))


def overall_quality(case_series, ecdc, who, vacc, travel, countries: Countries,
                    start, end, count_empty: bool = False) -> DataFrame:
    """Mean of the five rounded coverages, with a rating and a completeness level."""
    q = source_quality(case_series, ecdc, who, vacc, travel, countries, start, end, count_empty)
    a = q.agg(F.avg("coverage_percentage").alias("a"))
    return a.select(
        round_half_even("a", 2).alias("average_coverage"),
        quality_rating("a").alias("rating"),
        F.when(F.col("a") > 80, "high").when(F.col("a") > 60, "moderate")
         .otherwise("low").alias("data_completeness"))


def _metric_values(metric: str) -> dict[str, F.Column]:
    if metric == "cases":
        return {"jhu": F.col("jhu_max_cases"), "ecdc": F.col("ecdc_total_cases"),
                "who": F.col("who_total_cases")}
    if metric == "deaths":
        return {"jhu": F.lit(None).cast("long"), "ecdc": F.col("ecdc_total_deaths"),
                "who": F.col("who_total_deaths")}
    raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")


def _agreement(case_series, ecdc, who, vacc, travel, countries: Countries, start, end,
               metric: str) -> DataFrame:
    """Per country with two or more positive values: unrounded mean, deviation, variation.

    The three values sit on one row, so the statistics are row-wise
    expressions: no grouping and no shuffle beyond the comparison base.
    """
    values = _metric_values(metric)
    d = source_comparison_detail(case_series, ecdc, who, vacc, travel, countries, start, end)
    d = d.select("country", *[F.when(v > 0, v).cast("long").alias(k) for k, v in values.items()])
    present = [F.col(k).isNotNull().cast("int") for k in values]
    n = present[0] + present[1] + present[2]
    total = sum((F.coalesce(F.col(k).cast("double"), F.lit(0.0)) for k in values), F.lit(0.0))
    d = d.withColumn("_n", n).filter(F.col("_n") >= 2).withColumn("_mean", total / F.col("_n"))
    sq = sum((F.coalesce(F.pow(F.col(k).cast("double") - F.col("_mean"), 2), F.lit(0.0))
              for k in values), F.lit(0.0))
    d = d.withColumn("_std", F.sqrt(sq / F.col("_n")))
    return d.withColumn("_cv", F.try_divide(F.col("_std"), F.col("_mean")) * 100.0)


def cross_validation(case_series, ecdc, who, vacc, travel, countries: Countries, start, end,
                     metric: str = "cases") -> DataFrame:
    """Agreement of the sources on each country's case or death total."""
    a = _agreement(case_series, ecdc, who, vacc, travel, countries, start, end, metric)
    return a.select(
        "country", F.col("_n").cast("int").alias("sources_available"), "jhu", "ecdc", "who",
        round_half_even("_mean", 2).alias("mean"),
        round_half_even("_std", 2).alias("std_deviation"),
        round_half_even("_cv", 2).alias("coefficient_of_variation"),
        consistency_rating("_cv").alias("consistency_rating"))


def source_discrepancies(case_series, ecdc, who, vacc, travel, countries: Countries, start,
                         end, metric: str = "cases") -> DataFrame:
    """Countries whose unrounded coefficient of variation exceeds 20%."""
    a = _agreement(case_series, ecdc, who, vacc, travel, countries, start, end, metric)
    return a.filter(F.col("_cv") > 20).select(
        "country", F.lit(f"High variability in {metric} data between sources").alias("issue"),
        round_half_even("_cv", 2).alias("coefficient_of_variation"), "jhu", "ecdc", "who")


def source_reliability(case_series, ecdc, who, vacc, travel, countries: Countries, start,
                       end, metric: str = "cases") -> DataFrame:
    """Each source's mean distance from the rounded cross-source mean."""
    cv = cross_validation(case_series, ecdc, who, vacc, travel, countries, start, end, metric)
    long = cv.unpivot(["mean"], ["jhu", "ecdc", "who"], "source", "v").filter(
        F.col("v").isNotNull())
    dev = F.try_divide(F.abs(F.col("v") - F.col("mean")), F.col("mean")) * 100.0
    agg = long.groupBy("source").agg(F.count("*").alias("samples_count"),
                                     F.avg(dev).alias("_avg"))
    return agg.select(
        "source", round_half_even("_avg", 2).alias("average_deviation_percent"),
        reliability_rating("_avg").alias("reliability_rating"),
        F.col("samples_count").cast("long").alias("samples_count"))
